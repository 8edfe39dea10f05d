"""Statistics per lane and per run: pages, listings, stop reasons, extremes and rates.

Lane statistics are one row per lane; run summaries reduce them per run. Both are grouped
aggregates with partial (map-side) aggregation, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ
from adtrail.functions.text import lane_label, local_clock, local_date, local_epoch
from adtrail.schemas import ARRIVAL_ORDER

RUN_OPTIONS = ["max_pages", "max_articles", "max_age", "categories", "separate_business_ads", "max_runtime"]


def run_durations(runs: DataFrame) -> DataFrame:
    return runs.select(
        F.col("start_timestamp").alias("crawl_timestamp"),
        (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration"),
    )


def stored_lanes(listings: DataFrame) -> DataFrame:
    """Per (run, lane) of stored listings: largest page number, row count (repeats
    included) and the lane's order, category and seller type from its row with the smallest
    ``lane_ord`` (the earliest in arrival order when rows disagree)."""
    first = F.min_by(
        F.struct("lane_ord", "sub_category", "is_business_ad"),
        F.struct(*[F.col(c) for c in ("lane_ord", *ARRIVAL_ORDER)]),
    )
    return (
        listings.groupBy("crawl_timestamp", "lane_url")
        .agg(
            first.alias("_lane"),
            F.max("page_no").cast("long").alias("n_pages"),
            F.count(F.lit(1)).alias("n_articles"),
        )
        .select(
            "crawl_timestamp", "lane_url",
            F.col("_lane.lane_ord").alias("lane_ord"),
            F.col("_lane.sub_category").alias("sub_category"),
            F.col("_lane.is_business_ad").alias("is_business_ad"),
            "n_pages", "n_articles",
        )
        .withColumn("category_label", lane_label(F.col("sub_category"), F.col("is_business_ad")))
    )


def lane_stats(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored lanes with the duration of their run (NULL when the run is unknown or died)."""
    return stored_lanes(listings).join(run_durations(runs), "crawl_timestamp", "left").select(
        "crawl_timestamp", "lane_url", "lane_ord", "sub_category", "is_business_ad", "n_pages",
        "n_articles", "duration",
    )


def _extremes():
    """Fewest listings and most pages per run; ties go to the lowest lane order."""
    return [
        F.min_by(F.struct("category_label", "n_articles"),
                 F.struct(F.col("n_articles"), F.col("lane_ord"))).alias("_min"),
        F.max_by(F.struct("category_label", "n_pages"),
                 F.struct(F.col("n_pages"), -F.col("lane_ord"))).alias("_max"),
    ]


def run_extremes(lanes: DataFrame) -> DataFrame:
    """Per run, the lane with the fewest listings and the lane with the most pages."""
    return lanes.groupBy("crawl_timestamp").agg(*_extremes()).select(
        "crawl_timestamp",
        F.col("_min.category_label").alias("min_articles_category"),
        F.col("_min.n_articles").alias("min_articles"),
        F.col("_max.category_label").alias("max_pages_category"),
        F.col("_max.n_pages").alias("max_pages"),
    )


def run_summary_from_lanes(lanes: DataFrame, runs: DataFrame, with_reasons: bool = False) -> DataFrame:
    """One row per run of ``lanes``: lane count, totals, rates (NULL for an unknown or zero
    duration), extreme lanes and the run's options. With ``with_reasons``, the distinct stop
    reasons in lane order, the missing reason included."""
    aggs = [
        F.count(F.lit(1)).alias("n_categories"),
        F.sum("n_pages").cast("long").alias("total_pages"),
        F.sum("n_articles").cast("long").alias("total_articles"),
        *_extremes(),
    ]
    if with_reasons:
        aggs.append(F.array_sort(F.collect_list(F.struct("lane_ord", "abortion_reason"))).alias("_reasons"))
    per_run = lanes.groupBy("crawl_timestamp").agg(*aggs)
    opts = runs.select(F.col("start_timestamp").alias("crawl_timestamp"),
                       (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration"),
                       *RUN_OPTIONS)
    joined = per_run.join(opts, "crawl_timestamp", "left")
    dur = F.nullif(F.col("duration"), F.lit(0))
    cols = [
        F.col("crawl_timestamp").alias("start_timestamp"),
        "duration",
        "n_categories",
        "total_pages",
        "total_articles",
        F.try_divide(F.col("total_pages"), dur).cast("double").alias("pages_per_second"),
        F.try_divide(F.col("total_articles"), dur).cast("double").alias("articles_per_second"),
        F.col("_min.n_articles").alias("min_articles_per_category"),
        F.col("_min.category_label").alias("min_articles_category"),
        F.col("_max.n_pages").alias("max_pages_per_category"),
        F.col("_max.category_label").alias("max_pages_category"),
    ]
    if with_reasons:
        # collect_list keeps structs whose reason is NULL; array_distinct keeps one NULL.
        cols.append(F.array_distinct(F.transform("_reasons", lambda s: s["abortion_reason"]))
                    .alias("abortion_reasons"))
    cols += RUN_OPTIONS
    return joined.select(*cols)


def run_summary(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Run summaries of stored listings."""
    return run_summary_from_lanes(stored_lanes(listings), runs)


def daily_run_report(runs: DataFrame, day, until=None, tz: str = "Europe/Berlin") -> DataFrame:
    """Runs that started strictly after local midnight at the start of ``day`` (and, with
    ``until``, before local midnight at the start of ``until``), start shown as local
    ``HH:mm:ss``. Without ``until`` later days are included, as the nightly report shows
    the new day's first hours too."""
    cond = F.col("start_timestamp") > local_epoch(F.lit(str(day)).cast("date"), tz=tz)
    if until is not None:
        cond = cond & (F.col("start_timestamp") < local_epoch(F.lit(str(until)).cast("date"), tz=tz))
    return runs.where(cond).select(
        "start_timestamp",
        local_clock(F.col("start_timestamp"), tz).alias("start_time"),
        (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration"),
        "max_pages",
        "max_age",
    )


def stop_reason_mix(lane_stats: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local crawl day and stop reason (NULL: the lane ran out of result pages): lanes
    that stopped for it, runs they belong to, and their share of the day's lanes. Shows which
    limit ends most lanes, to tune page, age and runtime limits."""
    per = lane_stats.groupBy(local_date(F.col("crawl_timestamp"), tz).alias("crawl_date"), "abortion_reason").agg(
        F.count(F.lit(1)).alias("n_lanes"), F.count_distinct("crawl_timestamp").alias("n_runs"))
    # The window runs over the aggregate: a handful of reasons per day.
    day = Window.partitionBy("crawl_date")
    return per.withColumn("share", (F.col("n_lanes") / F.sum("n_lanes").over(day)).cast("double"))


def nightly_status_report(listings: DataFrame, run_log: DataFrame, day, tz: str = LOCAL_TZ) -> DataFrame:
    """The nightly status report of crawl day ``day``: every run in ``run_log`` that started
    after that day's local midnight (the new day's first hours included, as the report is
    made after midnight), with its local start time and totals, beside the day's distinct
    listing count (dedup by link and sub-category). No runs: no rows.

    The day's count is one row, joined on the day, so the report never pairs rows blindly."""
    from adtrail.operators.dedup import daily_listing_count

    day_col = F.lit(str(day)).cast("date")
    count = daily_listing_count(listings.where(F.col("crawl_date") == day_col))
    runs = run_log.where(F.col("start_timestamp") > local_epoch(day_col, tz=tz)).select(
        day_col.alias("crawl_date"),
        "start_timestamp",
        local_clock(F.col("start_timestamp"), tz).alias("start_time"),
        "duration", "n_categories", "total_pages", "total_articles", "articles_per_second",
    )
    return runs.join(count, "crawl_date", "left").select(
        "crawl_date", F.coalesce("n_listings", F.lit(0)).alias("n_listings"), "start_timestamp", "start_time",
        "duration", "n_categories", "total_pages", "total_articles", "articles_per_second",
    )


def lane_history(lane_stats: DataFrame) -> DataFrame:
    """Per lane across runs (sub-category and seller type; unsplit lanes form their own
    group): runs it appeared in, runs it was cut by the page limit and their share, mean and
    largest pages reached, mean listings taken, first and last run, and the stop reason of
    its latest run. A lane that keeps hitting the page limit is crawled too rarely or too
    shallowly. One partially aggregated group-by: a lane has one row per run."""
    return lane_stats.groupBy("sub_category", "is_business_ad").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("abortion_reason") == "pages", 1)).alias("n_page_limit"),
        F.avg("n_pages").alias("mean_pages"),
        F.max("n_pages").alias("max_pages"),
        F.avg("n_articles").alias("mean_articles"),
        F.min("crawl_timestamp").alias("first_run"),
        F.max("crawl_timestamp").alias("last_run"),
        F.max_by("abortion_reason", "crawl_timestamp").alias("last_reason"),
    ).withColumn("page_limit_share", (F.col("n_page_limit") / F.col("n_runs")).cast("double"))


def block_onset(page_index: DataFrame) -> DataFrame:
    """Per run, when the site first answered with a page without listings, how many pages a second had
    been fetched until then, and the share of blocked pages from then on; for tuning the delay
    between requests.

    A page stored twice counts once, by its smallest fetch id. ``rate_before`` and
    ``blocked_share_after`` are NULL for runs that were never blocked."""
    first_fetch = F.min_by(F.struct("fetched_at", (F.col("n_cards") == 0).alias("blocked")), "fetch_id")
    pages = page_index.groupBy("crawl_timestamp", "url").agg(first_fetch.alias("page")).select("crawl_timestamp", "page.*")
    onset = pages.where("blocked").groupBy("crawl_timestamp").agg(F.min("fetched_at").alias("first_blocked_at"))
    before = F.col("first_blocked_at").isNull() | (F.col("fetched_at") < F.col("first_blocked_at"))
    counts = pages.join(onset, "crawl_timestamp", "left").groupBy("crawl_timestamp").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if("blocked").alias("n_blocked"),
        F.first("first_blocked_at").alias("first_blocked_at"), F.count_if(before).alias("n_before"))
    seconds = F.col("first_blocked_at") - F.col("crawl_timestamp")
    return counts.withColumns({
        "rate_before": F.when(seconds > 0, F.col("n_before") / seconds),
        "blocked_share_after": F.when(F.col("n_blocked") > 0, F.col("n_blocked") / (F.col("n_pages") - F.col("n_before")))})


def fetch_pacing(lane_pages: DataFrame) -> DataFrame:
    """Per run and lane: result pages fetched, first and last fetch time, and the mean and
    largest gap in seconds between consecutive pages of the lane. A page stored twice counts
    at its first fetch (smallest fetch id). The gaps are the crawl's real pace per lane, to
    compare with its request delay and with the page delay that keeps up with uploads.
    The window holds one lane's pages, at most the run's page limit."""
    pages = lane_pages.groupBy("crawl_timestamp", "lane_url", "page_no").agg(
        F.min_by("fetched_at", "fetch_id").alias("fetched_at"))
    lane = Window.partitionBy("crawl_timestamp", "lane_url").orderBy("page_no")
    gaps = pages.withColumn("_gap", F.col("fetched_at") - F.lag("fetched_at").over(lane))
    return gaps.groupBy("crawl_timestamp", "lane_url").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.avg("_gap").alias("mean_gap"),
        F.max("_gap").alias("max_gap"),
    )
