"""Reports over stored listings: lifetimes, prices, sellers, shops, posting times, tags,
regions, coverage of runs and lanes, and volume anomalies.

Everything here is a grouped aggregate (partially aggregated before the shuffle) or a
window over a bounded partition (a link's sightings, a lane's runs, a sub-category's days).
Lookups joined in are either fixed-size (postal areas: 100 prefixes) or per-group results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ
from adtrail.functions.text import local_date, local_hour
from adtrail.operators.dedup import DEDUP_KEYS, dedup_listings, null_safe_join
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import materialize


def _arrival() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def listing_lifetime(listings: DataFrame) -> DataFrame:
    """Per link: first and last run seen, distinct runs and days, rows, and the sub-category
    of its earliest row."""
    return (
        listings.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(
            F.min("crawl_timestamp").alias("first_seen"),
            F.max("crawl_timestamp").alias("last_seen"),
            F.count_distinct("crawl_timestamp").alias("n_runs"),
            F.count_distinct("crawl_date").alias("n_days"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by("sub_category", _arrival()).alias("sub_category"),
        )
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Each change of a link's price between consecutive priced sightings.

    Sightings are compared within a link's run first (a window bounded by one run's cards),
    and across runs through one summary row per link and run (its first and last price), so
    a link seen in a great many sightings is never sorted in one task."""
    order = [F.col(c).asc_nulls_first() for c in ARRIVAL_ORDER]
    seen = listings.where(F.col("link").isNotNull() & F.col("price").isNotNull())
    in_run = Window.partitionBy("link", "crawl_timestamp").orderBy(*order)
    within = (
        seen.select("link", "crawl_timestamp", F.lag("price").over(in_run).alias("old_price"),
                    F.col("price").alias("new_price"))
        .where(F.col("old_price").isNotNull())
    )
    rest = [c for c in ARRIVAL_ORDER if c != "crawl_timestamp"]
    rank = F.struct(*[F.col(c) for c in rest])
    per_run = seen.groupBy("link", "crawl_timestamp").agg(
        F.min_by("price", rank).alias("first_price"), F.max_by("price", rank).alias("last_price"))
    across_runs = Window.partitionBy("link").orderBy(F.col("crawl_timestamp").asc_nulls_first())
    between = per_run.select(
        "link", "crawl_timestamp", F.lag("last_price").over(across_runs).alias("old_price"),
        F.col("first_price").alias("new_price"),
    ).where(F.col("old_price").isNotNull())
    return within.unionByName(between).where(F.col("old_price") != F.col("new_price"))


def category_price_stats(listings: DataFrame) -> DataFrame:
    """Price statistics per sub-category over the daily distinct listings."""
    d = dedup_listings(listings)
    return d.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.try_divide(F.count(F.when(F.col("price") == 0, 1)), F.nullif(F.count("price"), F.lit(0)))
        .cast("double").alias("share_free"),
        (F.count(F.when(F.col("negotiable"), 1)) / F.count(F.lit(1))).alias("share_negotiable"),
    )


def category_price_percentiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per day and sub-category (rank error
    at most 1/accuracy of the group size), with the exact count of priced rows."""
    d = dedup_listings(listings).where(F.col("price").isNotNull())
    return d.groupBy("crawl_date", "sub_category").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_p"),
    ).select("crawl_date", "sub_category", "n_priced",
             F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def distinct_links_approx(listings: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL links per day and sub-category from mergeable HLL
    sketches (Apache DataSketches), partially aggregated before the shuffle.

    With ``lg_config_k`` 16 the relative standard error is about 0.4%, so a 5% miss is far
    out in the tail, and a sketch stays in its exact list or set mode until a group holds
    thousands of links, so small groups are counted exactly. A sketch is at most 32 KB."""
    return listings.groupBy("crawl_date", "sub_category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("link", lg_config_k)).alias("approx_links")
    )


def seller_mix(listings: DataFrame) -> DataFrame:
    """Business, private and unsplit listings per day and category, and the business share
    among split lanes."""
    d = dedup_listings(listings)
    return d.groupBy("crawl_date", "main_category", "sub_category").agg(
        F.count(F.when(F.col("is_business_ad"), 1)).alias("n_business"),
        F.count(F.when(~F.col("is_business_ad"), 1)).alias("n_private"),
        F.count(F.when(F.col("is_business_ad").isNull(), 1)).alias("n_unsplit"),
    ).withColumn(
        "business_share",
        F.try_divide(F.col("n_business"), F.nullif(F.col("n_business") + F.col("n_private"), F.lit(0)))
        .cast("double"),
    )


def shop_activity(listings: DataFrame) -> DataFrame:
    """Per professional shop: distinct listings and sub-categories, activity span and days."""
    return (
        listings.where(F.col("pro_shop_link").isNotNull())
        .groupBy("pro_shop_link")
        .agg(
            F.count_distinct("link").alias("n_links"),
            F.count_distinct("sub_category").alias("n_sub_categories"),
            F.min("crawl_timestamp").alias("first_seen"),
            F.max("crawl_timestamp").alias("last_seen"),
            F.count_distinct("crawl_date").alias("n_days"),
        )
    )


def posting_time_profile(listings: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Links by local weekday (1 = Monday) and hour of their first dated posting."""
    firsts = (
        listings.where(F.col("link").isNotNull() & (F.col("timestamp") > 0))
        .groupBy("link").agg(F.min_by("timestamp", _arrival()).alias("ts"))
    )
    ts = F.col("ts")
    return (
        firsts.select(((F.dayofweek(local_date(ts, tz)) + 5) % 7 + 1).alias("weekday"), local_hour(ts, tz).alias("hour"))
        .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n_links"))
    )


def tag_cooccurrence(listings: DataFrame) -> DataFrame:
    """Rows of the daily distinct listings carrying both tags of each unordered pair
    (``tag_a <= tag_b``; equal tags count rows carrying the tag)."""
    d = dedup_listings(listings).select(F.array_distinct("tags").alias("t"))
    pairs = F.flatten(F.transform(
        "t", lambda a: F.transform(F.filter("t", lambda b: b >= a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))
    ))
    return (
        d.where(F.col("t").isNotNull()).select(F.explode(pairs).alias("p"))
        .where(F.col("p.tag_a").isNotNull() & F.col("p.tag_b").isNotNull())
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def late_arrival_report(listings: DataFrame, threshold: int = 3600) -> DataFrame:
    """Per crawl day: rows, rows stored more than ``threshold`` seconds after their fetch,
    and the largest delay."""
    lag = F.unix_seconds("landed_at") - F.col("fetched_at")
    return listings.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > threshold, 1)).alias("n_late"),
        F.max(lag).alias("max_lag"),
    )


def crawl_sessions(runs: DataFrame, gap: int = 5400) -> DataFrame:
    """Runs grouped into sessions: a new session starts when a run starts more than ``gap``
    seconds after the previous one. The run table has one row per run, so one ordered
    window over it is small."""
    w = Window.orderBy("start_timestamp")
    starts = runs.select(
        "start_timestamp", "end_timestamp",
        F.when((F.col("start_timestamp") - F.lag("start_timestamp").over(w)) <= gap, 0).otherwise(1).alias("_new"),
    )
    sessions = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("_session").agg(
        F.min("start_timestamp").alias("session_start"),
        F.max("start_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("end_timestamp").isNull(), 1)).alias("n_crashed"),
    ).drop("_session")


def run_gap_report(runs: DataFrame, threshold: int = 21600) -> DataFrame:
    """Gaps between consecutive run starts longer than ``threshold`` seconds."""
    w = Window.orderBy("start_timestamp")
    return (
        runs.select(F.lag("start_timestamp").over(w).alias("gap_start"), F.col("start_timestamp").alias("gap_end"))
        .withColumn("gap", F.col("gap_end") - F.col("gap_start"))
        .where(F.col("gap") > threshold)
    )


def lane_overlap(listings: DataFrame) -> DataFrame:
    """Per lane and run after the lane's first: distinct links, those also seen in the
    lane's previous run, and their share.

    The listings are read once. Each link knows in which run its lane showed it last, and only the
    counts by lane, run and that last run are compared with the lane's previous run."""
    shown = listings.select("lane_url", "crawl_timestamp", "link").distinct()
    by_link = Window.partitionBy("lane_url", "link").orderBy("crawl_timestamp")
    counts = shown.withColumn("_last", F.lag("crawl_timestamp").over(by_link)).groupBy("lane_url", "crawl_timestamp", "_last").agg(
        F.count("link").alias("_n"))
    earlier = Window.partitionBy("lane_url").orderBy("crawl_timestamp").rangeBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("prev_crawl_timestamp", F.max("crawl_timestamp").over(earlier))
        .where(F.col("prev_crawl_timestamp").isNotNull())
        .groupBy("lane_url", "crawl_timestamp", "prev_crawl_timestamp")
        .agg(F.sum("_n").alias("n_links"),
             F.sum(F.when(F.col("_last") == F.col("prev_crawl_timestamp"), F.col("_n")).otherwise(0)).alias("n_seen"))
        .withColumn("overlap", F.try_divide(F.col("n_seen"), F.nullif(F.col("n_links"), F.lit(0))).cast("double"))
    )


def lane_revisit_interval(listings: DataFrame, page_size: int = 25) -> DataFrame:
    """Per lane: new dated links, their upload rate over the posting span, and how often
    to revisit so that one page fills with new listings."""
    dated = F.col("link").isNotNull() & (F.col("timestamp") > 0)
    ts = F.when(dated, F.col("timestamp"))
    per_lane = listings.groupBy("lane_url").agg(
        F.count_distinct(F.when(dated, F.col("link"))).alias("n_new"),
        (F.max(ts) - F.min(ts)).alias("_span"),
    )
    rate = F.try_divide(F.col("n_new"), F.nullif(F.col("_span"), F.lit(0))).cast("double")
    return per_lane.select(
        "lane_url", "n_new", rate.alias("rate"),
        F.try_divide(F.lit(float(page_size)), F.nullif(rate, F.lit(0.0))).alias("revisit_seconds"),
    )


def upload_rates(listings: DataFrame, window: int = 3600, page_size: int = 25) -> DataFrame:
    """Distinct new links per fixed window of posting time (top ads and undated rows left
    out), their rate per second, and the longest page delay that keeps up."""
    rows = listings.where((F.col("timestamp") > 0) & ~F.col("top_ad"))
    per_window = rows.groupBy(
        (F.floor(F.col("timestamp") / window) * window).cast("long").alias("window_start")
    ).agg(F.count_distinct("link").alias("n_new"))
    rate = (F.col("n_new") / F.lit(float(window)))
    return per_window.select(
        "window_start", "n_new", rate.alias("rate"),
        F.try_divide(F.lit(float(page_size)), F.nullif(rate, F.lit(0.0))).alias("max_delay"),
    )


def _with_areas(listings: DataFrame, areas: DataFrame) -> DataFrame:
    region = F.when(F.length("postal_code") >= 2, F.substring("postal_code", 1, 2))
    # The postal lookup has one row per two-digit prefix (at most 100), so broadcasting it
    # is safe at any scale.
    return listings.withColumn("region", region).join(
        F.broadcast(areas.select(F.col("prefix").alias("region"), "area", "state")), "region", "left"
    )


def regional_counts(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily distinct listings per postal region (first two digits) and category, with the
    region's area and state."""
    d = _with_areas(dedup_listings(listings), areas)
    return d.groupBy("region", "area", "state", "main_category", "sub_category").agg(
        F.count(F.lit(1)).alias("n_listings")
    )


def state_category_rollup(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily distinct listings per state and main category, with per-state subtotals and a
    grand total (``level`` is ``detail``, ``state`` or ``all``)."""
    d = _with_areas(dedup_listings(listings), areas)
    r = d.rollup("state", "main_category").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "state").otherwise("all")
    return r.select(level.alias("level"), "state", "main_category", "n")


def search_listings(listings: DataFrame, words: list) -> DataFrame:
    """Daily distinct listings whose name or description contains every word, ignoring case."""
    d = dedup_listings(listings)
    cond = F.lit(True)
    for w in words:
        lw = F.lit(w.lower())
        hit = F.coalesce(F.lower("name").contains(lw), F.lit(False)) | F.coalesce(
            F.lower("description").contains(lw), F.lit(False))
        cond = cond & hit
    return d.where(cond).select("id", "link", "name", "price")


def top_priced_listings(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive links per sub-category, each at its latest priced sighting.
    ``row_number() <= k`` is planned with a map-side group limit."""
    latest = (
        listings.where(F.col("link").isNotNull() & F.col("price").isNotNull())
        .groupBy("link")
        .agg(F.max_by(F.struct("sub_category", "price"), _arrival()).alias("_l"))
        .select("link", "_l.sub_category", "_l.price")
    )
    w = Window.partitionBy("sub_category").orderBy(F.col("price").desc(), F.col("link").asc())
    return latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "sub_category", "rank", "link", "price")


def price_outliers(listings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Daily distinct priced listings whose robust score ``|price - median| / MAD`` within
    their sub-category exceeds ``threshold``.

    Medians are exact and come from the number of listings at each price, so no task ever holds a
    sub-category's listings."""
    d = materialize(dedup_listings(listings).where(F.col("price").isNotNull()).select("id", "sub_category", "price"))
    counts = materialize(d.groupBy("sub_category", "price").agg(F.count(F.lit(1)).alias("n")))
    med = counts.groupBy("sub_category").agg(F.percentile("price", 0.5, F.col("n")).alias("m"))
    deviation = F.abs(F.col("price") - F.col("m"))
    spread = counts.join(med, "sub_category").groupBy("sub_category", "m").agg(F.percentile(deviation, 0.5, F.col("n")).alias("d"))
    return (
        d.join(spread, "sub_category")
        .withColumn("score", F.try_divide(deviation, F.nullif(F.col("d"), F.lit(0.0))))
        .where(F.col("score") > threshold)
        .select("id", "sub_category", "price", "score")
    )


def category_volume_anomalies(listings: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Days whose distinct links in a sub-category deviate from the previous seven days by
    more than ``z_limit`` population standard deviations (all seven days must exist)."""
    daily = (
        listings.groupBy("crawl_date", "sub_category", "link").agg(F.lit(1).alias("_one"))
        .groupBy("crawl_date", "sub_category").agg(F.count(F.lit(1)).alias("n_links"))
        .withColumn("_day", F.unix_date("crawl_date"))
    )
    w = Window.partitionBy("sub_category").orderBy("_day").rangeBetween(-7, -1)
    stats = daily.select(
        "crawl_date", "sub_category", "n_links",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("n_links").over(w).alias("mean7"),
        F.stddev_pop("n_links").over(w).alias("_std"),
    ).where(F.col("_n") == 7)
    z = F.try_divide(F.col("n_links") - F.col("mean7"), F.nullif(F.col("_std"), F.lit(0.0)))
    return stats.select("crawl_date", "sub_category", "n_links", "mean7", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit)


def lane_yield(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per lane and run: pages reached, first sightings of the day, new listings per page,
    and whether the lane reached the run's page limit.

    Each day's first sighting of a key is found by a partial aggregate that keeps the lane
    of the earliest row, so no window or join back is needed."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    new_per_lane = (
        listings.groupBy("crawl_date", *DEDUP_KEYS)
        .agg(F.min_by(F.struct("crawl_timestamp", "lane_url"), order).alias("_f"))
        .groupBy(F.col("_f.crawl_timestamp").alias("crawl_timestamp"), F.col("_f.lane_url").alias("lane_url"))
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    pages = listings.groupBy("crawl_timestamp", "lane_url").agg(F.max("page_no").cast("long").alias("n_pages"))
    per_lane = null_safe_join(pages, new_per_lane, ["crawl_timestamp", "lane_url"]).select(
        "crawl_timestamp", "lane_url", "n_pages", F.coalesce("n_new", F.lit(0)).alias("n_new"))
    limits = runs.select(F.col("start_timestamp").alias("crawl_timestamp"), "max_pages")
    return per_lane.join(limits, "crawl_timestamp", "left").select(
        "crawl_timestamp", "lane_url", "n_pages", "n_new",
        F.try_divide(F.col("n_new"), F.nullif(F.col("n_pages"), F.lit(0))).cast("double").alias("yield"),
        F.coalesce(F.col("n_pages") >= F.col("max_pages"), F.lit(False)).alias("hit_page_limit"),
    )


def cross_day_reposts(listings: DataFrame) -> DataFrame:
    """Content keys (name, price, postal code, sub-category, posted time) seen under two or
    more links, with the first link in arrival order and the first and last run."""
    key = ["name", "price", "postal_code", "sub_category", "timestamp"]
    return (
        listings.where(F.col("link").isNotNull())
        .groupBy(*key)
        .agg(
            F.count_distinct("link").alias("n_links"),
            F.min_by("link", _arrival()).alias("first_link"),
            F.min("crawl_timestamp").alias("first_seen"),
            F.max("crawl_timestamp").alias("last_seen"),
        )
        .where(F.col("n_links") >= 2)
    )


REPOST_KEY = ["sub_category", "name", "price", "postal_code", "timestamp"]
"""Content that identifies an item across links: the same card text, price, place and posted
time in the same sub-category."""


def repost_delay(listings: DataFrame, bucket_seconds: int = 30 * 86400) -> DataFrame:
    """Per sub-category, reposts and how long they took: for every link of a content key but
    the first (by first sighting, then link), the delay from the latest last sighting of the
    key's earlier links to its own first sighting. A delay of 0 or less means the old link
    was still listed when the new one appeared. Rows without a link, name or posted time
    (top ads) are left out.

    Links are ordered within (key, period of first sighting); each period's latest sighting is
    carried into later periods through a window over periods, so a task holds at most one key
    and period of links, never all links of a common key."""
    seen = (
        listings.where(F.col("link").isNotNull() & F.col("name").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*REPOST_KEY, "link")
        .agg(F.min("crawl_timestamp").alias("first_seen"), F.max("crawl_timestamp").alias("last_seen"))
        .withColumn("_period", F.floor(F.col("first_seen") / bucket_seconds))
    )
    in_period = Window.partitionBy(*REPOST_KEY, "_period").orderBy("first_seen", "link").rowsBetween(
        Window.unboundedPreceding, -1)
    within = seen.withColumn("_prev_last", F.max("last_seen").over(in_period))
    periods = seen.groupBy(*REPOST_KEY, "_period").agg(F.max("last_seen").alias("_period_last"))
    before = Window.partitionBy(*REPOST_KEY).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.withColumn("_carry", F.max("_period_last").over(before)).drop("_period_last")
    reposts = (
        null_safe_join(within, carried, [*REPOST_KEY, "_period"])
        .withColumn("_prev", F.greatest("_prev_last", "_carry"))
        .where(F.col("_prev").isNotNull())
        .withColumn("delay", F.col("first_seen") - F.col("_prev"))
    )
    return reposts.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("n_reposts"),
        F.avg("delay").alias("mean_delay"),
        F.percentile_approx("delay", 0.5).alias("median_delay"),
        F.max("delay").alias("max_delay"),
        (F.count(F.when(F.col("delay") <= 0, 1)) / F.count(F.lit(1))).cast("double").alias("overlap_share"),
    )
