"""Ready-to-run jobs, each a function of a session and the folder holding the tables.

``root`` holds ``page_archive``, ``crawl_runs``, ``articles``, ``postal_areas`` and ``listing_texts`` as
Parquet.
Jobs that write (sinks, streams, state merges) use a fresh folder from
``adtrail.session.work_dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ
from adtrail.functions.text import local_date
from adtrail.operators import analytics, catalog, clean, coverage, dedup, matching, models, quality, similarity, stats, truncate
from adtrail.plans.archive import ArchiveRun, complete_listings, with_storage_ids
from adtrail.session import work_dir
from adtrail.sources import category_list, daily, late_days, runlog, snapshot, state, tables
from adtrail.streaming import ingest
from adtrail.streaming import listings as listing_streams


def _archive(spark: SparkSession, root: str) -> ArchiveRun:
    return ArchiveRun(tables.read_pages(spark, root), tables.read_runs(spark, root))


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_listings(spark, root)


def _latest_day(listings: DataFrame):
    """The latest crawl day present (one aggregated value)."""
    return listings.agg(F.max("crawl_date")).first()[0]


# Archive jobs ------------------------------------------------------------------------------

def crawl_archive_to_listings(spark: SparkSession, root: str) -> DataFrame:
    """The whole crawl job: archived pages to typed listings, appended per crawl day."""
    job = _archive(spark, root)
    rows = with_storage_ids(job.listings).withColumn("landed_at", F.current_timestamp())
    out = work_dir(spark, "listings")
    daily.write_daily(rows.select(*tables.schemas.LISTINGS.fieldNames()), out, "articles")
    return daily.read_daily(spark, out, "articles")


def archive_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings per crawl day, straight from the archived pages."""
    return dedup.daily_listing_count(_archive(spark, root).listings)


def extract_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every archived catalogue page as category rows: mains and sub-categories in page order,
    cleaned names and counts."""
    return _archive(spark, root).categories.select(
        "fetch_id", "cat_pos", "timestamp", "name", "n_articles", "parent", "href", "crawl_date")


def first_subcategories(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the first sub-category of each name in catalogue order, as the crawl follows a name
    once."""
    return _archive(spark, root).subcategories


def build_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run, the selected sub-categories expanded into seller lanes with URL, label and
    order."""
    return _archive(spark, root).lanes


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """One raw row per listing card of every archived result page, with its position on the page."""
    return _archive(spark, root).cards.select(
        "fetch_id", "card_pos", "name", "href", "description", "price_text", "location_text",
        "posted_text", "tags", "image_link", "shop_href", "top_ad", "highlight_ad")


def index_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived result page with its card count and absolute next-page link."""
    return _archive(spark, root).page_index


def chain_pages(spark: SparkSession, root: str) -> DataFrame:
    """Lane and page number of every result page reached by following next links from lane start
    pages."""
    return _archive(spark, root).chained


def attach_lane_context(spark: SparkSession, root: str) -> DataFrame:
    """Each extracted card with its run's lane: category, seller type, lane order and label."""
    return _archive(spark, root).card_lanes.select(
        "fetch_id", "card_pos", "crawl_timestamp", "lane_url", "page_no", "lane_ord", "main_category",
        "sub_category", "is_business_ad", "category_label")


def truncate_lanes(spark: SparkSession, root: str) -> DataFrame:
    """Cards kept after cutting each archived lane at its first stop rule, with the lane's stop
    reason."""
    return _archive(spark, root).kept.where(F.col("card_pos").isNotNull()).select(
        "fetch_id", "card_pos", "crawl_timestamp", "lane_url", "page_no", "abortion_reason")


def replay_crawl_options(spark: SparkSession, root: str, option_sets: list | None = None) -> DataFrame:
    """Pages visited and listings lost if each archived run had stopped by other limits."""
    return truncate.replay_options(_archive(spark, root).lane_pages, option_sets)


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Whole-euro price and negotiable flag of each extracted card."""
    return clean.clean_prices(_archive(spark, root).cards)


def resolve_posted_times(spark: SparkSession, root: str) -> DataFrame:
    """Posting time of each extracted card in epoch seconds, with a flag for unreadable dates."""
    return clean.resolve_posted_times(_archive(spark, root).cards)


def clean_listing_text(spark: SparkSession, root: str) -> DataFrame:
    """Postal digits and description without its trailing ellipsis for each extracted card."""
    return clean.clean_listing_text(_archive(spark, root).cards)


def derive_listing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tags and the shipping, offer and promotion flags of each extracted card."""
    return clean.derive_listing_flags(_archive(spark, root).cards)


def absolutize_links(spark: SparkSession, root: str) -> DataFrame:
    """Absolute listing and shop links of each extracted card."""
    return clean.absolutize_links(_archive(spark, root).cards)


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Typed listing rows of every extracted card with lane context, before the stop rules."""
    return _archive(spark, root).all_listings


def archive_lane_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per lane of each archived run: pages visited, listings taken, stop reason and run duration."""
    return _archive(spark, root).lane_stats


def archive_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per archived run, appended to a CSV run log and read back."""
    summary = _archive(spark, root).run_summary
    path = work_dir(spark, "run-log")
    runlog.append_run_log(summary, path)
    return runlog.read_run_log(spark, path, summary.schema)


def archive_category_table(spark: SparkSession, root: str) -> DataFrame:
    """Append every archived catalogue's categories under their crawl day, as the crawl
    stores them beside its listings, and read the table back."""
    cats = _archive(spark, root).categories.select(*tables.schemas.CATEGORIES.fieldNames())
    out = work_dir(spark, "categories")
    daily.write_daily(cats, out, "categories")
    return daily.read_daily(spark, out, "categories", tables.schemas.CATEGORIES)


def archive_lane_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Append each archived run's lane statistics under the run's crawl day and read the
    table back."""
    lane_rows = _archive(spark, root).lane_stats.withColumn("crawl_date", local_date(F.col("crawl_timestamp")))
    out = work_dir(spark, "lane-stats")
    daily.write_daily(lane_rows.select(*tables.schemas.LANE_STATS.fieldNames()), out, "stats")
    return daily.read_daily(spark, out, "stats", tables.schemas.LANE_STATS)


def stop_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of archived lanes per stop reason and crawl day."""
    return stats.stop_reason_mix(_archive(spark, root).lane_stats)


def lane_stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Per lane across archived runs: how often the page limit cut it, pages and listings on
    average, and its latest stop reason; input for revisit scheduling."""
    return stats.lane_history(_archive(spark, root).lane_stats)


def block_onset(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run, when the site began to block the crawler and how fast it had fetched."""
    return stats.block_onset(_archive(spark, root).page_index)


def snapshot_last_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Everything the latest archived crawl yielded, categories and listings, written as one JSON-lines
    snapshot and read back."""
    pages = tables.read_pages(spark, root)
    last = pages.agg(F.max("crawl_timestamp")).first()[0]
    crawl = ArchiveRun(pages.where(F.col("crawl_timestamp") == F.lit(last)), tables.read_runs(spark, root))
    listings = with_storage_ids(crawl.listings).withColumn("landed_at", F.current_timestamp())
    path = work_dir(spark, "crawl-snapshot")
    snapshot.export_crawl(crawl.run_categories, listings, path)
    return snapshot.read_snapshot(spark, path, tables.schemas.CRAWL_RECORDS).select(
        "record", "fetch_id", F.coalesce("cat_pos", "card_pos").alias("pos"), "timestamp", "name", "n_articles", "parent",
        "price", "link", "sub_category")


def fetch_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run and lane: pages fetched and the seconds between consecutive page
    fetches, the crawl's real pace."""
    return stats.fetch_pacing(_archive(spark, root).lane_pages)


def new_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories of each archived catalogue that the previous run's catalogue lacked."""
    return catalog.new_categories(_archive(spark, root).run_categories)


def maintain_category_list(spark: SparkSession, root: str) -> DataFrame:
    """A lasting list of categories merged from every archived catalogue, with the span in which each
    was listed."""
    folder = work_dir(spark, "category-list")
    category_list.merge_catalogues(tables.read_pages(spark, root), folder)
    return category_list.read_category_list(spark, folder)


def category_count_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each category's advertised count from the previous run's catalogue."""
    return catalog.category_count_trend(_archive(spark, root).run_categories)


def validate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archived pages that cannot feed extraction, written to a quarantine table with reasons."""
    _, bad = quality.validate_pages(tables.read_pages(spark, root))
    path = work_dir(spark, "page-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("fetch_id", "reasons")


def markup_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run, how often each card field came out empty, beside the runs before."""
    return quality.markup_drift(_archive(spark, root).parsed)


def complete_daily_listings(spark: SparkSession, root: str) -> DataFrame:
    """Archived and stored crawls together as one table by crawl day, without repeats."""
    rows = complete_listings(tables.read_pages(spark, root), tables.read_runs(spark, root), _articles(spark, root))
    out = work_dir(spark, "complete")
    daily.write_daily(rows, out, "listings")
    return daily.read_daily(spark, out, "listings", rows.schema).select(
        "source", "source_id", "card_pos", "crawl_date", "crawl_timestamp", "link", "sub_category", "price")


def stream_ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archived pages streamed into stored listings and lane statistics, restart-safe."""
    out = work_dir(spark, "ingest")
    pages = ingest.read_page_stream(spark, *tables.stream_place(spark, root, "page_archive"))
    ingest.stream_ingest(pages, tables.read_runs(spark, root), out)
    return ingest.read_ingested(spark, out, "listings").select(*tables.schemas.LISTINGS.fieldNames())


# Listing-table jobs ------------------------------------------------------------------------

def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    """The earliest stored row per crawl day, link and sub-category."""
    return dedup.dedup_listings(_articles(spark, root)).select(
        "id", "crawl_date", "link", "sub_category", "crawl_timestamp", "name", "price")


def daily_listing_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings per crawl day after dedup by link and sub-category."""
    return dedup.daily_listing_count(_articles(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each day's stored rows numbered from 1 in arrival order across the day's runs."""
    return dedup.assign_ids(_articles(spark, root)).select("id", "crawl_date", "day_seq")


def flag_content_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repost flags of stored rows and their running count per lane."""
    return dedup.flag_content_duplicates(_articles(spark, root)).select("id", "is_duplicate", "dup_running")


def find_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that repeat an earlier row at the same run, lane, page and card position."""
    return dedup.find_replayed_rows(_articles(spark, root))


def write_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings appended to a day-partitioned folder and read back."""
    out = work_dir(spark, "daily")
    daily.write_daily(_articles(spark, root), out, "articles")
    return daily.read_daily(spark, out, "articles").select("id", "crawl_date", "tags", "errors", "link")


def read_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One crawl day (default: the latest) of the stored listings. Where they lie in a day-partitioned
    folder, only that day's files are read."""
    listings = _articles(spark, root)
    return daily.on_day(listings, day or _latest_day(listings)).select("id", "crawl_date", "link", "sub_category")


def nightly_dedup_compaction(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One crawl day (default: the latest) rewritten without repeats into a separate compact table."""
    listings, compact = _articles(spark, root), work_dir(spark, "compact")
    day = day or _latest_day(listings)
    daily.replace_day(dedup.dedup_listings(daily.on_day(listings, day)), compact, "articles", day)
    return daily.read_day(spark, compact, "articles", day).select(
        "id", "crawl_date", "link", "sub_category", "name", "price", "crawl_timestamp")


def revise_late_days(spark: SparkSession, root: str) -> DataFrame:
    """Each night's count of every crawl day that had got rows since the night before; the days are
    deduplicated again, the others left as they are."""
    return late_days.revise_days(_articles(spark, root), work_dir(spark, "late-days"))


def export_last_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of the latest run, written as a JSON-lines snapshot and read back."""
    path = work_dir(spark, "snapshot")
    snapshot.export_last_run(_articles(spark, root), path)
    return snapshot.read_snapshot(spark, path).select("id", "crawl_timestamp", "link", "name")


def lane_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run and lane of stored listings: pages reached, rows stored and run duration."""
    return stats.lane_stats(_articles(spark, root), tables.read_runs(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per stored run, appended to a CSV run log and read back."""
    summary = stats.run_summary(_articles(spark, root), tables.read_runs(spark, root))
    path = work_dir(spark, "run-log")
    runlog.append_run_log(summary, path)
    return runlog.read_run_log(spark, path, summary.schema)


def nightly_status_report(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The nightly report of one crawl day (default: the latest), as the status mail shows
    it: stored runs are summarized into the CSV run log, read back, and listed from that
    day's midnight beside the day's distinct listing count."""
    listings = _articles(spark, root)
    summary = stats.run_summary(listings, tables.read_runs(spark, root))
    path = work_dir(spark, "run-log")
    runlog.append_run_log(summary, path)
    log = runlog.read_run_log(spark, path, summary.schema)
    return stats.nightly_status_report(listings, log, day or _latest_day(listings))


def run_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run, the lane with fewest listings and the lane with most pages."""
    return stats.run_extremes(stats.stored_lanes(_articles(spark, root)))


def daily_run_report(spark: SparkSession, root: str, day=None, until=None, tz: str = LOCAL_TZ) -> DataFrame:
    """Runs started after local midnight of ``day`` (default: the first run's day)."""
    runs = tables.read_runs(spark, root)
    if day is None:
        day = runs.agg(F.min(local_date(F.col("start_timestamp"), tz))).first()[0]
    return stats.daily_run_report(runs, day, until, tz)


def upload_rates(spark: SparkSession, root: str) -> DataFrame:
    """Listing uploads per second in windows of posting time and the page delay that keeps up."""
    return analytics.upload_rates(_articles(spark, root))


def regional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings per postal region and category, with area names."""
    return analytics.regional_counts(_articles(spark, root), tables.read_postal_areas(spark, root))


def lane_yield(spark: SparkSession, root: str) -> DataFrame:
    """New listings per page visited per lane and run, and whether the lane hit the page limit."""
    return analytics.lane_yield(_articles(spark, root), tables.read_runs(spark, root))


def crawl_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per lane and run, whether it reached back to the lane's previous run, or the posting time left
    unseen between them."""
    return coverage.crawl_coverage_gaps(_articles(spark, root), tables.read_runs(spark, root))


def category_split_plan(spark: SparkSession, root: str) -> DataFrame:
    """Sub-categories that fill their result list between two crawls, and how long a crawl could wait
    if they were split by state."""
    return coverage.category_split_plan(_articles(spark, root), tables.read_postal_areas(spark, root))


def adaptive_crawl_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Visits, pages and lost listings per lane if it were revisited by need, or every hour."""
    return coverage.adaptive_crawl_schedule(_articles(spark, root))


def wanted_ad_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per wanted ad, the offers that satisfy it and the cheapest of them."""
    return matching.wanted_ad_matches(_articles(spark, root))


def listing_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per listing link: first and last sighting, days and runs seen."""
    return analytics.listing_lifetime(_articles(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a listing's price between consecutive priced sightings."""
    return analytics.price_changes(_articles(spark, root))


def merge_listing_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge every crawl day into a fresh state table, as a first run over a stored table does."""
    path = work_dir(spark, "state")
    state.merge_days(spark, _articles(spark, root), path)
    return state.current_state(spark, path)


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics per sub-category over the daily distinct listings."""
    return analytics.category_price_stats(_articles(spark, root))


def category_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of price per sub-category and day."""
    return analytics.category_price_percentiles(_articles(spark, root))


def distinct_links_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listing links per sub-category and day from mergeable sketches."""
    return analytics.distinct_links_approx(_articles(spark, root))


def seller_mix(spark: SparkSession, root: str) -> DataFrame:
    """Business, private and unsplit listings per category and day, with the business share."""
    return analytics.seller_mix(_articles(spark, root))


def shop_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per professional shop link: distinct listings, categories and activity span."""
    return analytics.shop_activity(_articles(spark, root))


def posting_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings by local weekday and hour of posting."""
    return analytics.posting_time_profile(_articles(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two tags appear on the same distinct listing."""
    return analytics.tag_cooccurrence(_articles(spark, root))


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking a listing rule, written to a quarantine table with reasons; all others are
    written on unchanged."""
    return quality.split_listings(_articles(spark, root), work_dir(spark, "validated")).select("id", "reasons")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl day, stored rows that landed late and how late."""
    return analytics.late_arrival_report(_articles(spark, root))


def crawl_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs grouped into sessions of runs starting within a gap of each other."""
    return analytics.crawl_sessions(tables.read_runs(spark, root))


def run_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive runs longer than a threshold."""
    return analytics.run_gap_report(tables.read_runs(spark, root))


def lane_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Share of a lane's listings already seen in the same lane's previous run."""
    return analytics.lane_overlap(_articles(spark, root))


def cross_day_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Content seen under two or more links, with its first link and sighting span."""
    return analytics.cross_day_reposts(_articles(spark, root))


def repost_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per sub-category, items reposted under a new link and how long after the old link's
    last sighting the new one appeared."""
    return analytics.repost_delay(_articles(spark, root))


def repost_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Listing links grouped into clusters connected by shared content."""
    return similarity.repost_clusters(_articles(spark, root))


def near_duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of links in one sub-category whose texts are nearly the same."""
    return similarity.near_duplicate_listings(_articles(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings priced far from their sub-category's median, by a robust score."""
    return analytics.price_outliers(_articles(spark, root))


def category_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a sub-category's distinct listings leave its trailing week's range."""
    return analytics.category_volume_anomalies(_articles(spark, root))


def state_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings by state and main category with subtotals and a grand total."""
    return analytics.state_category_rollup(_articles(spark, root), tables.read_postal_areas(spark, root))


SEARCH_WORDS = ["neu", "versand"]
"""Words searched for by the stock search job."""


def search_listings(spark: SparkSession, root: str, words=None) -> DataFrame:
    """Distinct listings whose name or description contains every search word, ignoring case."""
    return analytics.search_listings(_articles(spark, root), words or SEARCH_WORDS)


def top_priced_listings(spark: SparkSession, root: str) -> DataFrame:
    """The ten most expensive distinct listings per sub-category."""
    return analytics.top_priced_listings(_articles(spark, root))


def lane_revisit_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per lane, the revisit interval at which one result page fills with new listings."""
    return analytics.lane_revisit_interval(_articles(spark, root))


def bargain_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings that cost half of what listings with similar titles cost, or less."""
    return matching.bargain_listings(tables.read_listing_texts(spark, root))


def price_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price of each held-out listing from its text, category, tags and seller type."""
    return models.price_prediction(tables.read_listing_texts(spark, root))


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sub-category of each held-out listing from its name and description."""
    return models.category_classifier(tables.read_listing_texts(spark, root))


# Streams -----------------------------------------------------------------------------------

def _listing_stream(spark: SparkSession, root: str) -> DataFrame:
    return listing_streams.read_listing_stream(spark, *tables.stream_place(spark, root, "articles"))


def stream_dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows streamed through a daily dedup with a watermark, restart-safe."""
    out = work_dir(spark, "stream-dedup")
    rows = listing_streams.run_dedup_to_sink(spark, listing_streams.stream_dedup(_listing_stream(spark, root)), out)
    return rows.select("crawl_date", "link", "sub_category", "id")


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings per crawl day maintained over a stream of stored rows."""
    out = work_dir(spark, "stream-daily")
    listing_streams.stream_daily_counts(_listing_stream(spark, root), out)
    return listing_streams.read_daily_counts(spark, out)


def stream_lane_stats(spark: SparkSession, root: str) -> DataFrame:
    """Pages and rows per run and lane maintained over a stream of stored rows."""
    out = work_dir(spark, "stream-lanes")
    return listing_streams.run_to_sink(
        spark, listing_streams.stream_lane_stats(_listing_stream(spark, root)), out,
        ["crawl_timestamp", "lane_url"])
