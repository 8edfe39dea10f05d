"""Extraction of archived pages: one Python pass per page, everything else in the JVM.

``parse_pages`` is the only step that runs Python on executors. It reads the page columns
it needs, parses each page once and returns the page's metadata with its raw cards, its
next-page link and, for catalogue pages, its raw categories. The HTML never leaves this
step, so later shuffles carry only the small extracted values.

Predicate and column pruning stop at ``mapInArrow``, so callers filter pages first (by kind,
run or day) and the parse reads only the columns below.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import SITE_ORIGIN, schemas
from adtrail.functions import html
from adtrail.functions.text import digits, local_date, ustrip

PAGE_COLUMNS = ["fetch_id", "url", "kind", "crawl_timestamp", "fetched_at", "lane_url", "page_no", "html"]


PAGES_PER_BATCH = 256
"""Pages handed to Python per Arrow batch. Pages are tens of kilobytes, so the session
default (10,000 rows) would hold hundreds of megabytes of HTML per task at once."""

PAGES_PER_TASK = 2000
"""About how many pages a task parses, some ten to twenty seconds of work."""


def _spread(pages: DataFrame) -> DataFrame:
    """``pages`` in tasks of about equal numbers. A scan deals files by their size and cuts them only
    between row groups, so some of its tasks may hold most pages and others none."""
    held = pages.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    longest, total = held[0] or 0, held[1] or 0
    tasks = max(pages.sparkSession.sparkContext.defaultParallelism, -(-total // PAGES_PER_TASK))
    return pages.repartition(tasks, "fetch_id") if longest * tasks > 2 * total else pages


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per archived page with its raw cards, next-page href and raw categories.

    The parse is embarrassingly parallel and runs in the scan's tasks. Only where these hold
    very different numbers of pages are the pages shuffled with their HTML first.
    """
    spark = pages.sparkSession
    # The helper module depends on the standard library and pyarrow only; pickling it by
    # value lets executors run it without the package being installed there.
    cloudpickle.register_pickle_by_value(html)
    limit = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if limit <= 0 or limit > PAGES_PER_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGES_PER_BATCH))
    return _spread(pages.select(*PAGE_COLUMNS)).mapInArrow(html.parse_batches, schemas.PARSED_PAGE)


def extract_cards(parsed: DataFrame) -> DataFrame:
    """One raw row per card of each result page, with its position from 1 and its page's
    context. Input: ``parse_pages`` output."""
    return (
        parsed.where(F.col("kind") == "results")
        .select("fetch_id", "crawl_timestamp", "fetched_at", "lane_url", "page_no",
                F.explode("cards").alias("c"))
        .select("fetch_id", "crawl_timestamp", "fetched_at", "lane_url", "page_no", "c.*")
    )


def index_pages(parsed: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    """One row per result page (empty and twice-stored pages included) with its card count
    and absolute next-page link."""
    return parsed.where(F.col("kind") == "results").select(
        "fetch_id", "url", "crawl_timestamp", "fetched_at", "lane_url", "page_no", "n_cards",
        F.when(F.col("next_href").isNotNull() & (F.col("next_href") != ""),
               F.concat(F.lit(base_url), F.col("next_href"))).alias("next_url"),
    )


def extract_catalog(parsed: DataFrame) -> DataFrame:
    """One raw row per main and sub-category element of each catalogue page."""
    return (
        parsed.where(F.col("kind") == "catalog")
        .select("fetch_id", "crawl_timestamp", F.explode("categories").alias("c"))
        .select("fetch_id", "crawl_timestamp", "c.*")
    )


def normalize_categories(catalog: DataFrame) -> DataFrame:
    """Categories with stripped names and parents and integer counts: ``(1.234)`` is 1234,
    no digits gives NULL. ``timestamp`` is the run start, ``crawl_date`` its local date."""
    return catalog.select(
        "fetch_id",
        "cat_pos",
        "is_main",
        F.col("crawl_timestamp").alias("timestamp"),
        ustrip(F.col("name")).alias("name"),
        digits(F.col("count_text")).alias("n_articles"),
        ustrip(F.col("parent")).alias("parent"),
        "href",
        local_date(F.col("crawl_timestamp")).alias("crawl_date"),
    )


def extract_categories(parsed: DataFrame) -> DataFrame:
    """Cleaned category rows of every catalogue page, stored twice when the page was."""
    return normalize_categories(extract_catalog(parsed))
