"""Lanes: the paginated result lists of a run, one per selected sub-category and seller type.

A lane is keyed by ``(crawl_timestamp, lane_url)``. Lane tables are small (one row per
sub-category and seller type per run), but they grow with the number of runs, so joins
against them are left to the planner, which broadcasts them while they stay under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail import SITE_ORIGIN
from adtrail.functions.text import lane_label
from adtrail.operators.catalog import select_categories


def build_lanes(subcategories: DataFrame, runs: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Expand each run's selected first sub-categories into seller lanes.

    With the seller split a sub-category gives a business lane then a private lane, whose
    URLs gain ``anbieter:gewerblich`` or ``anbieter:privat`` before the last path segment;
    without it one lane with a NULL seller flag and the URL unchanged. ``lane_ord`` numbers
    the lanes of a run from 1 in catalogue order. Runs without a ``runs`` row give no lanes.
    """
    opts = runs.select(
        F.col("start_timestamp").alias("crawl_timestamp"), "categories", "separate_business_ads"
    )
    selected = select_categories(subcategories.join(opts, "crawl_timestamp"))
    sellers = F.when(
        F.col("separate_business_ads"), F.array(F.lit(True), F.lit(False))
    ).otherwise(F.array(F.lit(None).cast("boolean")))
    lanes = selected.select(
        "crawl_timestamp", "cat_pos", F.col("parent").alias("main_category"),
        F.col("name").alias("sub_category"), "href",
        F.posexplode(sellers).alias("seller_pos", "is_business_ad"),
    )
    full = F.concat(F.lit(base_url), F.col("href"))
    segment = (
        F.when(F.col("is_business_ad"), F.lit("anbieter:gewerblich"))
        .when(~F.col("is_business_ad"), F.lit("anbieter:privat"))
    )
    url = F.when(
        F.col("is_business_ad").isNull(), full
    ).otherwise(F.regexp_replace(full, r"/([^/]*)\z", F.concat(F.lit("/"), segment, F.lit("/$1"))))
    w = Window.partitionBy("crawl_timestamp").orderBy("cat_pos", "seller_pos")
    return lanes.select(
        "crawl_timestamp",
        F.row_number().over(w).cast("int").alias("lane_ord"),
        url.alias("lane_url"),
        "main_category",
        "sub_category",
        "is_business_ad",
        lane_label(F.col("sub_category"), F.col("is_business_ad")).alias("category_label"),
    )


def attach_lane_context(df: DataFrame, lanes: DataFrame) -> DataFrame:
    """Give pages or cards their lane's category, seller type, order and label. The join
    is on ``(crawl_timestamp, lane_url)``, so unsplit lanes (NULL seller flag) still match;
    rows of pages belonging to no lane are dropped."""
    return df.join(lanes, ["crawl_timestamp", "lane_url"], "inner")


def _jump(hops: DataFrame) -> DataFrame:
    """Hops twice as long: ``(run, src, dst)`` pairs joined end to start."""
    a = hops.select("crawl_timestamp", "src", F.col("dst").alias("_mid"))
    b = hops.select("crawl_timestamp", F.col("src").alias("_mid"), "dst")
    return a.join(b, ["crawl_timestamp", "_mid"]).select("crawl_timestamp", "src", "dst").distinct()


def chain_pages(page_index: DataFrame, lanes: DataFrame, runs: DataFrame) -> DataFrame:
    """Recover lane and page number of result pages by following next links from lane start
    pages within a run, up to the run's page limit. One row per page and lane it is reached
    in, with the smallest number it is reached at (so cycles end). Recorded values are not
    used.

    Pages are placed by pointer doubling over the next-link graph instead of one step per
    page: round ``i`` moves every reached page ``2**i`` links further, using a hop table of
    that length built by joining the previous one with itself. Every number below
    ``2**rounds`` is a sum of distinct such hops, so ``ceil(log2(longest lane))`` rounds of
    plain equi-joins (six for a 50-page limit) replace up to one recursion level per page,
    and no recursion row limit applies. The graph is over distinct ``(run, url, next_url)``
    links to pages present in the archive; fetch ids are joined back at the end.
    """
    from adtrail.session import materialize

    urls = page_index.select("crawl_timestamp", "url").distinct()
    hops = materialize(
        page_index.where(F.col("next_url").isNotNull())
        .select("crawl_timestamp", F.col("url").alias("src"), F.col("next_url").alias("dst"))
        .distinct()
        .join(urls.withColumnRenamed("url", "dst"), ["crawl_timestamp", "dst"])
    )
    limits = runs.select(F.col("start_timestamp").alias("crawl_timestamp"), "max_pages")
    reached = materialize(
        lanes.select("crawl_timestamp", "lane_url")
        .join(urls.withColumnRenamed("url", "lane_url"), ["crawl_timestamp", "lane_url"])
        .join(limits, "crawl_timestamp", "left")
        .select("crawl_timestamp", "lane_url", F.col("lane_url").alias("url"), F.lit(1).alias("page_no"),
                "max_pages")
    )
    # Longest possible numbering: the page limit, or for runs without one every page of the run.
    sizes = urls.groupBy("crawl_timestamp").agg(F.count(F.lit(1)).alias("_n_urls"))
    longest = (
        limits.join(sizes, "crawl_timestamp")
        .agg(F.max(F.coalesce(F.least("max_pages", "_n_urls"), "_n_urls")))
        .first()[0]
    ) or 1
    step = 1
    while step < longest:
        moved = (
            reached.join(hops.withColumnRenamed("src", "url"), ["crawl_timestamp", "url"])
            .select("crawl_timestamp", "lane_url", F.col("dst").alias("url"),
                    (F.col("page_no") + step).alias("page_no"), "max_pages")
            .where(F.col("max_pages").isNull() | (F.col("page_no") <= F.col("max_pages")))
        )
        reached = materialize(
            reached.unionByName(moved)
            .groupBy("crawl_timestamp", "lane_url", "url")
            .agg(F.min("page_no").alias("page_no"), F.first("max_pages").alias("max_pages"))
        )
        step *= 2
        if step < longest:
            hops = materialize(_jump(hops))
    fetches = page_index.select("fetch_id", "crawl_timestamp", "url")
    return fetches.join(reached, ["crawl_timestamp", "url"]).select(
        "fetch_id", "lane_url", F.col("page_no").cast("int").alias("page_no")
    )


def recover_page_lanes(page_index: DataFrame, lanes: DataFrame, runs: DataFrame) -> DataFrame:
    """Lane and page number of the pages archived without them, exactly as ``chain_pages`` places
    them: a page behind a missing one is in no lane, whatever its neighbours recorded. Only runs with
    such pages are chained."""
    unplaced = page_index.where(F.col("lane_url").isNull())
    affected = page_index.join(unplaced.select("crawl_timestamp").distinct(), "crawl_timestamp", "left_semi")
    return chain_pages(affected, lanes, runs).join(unplaced.select("fetch_id"), "fetch_id", "left_semi")
