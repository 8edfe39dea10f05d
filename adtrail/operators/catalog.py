"""Category catalogue operators: one catalogue per run, first sub-category per name,
selection, and changes between consecutive catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_catalog(categories: DataFrame) -> DataFrame:
    """Keep one catalogue per run: the page with the smallest fetch id (a page stored twice
    would otherwise count twice)."""
    w = Window.partitionBy("timestamp")
    return (
        categories.withColumn("_first_fetch", F.min("fetch_id").over(w))
        .where(F.col("fetch_id") == F.col("_first_fetch"))
        .drop("_first_fetch")
    )


def first_subcategories(categories: DataFrame) -> DataFrame:
    """Per run, the first sub-category of each name in catalogue order, whatever its parent.
    The crawl follows a name once, so a later sub-category of the same name is skipped even
    when it sits under another parent and even when the first one is not selected later."""
    subs = run_catalog(categories).where(~F.col("is_main") & F.col("name").isNotNull())
    w = Window.partitionBy("timestamp", "name").orderBy("cat_pos")
    return (
        subs.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(F.col("timestamp").alias("crawl_timestamp"), "name", "parent", "href",
                "n_articles", "cat_pos")
    )


def select_categories(subcategories: DataFrame, names_col: str = "categories") -> DataFrame:
    """Keep sub-categories whose name or parent is an element of the run's list; a NULL list
    keeps all and an empty list none. Exact and case-sensitive."""
    names = F.col(names_col)
    return subcategories.where(
        names.isNull()
        | F.coalesce(F.array_contains(names, F.col("name")), F.lit(False))
        | F.coalesce(F.array_contains(names, F.col("parent")), F.lit(False))
    )


def new_categories(categories: DataFrame) -> DataFrame:
    """Per run except the earliest, each distinct (parent, name) of its catalogue that the
    latest earlier run's catalogue lacked. NULL parents compare equal.

    A blank catalogue, as a blocked crawl leaves it, tells nothing about what the site offers: the run
    after it is compared with the last run whose catalogue has categories."""
    cats = run_catalog(categories).select(F.col("timestamp").alias("crawl_timestamp"), "parent", "name").distinct()
    runs = cats.select("crawl_timestamp").distinct()
    prev = runs.withColumn(
        "prev_ts", F.lag("crawl_timestamp").over(Window.orderBy("crawl_timestamp"))
    )
    current = cats.join(prev, "crawl_timestamp").where(F.col("prev_ts").isNotNull())
    earlier = cats.select(F.col("crawl_timestamp").alias("prev_ts"), F.col("parent").alias("p_parent"),
                          F.col("name").alias("p_name"))
    cond = (
        (current["prev_ts"] == earlier["prev_ts"])
        & current["parent"].eqNullSafe(earlier["p_parent"])
        & current["name"].eqNullSafe(earlier["p_name"])
    )
    return current.join(earlier, cond, "left_anti").select("crawl_timestamp", "parent", "name")


def category_count_trend(categories: DataFrame) -> DataFrame:
    """Change of each (parent, name)'s advertised count from the previous catalogue in which
    the pair appeared, only where that catalogue is the run's immediate predecessor."""
    cats = run_catalog(categories).select(
        F.col("timestamp").alias("crawl_timestamp"), "parent", "name", "n_articles"
    )
    runs = cats.select("crawl_timestamp").distinct().withColumn(
        "prev_run", F.lag("crawl_timestamp").over(Window.orderBy("crawl_timestamp"))
    )
    # A pair may repeat within one catalogue; each row is compared with the pair's rows of
    # the previous run.
    prev_rows = cats.select(
        F.col("crawl_timestamp").alias("p_ts"), F.col("parent").alias("p_parent"),
        F.col("name").alias("p_name"), F.col("n_articles").alias("p_n"),
    )
    cur = cats.join(runs, "crawl_timestamp").where(F.col("prev_run").isNotNull())
    cond = (
        (cur["prev_run"] == prev_rows["p_ts"])
        & cur["parent"].eqNullSafe(prev_rows["p_parent"])
        & cur["name"].eqNullSafe(prev_rows["p_name"])
    )
    return cur.join(prev_rows, cond, "inner").select(
        "parent", "name", "crawl_timestamp", "n_articles",
        (F.col("n_articles") - F.col("p_n")).alias("delta"),
    )
