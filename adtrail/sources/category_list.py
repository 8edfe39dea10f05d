"""A lasting list of the site's categories, merged from archived catalogues.

The site adds and drops categories over time. The list keeps every category ever seen, with the
span in which it was, so new ones stand out and vanished ones stay known.

Two parts lie under the list's folder: ``list-0`` and ``list-1``, of which a merge writes the one
that is not current, and ``merged``, the log of merged catalogues, which names the current one. A
merge takes effect when its log entries are stored, so one that breaks off leaves the list as it was
and is done again by the next. Entries combine by minimum, maximum and sum, so the order of merges
doesn't matter. One merge may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import extract
from adtrail.session import materialize
from adtrail.sources.tables import catalog_pages, read_if_present

_LIST = ("parent string, name string, first_seen long, last_seen long, n_catalogues long, "
         "latest struct<href: string, n_articles: long>")
_LOG = "crawl_timestamp long, n_categories long, version string, merged_at timestamp"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_present(spark, f"{folder}/merged", _LOG)


def _version(log: DataFrame) -> str | None:
    return log.agg(F.max_by("version", "merged_at")).first()[0]


def merge_catalogues(pages: DataFrame, folder: str) -> int:
    """Merge the catalogues among the archived ``pages`` that were not merged before, and return how
    many there were. Only those are parsed; with none, nothing is written.

    A run has one catalogue, its page with the smallest fetch id. A blank one, as a blocked crawl
    leaves it, is logged and changes no category. Categories without a name are left out; one listed
    twice in a catalogue counts once, by its first place."""
    spark = pages.sparkSession
    log = _log(spark, folder)
    # Eight bytes per run, so that pages are never shuffled with their HTML.
    merged_runs = F.broadcast(log.select("crawl_timestamp"))
    parsed = materialize(extract.parse_pages(catalog_pages(pages).join(merged_runs, "crawl_timestamp", "left_anti")))
    first = parsed.groupBy("crawl_timestamp").agg(F.min("fetch_id").alias("fetch_id"))
    new = parsed.join(first.select("fetch_id"), "fetch_id", "left_semi")
    n_new = new.count()
    if not n_new:
        return 0
    named = extract.extract_categories(new).where(F.col("name").isNotNull())
    once = named.groupBy("parent", "name", "timestamp").agg(F.min_by(F.struct("href", "n_articles"), "cat_pos").alias("latest"))
    found = once.select("parent", "name", F.col("timestamp").alias("first_seen"), F.col("timestamp").alias("last_seen"),
                        F.lit(1).cast("long").alias("n_catalogues"), "latest")
    current = _version(log)
    if current:
        found = found.unionByName(spark.read.schema(_LIST).parquet(f"{folder}/{current}"))
    merged = found.groupBy("parent", "name").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("n_catalogues").alias("n_catalogues"), F.max_by("latest", "last_seen").alias("latest"))
    version = "list-1" if current == "list-0" else "list-0"
    merged.write.mode("overwrite").parquet(f"{folder}/{version}")
    entries = new.select("crawl_timestamp", F.size("categories").cast("long").alias("n_categories"),
                         F.lit(version).alias("version"), F.current_timestamp().alias("merged_at"))
    entries.coalesce(1).write.mode("append").parquet(f"{folder}/merged")
    return n_new


def read_category_list(spark: SparkSession, folder: str) -> DataFrame:
    """The list: one row per parent and name, with the span and number of catalogues that hold it and
    its link and advertised listings in the latest of them. ``active`` categories are in the newest
    catalogue that is not blank."""
    log = _log(spark, folder)
    current = _version(log)
    rows = read_if_present(spark, f"{folder}/{current}", _LIST)
    newest = log.where("n_categories > 0").agg(F.max("crawl_timestamp")).first()[0]
    return rows.select("parent", "name", "first_seen", "last_seen", "n_catalogues", "latest.href", "latest.n_articles",
                       (F.col("last_seen") == F.lit(newest)).alias("active"))
