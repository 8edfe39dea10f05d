"""Current-state table of listings keyed by link, merged by crawl day.

Three parts lie under the state's folder:

- ``days``: per crawl day and link, the day's sightings summarized, partitioned by day;
- ``state-0`` and ``state-1``: the state, one row per link. A merge writes the one that is not
  current, so a crash leaves the current one as it is, and no older states pile up;
- ``_merged_days``: a small log of merged days, their row counts and the state they went into.

A day whose row count is as logged is left alone. One that has got late rows is summarized anew.
Summaries combine by minimum, maximum, sum and latest row by arrival order, so the order of merges
doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.schemas import ARRIVAL_ORDER

LATEST = ["name", "price", "description", "sub_category", "is_business_ad"]

LOG_SCHEMA = T.StructType([
    T.StructField("crawl_date", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("merged_at", T.TimestampType()),
])


def summarize_days(listings: DataFrame) -> DataFrame:
    """Per crawl day and non-NULL link: sighting span, count and latest values."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        listings.where(F.col("link").isNotNull())
        .groupBy("crawl_date", "link")
        .agg(
            F.min("crawl_timestamp").alias("first_seen"),
            F.max("crawl_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("n_sightings"),
            F.max_by(F.struct(order.alias("_order"), *LATEST), order).alias("_last"),
        )
    )


def _combine(summaries: DataFrame) -> DataFrame:
    """One row per link from rows that each summarize some of its sightings."""
    return summaries.groupBy("link").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
        F.max_by("_last", F.col("_last._order")).alias("_last"),
    )


def _on(days: list) -> Column:
    """Whether a row's crawl day, which may be NULL, is among ``days``."""
    dated = F.coalesce(F.col("crawl_date").isin([d for d in days if d is not None]), F.lit(False))
    return dated | F.col("crawl_date").isNull() if None in days else dated


def _log(spark: SparkSession, state_path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{state_path}/_merged_days")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _log_entries(spark: SparkSession, state_path: str) -> list:
    """The merge log's rows: one per merged day, so always small enough to collect."""
    return _log(spark, state_path).select("crawl_date", "n_rows", "version", "merged_at").collect()


def _latest_version(entries: list):
    return max(entries, key=lambda r: r.merged_at).version if entries else None


def merged_days(spark: SparkSession, state_path: str) -> set:
    return {r.crawl_date for r in _log_entries(spark, state_path)}


def read_state(spark: SparkSession, state_path: str, entries: list | None = None) -> DataFrame:
    """The current state (None before the first merge), one row per link."""
    version = _latest_version(_log_entries(spark, state_path) if entries is None else entries)
    if version is None:
        return None
    return spark.read.parquet(f"{state_path}/{version}")


def merge_days(spark: SparkSession, listings: DataFrame, state_path: str) -> list:
    """Merge all crawl days of ``listings`` that are new or have got rows since they were merged.
    Each day in ``listings`` must be whole. Returns the merged days; with none, nothing changes."""
    entries = _log_entries(spark, state_path)
    logged = {r.crawl_date: r.n_rows for r in sorted(entries, key=lambda r: r.merged_at)}
    # One row per crawl day.
    found = {r.crawl_date: r["count"] for r in listings.groupBy("crawl_date").count().collect()}
    days = [day for day, n in found.items() if logged.get(day) != n]
    if not days:
        return []
    place = f"{state_path}/days"
    update = summarize_days(listings.where(_on(days)))
    (update.repartition("crawl_date", F.pmod(F.xxhash64("link"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("crawl_date").parquet(place))
    summaries = spark.read.schema(update.schema).parquet(place)
    if logged.keys().isdisjoint(days):
        merged = summaries.where(_on(days)).drop("crawl_date")
        if entries:
            merged = merged.unionByName(read_state(spark, state_path, entries))
    else:
        merged = summaries.where(_on([*logged.keys() | set(days)])).drop("crawl_date")
    version = "state-1" if _latest_version(entries) == "state-0" else "state-0"
    _combine(merged).write.mode("overwrite").parquet(f"{state_path}/{version}")
    log = spark.createDataFrame([(day, found[day], version) for day in days], "crawl_date date, n_rows long, version string")
    log.withColumn("merged_at", F.current_timestamp()).coalesce(1).write.mode("append").json(f"{state_path}/_merged_days")
    return days


def merge_day(spark: SparkSession, listings: DataFrame, state_path: str, day) -> bool:
    """Merge one crawl day of ``listings``. Returns False (and changes nothing) when the day was
    merged before with the same number of rows."""
    return bool(merge_days(spark, listings.where(F.col("crawl_date") == F.lit(str(day)).cast("date")), state_path))


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state as a listing table: link, sighting span and count, latest values."""
    state = read_state(spark, state_path)
    return state.select("link", "first_seen", "last_seen", "n_sightings",
                        *[F.col(f"_last.{c}").alias(c) for c in LATEST])
