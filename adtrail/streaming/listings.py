"""Streams of stored listing rows: daily dedup, daily distinct counts and lane statistics.

Event time is the crawl time (the posted time is NULL for top ads). The watermark delay
bounds state: keys of a crawl day are dropped once the watermark passes the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.dedup import DEDUP_KEYS, null_safe_join
from adtrail.session import materialize
from adtrail.sources.tables import read_if_present

DEFAULT_LATENESS = "7 days"
"""Runs can land days late; rows older than the watermark would be dropped, so the delay
covers that lateness."""


def read_listing_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored listing rows as Parquet files land in ``folder`` (only files matching
    ``file_glob`` when given), with ``event_time`` = crawl time."""
    reader = spark.readStream.schema(schemas.LISTINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("event_time", F.timestamp_seconds("crawl_timestamp"))


def stream_dedup(listing_stream: DataFrame, keys=("link", "sub_category"), lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """One row per (crawl day, key) as rows arrive; later repeats are dropped. State per key
    is kept until the watermark passes its first row's crawl time plus ``lateness``."""
    return listing_stream.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(
        ["crawl_date", *keys])


def _run_updates(updates: DataFrame, sink: str, checkpoint: str, key: list) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    q = (updates.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_updates(spark: SparkSession, sink: str, key: list) -> DataFrame:
    """Final rows of an update-mode sink: per key, the row of the latest batch."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_batch", "batch")


def stream_daily_counts(listing_stream: DataFrame, out_dir: str, keys=DEDUP_KEYS) -> None:
    """Count distinct listings per crawl day over all available rows, however late they land.

    The stream keeps no state. Each micro-batch stores the keys that no earlier one has stored for
    their day under ``out_dir/keys``, and their number by day under ``out_dir/counts``. It reads the
    stored keys of its own days only, so its cost doesn't grow with the days gone by. A batch done
    again after a restart overwrites what it had written. ``read_daily_counts`` adds the counts up."""
    key_schema = listing_stream.select("crawl_date", *keys).schema.add("batch", "long")

    def process(batch: DataFrame, batch_id: int) -> None:
        found = materialize(batch.select("crawl_date", *keys).distinct())
        # One value per crawl day in the batch.
        days = [r.crawl_date for r in found.select("crawl_date").distinct().collect()]
        stored = read_if_present(batch.sparkSession, f"{out_dir}/keys", key_schema)
        known = stored.where((F.col("batch") < batch_id) & (F.col("crawl_date").isin(days) | F.col("crawl_date").isNull()))
        new = null_safe_join(found, known.select("crawl_date", *keys), ["crawl_date", *keys], "left_anti")
        place = f"{out_dir}/keys/batch={batch_id}"
        new.hint("rebalance", "crawl_date").write.mode("overwrite").partitionBy("crawl_date").parquet(place)
        counts = batch.sparkSession.read.schema(key_schema).parquet(f"{out_dir}/keys").where(F.col("batch") == batch_id)
        (counts.groupBy("crawl_date").agg(F.count(F.lit(1)).alias("n_new")).coalesce(1)
         .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}"))

    q = (listing_stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct listings per crawl day, as far as ``stream_daily_counts`` has come."""
    counts = read_if_present(spark, f"{out_dir}/counts", "crawl_date date, n_new long")
    return counts.groupBy("crawl_date").agg(F.sum("n_new").alias("n_listings"))


def stream_lane_stats(listing_stream: DataFrame) -> DataFrame:
    """Pages reached and rows stored per run and lane, updated per micro-batch; rows that land
    late count as well."""
    return (
        listing_stream.groupBy("crawl_timestamp", "lane_url")
        .agg(F.max("page_no").cast("long").alias("n_pages"), F.count(F.lit(1)).alias("n_articles"))
    )


def run_to_sink(spark: SparkSession, updates: DataFrame, out_dir: str, key: list) -> DataFrame:
    """Run an update-mode aggregate to completion (available data) and return its final rows."""
    _run_updates(updates, f"{out_dir}/updates", f"{out_dir}/checkpoint", key)
    return latest_updates(spark, f"{out_dir}/updates", key)


def run_dedup_to_sink(spark: SparkSession, deduped: DataFrame, out_dir: str) -> DataFrame:
    """Append the deduplicated stream to a Parquet folder (exactly once through the file
    sink's log) and return the folder's rows."""
    q = (deduped.drop("event_time").writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir}/rows").option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(schemas.LISTINGS).parquet(f"{out_dir}/rows")
