"""Stream of archived pages turned into stored listings and lane statistics.

A run's pages may land in any number of files and micro-batches, while stop rules need whole
lanes. So each micro-batch adds its parsed pages to a table of pages by run, then runs the crawl
job again over all pages so far of the runs that it touches. Readers take each run from the last
batch that touched it. Everything goes to folders named after the batch id, which a replayed
batch overwrites, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ, SITE_ORIGIN, schemas
from adtrail.operators import extract
from adtrail.plans.archive import ArchiveRun, with_storage_ids


def read_page_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived pages as Parquet files land in ``folder`` (only files matching ``file_glob``
    when given)."""
    reader = spark.readStream.schema(schemas.PAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_ingest(page_stream: DataFrame, runs: DataFrame, out_dir: str,
                  base_url: str = SITE_ORIGIN, tz: str = LOCAL_TZ) -> None:
    """Process all available pages: parsed pages under ``out_dir/pages``, listings under
    ``out_dir/listings`` and lane statistics under ``out_dir/lane_stats``, each by batch. Read the
    last two with ``read_ingested``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_pages(batch)
        place = f"{out_dir}/pages/batch={batch_id}"
        # Gathered by run first: otherwise every task would write a file for each run.
        parsed.hint("rebalance", "crawl_timestamp").write.mode("overwrite").partitionBy("crawl_timestamp").parquet(place)
        schema = parsed.schema.add("batch", "long")
        pages = batch.sparkSession.read.schema(schema).parquet(f"{out_dir}/pages").where(F.col("batch") <= batch_id)
        touched = pages.where(F.col("batch") == batch_id).select("crawl_timestamp").distinct()
        whole = pages.drop("batch").join(touched, "crawl_timestamp", "left_semi")
        job = ArchiveRun(whole, runs.join(touched.withColumnRenamed("crawl_timestamp", "start_timestamp"), "start_timestamp", "left_semi"),
                         base_url, tz, are_parsed=True)
        listings = with_storage_ids(job.listings).withColumn("landed_at", F.current_timestamp())
        listings.write.mode("overwrite").parquet(f"{out_dir}/listings/batch={batch_id}")
        job.lane_stats.write.mode("overwrite").parquet(f"{out_dir}/lane_stats/batch={batch_id}")

    q = (page_stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``listings`` or ``lane_stats`` of all runs so far, each run as its last batch left it."""
    seen = "crawl_timestamp long, batch long"
    last = spark.read.schema(seen).parquet(f"{out_dir}/pages").groupBy("crawl_timestamp").agg(F.max("batch").alias("batch"))
    rows = spark.read.parquet(f"{out_dir}/{table}").withColumn("batch", F.col("batch").cast("long"))
    return rows.join(last, ["crawl_timestamp", "batch"], "left_semi").drop("batch")
