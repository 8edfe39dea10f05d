"""Day-partitioned listing tables: append, read one day, and the nightly compaction.

Tables are Parquet folders partitioned by ``crawl_date``. Reads name their schema and
filter on the partition column, so only that day's folder is listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.dedup import dedup_listings

PARTITION = "crawl_date"


def write_daily(df: DataFrame, root: str, table: str, rebalance: bool = True) -> str:
    """Append rows under ``root/table/crawl_date=<day>``; other days' folders are untouched.

    By default the rows are first rebalanced on the day, so each day's folder gets files
    sized by AQE (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) instead of one small
    file per upstream task and day; a large day is split over several tasks, never gathered
    in one. Pass ``rebalance=False`` when the input is already laid out by day."""
    path = f"{root.rstrip('/')}/{table}"
    out = df.hint("rebalance", PARTITION) if rebalance else df
    out.write.mode("append").partitionBy(PARTITION).parquet(path)
    return path


def read_daily(spark: SparkSession, root: str, table: str, schema=schemas.LISTINGS) -> DataFrame:
    """A day-partitioned table, typed by ``schema`` (columns restored to schema order)."""
    path = f"{root.rstrip('/')}/{table}"
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_day(spark: SparkSession, root: str, table: str, day, schema=schemas.LISTINGS) -> DataFrame:
    """One day of a day-partitioned table; an absent day (or table) gives no rows."""
    path = f"{root.rstrip('/')}/{table}"
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return on_day(df, day).select(*schema.fieldNames())


def on_day(listings: DataFrame, day) -> DataFrame:
    """Rows of one crawl day. The filter reaches the scan: of a day-partitioned table only that day's
    folder is read."""
    return listings.where(F.col(PARTITION) == F.lit(day).cast("date"))


def replace_day(rows: DataFrame, root: str, table: str, day, files_per_day: int | None = None) -> None:
    """Put ``rows`` of one crawl day in place of that day's partition of a table (dynamic partition
    overwrite); without rows the partition becomes empty. ``files_per_day`` bounds the output files;
    by default AQE sizes them."""
    rows = rows.repartition(files_per_day) if files_per_day else rows.hint("rebalance")
    path = f"{root.rstrip('/')}/{table}"
    if rows.isEmpty():
        # A dynamic overwrite replaces only partitions that it has rows for.
        rows.drop(PARTITION).write.mode("overwrite").parquet(f"{path}/{PARTITION}={day}")
    else:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(path))


def compact_day(spark: SparkSession, src_root: str, src_table: str, dst_root: str, dst_table: str,
                day, keys=("link", "sub_category"), files_per_day: int | None = None) -> DataFrame:
    """Rewrite one day of ``src`` without duplicates into ``dst``, replacing only that day's
    partition of ``dst`` (dynamic partition overwrite). ``src`` is never modified, so a
    failed run leaves both tables readable and a rerun gives the same result.

    A day without rows replaces its partition by an empty one."""
    kept = dedup_listings(read_day(spark, src_root, src_table, day), keys)
    replace_day(kept, dst_root, dst_table, day, files_per_day)
    return read_day(spark, dst_root, dst_table, day)
