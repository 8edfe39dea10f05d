"""JSON-lines snapshots of the latest run, overwritten on each export: its stored listings, or
everything that its archived pages yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas


TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
"""Microseconds, as the tables store them."""


def latest_run(listings: DataFrame) -> DataFrame:
    """Rows of the run with the largest ``crawl_timestamp`` (a one-row aggregate, joined
    back as a broadcast)."""
    last = listings.agg(F.max("crawl_timestamp").alias("crawl_timestamp"))
    return listings.join(F.broadcast(last), "crawl_timestamp", "left_semi")


def _overwrite(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("ignoreNullFields", False).option("timestampFormat", TIMESTAMPS).json(path)


def export_last_run(listings: DataFrame, path: str) -> None:
    """Overwrite ``path`` with every stored row of the latest run as JSON lines, NULL fields
    written as ``null``."""
    _overwrite(latest_run(listings), path)


def export_crawl(categories: DataFrame, listings: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one crawl's categories and listings as JSON lines. Every record has the
    fields of both kinds, ``null`` where its kind has none; ``record`` tells them apart."""
    kinds = [rows.withColumn("record", F.lit(kind)) for kind, rows in (("category", categories), ("listing", listings))]
    rows = kinds[0].unionByName(kinds[1], allowMissingColumns=True)
    _overwrite(rows.select(*schemas.CRAWL_RECORDS.fieldNames()), path)


def read_snapshot(spark: SparkSession, path: str, schema=schemas.LISTINGS) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMPS).json(path)
