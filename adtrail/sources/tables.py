"""Typed readers of the stored tables. Every read names its schema, so column pruning and
filter pushdown reach the Parquet scan and no job depends on inference."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    # A partitioned folder gives its partition columns last; callers get the schema's order.
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet").select(*schema.fieldNames())


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that earlier runs may have written; no rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_pages(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The page archive: one row per fetched catalogue or result page."""
    if fmt == "parquet":
        return _read(spark, root, "page_archive", schemas.PAGES)
    return spark.read.schema(schemas.PAGES).format(fmt).load(f"{root.rstrip('/')}/page_archive")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per crawl run with its options."""
    return _read(spark, root, "crawl_runs", schemas.RUNS)


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listing sightings (the ``articles`` table)."""
    return _read(spark, root, "articles", schemas.LISTINGS)


def read_listing_texts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of listings with their texts and prices, for models."""
    return _read(spark, root, "listing_texts", schemas.LISTING_TEXTS)


def read_postal_areas(spark: SparkSession, root: str) -> DataFrame:
    """Fixed lookup from two-digit postal prefix to area and state (100 rows)."""
    return _read(spark, root, "postal_areas", schemas.POSTAL_AREAS)


def stream_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where to stream a table from: its own folder, or, when it is a single file, which can't be
    streamed by itself, the folder around it with the file's name as filter."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    alone = all(file.endswith(f"/{name}.parquet") for file in spark.read.parquet(path).inputFiles())
    return (root, f"{name}.parquet") if alone else (path, None)


def results_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "results")


def catalog_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "catalog")
