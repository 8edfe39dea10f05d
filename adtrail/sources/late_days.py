"""Nightly deduplication that also repairs earlier days.

Listings of a crawl day can land after that day was deduplicated. Each night therefore takes up every
day for which rows have landed since the night before, deduplicates it again and reports its revised
count. Other days aren't touched.

Under the table's folder, ``days`` holds the deduplicated listings by crawl day and ``nights`` the
reports. A night is done once its report is stored; one that broke off is done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ
from adtrail.functions.text import DAY, local_seconds
from adtrail.operators.dedup import DEDUP_KEYS, dedup_listings
from adtrail.session import materialize
from adtrail.sources.tables import read_if_present

NIGHT_SECONDS = 3600
"""The nightly job starts so many seconds after local midnight."""

_NIGHTS = "crawl_date date, night date, n_landed long, n_listings long, n_added long"


def handling_night(landed_at: Column, crawl_date: Column, tz: str = LOCAL_TZ) -> Column:
    """The night that handles a row: the first after it landed, and never before its crawl day is
    over. A row without a landing time belongs to the day's first night."""
    clock = local_seconds(F.unix_seconds(landed_at), tz)
    after_landing = F.date_from_unix_date((F.floor((clock - NIGHT_SECONDS) / DAY) + 1).cast("int"))
    return F.greatest(after_landing, F.date_add(crawl_date, 1))


def night_counts(listings: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per crawl day and night that handles it: rows landed since the night before, distinct listings
    so far, and how many of them are new.

    The night on which each listing first landed gives the counts of all nights at once. Repeats are
    added up before they are ordered, so a key that repeats all day is a few rows."""
    night = handling_night(F.col("landed_at"), F.col("crawl_date"), tz)
    keys = ["crawl_date", *DEDUP_KEYS]
    landed = listings.groupBy(*keys, night.alias("night")).agg(F.count(F.lit(1)).alias("n"))
    is_new = F.col("night") == F.min("night").over(Window.partitionBy(*keys))
    per_night = landed.withColumn("is_new", is_new.cast("int")).groupBy("crawl_date", "night").agg(
        F.sum("n").alias("n_landed"), F.sum("is_new").alias("n_added"))
    so_far = F.sum("n_added").over(Window.partitionBy("crawl_date").orderBy("night"))
    return per_night.select("crawl_date", "night", "n_landed", so_far.alias("n_listings"), "n_added")


def revise_days(listings: DataFrame, folder: str, until: dt.date | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Do all nights after the last one done, up to ``until`` (default: all that rows landed for), and
    return their reports. Several nights at once, as after an outage, rewrite a day only once."""
    spark = listings.sparkSession
    done = read_if_present(spark, f"{folder}/nights", _NIGHTS).agg(F.max("night")).first()[0]
    night = handling_night(F.col("landed_at"), F.col("crawl_date"), tz)
    landed = listings if until is None else listings.where(night <= F.lit(until))
    # One value per crawl day that has got rows.
    days = [r.crawl_date for r in (landed if done is None else landed.where(night > F.lit(done))).select("crawl_date").distinct().collect()]
    if not days:
        return spark.createDataFrame([], _NIGHTS)
    touched = landed.where(F.col("crawl_date").isin(days))
    (dedup_listings(touched).hint("rebalance", "crawl_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("crawl_date").parquet(f"{folder}/days"))
    report = night_counts(touched, tz)
    report = materialize(report if done is None else report.where(F.col("night") > F.lit(done)))
    report.coalesce(1).write.mode("append").parquet(f"{folder}/nights")
    return report
