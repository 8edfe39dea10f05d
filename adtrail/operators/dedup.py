"""Order-dependent rules over stored listings: daily dedup, storage ids, repost flags and
replayed rows.

Arrival order is ``(crawl_timestamp, fetched_at, lane_ord, page_no, card_pos)`` with
``landed_at`` and ``id`` breaking ties; file order is never used. Keys compare exactly and
NULL keys group together, as SQL ``GROUP BY`` does.

Hot keys (for instance every row with a NULL link on a busy day) are handled without
collecting a group in one task: ``row_number() = 1`` is planned with a map-side
``WindowGroupLimit`` so each map task ships at most one row per key, and the repost flag
uses a partially aggregated first-row table joined back, which AQE can split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.text import arrival_order
from adtrail.schemas import ARRIVAL_ORDER

DEDUP_KEYS = ("link", "sub_category")
CONTENT_KEY = ["crawl_date", "name", "timestamp", "price", "sub_category", "postal_code"]


def dedup_listings(listings: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Keep the earliest row per crawl day and key, all columns unchanged. Idempotent; a
    key seen on two days survives once per day."""
    w = Window.partitionBy("crawl_date", *keys).orderBy(*arrival_order())
    return listings.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_sightings(listings: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """All rows with ``is_first``: whether the row is its day's first of its key.

    The first row's arrival order per day and key comes from a partially aggregated
    group-by joined back (NULL keys equal), so a hot key (every NULL link of a busy day) is
    never sorted in one task; AQE splits the join's skewed side."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    firsts = listings.groupBy("crawl_date", *keys).agg(F.min(order).alias("_first"))
    return (
        null_safe_join(listings, firsts, ["crawl_date", *keys])
        .withColumn("is_first", F.coalesce(order == F.col("_first"), F.lit(False)))
        .drop("_first")
    )


def daily_listing_count(listings: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """Distinct keys per crawl day, NULL counting as a value: the row count of the daily
    dedup. Two partial aggregations; no row-level window."""
    return (
        listings.groupBy("crawl_date", *keys).agg(F.lit(1).alias("_one"))
        .groupBy("crawl_date").agg(F.count(F.lit(1)).alias("n_listings"))
    )


def assign_ids(listings: DataFrame) -> DataFrame:
    """Number each day's rows from 1 in arrival order, continuing across the day's runs.

    A day is never one window partition: rows are numbered within their run, and each run
    is offset by the sizes of the day's earlier runs (a small per-run table)."""
    run_order = [c for c in ARRIVAL_ORDER if c != "crawl_timestamp"]
    w_run = Window.partitionBy("crawl_date", "crawl_timestamp").orderBy(*arrival_order(*run_order))
    numbered = listings.withColumn("_seq_in_run", F.row_number().over(w_run))
    sizes = listings.groupBy("crawl_date", "crawl_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    w_day = Window.partitionBy("crawl_date").orderBy(F.col("crawl_timestamp").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w_day), F.lit(0))).drop("_n")
    return (
        numbered.join(offsets, ["crawl_date", "crawl_timestamp"], "left")
        .withColumn("day_seq", (F.col("_offset") + F.col("_seq_in_run")).cast("long"))
        .drop("_offset", "_seq_in_run")
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: list, how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns. The right side's
    keys are renamed first, so a right side derived from the left never resolves ambiguously."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def flag_content_duplicates(listings: DataFrame, key=CONTENT_KEY, order=ARRIVAL_ORDER,
                            lane=("crawl_timestamp", "lane_url")) -> DataFrame:
    """Flag rows whose content key matches an earlier non-top-ad row of the same day, and
    count flags so far within each lane of a run in ``order``.

    The first non-top-ad row per key comes from a partially aggregated group-by joined back
    (NULL-safe), so a hot key never gathers its rows in one task; only the running count
    is a window, and it is per lane."""
    order_struct = F.struct(*[F.col(c) for c in order])
    firsts = listings.groupBy(*key).agg(
        F.min(F.when(~F.col("top_ad"), order_struct)).alias("_first_regular")
    )
    flagged = null_safe_join(listings, firsts, key).withColumn(
        "is_duplicate", F.coalesce(order_struct > F.col("_first_regular"), F.lit(False))
    ).drop("_first_regular")
    w_lane = Window.partitionBy(*lane).orderBy(*arrival_order(*order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("dup_running", F.count(F.when(F.col("is_duplicate"), 1)).over(w_lane))


REPLAY_KEY = ["crawl_timestamp", "lane_url", "page_no", "card_pos"]


def find_replayed_rows(listings: DataFrame) -> DataFrame:
    """Rows that repeat an earlier stored row of the same run, lane, page and card position
    (ordered by landing time, then id; NULL keys equal), with the first row's id and whether
    every column but ``id`` and ``landed_at`` is equal.

    The first row per position comes from a partially aggregated group-by joined back, so a
    batch replayed many times is never gathered in one task."""
    content = [c for c in listings.columns if c not in ("id", "landed_at")]
    body = F.struct(*[F.col(c) for c in content])
    landing = F.struct(F.col("landed_at"), F.col("id"))
    firsts = listings.groupBy(*REPLAY_KEY).agg(
        F.min_by(F.struct(F.col("id").alias("original_id"), body.alias("_first_body")), landing).alias("_f"),
        F.min(landing).alias("_first_landing"),
    )
    return (
        null_safe_join(listings.select(*REPLAY_KEY, "id", landing.alias("_landing"), body.alias("_body")),
                       firsts, REPLAY_KEY, "inner")
        .where(F.col("_landing") > F.col("_first_landing"))
        .select("id", F.col("_f.original_id").alias("original_id"),
                F.col("_body").eqNullSafe(F.col("_f._first_body")).alias("identical"))
    )
