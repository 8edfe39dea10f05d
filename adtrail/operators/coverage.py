"""Whether crawls keep up with what is posted: busy sub-categories and gaps between runs.

A result list shows at most ``max_pages`` pages. What is posted between two crawls of a list is
seen only if it fits in there, so a list that fills sooner than it is crawled again loses listings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.dedup import null_safe_join
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import materialize

SLOT_SECONDS = 3600
"""Length of the time ranges in which postings are ordered."""


def first_postings(listings: DataFrame) -> DataFrame:
    """Per sub-category and link, posting time and postal code of the earliest stored row that has
    a posting time."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = F.min_by(F.struct(F.col("timestamp").alias("posted"), "postal_code"), order)
    return (
        listings.where(F.col("link").isNotNull() & (F.col("timestamp") > 0))
        .groupBy("sub_category", "link").agg(first.alias("_first"))
        .select("sub_category", "link", "_first.*")
    )


def shortest_fill(postings: DataFrame, group: list, size: int) -> DataFrame:
    """Per group, its postings (``n_listings``) and the shortest time from one posting to the
    ``size``-th after it (``fill_seconds``, NULL if there are never so many).

    A busy group is never sorted as a whole: postings are numbered within time slots, each slot is
    offset by the counts of the earlier ones (a small table per group), and a posting meets the one
    ``size`` places later by a join on the number, which spreads a group over all tasks."""
    slotted = postings.select(*group, "posted", F.floor(F.col("posted") / SLOT_SECONDS).alias("slot"))
    earlier = Window.partitionBy(*group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slotted.groupBy(*group, "slot").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "slot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_slot = F.row_number().over(Window.partitionBy(*group, "slot").orderBy("posted"))
    placed = materialize(
        null_safe_join(slotted.withColumn("_place", in_slot), offsets, [*group, "slot"])
        .select(*group, "posted", (F.col("_before") + F.col("_place")).alias("place"))
    )
    later = placed.select(*group, (F.col("place") - size).alias("place"), F.col("posted").alias("_later"))
    return null_safe_join(placed, later, [*group, "place"]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_listings"), F.min(F.col("_later") - F.col("posted")).alias("fill_seconds"))


def category_split_plan(listings: DataFrame, postal_areas: DataFrame, max_pages: int = 50, page_size: int = 25,
                        crawl_interval: int = 3600) -> DataFrame:
    """Which sub-categories fill their result list between two crawls, and how much longer a crawl
    could wait if each state had a list of its own.

    ``safe_seconds`` is the shortest time in which a full list was posted, ``split_safe_seconds`` the
    shortest of its states; both are NULL where a full list was never posted. Listings of unknown
    postal codes count as one state."""
    size = max_pages * page_size
    prefix = F.substring("postal_code", 1, 2)
    # 100 postal areas at any scale.
    states = F.broadcast(postal_areas.select(F.col("prefix").alias("_prefix"), "state"))
    postings = materialize(first_postings(listings).join(states, prefix == F.col("_prefix"), "left").select("sub_category", "state", "posted"))
    whole = shortest_fill(postings, ["sub_category"], size)
    split = shortest_fill(postings, ["sub_category", "state"], size).groupBy("sub_category").agg(F.min("fill_seconds").alias("split_safe_seconds"))
    return null_safe_join(whole, split, ["sub_category"]).select(
        "sub_category", "n_listings", F.col("fill_seconds").alias("safe_seconds"), "split_safe_seconds",
        F.coalesce(F.col("fill_seconds") < crawl_interval, F.lit(False)).alias("needs_split"))


def crawl_coverage_gaps(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per lane and run, whether the run's oldest listing was posted before the lane's previous run
    began, or how many seconds of postings lie unseen between the two.

    A lane that a run leaves out is compared with the run before that. Promoted listings, which have
    no posting time, don't count as reaching back. ``hit_page_limit`` tells gaps that a larger page
    limit would close from those that it wouldn't. Aggregates come first, so the window sorts one row
    per run of a lane."""
    seen = listings.groupBy("lane_url", "crawl_timestamp").agg(
        F.min(F.when(F.col("timestamp") > 0, F.col("timestamp"))).alias("oldest_posted"), F.max("page_no").alias("_pages"))
    previous = F.lag("crawl_timestamp").over(Window.partitionBy("lane_url").orderBy("crawl_timestamp"))
    limits = runs.select(F.col("start_timestamp").alias("crawl_timestamp"), "max_pages")
    gap = F.col("oldest_posted") - F.col("prev_crawl_timestamp")
    return (
        seen.withColumn("prev_crawl_timestamp", previous)
        .join(limits, "crawl_timestamp", "left")
        .select("lane_url", "crawl_timestamp", "prev_crawl_timestamp", "oldest_posted", (gap <= 0).alias("reached_back"),
                F.greatest(gap, gap * 0).alias("gap_seconds"),
                F.coalesce(F.col("_pages") >= F.col("max_pages"), F.lit(False)).alias("hit_page_limit"))
    )


@dataclass(frozen=True)
class Schedule:
    """How a lane is revisited: the first interval, its bounds while it adapts, and what a visit can
    see."""

    first_interval: int = 3600
    shortest: int = 600
    longest: int = 86_400
    page_size: int = 25
    max_pages: int = 50

    def replay(self, posted: np.ndarray, so_far: np.ndarray, adaptive: bool) -> tuple[int, int, int]:
        """Visits, pages opened and listings lost, given ascending posting times with the number of
        listings up to each."""
        visits = pages = lost = seen = 0
        interval, now = self.first_interval, int(posted[0]) + self.first_interval
        while True:
            place = np.searchsorted(posted, now, "right")
            found, seen = int(so_far[place - 1]) - seen, int(so_far[place - 1])
            opened = min(max(-(-found // self.page_size), 1), self.max_pages)
            visits, pages, lost = visits + 1, pages + opened, lost + max(found - self.max_pages * self.page_size, 0)
            if now >= posted[-1]:
                return visits, pages, lost
            if adaptive:
                interval = min(max(interval * 2 if opened == 1 else interval // 2, self.shortest), self.longest)
            now += interval


def adaptive_crawl_schedule(listings: DataFrame, schedule: Schedule = Schedule()) -> DataFrame:
    """What an adaptive revisit schedule and a steady one would have cost and missed in each lane.

    The adaptive one doubles its interval after a visit that opened a single page and halves it after
    any other. Lanes are replayed from their counts by posting time, which are as many as there were
    moments of posting, however busy the lane."""
    seen = listings.where(F.col("link").isNotNull() & (F.col("timestamp") > 0))
    posted = seen.groupBy("lane_url", "link").agg(F.min("timestamp").alias("posted"))
    moments = posted.groupBy("lane_url", "posted").agg(F.count(F.lit(1)).alias("n"))
    names = ["n_links", *[f"{kind}_{what}" for kind in ("adaptive", "hourly") for what in ("visits", "pages", "lost")]]

    def replay(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("posted")
        times, so_far = lane["posted"].to_numpy(), np.cumsum(lane["n"].to_numpy())
        row = [int(so_far[-1]), *schedule.replay(times, so_far, True), *schedule.replay(times, so_far, False)]
        return pa.table({"lane_url": lane["lane_url"][:1], **{name: [value] for name, value in zip(names, row)}})

    return moments.groupBy("lane_url").applyInArrow(replay, ", ".join(["lane_url string", *(f"{name} long" for name in names)]))
