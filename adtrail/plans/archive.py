"""The crawl job over a page archive, stage by stage.

    catalogue pages -> categories -> first sub-categories -> selection -> lanes
    result pages -> cards, page index -> (next-link chaining) -> lane context -> stop rules
    kept cards -> typed listings -> daily tables; kept rows -> lane stats -> run summary

HTML is parsed once: ``ArchiveRun`` checkpoints the parsed pages (values only, no HTML),
and every later stage reads that checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ, SITE_ORIGIN, schemas
from adtrail.operators import extract
from adtrail.operators.catalog import first_subcategories
from adtrail.operators.clean import normalize_listings
from adtrail.operators.dedup import dedup_listings
from adtrail.operators.lanes import attach_lane_context, build_lanes, chain_pages, recover_page_lanes
from adtrail.operators.stats import run_summary_from_lanes
from adtrail.operators.truncate import truncate_lanes
from adtrail.session import materialize
from adtrail.sources.tables import catalog_pages, results_pages


@dataclass
class ArchiveRun:
    """Lazily built stages of the crawl job over ``pages`` (the page archive) and ``runs``. Pages
    may come parsed already (``are_parsed``), as ``parse_pages`` returns them."""

    pages: DataFrame
    runs: DataFrame
    base_url: str = SITE_ORIGIN
    tz: str = LOCAL_TZ
    are_parsed: bool = False

    def _parse(self, pages: DataFrame) -> DataFrame:
        return pages if self.are_parsed else materialize(extract.parse_pages(pages))

    @cached_property
    def parsed(self) -> DataFrame:
        """Result pages, parsed once; catalogue pages are parsed apart, as few jobs need both."""
        return self._parse(results_pages(self.pages))

    @cached_property
    def page_index(self) -> DataFrame:
        return extract.index_pages(self.parsed, self.base_url)

    @cached_property
    def cards(self) -> DataFrame:
        return extract.extract_cards(self.parsed)

    @cached_property
    def categories(self) -> DataFrame:
        return extract.extract_categories(self._parse(catalog_pages(self.pages)))

    @cached_property
    def run_categories(self) -> DataFrame:
        """Categories of each run's first catalogue page; none if that page is blank, whatever
        later copies hold."""
        first = catalog_pages(self.pages).groupBy("crawl_timestamp").agg(F.min("fetch_id").alias("fetch_id"))
        return self.categories.join(first.select("fetch_id"), "fetch_id", "left_semi")

    @cached_property
    def subcategories(self) -> DataFrame:
        return first_subcategories(self.run_categories)

    @cached_property
    def lanes(self) -> DataFrame:
        """Lanes of every run, checkpointed: one small row per lane, read by lane recovery,
        lane context and lane statistics, each of which would otherwise repeat the three
        shuffles that derive it from the catalogue."""
        return materialize(build_lanes(self.subcategories, self.runs, self.base_url))

    @cached_property
    def chained(self) -> DataFrame:
        return chain_pages(self.page_index, self.lanes, self.runs)

    @cached_property
    def recovered(self) -> DataFrame:
        """Lane and page number of pages archived without them."""
        return recover_page_lanes(self.page_index, self.lanes, self.runs)

    @cached_property
    def lane_pages(self) -> DataFrame:
        """Result pages with their lane: recorded, or recovered through next links, then the
        lane's context. Pages of no lane are dropped."""
        results = self.parsed.where(F.col("kind") == "results").drop("kind", "categories")
        recorded = results.where(F.col("lane_url").isNotNull())
        recovered = (
            results.where(F.col("lane_url").isNull()).drop("lane_url", "page_no")
            .join(self.recovered, "fetch_id")
        )
        located = recorded.unionByName(recovered)
        return attach_lane_context(located, self.lanes)

    @cached_property
    def card_lanes(self) -> DataFrame:
        """Each extracted card with its lane's context."""
        return self.lane_pages.select(
            "fetch_id", "crawl_timestamp", "lane_url", "page_no", "lane_ord", "main_category",
            "sub_category", "is_business_ad", "category_label", F.explode("cards").alias("card"),
        ).select("*", F.col("card.card_pos").alias("card_pos")).drop("card")

    @cached_property
    def all_listings(self) -> DataFrame:
        """Typed listing rows of every card with lane context, before the stop rules."""
        cards = self.lane_pages.select(
            "crawl_timestamp", "lane_url", "fetch_id", "fetched_at", "page_no", "lane_ord",
            "main_category", "sub_category", "is_business_ad", F.explode("cards").alias("card"))
        return normalize_listings(_card_columns(cards), self.base_url, self.tz)

    @cached_property
    def kept(self) -> DataFrame:
        """Rows left after the stop rules, placeholders of empty pages included."""
        return truncate_lanes(self.lane_pages, self.runs, self.tz)

    @cached_property
    def listings(self) -> DataFrame:
        """Typed listing rows of the kept cards (no storage id yet)."""
        cards = self.kept.where(F.col("card_pos").isNotNull())
        return normalize_listings(_card_columns(cards), self.base_url, self.tz)

    @cached_property
    def lane_stats(self) -> DataFrame:
        """Per lane of each run: pages visited, listings taken, stop reason and run duration.
        Lanes without any page still have a row, with zero counts."""
        per_lane = self.kept.groupBy("crawl_timestamp", "lane_url").agg(
            F.count_distinct("page_no").alias("n_pages"),
            F.count("card_pos").alias("n_articles"),
            F.max("abortion_reason").alias("abortion_reason"),
        )
        durations = self.runs.select(
            F.col("start_timestamp").alias("crawl_timestamp"),
            (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration"),
        )
        return (
            self.lanes.join(per_lane, ["crawl_timestamp", "lane_url"], "left")
            .join(durations, "crawl_timestamp", "left")
            .select(
                "crawl_timestamp", "lane_ord", "lane_url", "sub_category", "is_business_ad",
                "category_label",
                F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
                F.coalesce("n_articles", F.lit(0)).cast("long").alias("n_articles"),
                "abortion_reason",
                F.col("crawl_timestamp").alias("start_timestamp"),
                "duration",
            )
        )

    @cached_property
    def run_summary(self) -> DataFrame:
        """One row per run with lanes: totals, rates, extreme lanes, distinct stop reasons in
        lane order (the missing reason included) and the run's options."""
        return run_summary_from_lanes(self.lane_stats, self.runs, with_reasons=True)


CARD_FIELDS = ("card_pos", "name", "href", "description", "price_text", "location_text",
               "posted_text", "tags", "image_link", "shop_href", "top_ad", "highlight_ad")


def _card_columns(rows: DataFrame) -> DataFrame:
    """Page and lane context plus the raw card's fields as columns."""
    return rows.select(
        "crawl_timestamp", "lane_url", "fetch_id", "fetched_at", "page_no", "lane_ord",
        "main_category", "sub_category", "is_business_ad",
        *[F.col(f"card.{c}").alias(c) for c in CARD_FIELDS],
    )


def with_storage_ids(listings: DataFrame) -> DataFrame:
    """A storage id that is the same in every replay: the page's fetch id times a million plus the
    card's position. Where that exceeds 64 bits, a negative hash of both takes its place."""
    placed = F.try_add(F.try_multiply(F.col("fetch_id"), F.lit(1_000_000)), F.col("card_pos"))
    hashed = F.xxhash64("fetch_id", "card_pos").bitwiseOR(F.lit(-(1 << 63)))
    return listings.withColumn("id", F.when(F.col("fetch_id").isNotNull(), F.coalesce(placed, hashed)))


def complete_listings(pages: DataFrame, runs: DataFrame, stored: DataFrame) -> DataFrame:
    """All listings of all runs, the first of each crawl day, link and sub-category.

    A run left either stored listings or archived pages. Pages are worked through only for runs that
    stored nothing. Rows have every column of a stored listing, ``source`` (``store`` or ``archive``) and
    ``source_id``, the row's storage id or its page's fetch id; archived ones have no landing time."""
    # Eight bytes per run, so that pages are never shuffled with their HTML.
    stored_runs = F.broadcast(stored.select("crawl_timestamp").distinct())
    crawls = ArchiveRun(pages.join(stored_runs, "crawl_timestamp", "left_anti"), runs)
    archived = with_storage_ids(crawls.listings).withColumn("landed_at", F.lit(None).cast("timestamp"))
    names = schemas.LISTINGS.fieldNames()
    return dedup_listings(
        stored.select(*names, F.lit("store").alias("source"), F.col("id").alias("source_id"))
        .unionByName(archived.select(*names, F.lit("archive").alias("source"), F.col("fetch_id").alias("source_id"))))
