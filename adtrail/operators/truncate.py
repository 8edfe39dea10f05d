"""Stop rules: cut each lane where the crawl would have stopped, keeping the triggering card.

A lane's rows are its cards in page and card order plus one placeholder row per empty page.
Card rules are checked after each card, page rules after a page's last row; the first rule
met ends the lane. This is not a filter: rows after the trigger are dropped even if they
would pass. Windows are partitioned by lane, so a window holds at most the run's page limit
times a page's cards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ, SITE_ORIGIN
from adtrail.functions.text import local_date
from adtrail.operators.clean import link_cols, posted_cols, price_cols, text_cols
from adtrail.operators.dedup import flag_content_duplicates
from adtrail.session import materialize

LANE = ["crawl_timestamp", "lane_url"]
CARD_ORDER = ["crawl_timestamp", "fetched_at", "lane_ord", "page_no", "card_pos"]


def first_fetch_per_page(lane_pages: DataFrame) -> DataFrame:
    """A page stored twice counts once: keep the smallest fetch id per lane and page number."""
    w = Window.partitionBy(*LANE, "page_no").orderBy("fetch_id")
    return lane_pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def lane_rows(lane_pages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per card, or one placeholder per empty page, carrying the page's other columns,
    the raw card as ``card`` and the card's posted time."""
    rows = lane_pages.select("*", F.explode_outer("cards").alias("card")).drop("cards")
    posted = posted_cols(F.col("card.posted_text"), F.col("fetched_at"), tz)
    return rows.select("*", F.col("card.card_pos").alias("card_pos"),
                       posted["timestamp"].alias("posted_ts"))


def truncate_lanes(lane_pages: DataFrame, runs: DataFrame, tz: str = LOCAL_TZ,
                   max_duplicates: int | None = None) -> DataFrame:
    """Rows of each lane up to and including the first row that meets a stop rule.

    ``lane_pages``: one row per result page with its lane (``crawl_timestamp``, ``lane_url``),
    ``page_no``, ``fetched_at``, ``n_cards`` and raw ``cards``, plus any lane context. Limits
    come from ``runs``; a NULL limit switches its rule off. Returns the kept rows, placeholders
    included (NULL ``card_pos``), with the page's columns, the raw ``card`` and the lane's
    ``abortion_reason``.

    ``max_duplicates`` switches on the repost rule, off by default: a lane also stops after
    the card at which more than that many of its cards so far repeat an earlier regular
    card's content the same day (``duplicate_counts``). The repost flags are computed over
    all cards before any lane is cut, so a card can match one that its own lane later drops.
    """
    rows = lane_rows(first_fetch_per_page(lane_pages), tz)
    if max_duplicates is not None:
        rows = duplicate_counts(rows, tz)
    return cut_lane_rows(rows, runs, max_duplicates)


def duplicate_counts(rows: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Lane rows with ``dup_running``: cards so far in the lane whose content (name, posted
    time, price, sub-category, postal code) matches an earlier non-top-ad card of the same
    local crawl day, in crawl order. Placeholders of empty pages never count."""
    card = F.col("card")
    key_cols = {
        "_k_day": local_date(F.col("crawl_timestamp"), tz),
        "_k_name": card["name"],
        "_k_ts": F.col("posted_ts"),
        "_k_price": price_cols(card["price_text"])["price"],
        "_k_sub": F.col("sub_category"),
        "_k_postal": text_cols(card["location_text"], card["description"])["postal_code"],
        "top_ad": F.coalesce(card["top_ad"], F.lit(False)),
    }
    keyed = rows.select("*", *[c.alias(n) for n, c in key_cols.items()])
    cards = keyed.where(F.col("card_pos").isNotNull())
    flagged = flag_content_duplicates(cards, key=[k for k in key_cols if k.startswith("_k_")],
                                      order=CARD_ORDER, lane=LANE)
    empty = keyed.where(F.col("card_pos").isNull()).withColumn("is_duplicate", F.lit(False)).withColumn(
        "dup_running", F.lit(0).cast("long"))
    return flagged.unionByName(empty).drop("top_ad", *[k for k in key_cols if k.startswith("_k_")])


LIMITS = ["max_pages", "max_articles", "max_age", "max_runtime"]


def _counted(rows: DataFrame) -> DataFrame:
    """Lane rows with the number of cards and pages of the lane so far."""
    order = _lane_order()
    cards = F.count("card_pos").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("*", cards.alias("_cards_so_far"), F.dense_rank().over(order.orderBy("page_no")).alias("_pages_so_far"))


def _lane_order():
    return Window.partitionBy(*LANE).orderBy("page_no", F.col("card_pos").asc_nulls_first())


def stop_reason(limits: dict, max_duplicates: int | None = None) -> Column:
    """The stop rule that a counted lane row meets, NULL if none. ``limits`` gives a column for each
    of ``LIMITS``; a NULL limit switches its rule off."""
    is_card, ts = F.col("card_pos").isNotNull(), F.col("posted_ts")
    card_reason = (
        F.when(is_card & (ts != 0) & ((F.col("crawl_timestamp") - ts) > limits["max_age"]), F.lit("timestamp"))
        .when(is_card & (F.col("_cards_so_far") >= limits["max_articles"]), F.lit("articles"))
    )
    if max_duplicates is not None:
        card_reason = card_reason.when(is_card & (F.col("dup_running") > F.lit(max_duplicates)),
                                       F.lit("duplicates"))
    last_of_page = ~is_card | (F.col("card_pos") == F.col("n_cards"))
    page_reason = (
        F.when(~is_card, F.lit("blocked"))
        .when(F.col("_pages_so_far") >= limits["max_pages"], F.lit("pages"))
        .when((F.col("fetched_at") - F.col("crawl_timestamp")) > limits["max_runtime"], F.lit("runtime"))
    )
    return F.coalesce(card_reason, F.when(last_of_page, page_reason))


def cut_lane_rows(rows: DataFrame, runs: DataFrame, max_duplicates: int | None = None) -> DataFrame:
    """The stop rules over lane rows: ``crawl_timestamp``, ``lane_url``, ``page_no``,
    ``fetched_at``, ``n_cards``, ``card_pos`` (NULL for an empty page's placeholder) and
    ``posted_ts`` (the card's posted time), plus any columns to carry along; with
    ``max_duplicates``, also ``dup_running`` from ``duplicate_counts``."""
    limits = runs.select(F.col("start_timestamp").alias("crawl_timestamp"), *LIMITS)
    rows = _counted(rows.join(limits, "crawl_timestamp", "left"))
    rows = rows.withColumn("_reason", stop_reason({c: F.col(c) for c in LIMITS}, max_duplicates))
    before = _lane_order().rowsBetween(Window.unboundedPreceding, -1)
    kept = rows.withColumn("_stops_before", F.count("_reason").over(before)).where("_stops_before = 0")
    lane_all = Window.partitionBy(*LANE)
    helpers = ["posted_ts", "_cards_so_far", "_pages_so_far", "_reason", "_stops_before", *LIMITS, "is_duplicate", "dup_running"]
    return kept.withColumn("abortion_reason", F.max("_reason").over(lane_all)).drop(*helpers)


OPTION_SETS = [(50, None, 900, 900), (2, None, None, None), (1, None, None, None), (50, 1, None, None)]
"""Stop limits to compare, each in the order of ``LIMITS``: the usual ones, two pages, one page, and
one listing."""


def replay_options(lane_pages: DataFrame, option_sets: list | None = None, tz: str = LOCAL_TZ,
                   base_url: str = SITE_ORIGIN) -> DataFrame:
    """What each run would have visited and found under other stop limits: per option set (numbered
    from 1) and run, pages visited, distinct links kept, distinct links without any limit, and the
    share of links lost.

    All option sets are applied in one pass: lanes are sorted once, each row gets a flag per set,
    and pages and links are reduced with their flags before anything is counted. Of the cards only
    what the rules read is shuffled."""
    option_sets = OPTION_SETS if option_sets is None else option_sets
    link = link_cols(F.col("card.href"), F.col("card.shop_href"), base_url)["link"]
    cards = F.transform("cards", lambda c: F.struct(*[c[f].alias(f) for f in ("card_pos", "href", "shop_href", "posted_text")]))
    pages = lane_pages.select(*LANE, "fetch_id", "page_no", "fetched_at", "n_cards", cards.alias("cards"))
    rows = _counted(lane_rows(first_fetch_per_page(pages), tz).withColumn("link", link))
    limits = [{name: F.lit(value).cast("long") for name, value in zip(LIMITS, options)} for options in option_sets]
    before = _lane_order().rowsBetween(Window.unboundedPreceding, -1)
    reasons = rows.select(*LANE, "page_no", "card_pos", "link", *[stop_reason(own).alias(f"_reason{i}") for i, own in enumerate(limits)])
    flags = [f"_kept{i}" for i in range(len(limits))]
    # Pages and links are both counted from these rows, so they are computed once.
    kept = materialize(reasons.select(*LANE, "page_no", "link", *[
        (F.count(f"_reason{i}").over(before) == 0).cast("int").alias(flag) for i, flag in enumerate(flags)]))

    def counts(rows: DataFrame, key: list, name: str) -> DataFrame:
        found = rows.groupBy(*key).agg(*[F.max(f).alias(f) for f in flags])
        return found.groupBy("crawl_timestamp").agg(F.count(F.lit(1)).alias(f"{name}_all"), F.array(*[F.sum(f) for f in flags]).alias(name))

    pages = counts(kept, [*LANE, "page_no"], "n_pages")
    links = counts(kept.where(F.col("link").isNotNull()), ["crawl_timestamp", "link"], "n_links")
    both = pages.join(links, "crawl_timestamp", "left").select("*", F.posexplode("n_pages").alias("_set", "_pages"))
    n_links = F.coalesce(F.get("n_links", F.col("_set")), F.lit(0))
    n_all = F.coalesce("n_links_all", F.lit(0))
    return both.select(
        (F.col("_set") + 1).alias("option_set"), "crawl_timestamp", F.col("_pages").alias("n_pages"), n_links.alias("n_links"),
        n_all.alias("n_links_all"), F.when(n_all > 0, 1 - n_links / n_all).alias("lost_share"))
