"""Listings matched by the words of their titles: offers that satisfy wanted ads, and bargains among
comparable listings.

Many titles are alike, so equal ones are one row per price before anything is matched. Titles meet only
through their rarest words, so a word that half of a category uses never brings all its titles together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.dedup import null_safe_join
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import materialize

WANTED_WORDS = ["suche", "suchen", "gesucht"]
"""Words that mark a wanted ad and say nothing about what is wanted."""


def title_words(name: Column) -> Column:
    """Distinct lower-cased words of a title in alphabetical order; none for NULL or a blank title."""
    words = F.split(F.lower(F.coalesce(name, F.lit(""))), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def _word_counts(titles: DataFrame) -> DataFrame:
    """In how many titles of a sub-category each word occurs."""
    return titles.select("sub_category", F.explode("words").alias("word")).groupBy("sub_category", "word").agg(F.count(F.lit(1)).alias("n_titles"))


def wanted_ad_matches(listings: DataFrame) -> DataFrame:
    """Per wanted ad, the number of offers that satisfy it and the cheapest of them.

    Each link counts by its last stored row. An offer satisfies a wanted ad of its sub-category if its
    title has all words of the ad's and it costs no more than the ad names; a price missing on either
    side excludes nothing. Equal prices go to the smallest link. An ad without words is satisfied by
    nothing."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    last = listings.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.max_by(F.struct("sub_category", "name", "price", "offer"), order).alias("_last")).select("link", "_last.*")
    last = materialize(last.select("link", "sub_category", "price", "offer", title_words(F.col("name")).alias("words")))
    wanted = last.where(~F.col("offer")).withColumn("words", F.array_except("words", F.lit(WANTED_WORDS)))
    offers = last.where("offer").groupBy("sub_category", "words", "price").agg(F.count(F.lit(1)).alias("n"), F.min("link").alias("link"))

    key = ["sub_category", "words", "price"]
    asked = wanted.select(*key).distinct().withColumn("word", F.explode("words"))
    # A word that no offer has is the rarest of all and meets nothing.
    asked = asked.join(_word_counts(offers), ["sub_category", "word"], "left").groupBy(*key).agg(
        F.min_by("word", F.struct(F.coalesce("n_titles", F.lit(0)), F.col("word"))).alias("word"))
    having = offers.select("sub_category", F.col("words").alias("offered"), F.col("price").alias("cost"), "n", "link", F.explode("words").alias("word"))
    fits = (F.size(F.array_except("words", "offered")) == 0) & F.coalesce(F.col("cost") <= F.col("price"), F.lit(True))
    best = F.min(F.when(F.col("cost").isNotNull(), F.struct("cost", "link")))
    found = asked.join(having, ["sub_category", "word"]).where(fits).groupBy(*key).agg(F.sum("n").alias("n_offers"), best.alias("best"))
    return null_safe_join(wanted.withColumnRenamed("link", "wanted_link"), found, key).select(
        "wanted_link", F.coalesce("n_offers", F.lit(0)).alias("n_offers"), F.col("best.link").alias("best_link"), F.col("best.cost").alias("best_price"))


def _comparable_titles(titles: DataFrame) -> DataFrame:
    """Pairs of titles of a sub-category (each with itself too) that share at least half of the words in
    either, as ``title`` and ``other``. Such titles share one of their rarest words: of ``n`` words, half
    of them and one more. A pair is taken where it shares the first of these, so it is found once."""
    ranked = titles.select("title", "sub_category", F.explode("words").alias("word")).join(_word_counts(titles), ["sub_category", "word"])
    ranked = ranked.groupBy("title", "sub_category").agg(F.array_sort(F.collect_list(F.struct("n_titles", "word")))["word"].alias("words"))

    def rarest(words: str) -> Column:
        return F.slice(words, F.lit(1), F.floor(F.size(words) / 2).cast("int") + 1)

    posted = ranked.select("title", "sub_category", "words", F.explode(rarest("words")).alias("word"))
    pairs = posted.join(posted.select(F.col("title").alias("other"), "sub_category", F.col("words").alias("others"), "word"), ["sub_category", "word"])
    alike = F.size(F.array_intersect("words", "others")) * 3 >= F.size("words") + F.size("others")
    first = F.get(F.array_intersect(rarest("words"), rarest("others")), F.lit(0))
    return pairs.where(alike & (F.col("word") == first)).select("title", "other")


def bargain_listings(texts: DataFrame, min_comparables: int = 5, price_share: float = 0.5) -> DataFrame:
    """Listings that cost at most ``price_share`` of the median of comparable ones: those of the same
    sub-category whose titles share at least half of the words in either.

    Each link counts by its latest sighting; wanted ads and listings without a price are left out. A
    listing is not compared with itself, and needs ``min_comparables`` others."""
    latest = F.max_by(F.struct("sub_category", "name", "price", "tags"), F.struct("seen_at", "sighting_id"))
    offers = texts.where(F.col("link").isNotNull()).groupBy("link").agg(latest.alias("_last")).select("link", "_last.*")
    offers = offers.where((F.col("price") > 0) & ~F.coalesce(F.array_contains("tags", "gesuch"), F.lit(False)))
    offers = offers.select("link", "sub_category", "price", title_words(F.col("name")).alias("words")).where(F.size("words") > 0)
    # From here on a title of a sub-category is known by its hash, so that few rows carry its words.
    offers = materialize(offers.withColumn("title", F.xxhash64("sub_category", "words")))
    priced = offers.groupBy("title", "price").agg(F.count(F.lit(1)).alias("n"))
    pairs = _comparable_titles(offers.select("title", "sub_category", "words").distinct())
    # Shuffled once by title, which serves the sums, their order and the curves.
    prices = pairs.join(priced.withColumnRenamed("title", "other"), "other").select("title", "price", "n").repartition("title")
    prices = prices.groupBy("title", "price").agg(F.sum("n").alias("n"))
    # Per title, the comparable prices in order, each with the number of listings up to it.
    up_to = F.sum("n").over(Window.partitionBy("title").orderBy("price"))
    curves = prices.select("title", "price", "n", up_to.alias("up_to")).groupBy("title").agg(
        F.array_sort(F.collect_list(F.struct("up_to", "price", "n"))).alias("steps"), (F.max("up_to") - 1).alias("n_comparables"))
    own = priced.select("title", "price").join(curves.where(F.col("n_comparables") >= min_comparables), "title")
    # Each price is one of the title's steps. Unfolding it finds that step once, not for every use.
    own = own.select("*", F.explode(F.filter("steps", lambda s: s["price"] == F.col("price"))).alias("own"))

    def at(rank: Column) -> Column:
        # Leaving out the listing itself moves all places from its own on by one.
        moved = rank + (rank > F.col("own.up_to") - F.col("own.n")).cast("long")
        return F.get(F.filter("steps", lambda s: s["up_to"] >= moved), F.lit(0))["price"]

    usual = (at(F.floor((F.col("n_comparables") + 1) / 2)) + at(F.floor(F.col("n_comparables") / 2) + 1)) / 2
    judged = own.select("title", "price", "n_comparables", usual.alias("usual_price"))
    cheap = judged.where(F.col("price") <= price_share * F.col("usual_price"))
    return offers.join(cheap, ["title", "price"]).select("link", "sub_category", "price", "n_comparables", "usual_price")
