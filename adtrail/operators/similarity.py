"""Content similarity between listings: near-duplicate texts and repost clusters.

Near duplicates use MinHash locality-sensitive hashing in built-in expressions: each text's
three-word shingles are hashed once, ``n_hashes`` minimum hashes are taken by one aggregate
over the shingles, and texts sharing a band of ``rows_per_band`` minimums become candidates. Exact
Jaccard similarity is then computed for candidates only. Identical texts are collapsed
first, so a text copied many times is hashed and compared once.

Repost clusters are connected components, found by iterative minimum-label propagation over
(key, link) memberships: every link joins its key groups through the group's minimum label,
so no pairs are enumerated within a group. Each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import materialize


def _earliest_per_link(listings: DataFrame, cols: list) -> DataFrame:
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (
        listings.where(F.col("link").isNotNull())
        .groupBy("link").agg(F.min_by(F.struct(*cols), order).alias("_e"))
        .select("link", *[F.col(f"_e.{c}").alias(c) for c in cols])
    )


def shingles(text: F.Column, size: int = 3) -> F.Column:
    """Distinct runs of ``size`` words of the lower-cased text split on Unicode white space;
    a text with fewer words is one shingle.

    One regular-expression pass in the JVM: after white space is collapsed to single blanks,
    each match consumes one word and captures it with the next ``size - 1`` words through a
    lookahead. Consuming the word means no match starts inside a word (nor between the two
    halves of a surrogate pair, such as an emoji)."""
    norm = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?U)\s+", " "), r"^ | $", "")
    window = " ".join([r"\S+"] * size)
    runs = F.regexp_extract_all(norm, F.lit(rf"(?U)(?=({window}))\S+"), 1)
    return F.array_distinct(F.when(F.size(runs) == 0, F.array(norm)).otherwise(runs))


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_listings(listings: DataFrame, threshold: float = 0.8, n_hashes: int = 100,
                            rows_per_band: int = 5) -> DataFrame:
    """Pairs of links in the same sub-category whose first texts (name and description)
    have shingle Jaccard similarity at least ``threshold``, with the exact similarity.
    With 20 bands of 5 rows a pair at 0.8 is a candidate with probability above 0.999."""
    docs = _earliest_per_link(listings, ["name", "description", "sub_category"]).select(
        "link", "sub_category",
        shingles(F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit("")))).alias("sh"),
    )
    docs = docs.withColumn("text_id", F.xxhash64(F.array_sort("sh")))
    texts = docs.groupBy("sub_category", "text_id").agg(F.first("sh").alias("sh"))
    # The minimum hashes are aggregates over one row per shingle, so all of them are computed
    # in one code-generated pass; ``texts`` is already partitioned by its key, so the
    # aggregation needs no further shuffle.
    hashed = texts.select("sub_category", "text_id", F.explode("sh").alias("_s")).select(
        "sub_category", "text_id", F.xxhash64("_s").alias("_h"))
    mins = hashed.groupBy("sub_category", "text_id").agg(
        *[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(n_hashes)])
    n_bands = n_hashes // rows_per_band
    bands = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"_m{i}") for i in range(b * rows_per_band, (b + 1) * rows_per_band)]).alias("sig"))
        for b in range(n_bands)
    ])
    buckets = mins.select("sub_category", "text_id", F.explode(bands).alias("b")).select(
        "sub_category", "text_id", "b.band", "b.sig")
    left = buckets.alias("l")
    right = buckets.alias("r")
    cand = (
        left.join(right, ["sub_category", "band", "sig"])
        .where(F.col("l.text_id") < F.col("r.text_id"))
        .select("sub_category", F.col("l.text_id").alias("ta"), F.col("r.text_id").alias("tb"))
        .distinct()
    )
    t = texts.select("sub_category", "text_id", "sh")
    scored = (
        cand.join(t.withColumnRenamed("text_id", "ta").withColumnRenamed("sh", "sa"), ["sub_category", "ta"])
        .join(t.withColumnRenamed("text_id", "tb").withColumnRenamed("sh", "sb"), ["sub_category", "tb"])
        .withColumn("similarity", jaccard(F.col("sa"), F.col("sb")))
        .where(F.col("similarity") >= threshold)
        .select("sub_category", "ta", "tb", "similarity")
    )
    same_text = docs.groupBy("sub_category", "text_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("sub_category", F.col("text_id").alias("ta"), F.col("text_id").alias("tb"), F.lit(1.0).alias("similarity"))
    text_pairs = scored.unionByName(same_text)
    links = docs.select("sub_category", "text_id", "link")
    a = links.withColumnRenamed("text_id", "ta").withColumnRenamed("link", "la")
    b = links.withColumnRenamed("text_id", "tb").withColumnRenamed("link", "lb")
    pairs = text_pairs.join(a, ["sub_category", "ta"]).join(b, ["sub_category", "tb"]).where(
        F.col("la") != F.col("lb"))
    return pairs.select(
        F.least("la", "lb").alias("link_a"), F.greatest("la", "lb").alias("link_b"),
        "sub_category", F.col("similarity").cast("double").alias("similarity"),
    ).distinct()


def _memberships(listings: DataFrame) -> DataFrame:
    rows = listings.where(F.col("link").isNotNull())
    k1 = rows.where(F.col("name").isNotNull() & F.col("postal_code").isNotNull()
                    & F.col("sub_category").isNotNull()).select(
        F.xxhash64(F.lit("nps"), "name", "postal_code", "sub_category").alias("_k0"),
        F.concat_ws("\u0001", F.lit("nps"), "name", "postal_code", "sub_category").alias("key"), "link")
    k2 = rows.where(F.col("description").isNotNull() & (F.length("description") >= 20)
                    & F.col("postal_code").isNotNull()).select(
        F.xxhash64(F.lit("dp"), "description", "postal_code").alias("_k0"),
        F.concat_ws("\u0001", F.lit("dp"), "description", "postal_code").alias("key"), "link")
    return k1.unionByName(k2).select(F.sha2("key", 256).alias("key"), "link").distinct()


def repost_clusters(listings: DataFrame) -> DataFrame:
    """Connected components of links joined by equal (name, postal code, sub-category) or
    equal (description of 20+ characters, postal code). ``cluster_id`` is the component's
    smallest link."""
    members = materialize(_memberships(listings))
    nodes = listings.where(F.col("link").isNotNull()).select("link").distinct()
    labels = materialize(nodes.withColumn("label", F.col("link")))
    while True:
        group_min = members.join(labels, "link").groupBy("key").agg(F.min("label").alias("g"))
        proposals = members.join(group_min, "key").groupBy("link").agg(F.min("g").alias("p"))
        updated = labels.join(proposals, "link", "left").select(
            "link", F.least("label", F.coalesce("p", "label")).alias("new"), "label")
        # Pointer jumping: adopt the label of the current label, halving chain lengths.
        jumped = updated.alias("u").join(
            labels.select(F.col("link").alias("l2"), F.col("label").alias("lab2")).alias("j"),
            F.col("u.new") == F.col("j.l2"), "left",
        ).select("link", F.least("new", F.coalesce("lab2", "new")).alias("new"), "label")
        step = materialize(jumped.select("link", F.col("new").alias("label"), (F.col("new") != F.col("label")).alias("moved")))
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("link", F.col("label").alias("cluster_id"), "cluster_size")
