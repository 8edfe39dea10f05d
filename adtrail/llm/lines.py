"""Removal of lines that nearly repeat a line elsewhere in the corpus.

All steps are DataFrame expressions:

1. A line's shingles are its runs of twelve characters, from every character on and by the same rule
   for lines of all lengths. Texts are read in UTF-16, where a run is a slice of bytes found without
   walking the line. Their hashes give ten minima per distinct line, two for each of five bands, so
   lines as similar as the threshold share a band in 99 of 100 cases.
2. Lines that share a band are compared with the band's centre by the exact Jaccard similarity of
   their shingles, so a band of many alike lines costs its lines, not its pairs. The centre is the line
   that meets most others in all its bands: of copies with edits, one with few of them.
3. Links become components. Lines of bands that still hold several components are known by their
   differences from the band's centre. Two of them are alike only if they share a shingle that the
   centre lacks, or if the centre's own shingles are enough, which takes a line shorter than the centre.
   Both kinds of pairs are found by joins on such shingles and on sizes, and compared exactly, so
   copies with edits of their own do not meet all of their group.
4. The first line of the first document of each component stays.

Lines are told apart by 64-bit hashes, their shingles by 32-bit ones. Equal lines are one row from the
first aggregation on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.components import components
from adtrail.session import materialize

SHINGLE = 12
BANDS, ROWS = 5, 2
#: Bytes of a character in UTF-16; the few that take two such units count as two.
WIDTH = 2
#: Lines of a centre from which on each is first compared with one likely partner, and shingles are
#: counted in several parts.
CHUNK = 64
#: Most lines whose ids or places are broadcast (8 bytes each); more are shuffled.
BROADCAST_LINES = 1_000_000


def _starts(code: Column) -> Column:
    """Where the shingles of a line in UTF-16 start. A line of fewer characters is one shingle."""
    last = F.greatest(F.octet_length(code) - SHINGLE * WIDTH, F.lit(0)) + 1
    return F.sequence(F.lit(1), last, F.lit(WIDTH))


def _shingle(code: Column, start: Column) -> Column:
    return F.hash(F.substring(code, start, F.lit(SHINGLE * WIDTH)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(content: Column) -> Column:
    """The set of a line's shingles, as an array of hashes."""
    return F.array_distinct(_once(F.encode(content, "UTF-16BE"), lambda code: F.transform(_starts(code), lambda i: _shingle(code, i))))


def _bands(lines: DataFrame) -> DataFrame:
    """Each distinct line's MinHash bands: ``line`` (its hash), ``b0`` and so on."""
    coded = lines.select("line", F.encode("content", "UTF-16BE").alias("code"))
    starts = coded.select("line", "code", F.explode(_starts(F.col("code"))).alias("start"))
    hashed = starts.select("line", _shingle(F.col("code"), F.col("start")).alias("h"))
    # Exclusive or with a constant reorders the hashes; each constant gives another minimum.
    masks = [F.hash(F.lit(i)) for i in range(BANDS * ROWS)]
    minima = hashed.groupBy("line").agg(*(F.min(F.col("h").bitwiseXOR(m)).alias(f"m{i}") for i, m in enumerate(masks)))
    return minima.select("line", *(F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))).alias(f"b{b}") for b in range(BANDS)))


def _reaches(common: Column, sizes: Column, similarity: float) -> Column:
    """Whether two sets that hold ``sizes`` elements in all and share ``common`` of them have a Jaccard
    similarity of ``similarity`` (to four decimals)."""
    part, whole = round(similarity * 10_000), 10_000
    return common * (whole + part) >= sizes * part


def _few(table: DataFrame) -> DataFrame:
    """A materialized table of ids, broadcast in joins if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_LINES else table


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component of each line by ``links`` (``label``; the line itself if it has none)."""
    found = components(links).select(F.col("node").alias("line"), "component")
    return members.join(found, "line", "left").select("band", "line", F.coalesce("component", "line").alias("label"))


def _with_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of ``line`` and ``centre`` with the shingles of both, ``sets.own`` and ``sets.other``."""
    pairs = pairs.join(texts, "line").join(texts.select(F.col("line").alias("centre"), F.col("content").alias("other")), "centre")
    sets = F.struct(_shingles(F.col("content")).alias("own"), _shingles(F.col("other")).alias("other")).alias("sets")
    # Unfolding an array of one value keeps later steps from making the sets again for each use.
    kept = [c for c in pairs.columns if c not in ("content", "other")]
    return pairs.select(*kept, sets).select(*kept, F.explode(F.array("sets")).alias("sets"))


def _same_lines() -> Column:
    """A checksum of a group's lines."""
    return F.struct(F.count("*"), F.bit_xor("line"), F.bit_xor(F.xxhash64("line"))).alias("ids")


def _differences(members: DataFrame, texts: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """The lines of bands that ``links`` leave in several components, each with what tells it from its
    band's ``centre``, the line with most links: the shingles that it has ``more`` and ``less``."""
    met = links.groupBy(F.col("a").alias("line")).agg(F.count("*").alias("met"))
    rows = _labelled(members, links).join(met, "line", "left")
    top = F.max(F.struct(F.coalesce("met", F.lit(0)).alias("met"), "line", "label")).alias("top")
    bands = rows.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), _same_lines(), top).where("low < high")
    # Alike lines often share several bands; of bands with the same lines, one is compared.
    bands = bands.groupBy("ids").agg(F.min(F.struct("band", "top")).alias("one")).select("one.band", "one.top")
    pairs = rows.join(bands, "band").select("line", "label", F.col("top.line").alias("centre"), F.col("top.label").alias("centre_label"))
    compared = _with_sets(pairs.where("line <> centre").distinct(), texts).select(
        "centre", "line", "label", "centre_label", F.size("sets.own").alias("size"), F.size("sets.other").alias("centre_size"),
        F.array_except("sets.own", "sets.other").alias("more"), F.array_except("sets.other", "sets.own").alias("less"))
    compared = compared.withColumn("inside", F.col("size") - F.size("more"))
    alike = _reaches(F.col("inside"), F.col("size") + F.col("centre_size"), similarity)
    compared = compared.withColumn("alike", alike).withColumn("label", F.when(F.col("alike"), F.col("centre_label")).otherwise(F.col("label")))
    return materialize(compared.drop("centre_size"))


def _held(lines: DataFrame, similarity: float) -> DataFrame:
    """The shingles by which lines of different labels can be found alike: ``key``, and ``a``, a line that
    holds it beyond its centre's.

    A line has few shingles that a line alike to it lacks. Of its shingles beyond the centre's, in any
    order, one of the first few is therefore shared; those that fewest lines hold come first."""
    # Shingles travel in arrays, those of a large group in several parts, and unfold where they are counted.
    parts = F.least(F.ceil(F.col("n") / CHUNK), F.lit(CHUNK)).cast("int")
    split = lines.select("centre", "line", "label", "more", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    split = split.select("centre", "part", "line", "label", F.filter("more", lambda x: F.pmod(x, F.col("parts")) == F.col("part")).alias("more"))
    each = split.repartition("centre", "part").select("centre", "part", "line", "label", F.explode("more").alias("shingle"))
    holders = Window.partitionBy("centre", "part", "shingle")
    each = each.select("*", F.count("*").over(holders).alias("n"), F.min("label").over(holders).alias("low"), F.max("label").over(holders).alias("high"))
    one = F.struct("n", F.xxhash64("centre", "shingle").alias("key"), "shingle")
    held = each.where("low < high").groupBy("centre", "line").agg(F.array_sort(F.collect_list(one)).alias("held"))
    held = lines.join(held, ["centre", "line"])
    # Shingles that no line of another label holds come before all others.
    alone = F.size("more") - F.size("held")
    few = F.greatest(F.col("size") - F.ceil(F.col("size") * F.lit(round(similarity * 10_000)) / 10_000) + 1 - alone, F.lit(0)).cast("int")
    keys = held.select("centre", "line", "label", "size", "inside", "more", alone.alias("alone"), F.posexplode(F.slice("held", F.lit(1), few)).alias("place", "one"))
    keys = keys.select("centre", "line", "label", "size", "inside", "one.key", F.array_position("more", F.col("one.shingle")).alias("at"), (F.col("alone") + F.col("place")).alias("before"))
    # The shingle before it in the line, if that is one of the first few as well.
    last = F.lag(F.struct("at", "key", "before")).over(Window.partitionBy("centre", "line").orderBy("at"))
    last = F.when(last["at"] == F.col("at") - 1, last)
    return materialize(keys.select("key", "centre", F.struct("line", "label", "size", "inside", "before", last["key"].alias("last"), last["before"].alias("last_before")).alias("a")))


def _likeliest(keys: DataFrame) -> DataFrame:
    """For each line one of another label: of the lines nearest to the centre that hold one of its
    shingles, the one that is so for most."""
    nearest = keys.groupBy("key").agg(F.max(F.struct(F.col("a.inside") - F.col("a.size"), "a.line", "a.label")).alias("b"))
    pairs = keys.join(nearest, "key").where("a.label <> b.label").groupBy("centre", "a.line", F.col("b.line").alias("b")).agg(F.count("*").alias("n"))
    return pairs.groupBy("centre", F.col("line").alias("a")).agg(F.max(F.struct("n", "b")).alias("top")).select("centre", "a", "top.b")


def _sharing(keys: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines of different labels that share one of their ``keys`` and may be alike."""
    pairs = keys.join(keys.select("key", F.col("a").alias("b")), "key").where("a.label < b.label")

    def may(before: str) -> Column:
        lacks = lambda x, y: F.col(f"{x}.{before}") + F.greatest(F.col(f"{x}.inside") - F.col(f"{y}.inside"), F.lit(0))
        sizes = F.col("a.size") + F.col("b.size")
        return _reaches(F.col("a.size") - lacks("a", "b"), sizes, similarity) & _reaches(F.col("b.size") - lacks("b", "a"), sizes, similarity)

    # An edit makes a run of shingles; the first that two lines share is enough.
    again = F.coalesce((F.col("a.last") == F.col("b.last")) & may("last_before"), F.lit(False))
    return pairs.where(may("before") & ~again).select("centre", F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b"))


def _inside(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs of lines of different labels that may be alike by shingles of their centre alone.

    One of them is not alike to the centre. What it shares with the centre is enough only for lines
    shorter than that, up to ``longest`` shingles."""
    part, whole = round(similarity * 10_000), 10_000
    step = lambda size: F.floor(F.log(size) * 50)
    lines = lines.select("centre", "centre_label", "line", "label", "size", F.floor(F.col("inside") * (whole + part) / part - F.col("size")).alias("longest"))
    shortest = F.ceil(F.col("size") * part / whole)
    unlike = lines.where((F.col("label") != F.col("centre_label")) & (F.col("longest") >= shortest))
    unlike = unlike.select("centre", F.col("line").alias("a"), F.col("label").alias("other"), F.col("size").alias("other_size"), F.col("longest").alias("other_longest"),
                           F.explode(F.sequence(step(shortest), step(F.col("longest")))).alias("step"))
    pairs = lines.withColumn("step", step(F.col("size"))).join(unlike, ["centre", "step"])
    pairs = pairs.where("label <> other AND size <= other_longest AND other_size <= longest")
    return pairs.select("centre", F.least("a", "line").alias("a"), F.greatest("a", "line").alias("b"))


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` of lines of a centre that are alike, with the labels of both."""
    for end in ("a", "b"):
        own = F.struct("label", "size", "more", "less").alias(f"{end}_has")
        pairs = pairs.join(lines.select("centre", F.col("line").alias(end), own), ["centre", end])
    # Two lines differ where their differences from the centre do.
    both = F.size(F.array_intersect("a_has.more", "b_has.more")) + F.size(F.array_intersect("a_has.less", "b_has.less"))
    apart = F.size("a_has.more") + F.size("a_has.less") + F.size("b_has.more") + F.size("b_has.less") - 2 * both
    sizes = F.col("a_has.size") + F.col("b_has.size")
    alike = pairs.where(_reaches((sizes - apart) / 2, sizes, similarity))
    return materialize(alike.select("a", "b", F.col("a_has.label").alias("a_label"), F.col("b_has.label").alias("b_label")))


def _within_bands(members: DataFrame, texts: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``links`` and those that they lack to connect all alike lines that share a band, of rows with
    ``band`` and ``line`` and of each line's ``content``."""
    lines = _differences(members, texts, links, similarity)
    links = links.union(lines.where("alike").select("centre", "line"))
    centres = lines.groupBy("centre").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    lines = materialize(lines.join(centres.select("centre", "n"), "centre"))
    keys = _held(lines, similarity)
    # In large groups most lines are linked by one comparison each, which leaves few pairs of labels.
    large = lines.where(F.col("n") > CHUNK).select("centre").distinct()
    found = _alike(_likeliest(keys.join(large, "centre")), lines, similarity)
    links = links.union(found.select("a", "b"))
    joined = _few(components(found.select(F.col("a_label").alias("a"), F.col("b_label").alias("b"))))
    renamed = lambda rows, label: rows.join(joined.select(F.col("node").alias(label), "component"), label, "left").withColumn(label, F.coalesce("component", label)).drop("component")
    lines = renamed(renamed(lines, "label"), "centre_label")
    keys = renamed(keys.withColumn("label", F.col("a.label")), "label").withColumn("a", F.col("a").withField("label", F.col("label"))).drop("label")
    found = _alike(_sharing(keys, similarity).union(_inside(lines, similarity)).distinct(), lines, similarity)
    return links.union(found.select("a", "b"))


def similar_lines(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links that connect all similar lines, as ``a`` and ``b``, of rows with ``line`` (a hash) and
    ``content``."""
    bands = materialize(_bands(lines))
    members = bands.select("line", F.explode(F.array(*(f"b{b}" for b in range(BANDS)))).alias("band"))
    # All by partial aggregates: no task has to hold a band of many lines.
    shared = materialize(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = materialize(members.join(_few(shared), "band"))
    weights = members.groupBy("line").agg(F.sum("n").alias("weight"))
    centres = members.join(weights, "line").groupBy("band").agg(F.max(F.struct("weight", "line")).alias("top"))
    members = materialize(members.join(centres.select("band", F.col("top.line").alias("centre")), "band"))
    wanted = _few(materialize(members.select("line").distinct()))
    texts = materialize(lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.first("content").alias("content")))
    pairs = _with_sets(members.where("line <> centre").select("centre", "line").distinct(), texts)
    common, sizes = F.size(F.array_intersect("sets.own", "sets.other")), F.size("sets.own") + F.size("sets.other")
    links = materialize(pairs.where(_reaches(common, sizes, similarity)).select(F.col("centre").alias("a"), F.col("line").alias("b")))
    # Bands of two lines are done.
    return _within_bands(members.where("n > 2").select("band", "line"), texts, links, similarity)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every group of similar lines reduced to its first line, by ``doc_id`` and place;
    adds ``n_lines`` and ``n_dropped`` (columns of these names are replaced).

    Lines end at line feeds. Blank lines stay. A text of which nothing stays becomes empty; null
    texts stay null. Rows with a null ``doc_id`` are returned as they are. Rows that share a
    ``doc_id`` lose the same places.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("doc_id", F.col("doc_id").cast("long"))
    split = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "content"))
    lines = split.where(F.trim("content") != "").select("doc_id", "place", "content", F.xxhash64("content").alias("line"))
    grouped = components(similar_lines(lines, similarity)).withColumnRenamed("node", "line")
    placed = lines.drop("content").join(_few(grouped), "line", "left").select("doc_id", "place", F.coalesce("component", "line").alias("group"))
    placed = materialize(placed)
    # The first line of a group, by partial aggregates: its document, then its place there. Most
    # lines are alone in their group and go no further.
    first = placed.groupBy("group").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = placed.join(first, "group").groupBy("group", "doc_id", "keeper").agg(F.min("place").alias("place"), F.collect_list("place").alias("places"))
    kept = F.when(F.col("doc_id") == F.col("keeper"), F.array("place")).otherwise(F.array().cast("array<int>"))
    gone = repeated.select("doc_id", F.explode(F.array_except("places", kept)).alias("gone"))
    dropped = materialize(gone.groupBy("doc_id").agg(F.collect_list("gone").alias("gone")))
    if (dropped.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_LINES:
        dropped = F.broadcast(dropped)

    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    joined = _once(F.split("text", "\n"), lambda parts: F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(joined)
    # Other columns travel as one, so that no name of theirs clashes.
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row")).join(dropped, "doc_id", "left")
    cleaned = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.select(*cleaned, F.coalesce(n_lines, F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
