"""Corpus operators against the tokenizer libraries and brute-force versions. All texts are made
up for the tests."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import (
    bpe, fingerprints, id_files, lines, neighbours, ngram_join, packing, quality, textblocks, token_counts, toxicity, varbytes)
from adtrail.llm.components import components
from adtrail.llm.vocab import tokenizer_file

ODD = ["a", "the", " the", "s", "re", "'", " ", "  ", "\n", "\t", "é", "ß", "漢", "😀", "\xa0", "1", "-", "!", "<s>", "▁", "ation",
       "<|endoftext|>", "Σ", "İ", "̈"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    out = {i: "".join(draw.choice(ODD) for _ in range(draw.randint(0, 30))) if i % 9 else None for i in range(400)}
    return out | {400: "the cat's " * 3000, 401: out[1], 402: ""}


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, size string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_bpe_round_trip(docs, texts):
    import tiktoken

    from adtrail.llm.vocab import read_ranks

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    encoded = bpe.encode(docs, ranks)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, ranks).collect()} == {i: (t or "").encode() for i, t in texts.items()}


def test_token_counts(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in texts.items()}


def test_packing_places_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, limits=packing.Limits(tokens=256, segments=8, loss_tokens=200)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        ids, at = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        size = sum(r.length for r in rows)
        assert size & (size - 1) == 0 and size <= 256 and len(rows) <= 8 and sum(r.loss_tokens for r in rows) <= 200
        assert sorted(r.offset for r in rows) == np.cumsum([0, *(r.length for r in sorted(rows, key=lambda r: r.offset))])[:-1].tolist()


def test_packing_counts_loss_from_the_answer_on(spark):
    examples = spark.createDataFrame([(1, [5] * 30, 20), (2, [6] * 10, None), (3, None, 0)], "doc_id long, ids array<int>, loss_from int")
    rows = packing.pack(examples.coalesce(1), packing.Limits(tokens=64)).collect()
    loss = collections.Counter()
    for r in rows:
        loss[r.doc_id] += r.loss_tokens
    assert loss == {1: 10, 2: 10}


def test_id_files_read_back_in_order(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library, at = Tokenizer.from_file(path), 0
    id_files.write_ids(docs, path, f"{scratch}/ids", 1)
    found = {r.doc_id: r for r in id_files.read_ids(spark, f"{scratch}/ids").collect()}
    for i, text in sorted(texts.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_variable_bytes():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert varbytes.unpack(*varbytes.pack(values), len(values)).tolist() == values.tolist()
    assert varbytes.pack(np.empty(0, np.uint32)) == (b"", b"")


def _labelled(spark):
    """Made-up sentences; toxic ones hold an insult, junk ones symbols after each word."""
    draw, rows = random.Random(3), []
    for i in range(600):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(20, 60))]
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        words[::10] = ["numbskull" if toxic else "neighbour"] * len(words[::10])
        rows.append((i, " ".join(w if good else w + "$$#" for w in words), "en", f"s{i % 5}", good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, toxic int")


def test_classifiers_tell_held_out_texts(spark):
    rows = _labelled(spark)
    docs, labels, held = rows.drop("quality", "toxic"), rows.select("doc_id", "quality", "toxic"), F.col("doc_id") % 5 == 0
    model = toxicity.fit(docs, labels, ~held)
    scored = toxicity.score(docs, model).join(labels, "doc_id").where(held).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95
    misspelt = spark.createDataFrame([(1, "what a numbskul he is"), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(misspelt, model).collect()}
    assert scores[1] > 0.5 and scores[2] == scores[3]
    scored = quality.score(docs, quality.fit(docs, labels, ~held)).join(labels, "doc_id").where(held).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in scored]) > 0.95


def test_neighbours_recall(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "embeddings.parquet"))
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    odd = spark.createDataFrame([(10**6, None), (10**6 + 20, [0.0] * 64), (10**6 + 40, [float("nan")] * 64)], "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table.select("vec_id", "embedding").union(odd), F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(rows[r.query_id] @ rows[r.vec_id])
        found[r.query_id].append(r.vec_id)
    best = {q: sorted((i for i in rows if i != q), key=lambda i: (-(rows[q] @ rows[i]), i))[:10] for q in rows if q % 20 == 0}
    assert np.mean([len(set(best[q]) & set(found[q])) / 10 for q in best]) >= 0.9


def test_fingerprints_of_edited_texts(docs, texts):
    rows, order = {r.doc_id: r for r in fingerprints.against_edits(docs).collect()}, sorted(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[following] or ""
        assert rows[i].edited_text == text[:len(text) - len(text) // 4] + other[:len(text) // 4]
    assert rows[1].fingerprint == rows[401].fingerprint and rows[402].fingerprint == ""


def _block(texts):
    return next(textblocks.blocks(iter([pa.record_batch([pa.array(texts)], ["text"])])))


def test_fingerprints_of_texts_without_common_words():
    draw = random.Random(10)
    texts = [" ".join("".join(draw.choice("bcdfgk") for _ in range(5)) for _ in range(80)) for _ in range(20)]
    found = fingerprints.signatures(_block([t for text in texts for t in (text, "other start " + text, text[:360] + texts[0][:120])]))
    assert min(map(len, found)) > 5
    assert all(fingerprints.likeness(a, b) > 0.7 and fingerprints.likeness(a, c) > 0.3 for a, b, c in zip(found[::3], found[1::3], found[2::3]))
    plain, marked = fingerprints.signatures(_block(["the big dog and the old cat", "the&&& big dog and (the, old cat"]))
    assert plain.tolist() == marked.tolist()


def test_quality_sees_repeated_words():
    # Made-up texts of the same words; junk ones say a few of them again and again.
    draw, rows = random.Random(11), []
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    for i in range(600):
        own = words if i % 2 else draw.sample(words, 12)
        rows.append((" ".join(draw.choice(own) for _ in range(60)), i % 2))
    features, good = quality.content_features(_block([t for t, _ in rows])), np.array([g for _, g in rows], float)
    weights = quality._logistic(features[:400], good[:400])
    assert np.mean((quality._with_bias(features[400:]) @ weights > 0) == good[400:]) > 0.95


def _find(root, x):
    while root[x] != x:
        x = root[x]
    return x


@pytest.mark.parametrize("tile", [1500, 20])
def test_ngram_groups(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_NODES", tile)
    draw, made = random.Random(2), []
    for _ in range(40):
        base = [f"w{draw.randrange(300)}" for _ in range(draw.choice([1, 2, 3, 5, 30, 60, 200]))]
        for _ in range(draw.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(300)}"
            made.append(" ".join(words))
    made += [None, "", " \n", "A b C", "a B c", "A b", "a b", "É é", "é é"]
    sets = []
    for text in made:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    root = list(range(len(made)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if y and 100 * len(x & y) >= 90 * len(x | y):
                p, q = _find(root, a), _find(root, b)
                root[max(p, q)] = min(p, q)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, ngram_join.Rule(3, 90)).collect()}
    assert found == {i: (len(s), _find(root, i)) for i, s in enumerate(sets)}


def test_near_duplicates_by_fingerprint(spark):
    draw, made = random.Random(12), [None, ""]
    for _ in range(15):
        base = [draw.choice(["the", "of", *(f"w{i}" for i in range(200))]) if i % 4 else "the" for i in range(120)]
        for edits in range(6):
            made.append(" ".join([*base[edits * 4:], *(f"w{draw.randrange(200)}" for _ in range(edits))]))
    sets, root = [set(found.tolist()) for found in fingerprints.signatures(_block(made))], list(range(len(made)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if y and 100 * len(x & y) >= 90 * len(x | y):
                p, q = _find(root, a), _find(root, b)
                root[max(p, q)] = min(p, q)
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in fingerprints.near_duplicates(docs, 90).collect()}
    assert found == {i: _find(root, i) for i in range(len(made))} and 15 < len(set(found.values())) < len(made)


def test_repeated_rows_are_kept_once(spark):
    rows = [("x", 1, "one text of five words"), ("x", 1, "one text of five words"), ("x", 1, "another text under this id"),
            ("x", 2, "one text of five words"), ("x", 3, None), ("x", None, "no id"), ("x", None, "no id")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter([rows[0], rows[2], *rows[4:]])


def test_repeated_lines(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8)))
    line = lambda: " ".join(word() for _ in range(30))
    first, second = line(), line()
    near = first.rsplit(" ", 1)[0] + " changed"
    other = line()
    rows = [(1, f"{first}\n\n{other}", "a"), (2, f"{near}\n\n{second}\n{second}", "b"), (3, first, "c"), (4, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    found = {r.doc_id: (r.text, r.gone, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], "a", 0), 2: (f"\n{second}", "b", 2), 3: ("", "c", 1), 4: (None, "d", 0), 5: ("", "e", 0)}


@pytest.mark.parametrize("chunk", [64, 4])
def test_chains_of_lines_in_a_band_stay_whole(spark, monkeypatch, chunk):
    monkeypatch.setattr(lines, "CHUNK", chunk)
    # In each band, neighbours in a shuffled order share 9 of their 10 shingles and no others are alike.
    draw, rows, chains = random.Random(8), [], []
    for band in range(12):
        chain = draw.sample(range(100 * band, 100 * band + 100), 4 + band)
        chains.append(set(chain))
        rows += [(band, line, "".join(chr(0x4E00 + 200 * band + i + j) for j in range(21))) for i, line in enumerate(chain)]
    table = spark.createDataFrame(rows, "band long, line long, content string")
    none = spark.createDataFrame([], "a long, b long")
    links = lines._within_bands(table.select("band", "line"), table.select("line", "content"), none, 0.8)
    found = collections.defaultdict(set)
    for r in components(links).collect():
        found[r.component].add(r.node)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, chains))


def test_edited_copies_are_compared_with_their_origin(spark, monkeypatch):
    monkeypatch.setattr(lines, "_within_bands", lambda members, texts, links, similarity: links)
    draw = random.Random(3)
    base = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(300))
    # Each copy is alike to the base, but no two copies are alike.
    made = [base]
    for i in range(12):
        a, b = 12 + 11 * i, 156 + 11 * i
        made.append(base[:a] + "#" + base[a + 1:b] + "#" + base[b + 1:])
    table = spark.createDataFrame([(line,) for line in made], "content string").withColumn("line", F.xxhash64("content"))
    assert lines.similar_lines(table).select("a", "b").distinct().count() >= 11


def test_lines_without_spaces(spark):
    draw = random.Random(6)
    start, rest = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(20)), lambda: "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(200))
    base = start + rest()
    address = "https://example.org/" + "a" * 20
    made = [base, start + rest(), base[1:], address + "/first/of/many/pages", address + "/another/story/entirely"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert {r.doc_id: r.n_dropped for r in lines.drop_repeated_lines(docs).collect()} == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


def test_lines_alike_but_for_a_few_characters(spark):
    draw = random.Random(9)
    code = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(200))
    thai = "".join(chr(draw.randrange(0x0E01, 0x0E2F)) for _ in range(200))
    words = ["".join(draw.choice("abcdefgh") for _ in range(8)) for _ in range(14)]
    short = " ".join(words)
    made = [code, code[:5] + "x" + code[5:], thai, thai[:5] + thai[2] + thai[5:], short, short[:-8] + "x" + short[-7:], short[:50]]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert [r.n_dropped for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 0, 1, 0, 1, 0]


def _runs(text):
    """The runs of twelve characters of a line."""
    return {text[i:i + 12] for i in range(max(len(text) - 11, 1))}


def test_repeated_lines_against_all_pairs(spark):
    """Lines of 20 to 500 characters with up to a few edits each, compared in all pairs."""
    draw = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz" + " " * 5 + "éßж漢"
    made = []
    for _ in range(150):
        line = "".join(draw.choice(letters) for _ in range(draw.randint(20, 500))).strip()
        for _ in range(draw.randint(1, 5)):
            made.append(line)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(line))
                line = line[:at] + draw.choice("xyz") * draw.randint(0, 2) + line[at + draw.randint(0, 2):]
    draw.shuffle(made)
    sets, parent = [_runs(line) for line in made], list(range(len(made)))
    pairs = [(i, j) for j in range(len(made)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    for i, j in pairs:
        a, b = sorted((_find(parent, i), _find(parent, j)))
        parent[b] = a
    table = spark.createDataFrame(list(enumerate(made)), "place long, content string").withColumn("line", F.xxhash64("content"))
    ids = {r.place: r.line for r in table.collect()}
    group = {r.node: r.component for r in components(lines.similar_lines(table)).collect()}
    joined = [group.get(ids[i], ids[i]) == group.get(ids[j], ids[j]) for i, j in pairs]
    assert len(pairs) > 100 and sum(joined) >= 0.97 * len(pairs)
    whole = collections.defaultdict(set)
    for i in range(len(made)):
        whole[group.get(ids[i], ids[i])].add(_find(parent, i))
    assert all(len(roots) == 1 for roots in whole.values())


def test_edited_copies_meet_few_of_their_group(spark, monkeypatch):
    """Copies of one line, each with five changes of its own, are compared with few others."""
    compared, alike = [], lines._alike
    monkeypatch.setattr(lines, "_alike", lambda pairs, *rest: compared.append(pairs.count()) or alike(pairs, *rest))
    draw = random.Random(5)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(400)]
    made = [base]
    for _ in range(200):
        copy = base.copy()
        for at in draw.sample(range(20, 380, 15), 5):
            copy[at] = chr(draw.randrange(0x4E00, 0x9000))
        made.append(copy)
    rows = [(0, i, "".join(copy)) for i, copy in enumerate(made)]
    table = spark.createDataFrame(rows, "band long, line long, content string")
    # The first line is the centre, as it has a link.
    links = spark.createDataFrame([(0, 0)], "a long, b long")
    found = lines._within_bands(table.select("band", "line"), table.select("line", "content"), links, 0.8)
    sets = [_runs(content) for _, _, content in rows]
    pairs = {(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    group, parent = {r.node: r.component for r in components(found).collect()}, list(range(len(sets)))
    for i, j in pairs:
        a, b = sorted((_find(parent, i), _find(parent, j)))
        parent[b] = a
    assert all(group.get(i, i) == _find(parent, i) for i in range(len(sets)))
    assert sum(compared) < 5 * len(made)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert ngram_join.similar_groups(docs).count() == 0
    assert lines.drop_repeated_lines(docs).count() == 0
    assert fingerprints.against_edits(docs).count() == 0
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 0
    assert quality.score(docs, quality.fit(docs, labels)).count() == 0


def test_hash_tables_grow_and_are_kept_once():
    raw = np.random.default_rng(1).integers(0, 256, 3_000_000, np.uint8)
    whole = textblocks.SliceHashes(raw)(np.array([100]), np.array([900]))
    for size in (1_000, 2_500_000, 40, 1_048_576):
        assert textblocks.SliceHashes(raw[:size])(np.array([0]), np.array([1])) == textblocks.SliceHashes(raw[:1])(np.array([0]), np.array([1]))
    assert textblocks.SliceHashes(raw[100:900])(np.array([0]), np.array([800])) == whole
    assert len(textblocks._powers) == 2 and len(textblocks._powers[0]) < 4_500_000


def test_large_group_of_near_copies_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_NODES", 40)
    draw = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(300):
        # Each copy has one word of its own; two of them share 113 of 123 three-word shingles or more.
        own = base.copy()
        own[draw.randrange(120)] = f"own{i}"
        texts[i] = " ".join(own)
    texts |= {i: " ".join(draw.choices(base, k=120)) for i in range(300, 600)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, ngram_join.Rule(3, 90)).collect()}
    assert {found[i] for i in range(300)} == {0}
    assert all(found[i] == i for i in range(300, 600))


def test_bins_keep_every_linked_pair():
    draw = np.random.default_rng(4)
    base = np.unique(draw.integers(0, 1 << 63, 400, np.uint64))
    sets = [np.unique(np.concatenate([base[n:], draw.integers(0, 1 << 63, n, np.uint64)])) for n in range(0, 60, 3)] + [base[:5], base[:5]]
    rule, size, side = ngram_join.Rule(3, 90), np.array([len(s) for s in sets]), np.zeros(len(sets), int)
    linked = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 10 * len(np.intersect1d(a, b)) >= 9 * len(np.union1d(a, b))}
    hopeful = ngram_join.may_link(size, ngram_join._bins(sets).astype(np.int32), side, False, rule)
    assert linked <= set(np.flatnonzero(hopeful).tolist())
