"""Quality scores from two views of a document, trained on each other.

One classifier sees the text: how often each character and word occurs in it, how long words are,
and how much of it repeats. The other sees what is
known about the page: its language, source and length. Few documents are labelled, so in every
round each classifier labels the unlabelled documents that it is sure of for the other to learn
from. In the end both are calibrated on labelled documents kept aside, and their evidence is
added up. A view that tells nothing calibrates to the base rate and so changes nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm import samples, textblocks

#: ASCII characters, and one place for all others.
CHARACTERS = 129
#: Hashed places for other characters and for words, and places for word lengths in bytes.
OTHER_PLACES, WORD_PLACES, LENGTHS = 64, 256, 16
#: Of words, pairs of words and lines: which share is distinct.
CONTENT_PLACES = CHARACTERS + OTHER_PLACES + WORD_PLACES + LENGTHS + 3
PAGE_PLACES = 256
PAGE_COLUMNS = ("lang", "source")


def _shares(owner: np.ndarray, place: np.ndarray, rows: int, places: int) -> np.ndarray:
    """Square roots of the share that each place has of its document's items."""
    count = np.bincount(owner * places + place, minlength=rows * places).reshape(rows, places)
    return np.sqrt(count / np.maximum(count.sum(axis=1), 1)[:, None])


def _distinct(owner: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Share of distinct ones among each document's items; 1 if it has none."""
    keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
    found, count = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=rows), np.bincount(owner, minlength=rows)
    return np.where(count > 0, found / np.maximum(count, 1), 1.0)[:, None]


def content_features(block: textblocks.Block) -> np.ndarray:
    """Shares of characters, words and word lengths, and of distinct words, word pairs and lines."""
    n, size = len(block), np.diff(block.starts)
    document = np.repeat(np.arange(n), size)
    characters = _shares(document, np.minimum(block.bytes, CHARACTERS - 1).astype(np.int64), n, CHARACTERS)
    lead = np.flatnonzero(block.bytes >= 0xC0)
    code = sum(block.bytes[np.minimum(lead + i, len(block.bytes) - 1)].astype(np.uint64) << np.uint64(8 * i) for i in range(2))
    third = np.where(block.bytes[lead] >= 0xE0, block.bytes[np.minimum(lead + 2, len(block.bytes) - 1)], 0).astype(np.uint64)
    others = _shares(document[lead], (textblocks.mix(code | third << np.uint64(16)) % np.uint64(OTHER_PLACES)).astype(np.int64), n, OTHER_PLACES)

    raw, begin, end, first = textblocks.words_of(block)
    slices, owner = textblocks.SliceHashes(raw), np.repeat(np.arange(n), np.diff(first))
    words = slices(begin, end)
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = textblocks.mix(words[follows] * np.uint64(3) + words[follows + 1])
    # In ``raw``, a space comes before each document.
    feed = np.flatnonzero(block.bytes == 0x0A)
    feed, starts = feed + document[feed] + 1, block.starts[:-1] + np.arange(n) + 1
    top, bottom = np.sort(np.concatenate([starts, feed + 1])), np.sort(np.concatenate([starts + size, feed]))
    line_owner = np.searchsorted(starts, top, "right") - 1
    filled = bottom > top
    return np.hstack([
        characters, others, _shares(owner, (words % np.uint64(WORD_PLACES)).astype(np.int64), n, WORD_PLACES),
        _shares(owner, np.minimum(end - begin, LENGTHS) - 1, n, LENGTHS), _distinct(owner, words, n), _distinct(owner[follows], pairs, n),
        _distinct(line_owner[filled], slices(top[filled], bottom[filled]), n)])


def page_features(block: textblocks.Block) -> np.ndarray:
    """A hashed place for the values of each page column and for the length's power of two."""
    out = np.zeros((len(block), PAGE_PLACES))
    lengths = np.frexp(np.diff(block.starts))[1]
    columns = {name: block.rows.column(name).to_pylist() for name in PAGE_COLUMNS if name in block.rows.schema.names}
    for name, values in (columns | {"length": lengths.tolist()}).items():
        places = {v: zlib.crc32(f"{name}={v}".encode()) % PAGE_PLACES for v in set(values)}
        out[np.arange(len(block)), [places[v] for v in values]] = 1
    return out


VIEWS = (content_features, page_features)


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the bias."""
    x, weights = _with_bias(x), np.zeros(x.shape[1] + 1)
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


@dataclass
class Model:
    """Calibrated weights of both views and the log-odds of good documents among the labelled."""

    weights: tuple[np.ndarray, np.ndarray]
    prior: float

    def scores(self, block: textblocks.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by page data and by both."""
        content, page = (_with_bias(view(block)) @ w for view, w in zip(VIEWS, self.weights))
        return _sigmoid(content), _sigmoid(page), _sigmoid(content + page - self.prior)


def co_train(labelled: list[np.ndarray], quality: np.ndarray, pool: list[np.ndarray], good_share: float,
             rounds: int = 4, sure: float = 0.98, most: int = 500) -> Model:
    """Train both views. ``labelled`` and ``pool`` hold each view's features; a view hands over up
    to ``most`` pool documents of each class a round of which it is ``sure``."""
    prior = float(np.log(good_share / (1 - good_share)))
    if len(set(quality.tolist())) < 2:
        return Model((np.append(np.zeros(CONTENT_PLACES), prior), np.append(np.zeros(PAGE_PLACES), prior)), prior)
    kept = np.arange(len(quality)) % 4 == 0
    kept = kept if len(set(quality[kept].tolist())) == 2 else np.ones(len(quality), bool)
    learnt = ~kept if len(set(quality[~kept].tolist())) == 2 else kept
    given: list[dict[int, float]] = [{}, {}]
    for _ in range(rounds):
        weights, handed = [], 0
        for view in (0, 1):
            more = given[view]
            x = np.vstack([labelled[view][learnt], pool[view][list(more)]])
            weights.append(_logistic(x, np.concatenate([quality[learnt], list(more.values())])))
        for view in (0, 1):
            p = _sigmoid(_with_bias(pool[view]) @ weights[view]) if len(pool[view]) else np.empty(0)
            for label, sureness in ((1.0, p), (0.0, 1 - p)):
                new = [i for i in np.argsort(-sureness, kind="stable").tolist() if sureness[i] >= sure and i not in given[1 - view]][:most]
                given[1 - view].update(dict.fromkeys(new, label))
                handed += len(new)
        if not handed:
            break
    # The classes were sampled alike; calibration weighs them as they occur.
    shift = prior - np.log(quality[kept].mean() / (1 - quality[kept].mean()))
    for view in (0, 1):
        slope, base = _logistic(_with_bias(labelled[view][kept]) @ weights[view][:, None], quality[kept], ridge=0.1)
        weights[view] = weights[view] * max(slope, 0.0)
        weights[view][-1] += base + shift
    return Model(tuple(weights), prior)


def _features(docs: DataFrame) -> DataFrame:
    others = [c for c in docs.columns if c in ("doc_id", "quality")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in textblocks.blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [*(block.rows.column(c) for c in others), *(pa.array(list(view(block)), pa.list_(pa.float64())) for view in VIEWS)],
                [*others, "content", "page"])

    schema = docs.select(*others, F.array(F.lit(0.0)).alias("content"), F.array(F.lit(0.0)).alias("page")).schema
    return docs.mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, each: int = 1500, pool: int = 3000, most_bytes: int = 50_000) -> Model:
    """Learn from ``labels.quality`` (1: good) on bounded samples: ``each`` labelled documents per
    class and a ``pool`` of unlabelled ones, of at most ``most_bytes`` bytes each. ``usable`` restricts
    the labelled ids for everything that is learnt, the share of good documents included."""
    docs = docs.select("doc_id", "text", *(c for c in PAGE_COLUMNS if c in docs.columns))
    rows = sorted(_features(samples.labelled(docs, labels, "quality", each, most_bytes, usable)).collect(), key=lambda r: r.doc_id)
    free = docs.where(F.octet_length("text") <= most_bytes).select(F.col("doc_id").cast("long")).join(labels.select(F.col("doc_id").cast("long")), "doc_id", "left_anti")
    chosen = F.broadcast(samples.sample_ids(free, pool).distinct())
    unlabelled = sorted(_features(docs.join(chosen, "doc_id")).collect(), key=lambda r: r.doc_id)
    known = labels if usable is None else labels.where(usable)
    good, count = known.where(F.col("quality").isin(0, 1)).agg(F.sum(F.col("quality").cast("long")), F.count("quality")).first()
    share = ((good or 0) + 1) / (count + 2)
    view = lambda rows, name, width: np.array([r[name] for r in rows], np.float64).reshape(-1, width)
    both = lambda rows: [view(rows, "content", CONTENT_PLACES), view(rows, "page", PAGE_PLACES)]
    return co_train(both(rows), np.array([r.quality for r in rows], np.float64), both(unlabelled), share)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``content_score``, ``page_score`` and ``quality_score``, each from 0 (junk) to 1 (good),
    to every row, over whole texts; columns of these names are replaced. Null and empty texts
    score as texts without any character; missing page columns count as null."""
    names = ("content_score", "page_score", "quality_score")
    docs = docs.drop(*names)
    schema = docs.select("*", *(F.lit(0.0).alias(n) for n in names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in textblocks.blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.rows.columns, *map(pa.array, model.scores(block))], [*block.rows.schema.names, *names])

    return docs.mapInArrow(run, schema)
