"""Toxicity scores from subword embeddings.

A word is the bag of its character n-grams, each with an embedding; a document is the average of
its words, and a linear softmax on that average tells toxic from clean. Embeddings and softmax
are trained together, so misspelt words that never occurred in training still score by the
n-grams they share with known ones. For scoring, embeddings and weights collapse into one number
per n-gram, and a document costs one lookup per n-gram of its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm import samples, textblocks

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: Weight in training of all clean texts against all toxic ones, as most documents are clean.
CLEAN_WEIGHT = 4.0


def word_grams(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of words with a space on either side, and the word that each is of."""
    hashes, grams, words = textblocks.SliceHashes(raw), [], []
    for n in SIZES:
        count = np.maximum(end - begin + 3 - n, 0)
        stops = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat(begin - 1 - stops[:-1], count) + np.arange(stops[-1])
        grams.append((hashes(at, at + n) % np.uint64(BUCKETS)).astype(np.int64))
        words.append(np.repeat(np.arange(len(begin)), count))
    return np.concatenate(grams), np.concatenate(words)


def distinct_words(block: textblocks.Block):
    """Text, begin and end of a block's distinct words, each position's word, documents' starts."""
    raw, begin, end, first = textblocks.words_of(block)
    _, at, codes = np.unique(textblocks.SliceHashes(raw)(begin, end), return_index=True, return_inverse=True)
    return raw, begin[at], end[at], codes, first


@dataclass
class Model:
    """Score of each n-gram bucket, and of a document without words."""

    grams: np.ndarray
    bias: float

    def scores(self, block: textblocks.Block) -> np.ndarray:
        raw, begin, end, codes, first = distinct_words(block)
        grams, words = word_grams(raw, begin, end)
        size = np.maximum(np.bincount(words, minlength=len(begin)), 1)
        each = np.bincount(words, self.grams[grams], len(begin)) / size
        total = np.diff(np.concatenate([[0], np.cumsum(each[codes])])[first])
        logit = self.bias + total / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's weight on each of its n-grams: its share of a word, averaged over the words."""
    raw, begin, end, codes, first = distinct_words(textblocks.Block(None, *textblocks.string_buffer(pa.array(texts, pa.string()))))
    grams, words = word_grams(raw, begin, end)
    share = 1 / np.bincount(words, minlength=len(begin))[words]
    order = np.argsort(words, kind="stable")
    grams, share = grams[order], share[order]
    picked, ends = textblocks.gather(np.arange(len(grams)), np.searchsorted(words[order], np.arange(len(begin) + 1)), codes)
    docs = np.repeat(np.arange(len(texts)), np.diff(ends[first]))
    key, place = np.unique(docs * BUCKETS + grams[picked], return_inverse=True)
    return key // BUCKETS, key % BUCKETS, np.bincount(place, share[picked] / np.maximum(np.diff(first), 1)[docs], len(key))


def train(texts: list[str], toxic: list[int], dimensions: int = 8, steps: int = 200, rate: float = 0.3, least: float = 4.0) -> Model:
    """Fit embeddings and softmax together by Adam on all texts at once.

    Only n-grams that occur in toxic and clean texts at different rates, by ``least`` standard
    errors, get an embedding; the many others would only let the model learn texts by heart."""
    toxic = np.asarray(toxic, np.float64)
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 4.0 if toxic.any() else -4.0)
    # Some texts at a time, so that memory holds the kept n-grams of all but all n-grams of few.
    groups = [(i, texts[i:i + 64]) for i in range(0, len(texts), 64)]
    seen = np.zeros((2, BUCKETS))
    for i, group in groups:
        docs, grams, _ = _bags(group)
        for c in (0, 1):
            seen[c] += np.bincount(grams[toxic[docs + i] == c], minlength=BUCKETS)
    n = np.array([(toxic == 0).sum(), toxic.sum()])
    pooled = seen.sum(axis=0) / n.sum()
    error = np.sqrt(pooled * (1 - pooled) * (1 / n).sum())
    telling = np.abs(np.diff(seen / n[:, None], axis=0)[0]) >= np.maximum(least * error, 1e-9)
    kept = []
    for i, group in groups:
        docs, grams, weight = _bags(group)
        chosen = telling[grams]
        kept.append((docs[chosen] + i, grams[chosen], weight[chosen]))
    docs, grams, weight = map(np.concatenate, zip(*kept))
    used, column = np.unique(grams, return_inverse=True)

    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, (len(used), dimensions))
    softmax, bias = random.normal(0, 1, (dimensions, 2)), np.zeros(2)
    parts = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    truth = np.stack([1 - toxic, toxic], axis=1)
    balance = truth @ (np.array([CLEAN_WEIGHT, 1]) * len(truth) / (1 + CLEAN_WEIGHT) / truth.sum(axis=0))
    for step in range(1, steps + 1):
        logits = np.stack([np.bincount(docs, weight * value[column], len(texts)) for value in (vectors @ softmax).T], axis=1) + bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - truth) * balance[:, None] / len(texts)
        back = np.stack([np.bincount(column, weight * value[docs], len(used)) for value in error.T], axis=1)
        for part, (mean, square), slope in zip(parts, moments, (back @ softmax.T, vectors.T @ back, error.sum(axis=0))):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    table = np.zeros(BUCKETS, np.float32)
    table[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(table, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, each: int = 1500, most_bytes: int = 6000) -> Model:
    """Learn from ``labels.toxic`` on a bounded sample: at most ``each`` documents per class, of
    at most ``most_bytes`` bytes. ``usable``: which labelled ids may be learnt from."""
    rows = samples.labelled(docs.select("doc_id", "text"), labels, "toxic", each, most_bytes, usable)
    rows = sorted(rows.select("doc_id", "text", "toxic").collect())
    return train([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 (clean) to 1 (toxic), to every row, over whole texts; columns of
    that name are replaced. Null and empty texts score as the model's bias has it."""
    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in textblocks.blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(model.scores(block))], [*block.rows.schema.names, "score"])

    return docs.mapInArrow(run, schema)
