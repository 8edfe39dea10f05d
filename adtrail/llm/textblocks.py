"""Vectorised text handling inside Arrow batches.

A block is a run of documents as one UTF-8 byte buffer with document offsets. Splitting into
pieces marks boundaries on that buffer with numpy, and Arrow's dictionary encoding then finds
the distinct pieces, so no Python object is made per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"


@dataclass
class Block:
    """Rows of a batch with their texts: document ``i`` is ``bytes[starts[i]:starts[i + 1]]``."""

    rows: pa.RecordBatch
    bytes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text(self, i: int) -> str:
        return self.bytes[self.starts[i]:self.starts[i + 1]].tobytes().decode("utf-8", "replace")


def holding(block: Block, part: bytes) -> list[int]:
    """Documents of a block whose text contains ``part``."""
    raw, found, at = block.bytes.tobytes(), [], -1
    while (at := raw.find(part, at + 1)) >= 0:
        i = int(np.searchsorted(block.starts, at, "right")) - 1
        if at + len(part) <= block.starts[i + 1]:
            found.append(i)
            at = int(block.starts[i + 1]) - 1
    return found


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and the offsets of its values."""
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = 2 << 20) -> Iterator[Block]:
    """Cut batches into blocks of at most ``limit`` bytes of text, or one document if it is
    longer, so that memory doesn't depend on how many rows a batch has."""
    for batch in batches:
        raw, starts = string_buffer(batch.column(batch.schema.get_field_index(text)))
        row, n = 0, len(starts) - 1
        while row < n:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield Block(batch.slice(row, end - row), raw[starts[row]:starts[end]], starts[row:end + 1] - starts[row])
            row = end


@cache
def _class_table() -> np.ndarray:
    """Class of each code point, by its Unicode general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    return table


def byte_classes(raw: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    table = _class_table()
    classes = table[:256][raw]
    lead = np.flatnonzero(raw >= 0xC0)
    if len(lead):
        b = [raw[np.minimum(lead + i, len(raw) - 1)].astype(np.int32) for i in range(4)]
        low = [x & 0x3F for x in b]
        point = np.select(
            [b[0] < 0xE0, b[0] < 0xF0],
            [(b[0] & 0x1F) << 6 | low[1], (b[0] & 0x0F) << 12 | low[1] << 6 | low[2]],
            (b[0] & 0x07) << 18 | low[1] << 12 | low[2] << 6 | low[3])
        kind = table[np.minimum(point, 0x10FFFF)]
        classes[lead] = kind
        for i, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            at = b[0] >= least
            classes[np.minimum(lead[at] + i, len(raw) - 1)] = kind[at]
    return classes


def mark_contractions(raw: np.ndarray, classes: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> None:
    """Make pieces of 's 't 'm 'd 're 've 'll where a piece starts with their apostrophe."""
    at = np.flatnonzero((raw == 0x27) & marks[:-1])
    if not len(at):
        return
    end = starts[np.searchsorted(starts, at, "right")]
    byte = lambda i: np.where(at + i < end, raw[np.minimum(at + i, len(raw) - 1)], 0)
    one, two = byte(1), byte(2)
    pair = one.astype(np.int32) << 8 | two
    long = np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    short = np.isin(one, [ord(c) for c in "stmd"])
    at, size = at[long | short], np.where(long, 3, 2)[long | short]
    marks[at + 1] = False
    marks[at + size] = True


def piece_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Boundaries of the pieces that this pattern finds in each document, the end included:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``"""
    n = len(raw)
    marks = np.zeros(n + 1, bool)
    if n:
        classes = byte_classes(raw)
        marks[1:-1] = classes[1:] != classes[:-1]
        first = np.zeros(n + 1, bool)
        first[starts] = True
        # The last white space before a word is a piece of its own, or the word's first
        # character if it is a plain space.
        word = np.flatnonzero(marks[:-1] & ~first[:-1] & (classes != SPACE))
        word = word[classes[word - 1] == SPACE]
        last = word - 1
        for _ in range(2):
            last = np.where((raw[last] & 0xC0) == 0x80, last - 1, last)
        marks[word[raw[last] == 0x20]] = False
        marks[last] = True
        marks |= first
        mark_contractions(raw, classes, marks, starts)
    marks[starts] = True
    return np.flatnonzero(marks)


def word_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Boundaries of each document's space-separated words, every word with the spaces before
    it, the end included."""
    marks = np.zeros(len(raw) + 1, bool)
    space = raw == 0x20
    marks[1:-1] = space[1:] & ~space[:-1]
    marks[starts] = True
    return np.flatnonzero(marks)


def white_space_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Boundaries of each document's words, every word with the white space after it, the end
    included. White space is that of Unicode."""
    marks = np.zeros(len(raw) + 1, bool)
    space = byte_classes(raw) == SPACE
    marks[1:-1] = ~space[1:] & space[:-1]
    marks[starts] = True
    return np.flatnonzero(marks)


def distinct(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    """Codes of the slices between ``bounds`` and the distinct slices that they stand for."""
    if len(bounds) < 2:
        return np.empty(0, np.int32), pa.array([], pa.binary())
    slices = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])
    coded = slices.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[c]:offsets[c + 1]]`` for each code; also where each begins."""
    size = np.diff(offsets)[codes]
    ends = np.concatenate([[0], np.cumsum(size)])
    index = np.repeat(offsets[:-1][codes] - ends[:-1], size) + np.arange(ends[-1])
    return values[index], ends


def per_document(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of each document's first piece, and at the end the number of pieces."""
    return np.searchsorted(bounds, starts)


@cache
def _term_bytes(digits: bool) -> np.ndarray:
    """What each byte is in a term: itself, a-z for A-Z, or 0 where it belongs to none."""
    table = np.arange(256, dtype=np.uint8)
    table[:0x80] = 0
    for first, last, low in ((0x41, 0x5A, 0x61), (0x61, 0x7A, 0x61), *([(0x30, 0x39, 0x30)] if digits else [])):
        table[first:last + 1] = np.arange(low, low + last - first + 1)
    return table


def terms_of(block: Block, digits: bool = True) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray]:
    """Terms of a block's documents: their codes in order of the text, the distinct terms that the
    codes stand for, and the index of each document's first term. A term is a run of letters, of
    characters beyond ASCII and, unless told otherwise, of digits; only A-Z are lower-cased."""
    raw = _term_bytes(digits)[block.bytes]
    inside = raw > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = block.starts[block.starts < len(raw)]
    begins[edge] = inside[edge]
    codes, terms = distinct(raw[inside], np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)))
    return codes, terms, np.searchsorted(np.flatnonzero(begins), block.starts)


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block's documents, split at ASCII white space: the text with plain spaces
    between words and documents, where each word begins and ends in it, and the index of each
    document's first word."""
    raw = np.insert(block.bytes, block.starts, 0x20)
    raw[(raw >= 0x09) & (raw <= 0x0D)] = 0x20
    edge = np.flatnonzero(np.diff(raw != 0x20)) + 1
    return raw, edge[0::2], edge[1::2], np.searchsorted(edge[0::2], block.starts + np.arange(len(block.starts)))


@cache
def _hash_tables() -> tuple[np.ndarray, int]:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values, 0x9E3779B97F4A7C15 | 1


_powers: list[np.ndarray] = []


def powers(size: int) -> list[np.ndarray]:
    """At least ``size`` powers of the hash base, and of its inverse. A process keeps one table of
    each, as long as its longest buffer so far, whatever sizes it meets."""
    if not _powers or len(_powers[0]) < size:
        _powers.clear()
        base, room = _hash_tables()[1], (size | (1 << 20) - 1) + 1
        for b in (base, pow(base, -1, 1 << 64)):
            step = np.full(room, b, np.uint64)
            step[0] = 1
            _powers.append(np.cumprod(step, dtype=np.uint64, out=step))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class SliceHashes:
    """Polynomial hashes of byte slices, A-Z as a-z, from one running sum over the buffer."""

    def __init__(self, raw: np.ndarray):
        power, self.inverse = powers(len(raw) + 1)
        self.total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_hash_tables()[0][raw] * power[:len(raw)], out=self.total[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))
