"""Public tokenizers as encoders of distinct pieces.

Each encoder turns many distinct pieces into token ids in one call of a compiled library and
returns flat ids with offsets, so that a corpus pays once per distinct piece and block.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from adtrail.llm.textblocks import (
    NUMBER, SPACE, WHITE_SPACE, Block, byte_classes, distinct, gather, holding, mark_contractions, per_document,
    piece_starts, white_space_starts)

LINE = 0x0A


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _join_lines(pieces: list[bytes]) -> str:
    return b"\n".join([*pieces, b""]).decode("utf-8", "replace")


class RankEncoder:
    """Byte-level BPE from a table of token bytes to ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.line_id = ranks[b"\n"]
        self.lines = tiktoken.Encoding("lines", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece and the offsets of each piece's ids."""
        values = pieces.to_pylist()
        odd = {i: self.whole.encode_ordinary(v.decode("utf-8", "replace")) for i, v in enumerate(values) if b"\n" in v}
        for i in odd:
            values[i] = b""
        ids = self.lines.encode_to_numpy(_join_lines(values), disallowed_special=()).astype(np.int32)
        stop = np.flatnonzero(ids == self.line_id)
        offsets = np.concatenate([[0], stop - np.arange(len(stop)) ])
        ids = np.delete(ids, stop)
        if odd:
            parts, last = [], 0
            for i, own in odd.items():
                parts += [ids[last:offsets[i]], np.array(own, np.int32)]
                last = offsets[i]
            size = np.diff(offsets)
            size[list(odd)] = [len(x) for x in odd.values()]
            ids, offsets = np.concatenate([*parts, ids[last:]]), np.concatenate([[0], np.cumsum(size)])
        return ids, offsets


@cache
def byte_level(path: str) -> RankEncoder:
    """Encoder of a ``.tiktoken`` rank file, one per worker process."""
    return RankEncoder(read_ranks(path))


@cache
def _bytes_of_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """A ``tokenizers`` file: how it cuts texts into pieces and encodes them."""

    encoder: RankEncoder | WordEndEncoder
    cut: Callable[[np.ndarray, np.ndarray], np.ndarray]
    special: tuple[str, ...]
    library: Tokenizer
    size: int

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents of a block and the offsets of each document's ids."""
        bounds = self.cut(block.bytes, block.starts)
        codes, pieces = distinct(block.bytes, bounds)
        ids, ends = gather(*self.encoder.encode(pieces), codes)
        ends = ends[per_document(bounds, block.starts)]
        # Texts with a special string are rare and left to the library as a whole.
        odd = {i for s in self.special for i in holding(block, s.encode())}
        if odd:
            own = [ids[a:b] for a, b in zip(ends, ends[1:])]
            for i in odd:
                own[i] = np.array(self.library.encode(block.text(i), add_special_tokens=False).ids, np.int32)
            ids, ends = np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])
        return ids, ends


@cache
def vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` file with a byte-level or a word-end BPE, once per worker."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    library = Tokenizer.from_file(path)
    special = tuple(t["content"] for t in content["added_tokens"])
    tokens = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    if content["model"].get("end_of_word_suffix"):
        encoder, cut = WordEndEncoder(tokens, library), white_space_starts
    else:
        as_byte = _bytes_of_characters()
        # Ids rise in the order of merges, so they serve as ranks.
        encoder, cut = RankEncoder({bytes(as_byte[c] for c in t): i for t, i in tokens.items()}), piece_starts
    return Vocabulary(encoder, cut, special, library, library.get_vocab_size(with_added_tokens=True))


class WordEndEncoder:
    """BPE whose words end in a marked token, for lower-cased text without white space.

    A line feed stands for the end mark: it never occurs inside a word, and its merge with the
    last byte comes before all others, as the marked bytes have the lowest ids.
    """

    MARK = "</w>"

    def __init__(self, tokens: dict[str, int], library: Tokenizer):
        self.normalizer = library.normalizer
        as_byte, ranks = _bytes_of_characters(), {}
        for token, i in tokens.items():
            core = token.removesuffix(self.MARK)
            ranks[bytes(as_byte[c] for c in core) + b"\n" * (core != token)] = i
        self.gap = ranks[b"\n"] = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\n]+\n|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, white space around it ignored, and the offsets of each word's ids."""
        words = [w.decode("utf-8", "replace").strip(WHITE_SPACE) for w in pieces.to_pylist()]
        filled = np.array([bool(w) for w in words], bool)
        # The library's normalizer is slow, and for ASCII words it only lowers the case.
        odd = [i for i, w in enumerate(words) if not w.isascii()]
        if odd:
            changed = self.normalizer.normalize_str(" ".join(words[i] for i in odd)).split(" ")
            for i, word in zip(odd, changed, strict=True):
                words[i] = word
        text = " ".join(w.lower() if w.isascii() else w for w in words if w)
        raw = np.frombuffer(text.encode(), np.uint8)
        gaps = np.flatnonzero(raw == 0x20)
        classes = byte_classes(raw)
        marks = np.zeros(len(raw) + 1, bool)
        marks[1:-1] = (classes[1:] != classes[:-1]) | ((classes[1:] == NUMBER) & ((raw[1:] & 0xC0) != 0x80))
        marks[[0, -1]] = True
        mark_contractions(raw, classes, marks, np.array([0, len(raw)]))
        # A mark ends every word; the gap between pieces becomes a mark of its own.
        ends = np.flatnonzero(marks[1:]) + 1
        ends = ends[classes[ends - 1] != SPACE] if len(raw) else ends[:0]
        raw = np.where(raw == 0x20, LINE, raw)
        ids = self.encoding.encode_to_numpy(np.insert(raw, ends, LINE).tobytes().decode(), disallowed_special=()).astype(np.int32)
        stop = np.flatnonzero(ids == self.gap)
        assert len(stop) == len(gaps) == max(0, filled.sum() - 1)
        ids = np.delete(ids, stop)
        size = np.zeros(len(words), np.int64)
        size[filled] = np.diff(np.concatenate([[0], stop - np.arange(len(stop)), [len(ids)]]))[:filled.sum()]
        return ids, np.concatenate([[0], np.cumsum(size)])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
