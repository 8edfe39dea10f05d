"""Byte-aligned variable-length integers with separate control bytes.

Four values share one control byte, two bits each for a length of one to four bytes; the data
bytes follow in a stream of their own. Small values take one byte, so callers number what is
frequent first. Decoding looks the four lengths of every control byte up in a table.
"""

from __future__ import annotations

import numpy as np

#: The four byte lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
PLACES = np.arange(4, dtype=np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of integers from 0 to 2**32 - 1."""
    values = np.ascontiguousarray(values, "<u4")
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(size) // 4) * 4, np.uint8)
    padded[:len(size)] = size
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    data = values.view(np.uint8).reshape(-1, 4)[PLACES <= size[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack`` has written."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[PLACES < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)
