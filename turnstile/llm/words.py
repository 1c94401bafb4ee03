"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Finding and hashing words byte by byte in numpy costs a few nanoseconds a
byte, so operators that only need to know *which* words a text holds never
build Python strings. A word's hash is a polynomial over its bytes modulo
2**64 with random byte values, so equal words have equal hashes everywhere
and different words share one about as rarely as random 64-bit numbers do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\f\r"

# Byte kinds: 0 separates words; a word is a run of one other kind.
PLAIN = np.ones(256, np.uint8)
PLAIN[list(WHITE_SPACE)] = 0
# Letters, digits and non-ASCII bytes form words, punctuation forms words of its own.
WITH_PUNCTUATION = PLAIN.copy()
WITH_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2

_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


class Words(NamedTuple):
    """Byte spans of the words of a piece, and the first word of each text (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def pieces(column: pa.Array, size: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string column between rows into pieces of about ``size`` bytes.

    Yields the bytes of each piece and the positions where its texts begin,
    closed by the piece's length. A null counts as an empty text; a text
    longer than ``size`` is a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(bounds, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = PLAIN) -> Words:
    """Spans of the words in a piece; no word crosses from one text into the next."""
    kind = np.zeros(len(data) + 2, np.uint8)
    np.take(kinds, data, out=kind[1:-1])
    changed = kind[1:] != kind[:-1]
    changed[bounds] = True
    at = np.flatnonzero(changed)
    inside = kind[at + 1] > 0
    inside[-1] = False
    starts = at[inside]
    return Words(starts, at[np.flatnonzero(inside) + 1], np.searchsorted(starts, bounds))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, fold_case: bool = True) -> list[np.ndarray]:
    """64-bit hashes of byte spans that share their starts, one array for each array of ends."""
    up, down = _powers(len(data) + 1)
    values = _BYTE_VALUES[_FOLDED] if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return [mix((sums[end] - sums[starts]) * down[starts]) for end in ends]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words; zero for a text without words."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]
