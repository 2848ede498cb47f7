"""Texts of an Arrow column as NumPy arrays: byte blocks, words and n-gram ids.

The operators that score texts work on whole Arrow batches at once.  A
batch is cut between texts into blocks of about a megabyte, so the arrays
built for a block stay small however many rows a batch has; a longer text
is a block of its own and is never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACE, WORD, MARK = 0, 1, 2
#: Kind of each byte: white space and control bytes, letters and digits
#: (every byte of a non-ASCII letter included), and punctuation marks.
KINDS = np.full(256, MARK, np.uint8)
KINDS[:33] = SPACE
KINDS[127:] = WORD
for _first, _last in ("09", "AZ", "az"):
    KINDS[ord(_first):ord(_last) + 1] = WORD

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words and runs of marks of a block, in order."""

    text: np.ndarray    # index of the text within the block
    start: np.ndarray   # first byte
    length: np.ndarray  # bytes
    kind: np.ndarray    # WORD or MARK
    code: np.ndarray    # 64-bit hash of the bytes


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first text, bytes, offsets)`` for runs of texts of about ``most`` bytes.

    ``offsets`` has one entry more than the run has texts and starts at 0.
    A null text counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that any of their bits can pick a slot."""
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return codes ^ (codes >> np.uint64(33))


def words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Split a block into words and runs of marks; none crosses two texts."""
    kinds = KINDS[raw]
    begins = np.empty(len(raw) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    start, length = edges[:-1], np.diff(edges)
    kind = kinds[start]
    if not len(start):
        return Words(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint8, np.uint64)))
    within = np.arange(len(raw)) - np.repeat(start, length)
    powers = np.cumprod(np.full(length.max(), _MULTIPLIER))
    code = np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * powers[within], start)
    kept = kind != SPACE
    start = start[kept]
    return Words(np.searchsorted(offsets, start, "right") - 1, start, length[kept], kind[kept], mix(code[kept]))


def sums_per_text(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum ``values`` (by row) for each text; ``text`` is in ascending order."""
    out = np.zeros((n_texts, *values.shape[1:]))
    if len(text):
        firsts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        out[text[firsts]] = np.add.reduceat(values, firsts, axis=0)
    return out
