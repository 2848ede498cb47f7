"""Documents that contain passages of a benchmark, found by q-gram filtering.

A passage copied with at most e edits still shares a known number of its
character q-grams with the copy, all near one diagonal (the q-gram lemma).
Shared q-grams are therefore counted in overlapping bands of diagonals, only
stretches of an item that reach the bound are kept, and these are verified by
an alignment within the band.  A passage may start at any letter of an item.
Starts one letter apart differ by at most one edit, so a few of them are
aligned first, and the others only near those that come close.  Letters and digits
alone are compared, in lower case, so layout and punctuation do not hide a
copy.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE_CHARS = 100
#: Characters of benchmark text that one pass over the documents looks for.
BENCHMARK_CHARS = 4_000_000
BLOCK_CHARS = 1 << 20
CANDIDATES = 4096
#: Pairs of equal q-grams, of a text and of items, that are looked at together.
PAIRS = 1 << 21
#: Passages found after which rows are handed on.
BATCH_ROWS = 1 << 16

#: Lower-case letter or digit of each character; 0 for any other character.
#: Characters from the last on count as themselves.
FOLDED = np.array([ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(1 << 16))], np.uint32)


class Passages(NamedTuple):
    """Benchmark items and the places of their q-grams."""

    item: list           # id of each item
    start: np.ndarray    # first character of each item in ``chars``
    size: np.ndarray     # letters and digits of each item
    length: np.ndarray   # those of a passage of it
    chars: np.ndarray
    grams: np.ndarray    # sorted q-gram codes
    piece: np.ndarray    # item number of each q-gram
    at: np.ndarray       # its place in the item
    known: np.ndarray    # one flag for each value of a code's leading bits


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a text, and where each of them stands."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = np.where(codes < len(FOLDED), FOLDED[np.minimum(codes, len(FOLDED) - 1)], codes)
    at = np.flatnonzero(folded)
    return folded[at], at


def gram_codes(chars: np.ndarray) -> np.ndarray:
    """64-bit codes of the q-grams that start at each character."""
    if len(chars) < Q:
        return np.empty(0, np.uint64)
    eight = chars.astype(np.uint64)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        four, eight = eight, eight[:-width] * np.uint64(factor) + eight[width:]
        eight ^= eight >> np.uint64(29)
    codes = eight[:len(chars) - Q + 1] * np.uint64(0xFF51AFD7ED558CCD) + four[8:8 + len(chars) - Q + 1]
    return (codes ^ (codes >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)


def edit_budget(length: np.ndarray, rate: float) -> np.ndarray:
    """Edits allowed in a passage: its share, as far as one q-gram must survive them."""
    return np.minimum((length * rate).astype(int), (length - Q) // Q)


def index_items(items: list[tuple]) -> Passages:
    """Index the q-grams of ``(id, text)`` items.

    A passage has ``PASSAGE_CHARS`` letters and digits, or all of a shorter
    item; an item with fewer than ``Q`` says too little to be recognised and
    is left out.
    """
    folded = [(key, fold(text or "")[0]) for key, text in items]
    folded = [(key, chars) for key, chars in folded if len(chars) >= Q]
    size = np.array([len(chars) for _, chars in folded], int)
    start = np.cumsum(size) - size
    joined = np.concatenate([np.empty(0, np.uint32), *(chars for _, chars in folded)])
    n_grams = size - Q + 1
    piece = np.repeat(np.arange(len(size)), n_grams)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
    grams = gram_codes(joined)[start[piece] + at] if len(piece) else np.empty(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    known = np.zeros(1 << 24, bool)
    known[grams >> np.uint64(40)] = True
    return Passages([key for key, _ in folded], start, size, np.minimum(size, PASSAGE_CHARS), joined,
                    grams[order], piece[order], at[order], known)


def _align(own: np.ndarray, start: np.ndarray, length: np.ndarray, edits: np.ndarray, chars: np.ndarray,
           diagonal: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into text near its diagonal, and where that text ends.

    A passage is the ``length`` characters of ``own`` from ``start``.  Only
    characters from ``first`` to before ``last`` belong to the text.
    """
    width = 4 * int(edits.max()) + 3
    offsets = np.arange(width)
    corner = diagonal - edits
    cost = np.zeros((len(start), width), np.int32)
    end = np.zeros(len(start), int)
    fewest = np.full(len(start), 1 << 20)
    for j in range(int(length.max())):
        at = corner[:, None] + offsets + j
        inside = (at >= first[:, None]) & (at < last[:, None])
        text = np.where(inside, chars[np.clip(at, 0, len(chars) - 1)], 0)
        letter = own[np.minimum(start + j, len(own) - 1)]
        skipped = np.concatenate([cost[:, 1:], np.full((len(start), 1), 1 << 20, np.int32)], 1) + 1
        cost = np.minimum(cost + (text != letter[:, None]), skipped)
        cost = np.minimum.accumulate(cost - offsets, 1) + offsets
        done = length == j + 1
        fewest[done], end[done] = cost[done].min(1), (at[np.arange(len(at)), cost.argmin(1)] + 1)[done]
    return fewest, end


def _window_codes(chars: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives equal codes for equal stretches of characters, from their starts and ends."""
    factor, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    powers, back = (np.full(len(chars) + 1, f, np.uint64) for f in (factor, inverse))
    powers[0] = back[0] = 1
    powers, back, sums = np.cumprod(powers), np.cumprod(back), np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return lambda start, end: (sums[end] - sums[start]) * back[start]


def _align_once(own: np.ndarray, start: np.ndarray, length: np.ndarray, edits: np.ndarray, chars: np.ndarray, diagonal: np.ndarray,
                first: np.ndarray, last: np.ndarray, own_codes, codes) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_align`, with equal passages and texts aligned once, as repetitive texts have many."""
    low, high = diagonal - edits, diagonal + length + 4 * int(edits.max()) + 3
    left, right = np.clip(low, first, last), np.clip(high, first, last)
    same = np.stack([codes(left, right), own_codes(start, start + length), (left - low).astype(np.uint64),
                     (right - low).astype(np.uint64), length.astype(np.uint64), edits.astype(np.uint64)], 1)
    _, row, again = np.unique(same, axis=0, return_index=True, return_inverse=True)
    cost, end = _align(own, start[row], length[row], edits[row], chars, diagonal[row], first[row], last[row])
    again = again.ravel()
    return cost[again], end[again] - diagonal[row][again] + diagonal


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``low`` to its ``high``, and the row that each belongs to."""
    n = np.maximum(high - low + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    return np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row], row


def _distinct(rows: np.ndarray) -> np.ndarray:
    """The distinct rows of a table of whole numbers, in order."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.concatenate((np.ones(min(1, len(rows)), bool), (rows[1:] != rows[:-1]).any(1)))]


def _candidates(passages: Passages, edits: np.ndarray, text: np.ndarray, piece: np.ndarray, at: np.ndarray,
                place: np.ndarray) -> np.ndarray:
    """Rows ``(text, item, band, start)`` near every passage that shares enough q-grams with a text.

    The starts lie 2e + 1 apart, and the last one of an item is among them, so
    every such passage has one within e letters.
    """
    # each diagonal lies in two bands, so any run of e + 1 diagonals has a band of its own
    band = (place - at) // (edits[piece] + 1)
    text, piece, at, band = np.tile(text, 2), np.tile(piece, 2), np.tile(at, 2), np.concatenate([band, band - 1])
    order = np.lexsort((at, band, piece, text))
    text, piece, at, band = text[order], piece[order], at[order], band[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (piece[1:] != piece[:-1]) | (band[1:] != band[:-1])
    region = np.cumsum(new)
    length = passages.length[piece]
    far = np.arange(len(text)) + length - (edits[piece] + 1) * Q  # the last of as many q-grams as must be shared
    close = np.flatnonzero(far < len(text))
    far = far[close]
    span = length[close] - Q
    enough = (region[far] == region[close]) & (at[far] - at[close] <= span)
    close, far, span = close[enough], far[enough], span[enough]
    text, piece, band, region = text[close], piece[close], band[close], region[close]
    last, reach = passages.size[piece] - passages.length[piece], edits[piece]
    step, highest = 2 * reach + 1, np.minimum(at[close], last)
    low, high = (np.maximum(at[far] - span, 0) + reach) // step, (highest + reach) // step
    again = region[1:] == region[:-1]
    low[1:] = np.where(again, np.maximum(low[1:], high[:-1] + 1), low[1:])
    number, row = _ranges(low, high)
    ends = np.flatnonzero(highest == last)
    row, start = np.concatenate([row, ends]), np.concatenate([np.minimum(number * step[row], last[row]), last[ends]])
    return _distinct(np.stack([text[row], piece[row], band[row], start], 1))


def find_passages(texts: list[str | None], passages: Passages, rate: float):
    """Yield ``(text number, item id, start, end, edits)`` of the passages found in a block of texts."""
    folded = [fold(t or "") for t in texts]
    ends = np.cumsum([len(c) for c, _ in folded])
    chars = np.concatenate([c for c, _ in folded])
    codes = gram_codes(chars)
    hits = np.flatnonzero(passages.known[codes >> np.uint64(40)])
    low, high = (np.searchsorted(passages.grams, codes[hits], side) for side in ("left", "right"))
    hits, low, high = (x[high > low] for x in (hits, low, high))
    if not len(hits):
        return
    edits = edit_budget(passages.length, rate)
    # runs of places with a bounded number of pairs; each begins as far back as a passage can reach
    run = np.cumsum(high - low) // PAIRS
    firsts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
    reach = int((passages.length + 2 * edits).max())
    rows = []
    for begin, stop in zip(np.searchsorted(hits, hits[firsts] - reach), [*firsts[1:], len(hits)]):
        gram, hit = _ranges(low[begin:stop], high[begin:stop] - 1)
        place = hits[begin:stop][hit]
        rows.append(_candidates(passages, edits, np.searchsorted(ends, place, "right"), passages.piece[gram], passages.at[gram], place))
    rows = _distinct(np.concatenate(rows))
    own_codes, text_codes = _window_codes(passages.chars), _window_codes(chars)
    for refined in (False, True):
        close = [np.empty((0, 4), int)]
        for i in range(0, len(rows), CANDIDATES):
            text, piece, band, start = rows[i:i + CANDIDATES].T
            first, allowed, length = np.where(text > 0, ends[text - 1], 0), edits[piece], passages.length[piece]
            cost, end = _align_once(passages.chars, passages.start[piece] + start, length, allowed, chars,
                                    band * (allowed + 1) + start, first, ends[text], own_codes, text_codes)
            for k in np.flatnonzero(cost <= allowed):
                at = folded[text[k]][1]
                stop = min(end[k] - first[k], len(at))
                yield (int(text[k]), passages.item[piece[k]], int(at[max(0, stop - length[k])]), int(at[stop - 1]) + 1, int(cost[k]))
            if not refined:
                near = np.flatnonzero((cost > allowed) & (cost <= 2 * allowed))
                last = passages.size[piece] - length
                other, row = _ranges(np.maximum(start - allowed, 0)[near], np.minimum(start + allowed, last)[near])
                close.append(np.stack([text[near][row], piece[near][row], band[near][row], other], 1))
        rows = _distinct(np.concatenate(close))


def _scan(passages: Passages, rate: float):
    def run(batches):
        for batch in batches:
            lengths = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy())
            cuts = np.searchsorted(lengths, np.arange(BLOCK_CHARS, lengths[-1] if len(lengths) else 0, BLOCK_CHARS))
            for part in np.split(np.arange(batch.num_rows), np.unique(cuts)):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                passages_found = find_passages(rows.column("text").to_pylist(), passages, rate)
                while found := list(islice(passages_found, BATCH_ROWS)):
                    text, item, start, end, edits = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("key").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                         pa.array(end, pa.int64()), pa.array(edits, pa.int64())], ["key", "item", "start", "end", "edits"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                       item: str = "item_id", rate: float = 0.05) -> DataFrame:
    """Find the benchmark items that documents contain, whole or in part.

    A document contains an item if it has a passage of ``PASSAGE_CHARS`` letters
    and digits of it (all of a shorter item), from any letter on, with at most
    ``rate`` edits per character.  Returns one row per document and item: ``key``, ``item``,
    the character span from the first to the last passage found, the number of
    places found (``pieces``) and the fewest edits of one.  Null and empty texts hold and match
    nothing; repeated rows count once.

    The benchmark is looked for in portions of about ``BENCHMARK_CHARS``
    characters, each sent to all tasks, with one pass over the documents
    each.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = -(-size // BENCHMARK_CHARS) or 1
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for i in range(portions):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == i).orderBy("item", "text").collect()
        hits = rows.mapInArrow(_scan(index_items([(r["item"], r["text"]) for r in own]), rate),
                               "key long, item long, start long, end long, edits long")
        found = hits if found is None else found.union(hits)
    return (found.distinct().groupBy(F.col("key").alias(key), F.col("item").alias(item))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.count_distinct("start", "end").alias("pieces"), F.min("edits").alias("edits")))
