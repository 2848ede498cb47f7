"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected onto a few random directions and put in the order of a
Hilbert curve through the projected space, several times with other
directions and shifts.  Near vectors mostly lie close together on at least
one curve.  Each curve is cut into blocks of equal size, and a query is
compared with the vectors of its own and the neighbouring blocks.

How many blocks a query needs depends on the data: few where vectors form
clusters, many where they have no structure.  So the exact neighbours of some
queries are found first, and the window is made as wide as it takes to reach
the wanted share of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CURVES = 3
#: Directions that vectors are projected onto for a curve, and bits kept of each.
DIRECTIONS, BITS = 6, 8
#: Bits that spread equal vectors over the blocks.
SPREAD = 15
BLOCK_ROWS = 16_384
LEAST_BLOCKS = 16
#: Vectors that the curves are fitted on, and queries that the window is measured with.
SAMPLE_ROWS, SAMPLE_QUERIES = 4096, 256
#: Queries compared with a block at once.
QUERY_ROWS = 512


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of coordinates below 2 ** ``bits``) on the Hilbert curve.

    Cells that follow each other on the curve are neighbours in space.
    """
    x = cells.T.astype(np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            flip = (axis & q) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & (q - 1))
            axis ^= swap
            x[0] ^= np.where(flip, q - 1, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


class Curves(NamedTuple):
    """Projections and shifts of all curves, fitted on a sample of the vectors."""

    directions: np.ndarray  # curve x vector size x direction
    steps: np.ndarray       # curve x direction x step: the sample's projections in order
    shifts: np.ndarray      # curve x direction

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int) -> Curves:
        size = sample.shape[1]
        draw = np.random.default_rng(size)
        directions = np.stack([np.linalg.qr(draw.normal(size=(size, size)))[0][:, :DIRECTIONS] for _ in range(curves)])
        steps = np.quantile(sample @ directions, np.linspace(0, 1, 1 << BITS), axis=1).transpose(1, 2, 0)
        return cls(directions, steps, draw.random(steps.shape[:2]))

    def keys(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector (column) on each curve (row); equal vectors lie next to each other in the order of a hash."""
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPREAD)).astype(np.int64)
        share, found = np.linspace(0, 1, 1 << BITS), []
        for directions, steps, shifts in zip(*self):
            at = np.stack([np.interp(x, s, share) for x, s in zip((vectors @ directions).T, steps)], 1)
            cells = np.minimum((at + shifts) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64)
            found.append(hilbert_index(cells, BITS) << SPREAD | spread)
        return np.stack(found)


def _arrays(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (in double precision) of rows with vectors of one size."""
    vectors = rows.column("vector")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = len(vectors[0]) if len(vectors) else 0
    return rows.column("id").to_numpy(), vectors.flatten().to_numpy().astype(float).reshape(len(vectors), size)


def _keys(curves: Curves):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = curves.keys(*_arrays(batch))
            yield pa.RecordBatch.from_pydict({"curve": np.repeat(np.arange(len(keys), dtype=np.int32), batch.num_rows), "key": keys.ravel()})
    return run


def _place(curves: Curves, edges: list[np.ndarray]):
    """Each vector with its block on every curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for curve, keys in enumerate(curves.keys(*_arrays(batch))):
                block = np.searchsorted(edges[curve], keys, "right").astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(block), curve, np.int32)), pa.array(block)],
                                                 ["id", "vector", "curve", "block"])
    return run


def closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest vectors of each query by Euclidean distance, ties to the smaller id."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    asked, found, scores = [], [], []
    for start in range(0, len(queries), QUERY_ROWS):
        part = queries[start:start + QUERY_ROWS]
        distance = squares - 2 * part @ vectors.T
        distance[query_ids[start:start + QUERY_ROWS, None] == ids] = np.inf
        most = np.partition(distance, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # products are rounded; the distances of all that could be among the nearest are taken from the vectors themselves
        slack = 1e-12 * (squares.max() + np.einsum("ij,ij->i", part, part))
        for i, at in enumerate(distance <= (most + slack)[:, None]):
            at = np.flatnonzero(at & (distance[i] < np.inf))
            exact = np.sqrt(((vectors[at] - part[i]) ** 2).sum(1))
            order = np.lexsort((ids[at], exact))
            order = order[np.sort(np.unique(ids[at][order], return_index=True)[1])][:k]
            asked.append(np.full(len(order), query_ids[start + i]))
            found.append(ids[at][order])
            scores.append(exact[order])
    return pa.RecordBatch.from_arrays([np.concatenate(x) if x else np.empty(0) for x in (asked, found, scores)], ["query_id", "id", "score"])


FOUND = "query_id long, id long, score double"


def _compare_all(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield closest(query_ids, queries, *_arrays(batch), k)
    return run


def _compare_blocks(k: int):
    """Compare the queries of each block with its vectors; rows come block by block, vectors first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, block = None, [], None
        for batch in filter(len, batches):
            place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("curve", "block", "asks")], 1)
            edges = np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1
            for first, last in zip([0, *edges], [*edges, len(place)]):
                part = batch.slice(first, last - first)
                if now != (*place[first, :2],):
                    now, held, block = (*place[first, :2],), [], None
                if not place[first, 2]:
                    held.append(_arrays(part))
                elif held:
                    block = block or [np.concatenate(x) for x in zip(*held)]
                    yield closest(*_arrays(part), *block, k)
    return run


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what was found, each candidate once."""
    once = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def _window(asked: DataFrame, rows: DataFrame, place, k: int, recall: float) -> int:
    """Blocks to look at on either side, so that ``recall`` of some queries' exact neighbours are found."""
    ids, queries = _arrays(asked.orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).toArrow())
    if not len(ids):
        return 0
    near = _nearest(rows.mapInArrow(_compare_all(ids, queries, k), FOUND), k).select("query_id", "id").toArrow()
    pairs = np.stack([near.column(c).to_numpy() for c in ("query_id", "id")], 1)
    if not len(pairs):
        return 0
    wanted = rows.where(F.col("id").isin(np.unique(pairs).tolist()))
    blocks = {}
    for r in wanted.mapInArrow(place, "id long, vector " + rows.schema["vector"].dataType.simpleString() + ", curve int, block int").select("id", "curve", "block").collect():
        blocks[r.id, r.curve] = r.block
    curves = sorted({curve for _, curve in blocks})
    gaps = sorted(min(abs(blocks[q, c] - blocks[v, c]) for c in curves) for q, v in pairs.tolist() if (q, 0) in blocks)
    return gaps[min(len(gaps) - 1, int(np.ceil(recall * len(gaps))))] if gaps else 0


def near_neighbours(vectors: DataFrame, k: int, asks, key: str = "vec_id", vector: str = "embedding", curves: int = CURVES,
                    recall: float = 0.97, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """About the ``k`` nearest vectors of each query, by Euclidean distance.

    ``asks`` is a condition on ``key`` that chooses the rows to find neighbours
    for.  Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the exact
    distance; ties go to the smaller id, and a query never finds its own id.  About
    a share ``recall`` of the true neighbours is found.

    Rows without an id, and vectors that are null, empty, zero, or hold a null or a
    number that is not finite, take no part; vectors are compared with others of
    their length.  A repeated id counts once as a candidate, with its nearest
    vector, and once as a query, with its smallest.
    """
    kind = vectors.schema[vector].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd & F.exists("vector", lambda x: x != 0))
    found = vectors.sparkSession.createDataFrame([], FOUND)
    placed = f"id long, vector {kind}, curve int, block int"
    for size, n in rows.groupBy(F.size("vector")).count().collect():
        own = rows.where(F.size("vector") == size)
        asked = own.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
        own = own.select("id", "vector")
        fitted = Curves.fit(_arrays(own.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow())[1], curves)
        blocks = max(LEAST_BLOCKS, -(-n // block_rows))
        # the ranges that Spark deals each curve's keys into are its blocks
        ranges = (own.mapInArrow(_keys(fitted), "curve int, key long").repartitionByRange(blocks * curves, "curve", "key")
                  .groupBy("curve", F.spark_partition_id()).agg(F.min("key").alias("key")).toPandas())
        edges = [np.sort(ranges.key[ranges.curve == c].to_numpy())[1:] for c in range(curves)]
        place = _place(fitted, edges)
        reach = _window(asked, own, place, k, recall)
        near = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)).alias("block")
        both = (own.mapInArrow(place, placed).withColumn("asks", F.lit(False))
                .union(asked.mapInArrow(place, placed).select("id", "vector", "curve", near, F.lit(True).alias("asks"))))
        found = found.union(both.repartition("curve", "block").sortWithinPartitions("curve", "block", "asks").mapInArrow(_compare_blocks(k), FOUND))
    return _nearest(found, k).select("query_id", "rank", F.col("id").alias(key), "score")
