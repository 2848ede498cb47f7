"""Exact top-k search by inner product with KD-trees.

Every task turns its vectors into shards, each with a KD-tree of median
splits and tight bounding boxes.  A query visits the boxes of a tree in the
order of the best score that they can hold and stops at the first that
cannot reach the query's k-th best score so far, which carries over from
shard to shard.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webstrata.session import stored

SHARD_ROWS = 16_384
LEAF_ROWS = 128
#: Queries that one pass over the vectors answers; they are sent to all tasks.
QUERY_ROWS = 20_000
#: Vectors of a node's box sides kept at once while bounds are computed.
BOUND_QUERIES = 1024


class Tree(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray          # nodes x dimensions: tight box
    high: np.ndarray
    rows: list[tuple]        # first and last row of each node
    children: list[tuple]    # empty for a leaf


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """KD-tree over the rows, split at the median of the widest side of each box."""
    order = np.arange(len(ids))
    low, high, rows, children = [], [], [], []
    open_nodes = [(0, len(ids))]
    for first, last in open_nodes:
        own = vectors[order[first:last]]
        low.append(own.min(0))
        high.append(own.max(0))
        rows.append((first, last))
        if last - first <= LEAF_ROWS:
            children.append(())
            continue
        middle = (last - first) // 2
        side = np.argmax(high[-1] - low[-1])
        order[first:last] = order[first:last][np.argpartition(own[:, side], middle)]
        children.append((len(open_nodes), len(open_nodes) + 1))
        open_nodes += [(first, first + middle), (first + middle, last)]
    return Tree(ids[order], vectors[order], np.array(low), np.array(high), rows, children)


class Best:
    """The k best scores of each query so far, each candidate once, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.floor, self.k = ids, floor, k
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        kept = (scores >= self.floor[query]) & (ids != self.ids[query])
        if not kept.any():
            return
        scores, ids = (np.concatenate(x) for x in zip(self.found[query], (scores[kept], ids[kept])))
        order = np.lexsort((ids, -scores))
        _, firsts = np.unique(ids[order], return_index=True)
        order = order[np.sort(firsts)][:self.k]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[query] = max(self.floor[query], scores[order[-1]])


def search_tree(tree: Tree, queries: np.ndarray, best: Best) -> None:
    """Offer every row of the tree that can be among a query's best."""
    for start in range(0, len(queries), BOUND_QUERIES):
        part = queries[start:start + BOUND_QUERIES]
        bounds = part.clip(0) @ tree.high.T + part.clip(None, 0) @ tree.low.T
        bounds += np.abs(bounds) * 1e-12  # sums of fractions may be rounded down
        for query, limits in enumerate(bounds, start):
            heap = [(-limits[0], 0)]
            while heap and -heap[0][0] >= best.floor[query]:
                node = heappop(heap)[1]
                for child in tree.children[node]:
                    heappush(heap, (-limits[child], child))
                if not tree.children[node]:
                    rows = slice(*tree.rows[node])
                    best.offer(query, tree.vectors[rows] @ queries[query], tree.ids[rows])


def _search(ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
    """Search the vectors of a task, shard by shard."""
    def run(batches):
        best = Best(ids, floor.copy(), k)
        held: list[tuple] = []

        def search_held():
            if held:
                search_tree(build_tree(*(np.concatenate(x) for x in zip(*held))), queries, best)
                held.clear()

        for batch in batches:
            for i in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(i, SHARD_ROWS)
                held.append((part.column("id").to_numpy(), part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)))
                if sum(len(x) for x, _ in held) >= SHARD_ROWS:
                    search_held()
        search_held()
        sizes = [len(x) for x, _ in best.found]
        scores, found = (np.concatenate(x) for x in zip(*best.found))
        yield pa.RecordBatch.from_pydict({"query_id": np.repeat(ids, sizes), "id": found, "score": scores})
    return run


def _first_floor(ids: np.ndarray, queries: np.ndarray, some_ids: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's k-th best reaches, from some of the searched vectors with distinct ids."""
    floor = np.full(len(ids), -np.inf)
    if len(some_ids) > k:
        for i in range(0, len(ids), BOUND_QUERIES):
            scores = queries[i:i + BOUND_QUERIES] @ some.T
            scores[ids[i:i + BOUND_QUERIES, None] == some_ids] = -np.inf
            floor[i:i + BOUND_QUERIES] = np.partition(scores, -k, axis=1)[:, -k]
        # the search may round the same sums of fractions further down
        floor -= np.linalg.norm(queries, axis=1) * np.linalg.norm(some, axis=1).max() * 1e-12
    return floor


def _arrays(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a few rows."""
    table = rows.toArrow()
    return table.column("id").to_numpy(), table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to
    the smaller id, and a query never finds its own id.  Rows without an id,
    and vectors that are null, empty, or hold a null or a number that is not
    finite, take no part; vectors are compared with others of their length.
    An id that is repeated counts once, with its best vector as a candidate
    and its smallest as a query.

    Queries are answered in blocks of about ``QUERY_ROWS``, with one pass over
    the vectors each.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd)

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = spark.createDataFrame([], "query_id long, id long, score double")
    for size, n in asked.groupBy(F.size("vector")).count().collect():
        blocks = -(-n // QUERY_ROWS)
        rows = usable(vectors).where(F.size("vector") == size)
        some_ids, some = _arrays(rows.orderBy(F.xxhash64("id")).limit(BOUND_QUERIES), size)
        some_ids, firsts = np.unique(some_ids, return_index=True)
        for i in range(blocks):
            block = asked.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i))
            ids, asking = _arrays(block.orderBy("id"), size)
            floor = _first_floor(ids, asking, some_ids, some[firsts], k)
            # written before the next block is asked, so only one block is held at a time
            found = found.union(stored(rows.mapInArrow(_search(ids, asking, floor, k), found.schema), "nearest"))
    once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
