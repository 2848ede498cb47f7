"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; documents whose fingerprints differ in at most a
few bits are near duplicates, directly or through a chain of others.

Fingerprints that can be that close share the bits of at least two of the
blocks that the 64 bits are cut into, so only fingerprints with equal bits
in two blocks meet in a task.  There a table of Hamming distances to
fixed reference fingerprints (pivots) discards most pairs: the distances of
two fingerprints to one pivot never differ by more than the fingerprints
themselves.  The pairs that remain are verified bit by bit.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from webstrata.operators.links import connected_components
from webstrata.session import run_dir

#: Reference fingerprints, drawn once for all runs.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)
#: Fingerprints of one group that a task compares with each other.
GROUP_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle; without any word the
    fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxh64_intdigest(x, 42) for x in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number; a null text counts as empty."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py() or b"", shingle_words) for x in texts], pa.int64())

    return prints(text.cast("binary"))


def _equal_block_keys(bits: Column, max_bits: int) -> Column:
    """The fingerprint's bits in each pair of blocks.

    There are two blocks more than bits may differ, so two fingerprints that
    are close enough agree in at least one pair.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [(m + n + (1 << 63)) % (1 << 64) - (1 << 63) for m, n in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def clusters(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the number of the first one it is linked with, at any remove.

    Each fingerprint is compared only with those not yet in a cluster, so a
    dense group of near copies costs little more than one pass over it.
    """
    first = np.arange(len(prints))
    left = first.copy()
    table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int8)
    rest = table
    while len(left) > 1:
        root, left, rest = left[0], left[1:], rest[:, 1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            near = np.flatnonzero(np.abs(rest - table[:, at, None]).max(0) <= max_bits)
            near = near[np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits]
            if len(near):
                first[left[near]] = root
                reached += left[near].tolist()
                left, rest = np.delete(left, near), np.delete(rest, near, 1)
    return first


def _link_groups(max_bits: int):
    """Links from each node of a sorted run of groups to the first node of its cluster."""
    def run(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(held)]
            group, prints, node = held
            ends = np.flatnonzero(group[1:] != group[:-1]) + 1
            if batch is None:
                ends = np.append(ends, len(group))
            if not len(ends):
                continue
            starts, a, b = np.concatenate(([0], ends[:-1])), [], []
            for i in np.flatnonzero(ends - starts > 1):
                own = slice(starts[i], ends[i])
                first = clusters(prints[own].view(np.uint64), max_bits)
                moved = np.flatnonzero(first != np.arange(len(first)))
                a.append(node[own][moved])
                b.append(node[own][first[moved]])
            held = [x[ends[-1]:] for x in held]
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def near_links(prints: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that join all near fingerprints into their components.

    ``prints`` has distinct ``bits`` with a ``node`` number each.  Groups with
    more than ``group_rows`` rows are cut into parts, and every two parts meet
    in a task of their own.
    """
    keyed = prints.select("node", "bits", F.explode(_equal_block_keys(F.col("bits"), max_bits)).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > group_rows)
             .select("key", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    meetings = F.when(F.col("parts").isNull(), F.array(F.col("key"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                    lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other))))
    return (keyed.join(large, "key", "left")
            .select(F.explode(meetings).alias("group"), "bits", "node")
            .repartition("group").sortWithinPartitions("group", "node")
            .mapInArrow(_link_groups(max_bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents by near-equal fingerprints.

    Returns ``key``, ``bits`` (the fingerprint as a signed number) and
    ``component_id``, the smallest key reachable through links of at most
    ``max_bits`` differing bits.  Equal texts share a fingerprint and are
    compared once.  A row without a key joins the component of its
    fingerprint but never names one (its component is null if no row with a
    key has that fingerprint).  Keys are integers; repeated rows stay.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "simhash")
    docs.select(F.col(key).cast("long").alias("node"), simhash(F.col(text), shingle_words).alias("bits")).write.parquet(out)
    prints = spark.read.parquet(out)
    distinct = prints.where(F.col("node").isNotNull()).groupBy("bits").agg(F.min("node").alias("node"))
    components = connected_components(near_links(distinct, max_bits))
    named = (distinct.join(components, "node", "left")
             .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "bits", "left").select(F.col("node").alias(key), "bits", "component_id")
