"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
one byte, the text falls into groups of tokens that cover the same bytes.
Mostly the two agree for a while, one token against one token, so the ends
are compared in stretches at the current shift between the two arrays, each
stretch twice as long as the last.  Where they part, the tokens are walked
one by one up to the next common end, which gives the new shift.

Tokens that share bytes are linked.  How often each pair of ids is linked in
the whole corpus shows which tokens stand for each other, for example to
carry embeddings or scores over to a new tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from webstrata.llm.token_counts import PATTERN
from webstrata.session import run_dir

#: Pairs of ids that are sent to all tasks: the most frequent ones, at most this many.
FREQUENT_PAIRS = 500_000

#: Links after which the rows found so far are handed on.
BATCH_LINKS = 1 << 20

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair:long,n:long>>"


class Encoder(NamedTuple):
    """A tokenizer: ids of a text after a space, and the bytes of each id."""

    encode: Callable[[str], np.ndarray]
    token_bytes: list[bytes]
    lengths: np.ndarray


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def byte_level_encoder(vocabulary: bytes) -> Encoder:
    """A byte-level BPE tokenizer from its JSON file, without special tokens.

    The ids of such a vocabulary are in the order of the merges, so they are
    the ranks by which byte pairs are merged.
    """
    content = json.loads(vocabulary)
    special = {t["content"] for t in content.get("added_tokens", []) if t.get("special")}
    letters = byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda text: encoding.encode_to_numpy(" " + text, disallowed_special=()), table, np.array([*map(len, table)]))


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> Encoder:
    """A SentencePiece tokenizer from its model file; it puts the space before a text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    return Encoder(lambda text: np.array(pieces.encode(text, num_threads=1), np.int64), table, np.array([*map(len, table)]))


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Where tokens of both sequences end at the same byte.

    Takes the byte at which each token ends; both sequences cover the same
    bytes.  Returns, for each group of tokens between two common ends, the
    number of tokens up to its end in either sequence.
    """
    upto_a, upto_b = [], []
    i, j, n = 0, 0, len(ends_a)
    while i < n:
        a, b = ends_a[i], ends_b[j]
        if a == b:
            first, shift, step = i, j - i, 1
            i += 1
            while i < n and ends_a[i:i + step] == ends_b[i + shift:i + shift + step]:
                i, step = i + step, 2 * step
            while step > 1:  # the ends part within this step
                step //= 2
                if ends_a[i:i + step] == ends_b[i + shift:i + shift + step]:
                    i += step
            i = min(i, n)
            j = i + shift
            upto_a += range(first + 1, i + 1)
            upto_b += range(first + shift + 1, j + 1)
            continue
        while a != b:
            if a < b:
                i += 1
                a = ends_a[i]
            else:
                j += 1
                b = ends_b[j]
        i, j = i + 1, j + 1
        upto_a.append(i)
        upto_b.append(j)
    return upto_a, upto_b


def links(ends_a: np.ndarray, ends_b: np.ndarray, upto_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share bytes.

    A pair shares bytes if one token's last byte lies in the other; where both
    end together, the pair counts once.
    """
    inner = np.ones(len(ends_b), bool)
    inner[upto_b - 1] = False
    inner = np.flatnonzero(inner)
    return (np.concatenate((np.arange(len(ends_a)), np.searchsorted(ends_a, ends_b[inner]))),
            np.concatenate((np.searchsorted(ends_b, ends_a), inner)))


def group_text(a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, digits: list[bytes]) -> bytes:
    """The ids of each group, as ``a1,a2|b1;a3|b2,b3``."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[upto_a - 1] = last_b[upto_b - 1] = 1
    # each id comes after those of the groups before it, and b's after a's of its own group
    place_a = np.arange(len(a)) + np.repeat(np.concatenate(([0], upto_b[:-1])), np.diff(upto_a, prepend=0))
    place_b = np.arange(len(b)) + np.repeat(upto_a, np.diff(upto_b, prepend=0))
    order = np.empty(len(a) + len(b), np.int64)
    order[place_a] = 3 * a.astype(np.int64) + last_a
    order[place_b] = 3 * b + 2 * last_b
    return b"".join(map(digits.__getitem__, order.tolist()))[:-1]


def digits_of(most: int) -> list[bytes]:
    """Each number below ``most``, followed by a comma, a bar and a semicolon in turn."""
    return [f"{i}{mark}".encode() for i in range(most) for mark in ",|;"]


NO_TOKENS = (0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def align_text(text: str | None, one: Encoder, two: Encoder, digits: list[bytes]) -> tuple:
    """Alignment of one text; ``NO_TOKENS`` if a tokenizer doesn't give back its bytes."""
    if not text:
        return NO_TOKENS
    a, b = one.encode(text), two.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(map(x.token_bytes.__getitem__, ids.tolist())) != whole for x, ids in ((one, a), (two, b))):
        return NO_TOKENS
    ends_a, ends_b = one.lengths[a].cumsum(), two.lengths[b].cumsum()
    upto_a, upto_b = map(np.array, common_ends(ends_a.tolist(), ends_b.tolist()))
    linked_a, linked_b = links(ends_a, ends_b, upto_b)
    pairs, times = np.unique(a[linked_a].astype(np.int64) * len(two.token_bytes) + b[linked_b], return_counts=True)
    found = sha256(group_text(a, b, upto_a, upto_b, digits)).hexdigest()
    return len(a), len(b), len(upto_a), len(linked_a), found, pairs, times


def _align_rows(vocabulary: bytes, model: bytes, schema: pa.Schema):
    """Align the texts of a task; ``text`` is the last column and is not passed on."""
    def batch_of(kept: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        *numbers, pairs, times = zip(*rows)
        edges = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
        counted = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (pairs, times)], ["pair", "n"])
        columns = [*kept.columns[:-1], *map(pa.array, numbers), pa.ListArray.from_arrays(edges, counted)]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_level_encoder(vocabulary), piece_encoder(model)
        digits = digits_of(max(len(one.token_bytes), len(two.token_bytes)))
        for batch in batches:
            first, rows, held = 0, [], 0
            for i, text in enumerate(batch.column(batch.num_columns - 1), 1):
                rows.append(align_text(text.as_py(), one, two, digits))
                held += len(rows[-1][5])
                if held >= BATCH_LINKS or i == batch.num_rows:
                    yield batch_of(batch.slice(first, i - first), rows)
                    first, rows, held = i, [], 0
    return run


def frequent_from(counted: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs are counted at least as often as."""
    sizes = dict(counted.groupBy(F.floor(F.log2("total")).cast("int")).count().collect())
    power = max(sizes, default=0) + 1
    while power > 0 and sizes.get(power - 1, 0) <= most:
        power -= 1
        most -= sizes.get(power, 0)
    return 1 << power


def align_tokenizers(docs: DataFrame, vocabulary: bytes, model: bytes, text: str = "text", key: str = "doc_id",
                     frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece tokenizer (b) on every text.

    ``vocabulary`` is the content of the first one's JSON file, ``model`` that of
    the second one's model file.  Both encode a space and the text.  Returns a row
    for each row of ``docs``: ``key``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups between common ends and of links (pairs of tokens that share bytes),
    ``n_best`` (links whose pair of ids is the corpus's most frequent one for its
    b id, ties included), ``count_sum`` (over the links, how often their pair is
    linked in the corpus) and ``groups_sha256`` (of the ids of all groups).

    A null or empty text, or one whose bytes a tokenizer doesn't give back, has
    no tokens: zeros and an empty text.  Repeated rows and keys count each time.

    The most frequent pairs are sent to all tasks, so that no pair gathers its
    links in one task; links of the others are joined with a shuffle.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "token-alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    schema = rows.drop("_text").schema
    for field in T.StructType.fromDDL(ALIGNED):
        schema.add(field)
    rows.mapInArrow(_align_rows(vocabulary, model, to_arrow_schema(schema)), schema).write.parquet(f"{out}/texts")
    aligned = spark.read.schema(schema).parquet(f"{out}/texts")

    links = aligned.select("_row", F.inline("pairs"))
    sized = piece_encoder(model).lengths.size
    best = F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair") % sized))
    (links.groupBy("pair").agg(F.sum("n").alias("total"))
     .select("pair", "total", best.cast("int").alias("best")).write.parquet(f"{out}/pairs"))
    counted = spark.read.parquet(f"{out}/pairs")
    often = F.col("total") >= frequent_from(counted, frequent_pairs)
    frequent = F.broadcast(counted.where(often))

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"),
                                         F.sum(F.col("n") * F.col("total")).alias("count_sum"))

    others = links.join(frequent, "pair", "left_anti").join(counted.where(~often), "pair")
    totals = sums(links.join(frequent, "pair")).union(sums(others)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(totals, "_row", "left").select(
        F.col("_key").alias(key), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
