"""Spelling variants of a corpus's words, and the common form of each.

Two words are near if one inserted, deleted or replaced letter turns one
into the other.  For a block of words the products of their letter counts
give all squared distances between them at once.  One edit changes these
by at most two, so only the few pairs within that distance are compared
letter by letter.

Near words have equal or adjacent lengths, and one edit leaves at least one
half of the shorter word as it is.  So words only meet in a block with
those of such lengths that share a half with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.session import run_dir, stored

#: Words of one group that are compared in one block.
GROUP_ROWS = 2048
#: Rows of a block that is made up of several small groups.
BLOCK_ROWS = 256
#: Letters are counted in this many columns, by the last bits of their code points.
COUNTERS = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each run of Latin letters in the texts, with A-Z in lower case, as ``key, word``.

    Letters are A-Z, a-z and the characters from U+00C0 to U+00FF.  A null text has no runs.
    """
    runs = docs.select(F.col(key).alias("_key"), F.explode(F.regexp_extract_all(text, F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))).alias("_run"))
    ascii_only = F.octet_length("_run") == F.length("_run")
    return runs.select(F.col("_key").alias(key), F.when(ascii_only, F.lower("_run")).otherwise(F.translate("_run", UPPER, LOWER)).alias("word"))


def near_pairs(words: np.ndarray, shorter: np.ndarray, group: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words of one block, as positions.

    ``words`` holds code points, one word a row; a ``shorter`` word has one
    letter fewer than the row is long, and zero after it.  The first word of a
    pair is one of these.  Both are of the same ``group``, and of different
    ``part``s unless these are negative.
    """
    n, size = words.shape
    counts = np.bincount((np.arange(n)[:, None] * COUNTERS + words % COUNTERS).ravel(), minlength=n * COUNTERS)
    counts = counts.reshape(n, COUNTERS).astype(np.float32 if size < 4096 else np.float64)
    counts[shorter, 0] -= 1  # the zero after the word
    squares = np.einsum("ij,ij->i", counts, counts)
    own = np.flatnonzero(shorter)
    distance = squares[own, None] + squares - 2 * counts[own] @ counts.T
    a, b = np.nonzero((distance <= 2) & (group[own, None] == group))
    a = own[a]
    once = (~shorter[b] | (a < b)) & ((part[a] < 0) | (part[a] != part[b]))
    a, b = a[once], b[once]
    # letters that both words begin with, and end with
    ahead = np.argmin(words[a] == words[b], 1)
    from_end = np.where(shorter[:, None], np.roll(words, 1, 1), words)[:, ::-1]
    behind = np.argmin(from_end[a] == from_end[b], 1)
    near = ahead + behind >= size - 1 - shorter[b]
    return a[near], b[near]


def _code_points(words: pa.Array, size: int) -> np.ndarray:
    """Code points of words of at most ``size`` letters, a row for each, with zeros at the end."""
    return np.array(words.to_pylist(), f"U{size}").view(np.uint32).reshape(len(words), size).astype(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of a task's groups, each pair in both directions.

    Rows come sorted by length and group.  A pair that shares both halves
    is reported by its first halves only.
    """
    def pairs_of(rows: pa.Table) -> pa.RecordBatch:
        size = rows["length"][0].as_py()
        words, total = rows["word"].combine_chunks(), rows["n"].to_numpy()
        letters = _code_points(words, size + 1)
        a, b = near_pairs(letters, *(rows[c].to_numpy() for c in ("shorter", "group", "part")))
        half = size // 2
        once = ~rows["last_half"].to_numpy()[a] | (letters[a, :half] != letters[b, :half]).any(1)
        a, b = a[once], b[once]
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        return pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), pa.array(total[b])], ["word", "other", "other_n"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        ends = _block_ends(held)
        for first, last in zip([0, *ends], ends):
            yield pairs_of(held.slice(first, last - first))
        held = held.slice(ends[-1]) if ends else held
    if held is not None and held.num_rows:
        ends = [*_block_ends(held), held.num_rows]
        for first, last in zip([0, *ends], ends):
            yield pairs_of(held.slice(first, last - first))


def _block_ends(rows: pa.Table) -> list[int]:
    """Where to cut sorted rows into blocks: between groups, and always between lengths.

    The last group may go on in rows to come and stays uncut.
    """
    length, group = rows["length"].to_numpy(), rows["group"].to_numpy()
    edges = np.flatnonzero((group[1:] != group[:-1]) | (length[1:] != length[:-1])) + 1
    ends, first = [], 0
    for i, edge in enumerate(edges):
        after = edges[i + 1] if i + 1 < len(edges) else len(group)
        if length[edge] != length[edge - 1] or after - first > BLOCK_ROWS:
            ends.append(int(edge))
            first = edge
    return ends


def near_words(counted: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs of near words, in both directions, as ``word, other, other_n``.

    ``counted`` has distinct words with their counts ``n``.  Groups with more
    than ``group_rows`` words are cut into parts, and every two parts meet in a
    task of their own.
    """
    size = F.length("word")

    def halves(length: Column, shorter: bool) -> list[Column]:
        first = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("length"), F.lit(shorter).alias("shorter"), F.lit(last).alias("last_half"),
                         (F.right("word", length - first) if last else F.left("word", first)).alias("half")) for last in (False, True)]

    keyed = (counted.select("word", "n", F.explode(F.array(*halves(size, True), *halves(size - 1, False))).alias("at"))
             .select("word", "n", "at.*").withColumn("key", F.xxhash64("length", "last_half", "half")))
    large = (keyed.groupBy("key").count().where(F.col("count") > group_rows)
             .select("key", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    meetings = F.when(F.col("parts").isNull(), F.array(F.struct(F.col("key").alias("group"), F.lit(-1).alias("part")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(
            F.xxhash64("key", F.least(part, other), F.greatest(part, other)).alias("group"),
            F.when(part == other, -1).otherwise(part).alias("part"))))
    return (keyed.join(large, "key", "left")
            .select("word", "n", "length", "shorter", "last_half", F.inline(meetings))
            .repartition("group").sortWithinPartitions("length", "group")
            .mapInArrow(_compare, "word string, other string, other_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """The form that each word leads to in the end, as ``word, root``.

    ``forms`` has ``word, form``.  Each round doubles the steps taken, until no root has a form itself.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10,
                      group_rows: int = GROUP_ROWS) -> DataFrame:
    """Each word of a corpus with the common word that it is probably a variant of.

    ``words`` has a row for each occurrence of a ``word``.  Words with fewer than
    ``min_letters`` letters or ``min_count`` occurrences are left out, and so are
    nulls.  Returns ``word``; ``form``, the most frequent near word (of several the
    first in code-point order) if it occurs at least ``ratio`` times as often,
    else null; ``root``, where the forms lead in the end (the word itself without
    a form); ``n``, the word's occurrences; ``n_near``, its near words; and
    ``form_n``, the form's occurrences.
    """
    spark = words.sparkSession
    out = run_dir(spark, "spelling")
    (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= min_count).write.parquet(f"{out}/words"))
    counted = spark.read.parquet(f"{out}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(counted, group_rows).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    (counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
     .write.parquet(f"{out}/forms"))
    found = spark.read.parquet(f"{out}/forms")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
