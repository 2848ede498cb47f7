"""Near-duplicate detection with MinHash and banded locality-sensitive
hashing, confirmed by exact Jaccard similarity.

Signatures are computed JVM-side: every shingle is hashed once and the
``num_hashes`` MinHash values are minima of seeded re-hashes.  Items that
agree on all rows of some band become candidates; every candidate pair is
then scored exactly on its shingle sets, so the reported similarity is
exact and no pair below ``min_similarity`` is returned.  With 20 bands of
5 rows a pair of similarity 0.8 becomes a candidate with probability
above 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.session import stored

BANDS = 20
ROWS = 5


def token_shingles(text: Column, n: int, lower: bool) -> Column:
    """Distinct ``n``-token shingles of a text (tokens split on white space).

    A text with fewer than ``n`` tokens has no shingles.  The token array
    enters the shingle lambda as a lambda variable: a lambda that referred
    to the split expression itself would split the text again for every
    shingle, which is quadratic in the length of a page.
    """
    t = F.lower(text) if lower else text
    tokens = F.filter(F.split(t, r"(?U)\s+"), lambda x: x != "")

    def of(toks: Column) -> Column:
        sh = F.transform(F.sequence(F.lit(0), F.size(toks) - n),
                         lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
        return F.when(F.size(toks) >= n, F.array_distinct(sh)).otherwise(F.array().cast("array<string>"))

    return F.element_at(F.transform(F.array(tokens), of), 1)


def minhash_buckets(items: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, buckets)`` rows, with a bucket for each band, from ``(id, shingles)`` rows.

    Shingles are exploded and each MinHash value is a ``min`` aggregate of
    a seeded hash, so the signature is one code-generated aggregation that
    combines map-side per id.
    """
    sh = items.select("id", F.explode("shingles").alias("s")).select("id", F.xxhash64("s").alias("h"))
    n = bands * rows
    sig = sh.groupBy("id").agg(*[F.min(F.xxhash64(F.lit(i), F.col("h"))).alias(f"m{i}") for i in range(n)])
    buckets = [F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    return sig.select("id", F.array(*buckets).alias("buckets"))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def bucket_pairs(buckets: DataFrame, *within: str) -> DataFrame:
    """Pairs ``(na, nb)``, ``na < nb``, of items ``n`` that share a bucket and the columns ``within``.

    Joined by sorting: spread over the bands, the buckets are many times larger
    than Spark takes them for, so it would broadcast them.
    """
    b = buckets.select("n", *within, F.posexplode("buckets").alias("band", "bucket"))
    left, right = b.withColumnRenamed("n", "na"), b.withColumnRenamed("n", "nb")
    return left.hint("merge").join(right, [*within, "band", "bucket"]).where("na < nb").select("na", "nb").distinct()


def similar_pairs(items: DataFrame, min_similarity: float, group: DataFrame | None = None) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, with exact Jaccard >= ``min_similarity``.

    ``items`` has a row of ``id`` and a ``shingles`` array for each item.  They are
    stored with a short number, by which their buckets and the candidates go.
    With ``group`` (rows of ``id, g``) only pairs that share some ``g`` are
    considered; the group becomes part of the bucket key, so candidates never
    form across groups.  An item of many groups meets them with one row, before
    its bands are spread.
    """
    items = stored(items.where(F.size("shingles") > 0).withColumn("n", F.monotonically_increasing_id()), "shingles")
    b = minhash_buckets(items.select(F.col("n").alias("id"), "shingles")).withColumnRenamed("id", "n")
    if group is not None:
        b = b.join(group.select("id", "g").distinct().join(items.select("id", "n"), "id").select("n", "g"), "n")
    cand = stored(bucket_pairs(b) if group is None else bucket_pairs(b, "g"), "candidates")
    met = items.join(cand.select(F.explode(F.array("na", "nb")).alias("n")), "n", "left_semi")
    sa = met.select(F.col("n").alias("na"), F.col("id").alias("ia"), F.col("shingles").alias("sa"))
    sb = met.select(F.col("n").alias("nb"), F.col("id").alias("ib"), F.col("shingles").alias("sb"))
    scored = cand.join(sa, "na").join(sb, "nb").select(F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"),
                                                       jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(min_similarity))


def strip_tags(html: Column) -> Column:
    """Remove every ``<`` through the next ``>``."""
    return F.regexp_replace(html, r"<[^>]*>", "")
