"""Size-checked broadcasting of small inputs (site lists, watch lists).

A list is broadcast only when a bounded pass over it proves it small in
both rows and bytes; a larger list is joined with a shuffle instead.  The
pass reads at most ``max_rows + 1`` rows, so the check stays cheap even
when the list turns out to be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lists with more rows than this are joined with a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000
# ... and so are lists whose rows take more than this many bytes.
MAX_BROADCAST_BYTES = 64 << 20


def measure(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[int, int]:
    """Rows and estimated bytes of ``df``, reading at most ``max_rows + 1`` rows.

    A row is taken as its null bits and one word per field plus the bytes
    of its values as text, close to its size in a broadcast hash table.
    """
    cols = df.columns
    width = F.lit(8 + 8 * len(cols))
    for c in cols:
        width = width + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
    r = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(r["n"]), int(r["b"] or 0)


def sized(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
          max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, int]:
    """``df`` (broadcast when small) and its row count, capped at ``max_rows + 1``."""
    n, b = measure(df, max_rows)
    return (F.broadcast(df) if n <= max_rows and b <= max_bytes else df), n


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows and ``max_bytes`` bytes."""
    return sized(df, max_rows, max_bytes)[0]
