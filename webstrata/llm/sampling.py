"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(*columns: str | Column, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) drawn from the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / F.lit(float(1 << 53))).cast("double")


def sample_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """Keep about ``most`` rows of each label, and every row of rarer labels.

    A row stays if the hash of its key is below its label's rate, so the
    same rows are drawn whenever a lost task runs again.
    """
    sizes = rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()
    rates = [x for name, n in sizes for x in (F.lit(name), F.lit(min(1.0, most / n)))]
    if not rates:
        return rows.limit(0)
    return rows.where(unit_hash(key) < F.create_map(*rates)[F.col(label)])
