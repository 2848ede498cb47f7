"""Capture selection: site allow-list, URL exclusions, date ranges and
date windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.urls import is_forum_thread
from webstrata.operators.broadcast import sized, small_side

# URLs of archived forum listings are left out of every selection.
DEFAULT_EXCLUSIONS = ("/forum/archive/",)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def filter_sites(captures: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Keep captures whose session site is in ``sites`` (column ``site``).

    Matching is exact and case-sensitive and uses the crawl session's site,
    not the URL host.  An empty list keeps every capture, null sites too.
    """
    if sites is None:
        return captures
    sites, n = sized(sites.select("site").distinct())
    if n == 0:
        return captures
    return captures.join(sites, "site", "left_semi")


def exclude_urls(captures: DataFrame, exclusions: Sequence[str] = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Drop captures whose URL contains any exclusion (case-sensitive)."""
    cond = F.lit(True)
    for s in exclusions:
        cond = cond & ~F.col("url").contains(s)
    return captures.where(cond)


def filter_dates(captures: DataFrame, start, end) -> DataFrame:
    """Keep ``start <= day < end`` (day as written, no zone conversion)."""
    return captures.where((F.col("day") >= F.lit(_as_date(start)))
                          & (F.col("day") < F.lit(_as_date(end))))


def check_boundaries(boundaries: Sequence) -> list[dt.date]:
    """Boundaries as dates; they must be at least two and strictly increasing."""
    days = [_as_date(b) for b in boundaries]
    if len(days) < 2:
        raise ValueError("at least two window boundaries are needed")
    for a, b in zip(days, days[1:]):
        if not a < b:
            raise ValueError(f"window boundaries must strictly increase: {a} then {b}")
    return days


def window_start(day: Column, days: list[dt.date]) -> Column:
    """The largest boundary <= day, null outside [first, last)."""
    expr = None
    for lo, hi in zip(days, days[1:]):
        cond = (day >= F.lit(lo)) & (day < F.lit(hi))
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return expr


def assign_windows(captures: DataFrame, boundaries: Sequence) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for ``[d_i, d_i+1)`` windows.

    Captures outside ``[first, last)`` are dropped.  The range test is a
    ``CASE`` over the few boundaries, so no join or shuffle is needed, and
    the outer bounds are a plain range filter that reaches the scan.
    """
    days = check_boundaries(boundaries)
    ends = None
    for lo, hi in zip(days, days[1:]):
        ends = F.when(F.col("window_start") == F.lit(lo), F.lit(hi)) if ends is None \
            else ends.when(F.col("window_start") == F.lit(lo), F.lit(hi))
    return (filter_dates(captures, days[0], days[-1])
            .withColumn("window_start", window_start(F.col("day"), days))
            .withColumn("window_end", ends))


def select_captures(captures: DataFrame, sites: DataFrame | None, start, end,
                    exclusions: Sequence[str] = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Captures of the listed sites in ``[start, end)``, exclusions removed."""
    return filter_dates(exclude_urls(filter_sites(captures, sites), exclusions), start, end)


def watched_captures(captures: DataFrame, watch: DataFrame) -> DataFrame:
    """Captures of watched URLs made in a session of the watched site."""
    watch = watch.select("url", "site").distinct()
    return captures.join(small_side(watch), ["url", "site"], "inner")


def forum_flags(captures: DataFrame) -> DataFrame:
    """One row per distinct URL with ``is_forum`` (thread page or not)."""
    return (captures.select("url").distinct()
            .withColumn("is_forum", F.coalesce(is_forum_thread(F.col("url")), F.lit(False))))
