"""Per-URL change history: contents seen under a URL, their lifetimes,
reverts, churn, recapture intervals and as-of states.

Per-URL ordering uses window functions partitioned by URL.  The number of
captures of one URL is bounded by the crawl sessions that visit it; the
skewed key of the archive is a content id (a shared error page served
under many URLs), which these operators only aggregate map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def url_change_days(captures: DataFrame) -> DataFrame:
    """Each distinct (url, content) with first and last day and count."""
    return captures.groupBy("url", "content_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_captures"))


def version_lifetimes(captures: DataFrame) -> DataFrame:
    """When each content of a URL first appeared, was last seen and was
    succeeded by the next content (by first appearance)."""
    spans = (captures.where(F.col("download_ts").isNotNull())
             .groupBy("url", "content_id")
             .agg(F.min("download_ts").alias("first_seen"), F.max("download_ts").alias("last_seen")))
    w = Window.partitionBy("url").orderBy("first_seen", "content_id")
    return spans.select(
        "url", "content_id", F.row_number().over(w).cast("int").alias("seq"),
        "first_seen", "last_seen", F.lead("first_seen").over(w).alias("next_first_seen"))


def _ordered_changes(captures: DataFrame) -> DataFrame:
    """Timed captures with a flag for a content change from the previous one."""
    timed = captures.where(F.col("download_ts").isNotNull())
    w = Window.partitionBy("url").orderBy("download_ts", "record_id")
    prev = F.lag("content_id").over(w)
    return timed.select("url", "content_id",
                        (prev.isNotNull() & (prev != F.col("content_id"))).alias("changed"))


def content_reverts(captures: DataFrame) -> DataFrame:
    """URLs whose content returned to an earlier version.

    Over a URL's timed captures in order, the captures form runs of equal
    content; every run after the first run of its content is a revert, so
    reverts = changes + 1 - distinct contents.
    """
    per = (_ordered_changes(captures).groupBy("url")
           .agg(F.count(F.lit(1)).alias("n_captures"),
                F.count_distinct("content_id").alias("n_contents"),
                F.count(F.when(F.col("changed"), 1)).alias("n_changes")))
    return (per.withColumn("n_reverts", F.col("n_changes") + 1 - F.col("n_contents"))
            .where(F.col("n_reverts") > 0)
            .select("url", F.col("n_reverts").cast("long"), "n_captures", "n_contents"))


def url_version_counts(captures: DataFrame) -> DataFrame:
    """Per URL: captures, distinct contents, content changes, day span."""
    base = captures.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("content_id").alias("n_contents"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    changes = (_ordered_changes(captures).groupBy("url")
               .agg(F.count(F.when(F.col("changed"), 1)).alias("n_changes")))
    return (base.join(changes, "url", "left")
            .select("url", "n_captures", "n_contents",
                    F.coalesce("n_changes", F.lit(0)).cast("long").alias("n_changes"),
                    "first_day", "last_day"))


def capture_intervals(captures: DataFrame) -> DataFrame:
    """Gaps in seconds between consecutive downloads of each URL."""
    timed = captures.where(F.col("download_ts").isNotNull()).select(
        "url", "record_id", F.unix_seconds("download_ts").alias("t"))
    w = Window.partitionBy("url").orderBy("t", "record_id")
    gaps = timed.withColumn("gap", F.col("t") - F.lag("t").over(w))
    return (gaps.groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_captures"),
                 F.min("gap").alias("min_gap_s"), F.max("gap").alias("max_gap_s"),
                 ((F.max("t") - F.min("t")) / (F.count(F.lit(1)) - 1)).alias("mean_gap_s"))
            .where(F.col("n_captures") >= 2)
            .select("url", "n_captures", F.col("min_gap_s").cast("long"),
                    F.col("max_gap_s").cast("long"), F.col("mean_gap_s").cast("double")))


def url_state_asof(captures: DataFrame, watch: DataFrame) -> DataFrame:
    """For each watched URL and each session start of its site, the content
    of the URL's latest capture downloaded at or before that instant.

    An as-of join written as a union of captures and points ordered by
    time, where each point takes the last capture before it; captures sort
    before points at equal times and by record id among themselves.
    """
    watch = watch.select("url", "site").distinct()
    points = (captures.where(F.col("crawl_ts").isNotNull())
              .select("site", F.col("crawl_ts").alias("point")).distinct()
              .join(watch, "site")
              .select("url", F.col("point").alias("t"), F.lit(1).alias("kind"),
                      F.lit(None).cast("string").alias("record_id"),
                      F.lit(None).cast("string").alias("content_id"),
                      F.col("point")))
    caps = (captures.where(F.col("download_ts").isNotNull())
            .join(watch.select("url").distinct(), "url", "left_semi")
            .select("url", F.col("download_ts").alias("t"), F.lit(0).alias("kind"),
                    "record_id", "content_id", F.lit(None).cast("timestamp").alias("point")))
    w = (Window.partitionBy("url").orderBy("t", "kind", "record_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("kind") == 0, F.struct(
        F.col("content_id"), F.col("t").alias("as_of_download"))), ignorenulls=True).over(w)
    merged = caps.unionByName(points).withColumn("last", last)
    return (merged.where(F.col("kind") == 1)
            .select("url", "point", F.col("last.content_id").alias("content_id"),
                    F.col("last.as_of_download").alias("as_of_download")))


def session_new_urls(captures: DataFrame) -> DataFrame:
    """Per crawl session: URLs captured, and URLs first captured in it."""
    c = captures.where(F.col("crawl_session").isNotNull() & F.col("download_ts").isNotNull())
    first = (c.groupBy("url")
             .agg(F.min_by("crawl_session", F.struct("download_ts", "record_id")).alias("crawl_session"))
             .groupBy("crawl_session").agg(F.count(F.lit(1)).alias("n_new_urls")))
    seen = c.groupBy("crawl_session").agg(F.count_distinct("url").alias("n_urls"))
    return (seen.join(first, "crawl_session", "left")
            .select("crawl_session", "n_urls",
                    F.coalesce("n_new_urls", F.lit(0)).cast("long").alias("n_new_urls")))
