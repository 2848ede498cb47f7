"""Links of archived pages led on to the captures that show their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.urls import replay_key
from webstrata.operators.broadcast import small_side
from webstrata.session import stored

# A content with more captures than this is joined in several parts.
PART_ROWS = 100_000
DAY = 86_400


def with_contents(captures: DataFrame, contents: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Inner join on ``content_id`` that splits the captures of often captured contents.

    The shared error page can hold a large share of all captures.  Its row of
    ``contents`` is repeated once for every ``part_rows`` of them, and each
    part of its captures meets one copy.
    """
    counts = captures.groupBy("content_id").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).where("parts > 1")
    parts = small_side(stored(counts, "content-parts"))
    n_parts = F.coalesce("parts", F.lit(1))
    left = captures.join(parts, "content_id", "left").withColumn("part", F.pmod(F.xxhash64("record_id"), n_parts).cast("int")).drop("parts")
    right = contents.join(parts, "content_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("parts")
    return left.join(right, ["content_id", "part"]).drop("part")


def nearest_copies(asked: DataFrame, copies: DataFrame) -> DataFrame:
    """For each ``url_key, at`` in ``asked`` the copy of that URL nearest in time, as ``copy`` (``at, record_id``).

    Times are in seconds.  Of two copies equally near the earlier one is taken,
    and of copies of one second the smallest ``record_id``.  URLs without a copy
    are left out.

    Rows are first reduced to one for each URL and second, and put in order day
    by day, so even a URL that every page links to has at most 86,400 rows in
    one group.  The nearest copies of other days come from each day's first and last.
    """
    rows = asked.select("url_key", "at", F.lit(None).cast("string").alias("record_id"), F.lit(True).alias("asked")).unionByName(
        copies.select("url_key", "at", "record_id", F.lit(False).alias("asked")))
    seconds = stored(rows.groupBy("url_key", "at").agg(F.min("record_id").alias("record_id"), F.max("asked").alias("asked"))
                     .withColumn("day", F.floor(F.col("at") / DAY)), "replay-times")
    seconds = seconds.withColumn("copy", F.when(F.col("record_id").isNotNull(), F.struct("at", "record_id")))

    def latest(copy: str, group: list[str], order, end: int):
        return F.last(copy, ignorenulls=True).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, end))

    days = seconds.groupBy("url_key", "day").agg(F.min("copy").alias("first"), F.max("copy").alias("last"))
    days = days.select("url_key", "day", latest("last", ["url_key"], F.asc("day"), -1).alias("earlier_day"),
                       latest("first", ["url_key"], F.desc("day"), -1).alias("later_day"))
    same_day = seconds.select("url_key", "day", "at", "asked", latest("copy", ["url_key", "day"], F.asc("at"), 0).alias("before"),
                              latest("copy", ["url_key", "day"], F.desc("at"), 0).alias("after")).where("asked")
    before, after = F.coalesce("before", "earlier_day"), F.coalesce("after", "later_day")
    earlier = after.isNull() | (F.col("at") - before["at"] <= after["at"] - F.col("at"))
    return (same_day.join(days, ["url_key", "day"]).select("url_key", "at", F.when(earlier, before).otherwise(after).alias("copy"))
            .where("copy is not null"))


def replay_links(captures: DataFrame, links: DataFrame) -> DataFrame:
    """For every link on every capture, the capture of its target closest in time.

    ``links`` holds the distinct ``links`` of each ``content_id``.  Captures
    without a download time take no part.  A link and a capture belong together
    if their URLs have the same :func:`replay_key`.  ``target_record_id`` and
    ``gap_seconds`` (negative for an older target) are null if no capture shows the target.
    """
    captures = stored(captures.where("download_ts is not null").select(
        "record_id", "content_id", replay_key(F.col("url")).alias("url_key"), F.unix_seconds("download_ts").alias("at")), "replay-captures")
    links = stored(links.select("content_id", F.transform("links", lambda u: F.struct(u.alias("link"), replay_key(u).alias("url_key"))).alias("links"))
                   .where(F.size("links") > 0), "replay-links")
    pages = with_contents(captures.select("record_id", "content_id", "at"), links)
    found = nearest_copies(pages.select("at", F.explode("links.url_key").alias("url_key")), captures)
    return (pages.select("record_id", "at", F.explode("links").alias("to")).select("record_id", "at", "to.link", "to.url_key")
            .join(found, ["url_key", "at"], "left")
            .select("record_id", "link", F.col("copy.record_id").alias("target_record_id"), (F.col("copy.at") - F.col("at")).alias("gap_seconds")))
