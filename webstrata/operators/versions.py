"""Page versions: all captures of one content id within one date window.

A version is keyed by content, not by URL: the same bytes served under
several URLs form one version, and the attributes (URL, corpus, MIME type,
client, ``active``) come from the latest capture in history order.
History order is download time, crawl session, URL, record id, with nulls
first, which is a total order because record ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEY = ["download_ts", "crawl_session", "url", "record_id"]

VERSION_COLUMNS = [
    "window_start", "window_end", "content_id", "n_captures",
    "crawl_id", "crawl_date", "crawl_date_first", "crawl_date_last",
    "page_downl_date", "page_downl_date_first", "page_downl_date_last",
    "url", "active", "corpus", "mime_type", "client_country", "client_lang",
]


def _order_key():
    return F.struct(*[F.col(c) for c in HISTORY_KEY])


def _last_attributes():
    return F.max_by(
        F.struct("url", "active", "corpus", "mime_type", "client_country", "client_lang"),
        _order_key())


def version_summary(windowed: DataFrame) -> DataFrame:
    """Versions without history arrays: counts, first/last seen, attributes.

    Every aggregate here is combined map-side, so a content id holding a
    large share of all captures (a shared error page) is reduced before
    the shuffle.
    """
    return (windowed.groupBy("window_start", "window_end", "content_id")
            .agg(F.count(F.lit(1)).alias("n_captures"),
                 F.min("crawl_ts").alias("crawl_date_first"),
                 F.max("crawl_ts").alias("crawl_date_last"),
                 F.min("download_ts").alias("page_downl_date_first"),
                 F.max("download_ts").alias("page_downl_date_last"),
                 _last_attributes().alias("last"))
            .select("window_start", "window_end", "content_id", "n_captures",
                    "crawl_date_first", "crawl_date_last",
                    "page_downl_date_first", "page_downl_date_last",
                    F.col("last.url").alias("url"),
                    F.coalesce(F.col("last.active") == "1", F.lit(False)).alias("active"),
                    F.col("last.corpus").alias("corpus"),
                    F.col("last.mime_type").alias("mime_type"),
                    F.col("last.client_country").alias("client_country"),
                    F.col("last.client_lang").alias("client_lang")))


def version_history(windowed: DataFrame) -> DataFrame:
    """Versions with their full capture history.

    ``crawl_id``, ``crawl_date`` and ``page_downl_date`` list the sessions,
    crawl times and download times in history order, repeats kept.  The
    scalar columns are the same as :func:`version_summary`.

    A content id can have a large share of all captures.  So the captures of
    each month are sorted on their own, and the sorted months then only follow
    each other in the version's row.
    """
    key = ["window_start", "window_end", "content_id"]
    captures = F.array_sort(F.collect_list(F.struct(*HISTORY_KEY, "crawl_ts")))
    last = F.max(F.struct(*HISTORY_KEY, "active", "corpus", "mime_type", "client_country", "client_lang"))
    months = (windowed.groupBy(*key, F.date_trunc("month", "download_ts").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("crawl_ts").alias("crawl_first"), F.max("crawl_ts").alias("crawl_last"),
                   F.min("download_ts").alias("download_first"), last.alias("last"), captures.alias("captures")))
    in_order = F.array_sort(F.collect_list(F.struct("month", "captures")))
    grouped = (months.groupBy(*key)
               .agg(F.sum("n").alias("n_captures"), F.min("crawl_first").alias("crawl_date_first"), F.max("crawl_last").alias("crawl_date_last"),
                    F.min("download_first").alias("page_downl_date_first"), F.max("last").alias("last"),
                    F.flatten(F.transform(in_order, lambda m: m["captures"])).alias("hist"))
               .withColumn("page_downl_date_last", F.col("last.download_ts")))
    return grouped.select(
        "window_start", "window_end", "content_id", "n_captures",
        F.transform("hist", lambda h: h["crawl_session"]).alias("crawl_id"),
        F.transform("hist", lambda h: h["crawl_ts"]).alias("crawl_date"),
        "crawl_date_first", "crawl_date_last",
        F.transform("hist", lambda h: h["download_ts"]).alias("page_downl_date"),
        "page_downl_date_first", "page_downl_date_last",
        F.col("last.url").alias("url"),
        F.coalesce(F.col("last.active") == "1", F.lit(False)).alias("active"),
        F.col("last.corpus").alias("corpus"),
        F.col("last.mime_type").alias("mime_type"),
        F.col("last.client_country").alias("client_country"),
        F.col("last.client_lang").alias("client_lang"),
    )


def version_captures(windowed: DataFrame) -> DataFrame:
    """Version histories as a long table: one row for each capture, with its
    ``position`` (from 1) in history order.

    However often a content was captured, no row and no task holds its whole
    history: the captures of each hour are numbered on their own (those
    without a download time by session) and moved up by the number of
    captures before them, which comes from counts alone.
    """
    version = ["window_start", "window_end", "content_id"]
    hour = F.coalesce(F.unix_seconds(F.date_trunc("hour", "download_ts")), F.lit(-1 << 62)).alias("hour")
    session = F.when(F.col("download_ts").isNull(), F.coalesce("crawl_session", F.lit(""))).otherwise("").alias("untimed")
    captures = windowed.select(*version, hour, session, *HISTORY_KEY, "crawl_ts")
    part = [*version, "hour", "untimed"]
    earlier = Window.partitionBy(*version).orderBy("hour", "untimed").rowsBetween(Window.unboundedPreceding, -1)
    before = (captures.groupBy(*part).agg(F.count("*").alias("n"))
              .select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    own = F.row_number().over(Window.partitionBy(*part).orderBy(*[F.asc_nulls_first(c) for c in HISTORY_KEY]))
    return (captures.withColumn("own", own).join(before, part)
            .select(*version, (F.col("before") + F.col("own")).alias("position"), "record_id", "url", "crawl_session", "crawl_ts", "download_ts"))


def window_version_report(versions: DataFrame, boundaries_days) -> DataFrame:
    """Per window: versions, new ones, carried-over ones and captures.

    A version is new when its content has no version in an earlier window.
    Windows without versions are reported with zeros.
    """
    first_window = versions.groupBy("content_id").agg(F.min("window_start").alias("first_ws"))
    per = (versions.join(first_window, "content_id")
           .groupBy("window_start")
           .agg(F.count(F.lit(1)).alias("n_versions"),
                F.count(F.when(F.col("window_start") == F.col("first_ws"), 1)).alias("n_new"),
                F.sum("n_captures").alias("n_captures")))
    spark = versions.sparkSession
    windows = spark.createDataFrame([(d,) for d in boundaries_days[:-1]], "window_start date")
    return (windows.join(per, "window_start", "left")
            .select("window_start",
                    F.coalesce("n_versions", F.lit(0)).cast("long").alias("n_versions"),
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
                    (F.coalesce("n_versions", F.lit(0)) - F.coalesce("n_new", F.lit(0))).cast("long").alias("n_carried"),
                    F.coalesce("n_captures", F.lit(0)).cast("long").alias("n_captures")))
