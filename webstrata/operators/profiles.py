"""Archive profiles: sessions, sites, days, MIME types, clients, shared
contents, payload coverage and duplicate records.

Joins on content id are made after aggregating the captures to one row
per content (or per content and group), so the shared error page, which
holds a large share of all captures, never meets the join as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.urls import site_key, url_domain


def crawl_session_summary(captures: DataFrame) -> DataFrame:
    """Per crawl session: site, start time, captures, URLs, contents, span."""
    return (captures.where(F.col("crawl_session").isNotNull())
            .groupBy("crawl_session")
            .agg(F.first("site").alias("site"), F.first("crawl_ts").alias("crawl_ts"),
                 F.count(F.lit(1)).alias("n_captures"),
                 F.count_distinct("url").alias("n_urls"),
                 F.count_distinct("content_id").alias("n_contents"),
                 F.min("download_ts").alias("first_download"),
                 F.max("download_ts").alias("last_download")))


def offsite_captures(captures: DataFrame) -> DataFrame:
    """Captures of a URL that is neither on the session's site nor on one of its subdomains."""
    dom = url_domain(F.col("url"))
    site = site_key(F.col("site"))
    return (captures.where(F.col("site").isNotNull())
            .select("record_id", "site", "url", dom.alias("domain"))
            .where((F.col("domain") != site) & ~F.endswith("domain", F.concat(F.lit("."), site))))


def shared_content_urls(captures: DataFrame) -> DataFrame:
    """Contents captured under at least two distinct URLs."""
    per_url = captures.groupBy("content_id", "url").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("site").alias("sites"))
    return (per_url.groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("n_urls"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("sites")))).cast("long").alias("n_sites"),
                 F.sum("n").alias("n_captures"),
                 F.array_sort(F.collect_list("url")).alias("urls"))
            .where(F.col("n_urls") >= 2)
            .select("content_id", "n_urls", "n_sites", F.col("n_captures").cast("long"), "urls"))


def top_shared_contents(captures: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` contents seen under the most distinct URLs."""
    per = captures.groupBy("content_id").agg(
        F.count_distinct("url").alias("n_urls"), F.count(F.lit(1)).alias("n_captures"))
    top = per.orderBy(F.col("n_urls").desc(), F.col("n_captures").desc(), F.col("content_id")).limit(k)
    w = Window.orderBy(F.col("n_urls").desc(), F.col("n_captures").desc(), F.col("content_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "content_id", "n_urls", "n_captures")


def site_capture_summary(captures: DataFrame) -> DataFrame:
    """Per site (null included): captures, active ones, URLs, contents, days."""
    return captures.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count(F.when(F.col("active") == "1", 1)).alias("n_active"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("content_id").alias("n_contents"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def daily_captures(captures: DataFrame) -> DataFrame:
    """Per site and day: captures, URLs and contents first seen that day."""
    first_day = captures.groupBy("content_id").agg(F.min("day").alias("first"))
    site_day_content = captures.select("site", "day", "content_id").distinct()
    new = (site_day_content.join(first_day, "content_id")
           .where(F.col("day") == F.col("first"))
           .groupBy("site", "day").agg(F.count(F.lit(1)).alias("n_new_contents")))
    base = captures.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("url").alias("n_urls"))
    cond = base["site"].eqNullSafe(new["site"]) & (base["day"] == new["day"])
    return (base.join(new, cond, "left")
            .select(base["site"], base["day"], "n_captures", "n_urls",
                    F.coalesce("n_new_contents", F.lit(0)).cast("long").alias("n_new_contents")))


def payload_ids(payload_records: DataFrame) -> DataFrame:
    """Distinct content ids stored in the data archive (bodies not read)."""
    return (payload_records.where(F.col("kind") == "data")
            .select(F.col("record_id").alias("content_id")).distinct())


def missing_payloads(captures: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Contents referred to by captures that the data archive lacks."""
    per = captures.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("url").alias("n_urls"),
        F.min("day").alias("first_day"))
    return per.join(stored_ids, "content_id", "left_anti")


def orphan_payloads(payloads: DataFrame, captures: DataFrame) -> DataFrame:
    """Stored payloads that no usable capture refers to."""
    refs = captures.select("content_id").distinct()
    return payloads.select("content_id", "n_bytes").join(refs, "content_id", "left_anti")


def _map_fingerprint(m):
    return F.sha2(F.to_json(F.array_sort(F.map_entries(m))), 256)


def duplicate_records(capture_records: DataFrame, payload_records: DataFrame) -> DataFrame:
    """Record ids stored more than once, per archive file."""
    caps = capture_records.select(
        F.lit("capture_records").alias("table_name"), "record_id",
        F.concat_ws("|", F.coalesce("kind", F.lit("")), F.coalesce(_map_fingerprint(F.col("metadata")), F.lit(""))).alias("fp"))
    pays = payload_records.select(
        F.lit("payload_records").alias("table_name"), "record_id",
        F.concat_ws("|", F.coalesce("kind", F.lit("")), F.coalesce(F.sha2("body", 256), F.lit(""))).alias("fp"))
    return (caps.unionByName(pays).groupBy("table_name", "record_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fp").alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def mime_profile(captures: DataFrame, payload_sizes: DataFrame) -> DataFrame:
    """Per MIME type as written: captures, contents, stored ones, bytes."""
    per = captures.groupBy("mime_type", "content_id").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(payload_sizes.select("content_id", "n_bytes"), "content_id", "left")
    return j.groupBy("mime_type").agg(
        F.sum("n").cast("long").alias("n_captures"),
        F.count(F.lit(1)).alias("n_contents"),
        F.count("n_bytes").alias("n_stored"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("stored_bytes"))


def client_mix(captures: DataFrame) -> DataFrame:
    """Captures by corpus, crawler country and crawler language."""
    return captures.groupBy("corpus", "client_country", "client_lang").agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("site").alias("n_sites"),
        F.count_distinct("content_id").alias("n_contents"))


def publication_lag(captures: DataFrame, headers: DataFrame) -> DataFrame:
    """Seconds between a page's declared publication and first download."""
    first = (captures.where(F.col("download_ts").isNotNull())
             .groupBy("content_id").agg(F.min("download_ts").alias("first_download")))
    pub = headers.where(F.col("published_date").isNotNull()).select("content_id", "published_date")
    return (first.join(pub, "content_id")
            .select("content_id", "published_date", "first_download",
                    (F.unix_seconds("first_download") - F.unix_seconds("published_date")).alias("lag_s")))


def title_changes(captures: DataFrame, headers: DataFrame) -> DataFrame:
    """The titles each URL carried, with first and last download."""
    per = (captures.where(F.col("download_ts").isNotNull())
           .groupBy("url", "content_id")
           .agg(F.min("download_ts").alias("lo"), F.max("download_ts").alias("hi")))
    titled = headers.where(F.col("title").isNotNull()).select("content_id", "title")
    return (per.join(titled, "content_id")
            .groupBy("url", "title")
            .agg(F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
                 F.count_distinct("content_id").alias("n_contents")))
