"""Scans of the two archive files and the lists that drive selections.

The metadata archive holds one ``header`` record per file and one
``metadata`` record per capture (a download of a URL).  The data archive
holds ``data`` records keyed by the SHA-256 of their body.  Identical
copies of a record can occur; every scan keeps one per record id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata import schemas
from webstrata.functions.dates import compact_instant, iso_instant, text_day, strip_space


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def capture_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_records", schemas.CAPTURE_RECORDS)


def payload_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payload_records", schemas.PAYLOAD_RECORDS)


def segment_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_responses", schemas.SEGMENT_RESPONSES)


def site_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_list", schemas.SITE_LIST)


def watch_urls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_urls", schemas.WATCH_URLS)


def _meta(key: str) -> Column:
    return F.col("metadata").getItem(key)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def typed_metadata(records: DataFrame, *more: str) -> DataFrame:
    """Project ``metadata`` records into typed capture columns (all rows), and ``more`` columns as they are.

    ``site`` is the session text before its first ``@``; ``day`` the date
    text before ``T`` as a real calendar day; ``download_ts`` the date with
    a ``Z`` or ``±HH:mm`` zone in UTC; ``crawl_ts`` the session time.
    """
    session = _meta("crawl_session")
    date = _meta("date")
    after_at = F.regexp_extract(session, r"^(?s)[^@]*@(.*)$", 1)
    return records.where(F.col("kind") == "metadata").select(
        "record_id",
        _meta("content").alias("content_id"),
        _meta("url").alias("url"),
        date.alias("date"),
        session.alias("crawl_session"),
        F.substring_index(session, "@", 1).alias("site"),
        text_day(date).alias("day"),
        iso_instant(date).alias("download_ts"),
        compact_instant(after_at).alias("crawl_ts"),
        _meta("active").alias("active"),
        _meta("corpus").alias("corpus"),
        _meta("type").alias("mime_type"),
        _meta("client_country").alias("client_country"),
        _meta("client_lang").alias("client_lang"),
        _meta("level").alias("level"),
        *more,
    )


def reject_reason() -> Column:
    """First failing check of a typed metadata row, null when usable."""
    return (F.when(_blank(F.col("content_id")), F.lit("no_content"))
            .when(_blank(F.col("url")), F.lit("no_url"))
            .when(F.col("day").isNull(), F.lit("bad_date")))


def classify_captures(records: DataFrame, *more: str) -> DataFrame:
    """Typed metadata rows with their reject reason, copies included."""
    return typed_metadata(records, *more).withColumn("reason", reject_reason())


def scan_captures(records: DataFrame, select: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Usable captures: non-empty content and URL and a valid day, one per record id.

    ``select`` narrows the captures down.  It runs before copies are removed
    (rows with equal ids are identical), so only what it keeps is shuffled.
    """
    usable = classify_captures(records).where(F.col("reason").isNull()).select(*schemas.CAPTURES.fieldNames())
    return (select(usable) if select else usable).dropDuplicates(["record_id"])


def capture_rejects(records: DataFrame) -> DataFrame:
    """Metadata records that cannot be used, with the first reason."""
    return (classify_captures(records).where(F.col("reason").isNotNull())
            .select("record_id", "reason", "url", "date").dropDuplicates(["record_id"]))


def scan_payloads(records: DataFrame) -> DataFrame:
    """One payload per content id (equal ids carry equal bodies)."""
    return (records.where(F.col("kind") == "data")
            .select(F.col("record_id").alias("content_id"), "body")
            .dropDuplicates(["content_id"])
            .withColumn("n_bytes", F.octet_length("body").cast("long")))


def payload_sizes(records: DataFrame) -> DataFrame:
    """``(content_id, n_bytes)`` per content id, without the bodies.

    The length is taken in the scan, before copies are removed, so the
    de-duplication shuffles one number per record instead of the body
    (equal ids carry equal bodies, so any copy gives the same length).
    """
    return (records.where(F.col("kind") == "data")
            .select(F.col("record_id").alias("content_id"), F.octet_length("body").cast("long").alias("n_bytes"))
            .dropDuplicates(["content_id"]))


def load_site_list(lines: DataFrame) -> DataFrame:
    """Sites of the allow-list: trimmed, no blanks or ``#`` comments, distinct.

    Case and ``www.`` are kept: site matching is exact.
    """
    site = strip_space(F.col("entry"))
    return (lines.select(site.alias("site"))
            .where((F.col("site") != "") & ~F.col("site").startswith("#"))
            .distinct())
