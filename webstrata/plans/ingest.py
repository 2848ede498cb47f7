"""Ingest of the archive files into the typed tables later jobs read, and
incremental merging of capture shards into the versions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webstrata import schemas
from webstrata.operators import selection
from webstrata.operators.versions import HISTORY_KEY
from webstrata.plans.inputs import DEFAULT_BOUNDARIES, Archive
from webstrata.session import run_dir, stored, use_utc
from webstrata.sinks.tables import BatchSet, write_by_content
from webstrata.sources import json_lines
from webstrata.sources.archive import read_table


def by_day_ranges(captures: DataFrame) -> DataFrame:
    """Range-partition captures by day and record id for a day-partitioned write.

    The ranges come from a sample of the keys, so a day holding a large
    share of all captures is cut into many tasks while small days share
    one, and each day folder gets few files.
    """
    return captures.repartitionByRange(F.col("day"), F.col("record_id"))


def run_archive_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write ``captures`` (partitioned by day), ``rejects`` and ``payloads`` (bucketed by content id).

    Jobs given ``tables=out`` read only the days they need, and join payloads
    without moving their bodies.

    Each table is replaced as a whole, so a rerun after a stop yields the
    same tables.  Captures are range-partitioned by day and record id
    before the write (see :func:`by_day_ranges`), and row counts are observed
    during the writes.
    """
    a = Archive(spark, folder)
    obs = {t: Observation(t) for t in ("captures", "rejects", "payloads")}
    # counted after the ranges are drawn, which reads the captures once more
    (by_day_ranges(a.captures())
     .observe(obs["captures"], F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{out}/captures"))
    (a.rejects()
     .observe(obs["rejects"], F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    write_by_content(a.payload_records().where("kind = 'data'").select(F.col("record_id").alias("content_id"), "body"), f"{out}/payloads",
                     lambda rows: rows.withColumn("n_bytes", F.octet_length("body").cast("long"))
                     .observe(obs["payloads"], F.count(F.lit(1)).alias("n")))
    counts = [(t, int(o.get["n"])) for t, o in obs.items()]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archive into a new folder; one row per table written."""
    return run_archive_ingest(spark, folder, run_dir(spark, "archive-ingest"))


def run_lines_ingest(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Load captures from JSON lines (``line_id, line``) into tables under ``out``.

    Usable lines become ``captures``; all others are kept unchanged in
    ``rejects``, with the reason.  A rerun replaces both.  Returns a row for each
    line that should hold a capture, with the capture's main fields.
    """
    found = stored(json_lines.classify_lines(lines), "capture-lines")
    good = F.col("reason").isNull()
    found.where(good).select(*schemas.CAPTURES.fieldNames()).write.mode("overwrite").parquet(f"{out}/captures")
    found.where(~good).select("line_id", "line", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    return found.select("line_id", "reason", *[F.when(good, F.col(c)).alias(c) for c in ("record_id", "content_id", "url", "day")])


def jsonl_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the captures that another archive delivered as JSON lines."""
    lines = read_table(use_utc(spark), folder, "capture_lines", schemas.CAPTURE_LINES)
    return run_lines_ingest(spark, lines, run_dir(spark, "lines-ingest"))


# ------------------------------------------------------------ merging

VERSION_STATE = T.StructType([
    T.StructField("window_start", T.DateType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("n_captures", T.LongType()),
    T.StructField("page_downl_date_first", T.TimestampType()),
    T.StructField("page_downl_date_last", T.TimestampType()),
    T.StructField("last_key", T.StructType([
        T.StructField("download_ts", T.TimestampType()),
        T.StructField("crawl_session", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_id", T.StringType()),
    ])),
    T.StructField("url", T.StringType()),
])

MERGED_COLUMNS = ["window_start", "content_id", "n_captures", "page_downl_date_first",
                  "page_downl_date_last", "url"]


def version_partials(windowed: DataFrame) -> DataFrame:
    """Mergeable version state of a set of windowed captures."""
    key = F.struct(*[F.col(c) for c in HISTORY_KEY])
    return (windowed.groupBy("window_start", "content_id")
            .agg(F.count(F.lit(1)).alias("n_captures"),
                 F.min("download_ts").alias("page_downl_date_first"),
                 F.max("download_ts").alias("page_downl_date_last"),
                 F.max(key).alias("last_key"))
            .withColumn("url", F.col("last_key.url")))


def combine_versions(partials: DataFrame) -> DataFrame:
    """One row per version from the partial states of any number of batches.

    Counts add up, first and last times take the minimum and maximum, and the
    URL follows the latest history key.
    """
    return (partials.groupBy("window_start", "content_id")
            .agg(F.sum("n_captures").cast("long").alias("n_captures"),
                 F.min("page_downl_date_first").alias("page_downl_date_first"),
                 F.max("page_downl_date_last").alias("page_downl_date_last"),
                 F.max("last_key").alias("last_key"))
            .withColumn("url", F.col("last_key.url")).select(*MERGED_COLUMNS))


def _windowed(a: Archive, captures: DataFrame, boundaries) -> DataFrame:
    caps = selection.exclude_urls(selection.filter_sites(captures, a.sites()))
    return selection.assign_windows(caps, boundaries)


def merge_versions(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Build a versions table from one shard of captures, then merge the
    other shard into it (shards split by the first hex digit of the record
    id).  Each shard writes a folder of its own, so the second one, which is
    merged twice as after a restart, is counted once."""
    a = Archive(spark, folder)
    caps = a.captures()
    old = F.substring("record_id", 1, 1).isin(list("01234567"))
    table = BatchSet(spark, run_dir(spark, "versions"), VERSION_STATE)
    for shard, rows in (("old", caps.where(old)), ("new", caps.where(~old)), ("new", caps.where(~old))):
        table.add(shard, version_partials(_windowed(a, rows, boundaries)))
    return combine_versions(table.read())
