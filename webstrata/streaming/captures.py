"""Streaming capture ingest and the views maintained from it.

Every view is maintained in ``foreachBatch`` from the micro-batch and the
tables already written, in an order that makes a replayed micro-batch
(after a stop between its writes and its checkpoint) change nothing:

* the capture store is append-only and de-duplicated by record id with an
  anti-join restricted to the micro-batch's day partitions;
* aggregate views are recomputed for the days a micro-batch touches, from
  the store, and written with dynamic partition overwrite;
* merged views keep the partial result of each micro-batch in a folder of
  its own, which a replay overwrites; readers combine them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webstrata import schemas
from webstrata.operators import selection
from webstrata.plans.ingest import VERSION_STATE, by_day_ranges, combine_versions, version_partials
from webstrata.session import stored
from webstrata.sinks.tables import BatchSet, read_if_there
from webstrata.sources import archive


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``process`` on every micro-batch available now, then stop.

    A restart with the same checkpoint resumes after the last committed
    micro-batch.
    """
    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class CaptureStore:
    """Append-only typed captures (partitioned by day) and rejects."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def captures_path(self) -> str:
        return f"{self.path}/captures"

    @property
    def rejects_path(self) -> str:
        return f"{self.path}/rejects"

    def captures(self) -> DataFrame:
        return read_if_there(self.spark, self.captures_path, schemas.CAPTURES)

    def rejects(self) -> DataFrame:
        return read_if_there(self.spark, self.rejects_path, schemas.REJECTS)

    def unseen(self, caps: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
        """Captures not yet in the store, which is read for their ``days`` only."""
        existing = self.captures().where(F.col("day").isin(days_of(caps) if days is None else days)).select("day", "record_id")
        return caps.join(existing, ["day", "record_id"], "left_anti")

    def append(self, new_caps: DataFrame, rejects: DataFrame) -> None:
        (by_day_ranges(new_caps).write.mode("append").partitionBy("day")
         .parquet(self.captures_path))
        seen = self.rejects().select("record_id")
        rejects.join(seen, "record_id", "left_anti").write.mode("append").parquet(self.rejects_path)

    def add(self, batch: DataFrame) -> list[dt.date]:
        """Append what a micro-batch has new, one row per record id; returns the days of all its captures."""
        caps = stored(archive.scan_captures(batch), "micro-batch")
        days = days_of(caps)
        self.append(self.unseen(caps, days), archive.capture_rejects(batch))
        return days


def days_of(caps: DataFrame) -> list[dt.date]:
    return [r["day"] for r in caps.select("day").distinct().collect()]


def replace_days(rows: DataFrame, path: str) -> None:
    """Replace the days that ``rows`` hold in a table with a folder, and one file, for each day."""
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def stream_capture_ingest(spark: SparkSession, stream: DataFrame, out: str) -> CaptureStore:
    """Ingest capture records into the store under ``out``."""
    store = CaptureStore(spark, f"{out}/store")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.add(batch)

    run_stream(stream, process, f"{out}/_checkpoint")
    return store


DAILY_SCHEMA = "site string, n_captures bigint, n_urls bigint, day date"


def stream_daily_captures(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Captures and URLs per site and day, late arrivals included."""
    store = CaptureStore(spark, f"{out}/store")
    daily_path = f"{out}/daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        days = store.add(batch)
        if not days:
            return
        touched = store.captures().where(F.col("day").isin(days))
        agg = touched.groupBy("site", "day").agg(
            F.count(F.lit(1)).alias("n_captures"), F.count_distinct("url").alias("n_urls"))
        replace_days(agg.select("site", "n_captures", "n_urls", "day"), daily_path)

    run_stream(stream, process, f"{out}/_checkpoint")
    return read_if_there(spark, daily_path, DAILY_SCHEMA).select("site", "day", "n_captures", "n_urls")


COUNTED_SCHEMA = T.StructType([T.StructField("record_id", T.StringType()), T.StructField("day", T.DateType())])


def stream_version_history(spark: SparkSession, stream: DataFrame, sites: DataFrame, out: str,
                           boundaries) -> DataFrame:
    """Keep a versions table current as captures (late ones too) arrive.

    Each micro-batch writes the partial state of its versions and the ids of
    the captures it counted, as folders of its own.  Captures that another
    micro-batch counted are left out, so a replayed one writes the same again.
    """
    versions = BatchSet(spark, f"{out}/versions", VERSION_STATE)
    counted = BatchSet(spark, f"{out}/counted", COUNTED_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        selected = stored(archive.scan_captures(batch, lambda c: selection.assign_windows(
            selection.exclude_urls(selection.filter_sites(c, sites)), boundaries)), "micro-batch")
        first, last = selected.agg(F.min("day"), F.max("day")).first()
        known = counted.read(exclude=tag).where(F.col("day").between(F.lit(first), F.lit(last))).select("record_id")
        new = selected.join(known, "record_id", "left_anti")
        versions.add(tag, version_partials(new))
        counted.add(tag, new)

    run_stream(stream, process, f"{out}/_checkpoint")
    return combine_versions(versions.read())


CHANGE_SCHEMA = T.StructType([T.StructField("url", T.StringType()),
                              T.StructField("content_id", T.StringType()),
                              T.StructField("first_day", T.DateType())])


def stream_change_alerts(spark: SparkSession, stream: DataFrame, watch: DataFrame, out: str) -> DataFrame:
    """Emit new (or earlier-dated) versions of watched URLs as they arrive.

    Each micro-batch writes the first day on which it saw each (url, content)
    and, as alerts, those that no other micro-batch saw as early.  Both are
    replaced if it is replayed.
    """
    changes = BatchSet(spark, f"{out}/changes", CHANGE_SCHEMA)
    alerts = BatchSet(spark, f"{out}/alerts", CHANGE_SCHEMA)
    watch = watch.select("url", "site").distinct()

    def first_days(rows: DataFrame) -> DataFrame:
        return rows.groupBy("url", "content_id").agg(F.min("day").alias("first_day"))

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        seen = stored(first_days(archive.scan_captures(batch, lambda c: selection.watched_captures(c, watch))), "micro-batch")
        known = first_days(changes.read(exclude=tag).withColumnRenamed("first_day", "day")).withColumnRenamed("first_day", "known")
        alerts.add(tag, seen.join(known, ["url", "content_id"], "left")
                   .where(F.col("known").isNull() | (F.col("first_day") < F.col("known"))))
        changes.add(tag, seen)

    run_stream(stream, process, f"{out}/_checkpoint")
    return first_days(changes.read().withColumnRenamed("first_day", "day"))


HOURLY_SCHEMA = "site string, hour_start timestamp, n_captures bigint, day date"


def stream_session_activity(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Hourly captures per site, final once a day of later downloads has arrived.

    Shards arrive in any order and some captures come weeks late, so no
    hour is closed while the stream runs: each micro-batch counts the days it
    touches anew from the store.  The result holds the hours that ended at
    least a day before the latest download.
    """
    store = CaptureStore(spark, f"{out}/store")
    hourly_path = f"{out}/hourly"

    def process(batch: DataFrame, batch_id: int) -> None:
        days = store.add(batch)
        if days:
            touched = store.captures().where(F.col("day").isin(days) & F.col("download_ts").isNotNull())
            replace_days(touched.groupBy("site", F.date_trunc("hour", "download_ts").alias("hour_start"), "day")
                         .agg(F.count(F.lit(1)).alias("n_captures")), hourly_path)

    run_stream(stream, process, f"{out}/_checkpoint")
    # a day as written can hold downloads of two UTC days
    hourly = (read_if_there(spark, hourly_path, HOURLY_SCHEMA).groupBy("site", "hour_start")
              .agg(F.sum("n_captures").alias("n_captures")))
    latest = store.captures().agg(F.max("download_ts")).first()[0]
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    return (hourly.where(hour_end <= F.lit(latest) - F.expr("INTERVAL 1 DAY"))
            .select("site", "hour_start", hour_end.alias("hour_end"), "n_captures"))
