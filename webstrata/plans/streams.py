"""Streaming jobs over an archive folder, run until all available input is
processed (``availableNow``) so that their final tables can be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata import schemas
from webstrata.operators import versions
from webstrata.plans.catalog import selected_windowed
from webstrata.plans.inputs import DEFAULT_BOUNDARIES, Archive
from webstrata.session import run_dir
from webstrata.streaming import captures as sc
from webstrata.streaming import index as si
from webstrata.streaming.sources import capture_record_stream, payload_record_stream


def stream_capture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metadata archive into captures and rejects tables."""
    Archive(spark, folder)
    store = sc.stream_capture_ingest(spark, capture_record_stream(spark, folder),
                                     run_dir(spark, "stream-ingest"))
    return store.captures().select("record_id", "content_id", "url", "site", "day", "download_ts")


def stream_daily_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures and URLs per site and day maintained from the stream."""
    Archive(spark, folder)
    return sc.stream_daily_captures(spark, capture_record_stream(spark, folder),
                                    run_dir(spark, "stream-daily"))


def stream_version_history(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Versions table kept current from the capture stream."""
    a = Archive(spark, folder)
    return sc.stream_version_history(spark, capture_record_stream(spark, folder), a.sites(),
                                     run_dir(spark, "stream-versions"), boundaries)


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """New versions of watched URLs emitted from the capture stream."""
    a = Archive(spark, folder)
    return sc.stream_change_alerts(spark, capture_record_stream(spark, folder), a.watch(),
                                   run_dir(spark, "stream-alerts"))


def stream_session_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly captures per site, finalised after a one-day watermark."""
    Archive(spark, folder)
    return sc.stream_session_activity(spark, capture_record_stream(spark, folder),
                                      run_dir(spark, "stream-activity"))


def stream_fragment_index(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Fragment index maintained as payloads stream in."""
    a = Archive(spark, folder)
    v = versions.version_history(selected_windowed(a, boundaries))
    return si.stream_fragment_index(spark, payload_record_stream(spark, folder), v, a.responses(),
                                    run_dir(spark, "stream-index"))
