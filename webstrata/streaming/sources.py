"""Streaming reads of archive tables (new shards arrive as files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webstrata import schemas


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 max_bytes_per_trigger: int = 1 << 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<name>*.parquet`` under ``folder``: single files, or folders that Spark wrote.

    The schema is fixed up front, never inferred.  A micro-batch takes files of
    up to ``max_bytes_per_trigger`` together, because each one also reads and
    writes the tables kept so far: an archive of many small files would
    otherwise cost that once for every file.  ``max_files_per_trigger`` limits
    their number instead.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*limit).parquet(f"{folder}/{name}*.parquet")


def capture_record_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return table_stream(spark, folder, "capture_records", schemas.CAPTURE_RECORDS, **kw)


def payload_record_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return table_stream(spark, folder, "payload_records", schemas.PAYLOAD_RECORDS, **kw)
