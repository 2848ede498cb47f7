"""Tables that grow by batches: replays, upserts and merged versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tests.helpers import rows_of, spark_rows
from webstrata.plans import catalog, ingest
from webstrata.sinks.tables import BatchSet

SCHEMA = T.StructType([T.StructField("w", T.DateType()), T.StructField("k", T.StringType()),
                       T.StructField("n", T.LongType())])


def test_batch_set_replay_keeps_one_copy(spark, scratch_dir):
    s = BatchSet(spark, os.path.join(scratch_dir, "seen"), T.StructType([T.StructField("id", T.StringType())]))
    assert s.read().count() == 0
    s.add("batch-0", spark.createDataFrame([("a",), ("b",)], "id string"))
    s.add("batch-1", spark.createDataFrame([("c",)], "id string"))
    s.add("batch-1", spark.createDataFrame([("c",)], "id string"))
    _, got = spark_rows(s.read())
    assert got == [("a",), ("b",), ("c",)]


def test_merge_versions_equals_one_pass(spark, sf001):
    cols = ["window_start", "content_id", "n_captures", "page_downl_date_first", "page_downl_date_last", "url"]
    _, got = spark_rows(ingest.merge_versions(spark, sf001))
    _, want = spark_rows(catalog.version_history(spark, sf001).select(*cols))
    assert got == want


def test_batch_set_latest_row_per_key(spark, scratch_dir):
    s = BatchSet(spark, os.path.join(scratch_dir, "upserts"), SCHEMA)
    w = dt.date(2010, 1, 1)
    s.add("000000000002", spark.createDataFrame([(w, "x", 2), (w, "y", 2)], SCHEMA))
    s.add("000000000010", spark.createDataFrame([(w, "x", 10)], SCHEMA))
    s.add("000000000001", spark.createDataFrame([(w, "x", 1), (w, "z", 1)], SCHEMA))
    _, got = spark_rows(s.latest("k"))
    assert got == rows_of([(w, "x", 10), (w, "y", 2), (w, "z", 1)])
    _, rest = spark_rows(s.read(exclude="000000000010"))
    assert rest == rows_of([(w, "x", 1), (w, "x", 2), (w, "y", 2), (w, "z", 1)])


def test_an_unreadable_table_is_not_an_empty_one(spark, scratch_dir):
    s = BatchSet(spark, os.path.join(scratch_dir, "broken"), SCHEMA)
    assert s.read().count() == 0
    os.makedirs(os.path.join(scratch_dir, "broken", "batch=0"))
    with open(os.path.join(scratch_dir, "broken", "batch=0", "part-0.parquet"), "wb") as f:
        f.write(b"made up for the test: not Parquet")
    with pytest.raises(Exception):
        s.read().count()
