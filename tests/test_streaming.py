"""Streaming jobs over shards written by the test, with a restart and
replayed records; final tables must equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, spark_rows
from webstrata.plans import catalog, documents, reports
from webstrata.plans.inputs import Archive
from webstrata.streaming import captures as sc
from webstrata.streaming import index as si
from webstrata.streaming.sources import capture_record_stream, payload_record_stream


def _shards(src, out_dir, name, n_shards, repeat_tail=True, which=None):
    """Split a table into shards; the last shard repeats rows of the first."""
    t = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = (t.num_rows + n_shards - 1) // n_shards
    for i in (range(n_shards) if which is None else which):
        part = t.slice(i * step, step)
        if repeat_tail and i == n_shards - 1:
            import pyarrow as pa
            part = pa.concat_tables([part, t.slice(0, 50)])
        pq.write_table(part, os.path.join(out_dir, f"{name}-{i:03d}.parquet"))


@pytest.fixture()
def shard_dir(data_root, scratch_dir):
    d = os.path.join(scratch_dir, "arrivals")
    _shards(f"{data_root}/sf0.01/capture_records.parquet", d, "capture_records", 4)
    return d


def test_capture_ingest_and_daily_counts_survive_restart(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    arrivals = os.path.join(scratch_dir, "arrivals-restart")
    src = f"{sf001}/capture_records.parquet"
    # the first run sees two shards; more shards arrive before the restart
    _shards(src, arrivals, "capture_records", 4, which=[0, 1])
    sc.stream_daily_captures(spark, capture_record_stream(spark, arrivals, max_files_per_trigger=1), out)
    _shards(src, arrivals, "capture_records", 4, which=[2, 3])
    daily = sc.stream_daily_captures(spark, capture_record_stream(spark, arrivals, max_files_per_trigger=1), out)
    store = sc.CaptureStore(spark, f"{out}/store")
    _, caps = spark_rows(store.captures().select("record_id", "day"))
    _, want = spark_rows(catalog.scan_captures(spark, sf001).select("record_id", "day"))
    assert caps == want
    _, rej = spark_rows(store.rejects())
    _, want_rej = spark_rows(catalog.capture_rejects(spark, sf001))
    assert rej == want_rej
    _, got = spark_rows(daily)
    _, want_daily = spark_rows(reports.daily_captures(spark, sf001).select("site", "day", "n_captures", "n_urls"))
    assert got == want_daily


def test_version_history_and_alerts_from_stream(spark, sf001, shard_dir, scratch_dir):
    a = Archive(spark, sf001)
    v = sc.stream_version_history(spark, capture_record_stream(spark, shard_dir, max_files_per_trigger=1), a.sites(),
                                  os.path.join(scratch_dir, "v"), ("2009-06-01", "2010-06-01", "2011-06-01"))
    cols = ["window_start", "content_id", "n_captures", "page_downl_date_first", "page_downl_date_last", "url"]
    _, got = spark_rows(v)
    _, want = spark_rows(catalog.version_history(spark, sf001).select(*cols))
    assert got == want
    alerts = sc.stream_change_alerts(spark, capture_record_stream(spark, shard_dir, max_files_per_trigger=1), a.watch(),
                                     os.path.join(scratch_dir, "alerts"))
    _, got = spark_rows(alerts)
    _, want = spark_rows(documents.change_timeline(spark, sf001))
    assert got == want


def test_a_replayed_micro_batch_counts_once(spark, sf001, shard_dir, scratch_dir, monkeypatch):
    """The last micro-batch stops after its tables are written, and is run again."""
    replay = lambda stream, process, checkpoint: run(stream, lambda batch, i: (process(batch, i), process(batch, i)), checkpoint)
    run = sc.run_stream
    monkeypatch.setattr(sc, "run_stream", replay)
    a = Archive(spark, sf001)
    cols = ["window_start", "content_id", "n_captures", "page_downl_date_first", "page_downl_date_last", "url"]
    v = sc.stream_version_history(spark, capture_record_stream(spark, shard_dir, max_files_per_trigger=1), a.sites(), f"{scratch_dir}/v", ("2009-06-01", "2010-06-01", "2011-06-01"))
    assert spark_rows(v) == spark_rows(catalog.version_history(spark, sf001).select(*cols))
    changes = sc.stream_change_alerts(spark, capture_record_stream(spark, shard_dir, max_files_per_trigger=1), a.watch(), f"{scratch_dir}/c")
    assert spark_rows(changes) == spark_rows(documents.change_timeline(spark, sf001))
    alerts = spark.read.parquet(f"{scratch_dir}/c/alerts").groupBy("url", "content_id").agg(F.min("first_day"))
    assert spark_rows(alerts)[1] == spark_rows(changes)[1]


def test_fragment_index_from_payload_stream(spark, sf001, scratch_dir):
    d = os.path.join(scratch_dir, "payload-arrivals")
    _shards(f"{sf001}/payload_records.parquet", d, "payload_records", 3)
    a = Archive(spark, sf001)
    from webstrata.operators import versions
    from webstrata.plans.catalog import selected_windowed
    v = versions.version_history(selected_windowed(a, ("2009-06-01", "2010-06-01", "2011-06-01")))
    out = os.path.join(scratch_dir, "index")
    idx = si.stream_fragment_index(spark, payload_record_stream(spark, d, max_files_per_trigger=1), v, a.responses(), out)
    _, got = spark_rows(idx)
    want_df = documents.export_index(spark, sf001)
    from webstrata.operators.documents import latest_per_id
    full = latest_per_id(documents.fragment_documents(spark, sf001)).select(
        "id", "window_start", "page_downl_id", "frag_text_id")
    _, want = spark_rows(full)
    assert got == want
    assert want_df.count() == len(want)


def test_streams_read_folder_tables_and_shards_in_any_order(spark, sf001, shard_dir, scratch_dir):
    """One file, a folder written by Spark and shards in any order give equal hours."""
    folder = os.path.join(scratch_dir, "spark-written")
    spark.read.parquet(f"{sf001}/capture_records.parquet").repartition(3).write.parquet(f"{folder}/capture_records.parquet")
    results = [spark_rows(sc.stream_session_activity(spark, capture_record_stream(spark, source, max_files_per_trigger=1), os.path.join(scratch_dir, f"hours-{i}")))[1]
               for i, source in enumerate((sf001, folder, shard_dir))]
    assert results[0] and results[0] == results[1] == results[2]
    captures = Archive(spark, sf001).captures().where("download_ts is not null")
    end = captures.agg(F.max("download_ts")).first()[0] - dt.timedelta(days=1)
    hours = (captures.groupBy("site", F.date_trunc("hour", "download_ts").alias("h")).count()
             .select("site", "h", (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("end"), "count").where(F.col("end") <= F.lit(end)))
    assert results[0] == spark_rows(hours)[1]


def test_small_files_share_a_micro_batch(spark, shard_dir, scratch_dir):
    """Each micro-batch reads the tables kept so far, so files are taken together up to a size."""
    largest = max(os.path.getsize(f"{shard_dir}/{f}") for f in os.listdir(shard_dir))
    for i, (limit, most) in enumerate((({}, 1), ({"max_bytes_per_trigger": 2 * largest}, 3), ({"max_files_per_trigger": 1}, 4))):
        rows = []
        sc.run_stream(capture_record_stream(spark, shard_dir, **limit), lambda batch, _: rows.append(batch.count()), f"{scratch_dir}/{i}")
        assert len(rows) <= most and sum(rows) == spark.read.parquet(shard_dir).count()


def test_a_day_is_replaced_by_one_file(spark, scratch_dir):
    rows = spark.range(4000).selectExpr("id", "date_add(date '2010-01-01', int(id % 2)) AS day").repartition(8)
    for kept in (rows, rows.where("day = '2010-01-01' and id < 100")):
        sc.replace_days(kept, f"{scratch_dir}/days")
    days = spark.read.parquet(f"{scratch_dir}/days")
    assert {(str(r.day), r["count"]) for r in days.groupBy("day").count().collect()} == {("2010-01-01", 50), ("2010-01-02", 2000)}
    assert len(days.inputFiles()) == 2


def test_version_history_joins_small_files_once(spark, sf001, shard_dir, scratch_dir):
    """Four small files are compared with the counted captures together, not each on its own."""
    boundaries = ("2009-06-01", "2010-06-01", "2011-06-01")
    v = sc.stream_version_history(spark, capture_record_stream(spark, shard_dir), Archive(spark, sf001).sites(), f"{scratch_dir}/v", boundaries)
    assert v.agg(F.sum("n_captures")).first()[0] == catalog.version_history(spark, sf001).agg(F.sum("n_captures")).first()[0]
    assert [f for f in os.listdir(f"{scratch_dir}/v/counted") if f.startswith("batch=")] == ["batch=000000000000"]
