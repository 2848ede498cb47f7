"""Reports and written tables compared with plain-Python builds from their inputs."""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, spark_rows
from webstrata.plans import catalog, documents, ingest, reports
from webstrata.plans.inputs import Archive


def groups(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_records(spark, data_root, scale):
    want = []
    for table in ("capture_records", "payload_records"):
        rows = pq.read_table(f"{data_root}/{scale}/{table}.parquet").to_pylist()
        for rid, own in groups(rows, lambda r: r["record_id"]).items():
            if len(own) > 1:
                want.append((table, rid, len(own), len({str({k: sorted(v) if isinstance(v, list) else v for k, v in r.items()}) for r in own})))
    assert want and spark_rows(reports.duplicate_records(spark, f"{data_root}/{scale}"))[1] == rows_of(want)


def test_event_reports(spark, sf001):
    events = documents.page_events(spark, sf001).collect()
    domains = {r.url: r.domain for r in catalog.url_attributes(spark, sf001).collect()}
    want = [(i, own[0].title, len(own), len({e.url for e in own}), min(e.date for e in own), max(e.date for e in own))
            for i, own in groups(events, lambda e: e.id).items()]
    assert want and spark_rows(reports.title_event_groups(spark, sf001))[1] == rows_of(want)
    want = [(*k, len(own), len({e.id for e in own}), len({e.content_id for e in own}))
            for k, own in groups(events, lambda e: (domains[e.url], e.date.date())).items()]
    assert spark_rows(reports.event_daily_counts(spark, sf001))[1] == rows_of(want)


def test_date_level_profile(spark, sf001):
    docs = documents.fragment_documents(spark, sf001).select("window_start", "page_domain", "frag_date_level", "page_downl_id").collect()
    want = [(*k, len(own), len({d.page_downl_id for d in own})) for k, own in groups(docs, lambda d: tuple(d)[:3]).items()]
    assert want and spark_rows(reports.date_level_profile(spark, sf001))[1] == rows_of(want)


def test_archive_ingest_writes_the_typed_tables(spark, sf001, scratch_dir):
    for _ in range(2):  # the second run replaces the first
        counts = {r.table_name: r.n_rows for r in ingest.run_archive_ingest(spark, sf001, scratch_dir).collect()}
    for name, scan in (("captures", catalog.scan_captures), ("rejects", catalog.capture_rejects), ("payloads", catalog.scan_payloads)):
        scanned = scan(spark, sf001)
        columns, want = spark_rows(scanned)
        assert spark_rows(spark.read.parquet(f"{scratch_dir}/{name}").select(columns))[1] == want and counts[name] == len(want)
    assert any(x.startswith("day=") for x in os.listdir(f"{scratch_dir}/captures"))


def test_change_lines_lie_in_folders_named_by_hash(spark, sf001, scratch_dir):
    timeline = documents.change_timeline(spark, sf001)
    watch = Archive(spark, sf001).watch()
    for _ in range(2):
        lines = documents.run_change_timeline(spark, sf001, watch, scratch_dir).collect()
    want = groups(timeline.collect(), lambda r: r.url)
    assert rows_of(lines) == rows_of([(u, f"{r.first_day};True") for u, own in want.items() for r in own])
    assert {x for x in os.listdir(scratch_dir) if len(x) == 64} == {sha256(u.encode()).hexdigest() for u in want}
    assert not [x for x in os.listdir(scratch_dir) if "=" in x]
