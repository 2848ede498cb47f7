"""Fragment documents, page documents, events and their sinks checked
against a Python build from the versions, heads and fragments."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, spark_rows
from tests.test_analytics import domain
from tests.test_extraction import _as_text, _responses, py_classify, py_date, py_head
from webstrata.plans import documents
from webstrata.plans.reference_sql import VERSION_HISTORY_SQL
from webstrata.sinks.index import batches

SCALES = ["sf0.01", "odd"]


def sha(s):
    return None if s is None else hashlib.sha256(s.encode("utf-8")).hexdigest()


def space(url):
    import re
    seg = re.match(r"(?s)^(?:.*?://)?[^/?#]*/([^/?#]*)", url)
    seg = seg.group(1).lower() if seg else ""
    return seg or "home"


def build(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("capture_records", "site_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(VERSION_HISTORY_SQL)
    versions = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    heads = {}
    for r in pq.read_table(f"{folder}/payload_records.parquet").to_pylist():
        if r["kind"] == "data" and r["record_id"] not in heads:
            heads[r["record_id"]] = py_head(r["body"].decode("utf-8", "replace"))
    frags = {}
    for cid, text in _responses(folder).items():
        err, fs = py_classify(text)
        if not err:
            frags[cid] = fs
    return versions, heads, frags


def page_fields(v, head):
    title, desc, pub, _, pdate = head
    return [v["active"], v["corpus"], v["mime_type"], v["client_country"], v["client_lang"],
            v["crawl_id"], v["crawl_date"], v["crawl_date_first"], v["crawl_date_last"],
            v["content_id"], v["page_downl_date"], v["page_downl_date_first"], v["page_downl_date_last"],
            domain(v["url"]), v["url"], sha(v["url"]), space(v["url"]), title, desc, pub, pdate]


@pytest.mark.parametrize("scale", SCALES)
def test_fragment_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    versions, heads, frags = build(folder)
    want = []
    for v in versions:
        cid = v["content_id"]
        if cid not in heads or cid not in frags:
            continue
        page = page_fields(v, heads[cid])
        for i, f in enumerate(frags[cid]):
            lst = lambda k: [_as_text(x) for x in (f.get(k) or [])]
            dates = [d for d in (py_date(x) for x in lst("date")) if d is not None]
            first = dates[0] if dates else None
            level = "1" if first else "2" if page[20] else "3" if v["page_downl_date_first"] else "4"
            ratio = f.get("ratio")
            want.append((v["window_start"], f"{cid}{i}", *page[:9], page[9], *page[10:],
                         lst("type"), lst("author"), lst("node"), dates, first, lst("href"),
                         [sha(h) for h in lst("href")], None if ratio is None else float(ratio),
                         f.get("offset"), f.get("text"), sha(f.get("text")), level))
    cols, got = spark_rows(documents.fragment_documents(spark, folder))
    assert len(cols) == 35
    assert got == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_page_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    versions, heads, _ = build(folder)
    want = [(v["window_start"], v["content_id"], *[x for j, x in enumerate(page_fields(v, heads[v["content_id"]])) if j != 9])
            for v in versions if v["content_id"] in heads]
    df = documents.page_documents(spark, folder)
    order = ["window_start", "page_downl_id"] + [c for c in df.columns if c not in ("window_start", "page_downl_id")]
    _, got = spark_rows(df.select(*order))
    assert got == rows_of(want)


def py_events(folder):
    versions, heads, frags = build(folder)
    out = []
    for v in versions:
        cid = v["content_id"]
        if cid not in heads or cid not in frags or heads[cid][0] is None:
            continue
        firsts = []
        for f in frags[cid]:
            ds = [d for d in (py_date(_as_text(x)) for x in (f.get("date") or [])) if d is not None]
            if ds:
                firsts.append(ds[0])
        if firsts:
            title = heads[cid][0]
            out.append((v["window_start"], cid, sha(title), title, v["url"], min(firsts)))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_page_events_and_lines(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = py_events(folder)
    _, got = spark_rows(documents.page_events(spark, folder))
    assert got == rows_of(want)
    lines = [";".join([i, t.replace(";", ",").replace("\r", " ").replace("\n", " "), u.replace(";", "%3B"),
                       d.strftime("%Y-%m-%dT%H:%M:%SZ")]) for _, _, i, t, u, d in want]
    _, got_lines = spark_rows(documents.write_event_lines(spark, folder))
    assert got_lines == rows_of([(x,) for x in lines])


def test_export_index_latest_window_and_json(spark, sf001):
    docs = documents.fragment_documents(spark, sf001)
    exported = documents.export_index(spark, sf001)
    ids = {r["id"] for r in docs.select("id").collect()}
    rows = exported.collect()
    assert {r["id"] for r in rows} == ids and len(rows) == len(ids)
    latest = {r["id"]: r["w"] for r in docs.groupBy("id").agg({"window_start": "max"})
              .withColumnRenamed("max(window_start)", "w").collect()}
    for r in rows:
        assert r["window_start"] == latest[r["id"]]
        doc = json.loads(r["doc"])
        assert doc["id"] == r["id"] and "window_start" not in doc
        assert all(v is not None for v in doc.values())
        assert doc["crawl_date_first"].endswith("Z")


def test_batches_are_bounded():
    assert [len(b) for b in batches(iter(range(5)), 2)] == [2, 2, 1]
    assert list(batches(iter([]), 3)) == []


def test_stage_counts_agree_with_documents(spark, sf001):
    counts = {r["window_start"]: r for r in documents.stage_counts(spark, sf001).collect()}
    docs = documents.fragment_documents(spark, sf001).groupBy("window_start").count().collect()
    for r in docs:
        assert counts[r["window_start"]]["n_fragments"] == r["count"]
    for r in counts.values():
        assert r["n_parsed"] + r["n_failed"] <= r["n_payloads"] <= r["n_versions"]


def test_index_upsert_equals_full_export(spark, sf001):
    merged = documents.index_upsert(spark, sf001)
    full = documents.export_index(spark, sf001).select("id", "window_start")
    assert sorted(map(tuple, merged.select("id", "window_start").collect())) == \
        sorted(map(tuple, full.collect()))
