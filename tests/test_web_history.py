"""History jobs compared with plain-Python builds over whole tables."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
import regex

from tests.helpers import spark_rows
from webstrata.operators.redirects import resolve_redirects
from webstrata.plans import documents, takedown
from webstrata.plans.inputs import Archive


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def captures_of(spark, folder):
    return Archive(spark, folder).captures().collect()


def test_redirect_chains_and_loops(spark):
    def check(i, url, status, location, date="2011-07-01T00:00:00Z"):
        return i, url, date, status, None if location is None else [("X", "1"), ("LOCATION", None), ("location", location)], None

    rows = [check(i, f"http://a.example/{i}", 301, f"/{i + 1}") for i in range(70)] + [check(70, "http://a.example/70", 404, None)]
    rows += [check(100, "http://l.example/a", 302, "http://l.example/b"), check(101, "http://l.example/b", 302, "/a"), check(102, "http://l.example/c", 307, "/b")]
    rows += [check(110, "http://b.example:81/x?y", 301, "HTTP://gone.example"), check(111, "http://b.example/rel", 301, "page"), check(112, "http://b.example/s", 301, "//other.example/")]
    # an earlier redirect is forgotten once the page answers again
    rows += [check(120, "http://b.example/back", 301, "/x", "2011-07-01T00:00:00Z"), check(119, "http://b.example/back", 200, None, "2011-07-02T00:00:00Z"), check(130, "http://b.example/back", 301, "/x", None)]
    schema = "check_id long, url string, date string, status int, headers array<struct<name:string,value:string>>, content string"
    found = {r.url: tuple(r)[1:] for r in resolve_redirects(spark.createDataFrame(rows, schema)).collect()}
    want = {f"http://a.example/{i}": ("http://a.example/70", 70 - i, 404, False) for i in range(70)}
    want |= {f"http://l.example/{x}": (None, None, None, True) for x in "abc"}
    want["http://b.example:81/x?y"] = ("HTTP://gone.example", 1, None, False)
    assert found == want
    assert resolve_redirects(spark.createDataFrame([], schema)).count() == 0


def test_takedown_leaves_the_same_tables_site_by_site(spark, data_root, scratch_dir):
    folder, tables = f"{data_root}/sf0.01", ("capture_records", "payload_records", "segment_responses")
    sites = [r.site for r in Archive(spark, folder).watch().select("site").distinct().orderBy("site").limit(3).collect()]
    run = lambda source, names, out: takedown.run_takedown(spark, source, spark.createDataFrame([(s,) for s in names], "site string"), f"{scratch_dir}/{out}")
    removed = run(folder, sites, "once").collect()
    assert removed
    source = folder
    for i, site in enumerate(sites):
        run(source, [site], f"step{i}").count()
        source = f"{scratch_dir}/step{i}"
    for t in tables:
        read = lambda f: spark_rows(spark.read.parquet(f"{f}/{t}.parquet").selectExpr(f"{'record_id' if 'records' in t else 'content_id'} as id"))[1]
        assert read(f"{scratch_dir}/once") == read(source)
        gone = {r.id for r in removed if r.table_name == t}
        assert [r for r in read(folder) if r[0] not in gone] == read(source)
    # nothing of the sites is left, and no content that others served is gone
    left = spark.read.parquet(f"{scratch_dir}/once/capture_records.parquet").selectExpr("metadata['url'] url", "metadata['content'] content").collect()
    hosts = [re.sub(r"^www\.", "", re.sub(r"^.*?://([^/?#]*).*", r"\1", r.url, flags=re.S).split(":")[0].lower()) for r in left if r.url]
    assert not any(h == s.lower() or h.endswith("." + s.lower()) for h in hosts for s in sites)
    assert not {r.content for r in left if r.content} & {r.id for r in removed if r.table_name == "payload_records"}


def test_study_equals_runs_with_these_sites(spark, sf001):
    boundaries = ("2010-01-01", "2010-07-01", "2011-03-01")
    sites = [r.site for r in Archive(spark, sf001).captures().where("site is not null").select("site").distinct().orderBy("site").limit(4).collect()]
    study = documents.site_study(spark, sf001, [*sites[::-1], sites[0]], boundaries).collect()
    docs = documents.fragment_documents(spark, sf001, boundaries, sites).groupBy("window_start", "page_downl_id").count().collect()
    events = documents.page_events(spark, sf001, boundaries, sites).collect()
    assert study and {(r.window_start, r.content_id): r.n_documents for r in study if r.n_documents} == {tuple(r)[:2]: r[2] for r in docs}
    assert {(r.window_start, r.content_id): r.event_date for r in study if r.event_date} == {(r.window_start, r.content_id): r.date for r in events}


def test_filters_run_before_the_first_shuffle(spark, sf0001):
    from webstrata.plans import catalog
    plan = catalog.select_captures(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    below_copies = plan.split("Aggregate", 1)[1]
    assert "/forum/archive/" in below_copies and "2010-01-01" in below_copies and "LeftSemi" in below_copies
