"""Jobs on ingested tables and with a researcher's own settings: segmenter, date formats, section rules, JSON lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, spark_rows
from webstrata import schemas
from webstrata.functions.dates import free_text_date
from webstrata.operators import broadcast
from webstrata.operators.sections import url_sections
from webstrata.plans import catalog, documents, ingest
from webstrata.plans.documents import FragmentRun
from webstrata.plans.inputs import Archive
from webstrata.sources import json_lines


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for _ in range(2):  # a rerun replaces the tables
        ingest.run_archive_ingest(spark, sf0001, out)
    return out


def plan_of(df) -> str:
    df.collect()  # adaptive plans are final after a run
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_and_events_are_the_same_from_ingested_tables(spark, sf0001, tables):
    for job in (documents.fragment_documents, documents.page_events, documents.page_documents):
        assert spark_rows(job(spark, sf0001, tables=tables)) == spark_rows(job(spark, sf0001))


def test_only_the_days_of_a_study_are_read(spark, sf0001, tables):
    month = catalog.selected_windowed(Archive(spark, sf0001, [], tables), ("2010-03-01", "2010-04-01"))
    days = {re.search("day=([0-9-]+)", f)[1] for f in os.popen(f"ls -d {tables}/captures/day=*").read().split()}
    scan = re.search(r"PartitionFilters: \[(.*?)\]", plan_of(month))[1]
    assert "day" in scan and "2010-03-01" in scan and "2010-04-01" in scan and len(days) > 31
    assert {str(r.day) for r in month.select("day").distinct().collect()} <= {d for d in days if d[:7] == "2010-03"}


def test_ingested_payloads_are_not_moved(spark, sf0001, tables, monkeypatch):
    """Also when the selected contents are too many to broadcast."""
    monkeypatch.setattr(broadcast, "small_side", lambda df: df.hint("merge"))
    plan = plan_of(FragmentRun(spark, sf0001, sites=[], tables=tables).payloads).split("Initial Plan")[0]
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "body" in line)
    depth, above = lines[scan].index("FileScan"), []
    for line in reversed(lines[:scan]):
        at = re.search(r"[A-Z]", line)
        if at and at.start() < depth:
            depth = at.start()
            above.append(line)
    assert any("SortMergeJoin" in x for x in above) and not [x for x in above if "Exchange" in x]


def test_events_and_counts_build_no_histories(spark, sf0001, monkeypatch):
    monkeypatch.setattr(documents.versions, "version_history", None)
    assert documents.page_events(spark, sf0001).count() > 0
    assert documents.stage_counts(spark, sf0001).count() == 2


FORMS = {"03/04/2010": dt.datetime(2010, 3, 4), "25/04/2010": dt.datetime(2010, 4, 25), " 2010 ": dt.datetime(2010, 1, 1), "[2010.7": None,
         "[2010.07": dt.datetime(2010, 7, 1), "13/13/2010": None, "2010-02-03": dt.datetime(2010, 2, 3), "20100": None, None: None}


def test_own_date_formats_go_first(spark):
    frame = spark.createDataFrame([(x,) for x in FORMS], "raw string")
    found = frame.select("raw", free_text_date(F.col("raw"), ["MM/dd/yyyy", "yyyy", "[yyyy.MM"]).alias("ts")).collect()
    assert {r.raw: r.ts for r in found} == FORMS
    for bad in ("dd/MM", "yyyy yyyy"):
        with pytest.raises(ValueError):
            free_text_date(F.col("raw"), [bad])


def test_a_callers_segmenter_reaches_the_documents(spark, sf0001):
    class Counting:
        """Made-up segmenter that loads nothing but must be started."""
        def start(self):
            def segment(html):
                if len(html) % 3 == 0:
                    raise KeyError("made up")
                return json.dumps([{"text": str(len(html)), "date": ["7|2010"]}]) if len(html) % 3 == 1 else "oops"
            return segment

    run = FragmentRun(spark, sf0001, segmenter=Counting(), date_formats=["MM|yyyy"])
    lengths = {r.content_id: r.n for r in catalog.scan_payloads(spark, sf0001).select(
        "content_id", F.length(F.make_valid_utf8(F.col("body").cast("string"))).alias("n")).collect()}
    parsed = {r.content_id: r for r in run.parsed.collect()}
    assert parsed and all(r.error == {0: "KeyError: 'made up'", 1: None, 2: "not_json"}[lengths[c] % 3] for c, r in parsed.items())
    found = run.fragment_documents().select("page_downl_id", "frag_text").distinct().collect()
    assert {(r.page_downl_id, r.frag_text) for r in found} == {(c, str(lengths[c])) for c, r in parsed.items() if r.error is None}


def test_custom_study_equals_a_plain_build(spark, sf0001):
    pages = {r.content_id: r.html for r in spark.createDataFrame(documents.extract.decode_payloads(
        Archive(spark, sf0001).payloads()).toPandas()).collect()}
    versions = catalog.version_history(spark, sf0001).select("window_start", "content_id").collect()
    expected = []
    for v in versions:
        html = pages.get(v.content_id)
        if html and "</html>" in html:
            texts = [re.search(r"[^>]*$", part)[0] for part in html.split("</time>")[:-1]]
            expected += [(v.window_start, f"{v.content_id}{i}", t) for i, t in enumerate(texts)]
    found = documents.custom_study(spark, sf0001)
    assert expected and rows_of([tuple(r)[:3] for r in found.collect()]) == rows_of(expected)


def split_url(url):
    scheme, mark, rest = url.partition("://")
    rest = rest if mark else url
    host = re.match(r"[^/?#]*", rest)[0]
    domain = re.sub(r"^www\.", "", re.sub(":.*$", "", re.sub("^.*@", "", host)).lower())
    return domain, rest[len(host):]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sections_equal_trying_every_rule(spark, data_root, folder):
    found = catalog.url_sections(spark, f"{data_root}/{folder}").collect()
    rules = [(r.rule_id, *split_url(r.prefix), r.section) for r in Archive(spark, f"{data_root}/{folder}").section_rules().collect()]
    spaces = {r.url: r.space for r in catalog.url_attributes(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == len(spaces)
    for r in found:
        domain, rest = split_url(r.url)
        own = min((x for x in rules if x[1] == domain and rest.startswith(x[2])), default=(None, None, None, spaces[r.url]))
        assert (r.rule_id, r.section) == (own[0], own[3])
    assert any(r.rule_id for r in found)


def test_documents_with_section_rules(spark, sf0001):
    rules = spark.createDataFrame([(2, "", "none"), (None, "x", "x"), (3, None, "x")], schemas.SECTION_RULES)
    plain = spark_rows(documents.page_documents(spark, sf0001))
    assert spark_rows(documents.page_documents(spark, sf0001, rules=rules)) == plain
    domains = sorted({r.page_domain for r in documents.page_documents(spark, sf0001).collect()})
    rules = spark.createDataFrame([(i, f"https://www.{d.upper()}:81", f"S{i} ") for i, d in enumerate(domains[::2])], schemas.SECTION_RULES)
    for r in documents.fragment_documents(spark, sf0001, rules=rules).collect():
        i = domains.index(r.page_domain)
        assert (r.page_space == f"S{i // 2} ") == (i % 2 == 0)


def test_records_as_json_lines_give_the_same_captures(spark, sf0001, scratch_dir):
    records = Archive(spark, sf0001).capture_records()
    records.coalesce(1).write.json(f"{scratch_dir}/lines")
    with open(f"{scratch_dir}/lines/more.json", "w") as f:
        f.write('{"kind": "metadata"\n')
    lines = json_lines.read_lines(spark, f"{scratch_dir}/lines")
    ingest.run_lines_ingest(spark, lines, scratch_dir)
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/captures")) == spark_rows(catalog.scan_captures(spark, sf0001))
    rejects = {r.reason for r in spark.read.parquet(f"{scratch_dir}/rejects").select("reason").distinct().collect()}
    assert "not_json" in rejects and "bad_date" in rejects


def test_odd_json_lines(spark):
    """Made-up lines of every kind."""
    good = '"metadata": {"content": "c", "url": "u", "date": "2010-01-01T", "level": 1.50, "active": true, "type": null}'
    lines = [("", "-"), (" \t\r", "-"), (" ", "not_json"), ('{"kind": "header"}', "-"), ("[1]", "not_json"), ("{} {}", "not_json"), ("{'a': 1}", "not_json"),
             ('{"kind": "metadata", "x": NaN}', "not_json"), ('{"kind": "metadata", "record_id": 5, %s}' % good, "no_id"), ('{"kind": "metadata", "record_id": "", %s}' % good, "no_id"),
             ('{"kind": "metadata", "record_id": "a"}', "no_content"), ('{"kind": "metadata", "record_id": "a", "metadata": null}', "no_content"),
             ('{%s, "more": [1], "record_id": "a", "kind": "metadata"}\r' % good, None), ('{"kind": "metadata", "record_id": "a", %s}' % good, "repeated"), (None, "-")]
    frame = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], schemas.CAPTURE_LINES)
    found = {r.line_id: r for r in json_lines.classify_lines(frame).collect()}
    assert [found[i].reason if i in found else "-" for i in range(len(lines))] == [reason for _, reason in lines]
    assert (found[12].level, found[12].active, found[12].mime_type) == ("1.50", "true", None)
    assert json_lines.classify_lines(frame.limit(0)).count() == 0


def test_no_rules(spark):
    urls = spark.createDataFrame([("http://a.org/X/y",), (None,), ("http://a.org/X/y",)], "url string")
    assert [tuple(r) for r in url_sections(urls, None).collect()] == [("http://a.org/X/y", "x", None)]
    assert [tuple(r) for r in url_sections(urls, spark.createDataFrame([], schemas.SECTION_RULES)).collect()] == [("http://a.org/X/y", "x", None)]
