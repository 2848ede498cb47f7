"""Hand-built cases for the selection, version, date, URL and line rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webstrata import schemas
from webstrata.functions.dates import compact_instant, free_text_date, iso_instant, text_day
from webstrata.functions.urls import is_forum_thread, sha256_hex, url_domain, url_space
from webstrata.operators import broadcast, extract, profiles, selection, versions
from webstrata.operators.documents import date_level
from webstrata.plans.documents import first_days
from webstrata.sinks.lines import event_lines
from webstrata.sources import archive


def meta(rid, **kv):
    return (rid, "metadata", kv)


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.CAPTURE_RECORDS)


def test_reject_reasons_and_copies(spark):
    rows = [("h", "header", {"format": "x"}),
            meta("a", content="c1", url="http://a/", date="2010-01-02T00:00:00Z", crawl_session="a@20100102T000000Z"),
            meta("a", content="c1", url="http://a/", date="2010-01-02T00:00:00Z", crawl_session="a@20100102T000000Z"),
            meta("b", content="", url="", date="bad"),
            meta("c", content="c2", date="2010-01-02T00:00:00Z"),
            meta("d", content="c3", url="http://d/", date="2010-02-30T00:00:00Z"),
            meta("e", content="c4", url="http://e/", date="2010-01-02 10:00:00Z"),
            meta("f", content="c5", url="http://f/", date="2010-12-10T23:30:00-05:00", crawl_session="s")]
    r = records(spark, rows)
    caps = {x["record_id"]: x for x in archive.scan_captures(r).collect()}
    rej = {x["record_id"]: x["reason"] for x in archive.capture_rejects(r).collect()}
    assert set(caps) == {"a", "f"}
    assert rej == {"b": "no_content", "c": "no_url", "d": "bad_date", "e": "bad_date"}
    assert caps["f"]["day"] == dt.date(2010, 12, 10)
    assert caps["f"]["download_ts"] == dt.datetime(2010, 12, 11, 4, 30)
    assert caps["f"]["site"] == "s" and caps["f"]["crawl_ts"] is None
    assert caps["a"]["crawl_ts"] == dt.datetime(2010, 1, 2)


def test_site_list_cleaning(spark):
    lines = spark.createDataFrame([("# comment",), ("  a.com\t",), ("",), ("   ",), ("WWW.B.com",), ("a.com",)],
                                  schemas.SITE_LIST)
    assert sorted(r["site"] for r in archive.load_site_list(lines).collect()) == ["WWW.B.com", "a.com"]


def _caps(spark, rows):
    cols = "record_id string, content_id string, url string, site string, day date, download_ts timestamp, " \
           "crawl_session string, crawl_ts timestamp, active string, corpus string, mime_type string, " \
           "client_country string, client_lang string"
    return spark.createDataFrame(rows, cols)


def test_site_is_the_session_site_and_dates_are_half_open(spark):
    d = dt.date
    caps = _caps(spark, [
        ("1", "c", "http://b.com/x", "a.com", d(2010, 1, 1), None, None, None, "1", None, None, None, None),
        ("2", "c", "http://a.com/forum/archive/1", "a.com", d(2010, 1, 1), None, None, None, "1", None, None, None, None),
        ("3", "c", "http://a.com/", "a.com", d(2011, 1, 1), None, None, None, "1", None, None, None, None),
        ("4", "c", "http://a.com/", "z.com", d(2010, 5, 1), None, None, None, "1", None, None, None, None)])
    sites = spark.createDataFrame([("a.com",)], "site string")
    got = selection.select_captures(caps, sites, "2010-01-01", "2011-01-01").collect()
    assert [r["record_id"] for r in got] == ["1"]
    empty = spark.createDataFrame([], "site string")
    assert selection.filter_sites(caps, empty).count() == 4


@pytest.mark.parametrize("bounds", [("2010-01-01", "2010-01-01", "2010-02-01"), ("2010-02-01", "2010-01-01"),
                                    ("2010-01-01",)])
def test_bad_boundaries_raise(spark, bounds):
    caps = _caps(spark, [])
    with pytest.raises(ValueError):
        selection.assign_windows(caps, bounds)


def test_history_order_and_latest_attributes(spark):
    d, t = dt.date, dt.datetime
    rows = [("r3", "c", "http://u2/", "s", d(2010, 1, 3), t(2010, 1, 3), "s@3", t(2010, 1, 3), "0", "k3", "m", "fr", "fr"),
            ("r1", "c", "http://u1/", "s", d(2010, 1, 1), t(2010, 1, 1), "s@1", t(2010, 1, 1), "1", "k1", "m", "fr", "fr"),
            ("r0", "c", "http://u1/", "s", d(2010, 1, 2), None, "s@0", None, "1", "k0", "m", "fr", "fr")]
    w = selection.assign_windows(_caps(spark, rows), ["2010-01-01", "2011-01-01"])
    v = versions.version_history(w).collect()[0]
    assert v["crawl_id"] == ["s@0", "s@1", "s@3"]
    assert v["page_downl_date"] == [None, t(2010, 1, 1), t(2010, 1, 3)]
    assert v["url"] == "http://u2/" and v["active"] is False and v["corpus"] == "k3"
    assert (v["page_downl_date_first"], v["page_downl_date_last"]) == (t(2010, 1, 1), t(2010, 1, 3))
    assert v["n_captures"] == 3


def test_long_history_has_the_order_of_the_arrays(spark):
    """Captures without download time, session or both, several in one hour, and equal times."""
    d, t = dt.date(2010, 1, 1), dt.datetime
    times = [None, None, t(2010, 1, 1, 5, 59), t(2010, 1, 1, 5, 1), t(2010, 1, 1, 6), t(2010, 1, 1, 5, 1), None, t(2009, 12, 31, 23), t(1960, 1, 1)]
    sessions = ["s@2", None, "s@1", None, "s@9", "s@1", "", "s@1", None]
    rows = [(("r" if c == "a" else "x") + str(i), c, "http://u/", "s", d, when, session, when, "1", None, None, None, None)
            for c in "ab" for i, (when, session) in enumerate(zip(times, sessions))]
    w = selection.assign_windows(_caps(spark, rows), ["2010-01-01", "2011-01-01"])
    found = versions.version_captures(w).orderBy("content_id", "position").collect()
    assert [(r.content_id, r.position) for r in found] == [(c, i + 1) for c in "ab" for i in range(len(times))]
    assert [r.record_id for r in found[:9]] == ["r1", "r6", "r0", "r8", "r7", "r3", "r5", "r2", "r4"]
    for v in versions.version_history(w).collect():
        own = [r for r in found if r.content_id == v.content_id]
        assert v.crawl_id == [r.crawl_session for r in own] and v.page_downl_date == [r.download_ts for r in own]


def test_change_timeline_returns_and_same_day(spark):
    d = dt.date
    rows = [("1", "A", "u", "s", d(2010, 1, 1)), ("2", "B", "u", "s", d(2010, 1, 2)),
            ("3", "A", "u", "s", d(2010, 1, 3)), ("4", "C", "u", "s", d(2010, 1, 4)),
            ("5", "D", "u", "s", d(2010, 1, 4)), ("6", "E", "u", "other", d(2010, 1, 5))]
    caps = spark.createDataFrame(rows, "record_id string, content_id string, url string, site string, day date")
    watch = spark.createDataFrame([("u", "s"), ("never", "s")], "url string, site string")
    got = sorted((r["content_id"], r["first_day"]) for r in first_days(selection.watched_captures(caps, watch)).collect())
    assert got == [("A", d(2010, 1, 1)), ("B", d(2010, 1, 2)), ("C", d(2010, 1, 4)), ("D", d(2010, 1, 4))]


def test_date_expressions(spark):
    cases = ["2010-12-10T23:30:00-05:00", "2010-12-10T23:30:00", "26/03/2010", "11/06/2009 12:53",
             "1 avril 2009", "17 December 2009", "3 FÉVRIER 2011", "3 fevrier 2011", "yesterday", "hier",
             "12:30", "2010", "2010-02-30", "", " 2010-06-27 ", "2010-13-01T00:00:00Z", "1 Mars 2012"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = dict((r["s"], r["t"]) for r in df.select("s", free_text_date(F.col("s")).alias("t")).collect())
    t = dt.datetime
    assert got["2010-12-10T23:30:00-05:00"] == t(2010, 12, 11, 4, 30)
    assert got["2010-12-10T23:30:00"] == t(2010, 12, 10, 23, 30)
    assert got["26/03/2010"] == t(2010, 3, 26) and got["11/06/2009 12:53"] == t(2009, 6, 11, 12, 53)
    assert got["1 avril 2009"] == t(2009, 4, 1) and got["17 December 2009"] == t(2009, 12, 17)
    assert got["3 FÉVRIER 2011"] == t(2011, 2, 3) and got["1 Mars 2012"] == t(2012, 3, 1)
    assert got[" 2010-06-27 "] == t(2010, 6, 27)
    for bad in ["3 fevrier 2011", "yesterday", "hier", "12:30", "2010", "2010-02-30", "", "2010-13-01T00:00:00Z"]:
        assert got[bad] is None, bad
    one = spark.createDataFrame([("2010-12-10T23:30:00Z", "s.com@20101210T031500Z")], "d string, s string")
    r = one.select(iso_instant(F.col("d")).alias("i"), text_day(F.col("d")).alias("day"),
                   compact_instant(F.lit("20101210T031500Z")).alias("c"),
                   compact_instant(F.lit("2010121T031500Z")).alias("bad")).first()
    assert r["i"] == t(2010, 12, 10, 23, 30) and r["day"] == dt.date(2010, 12, 10)
    assert r["c"] == t(2010, 12, 10, 3, 15) and r["bad"] is None


def test_url_rules(spark):
    urls = ["http://WWW.a.com:80/Forum/x y", "http://a.com/", "https://user@www.B.org/?q=1", "a.com/path#x",
            "http://a.com/forum/t-1.html", "http://a.com/forum/t-1.html?p=2", "http://a.com/forum/read/1",
            "http://a.com/news", "http://a.com/FORUM/t-1.html"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: r for r in df.select("url", url_domain(F.col("url")).alias("d"), url_space(F.col("url")).alias("s"),
                                          is_forum_thread(F.col("url")).alias("f"), sha256_hex(F.col("url")).alias("h")).collect()}
    assert (got[urls[0]]["d"], got[urls[0]]["s"]) == ("a.com", "forum")
    assert (got[urls[1]]["d"], got[urls[1]]["s"]) == ("a.com", "home")
    assert (got[urls[2]]["d"], got[urls[2]]["s"]) == ("b.org", "home")
    assert (got[urls[3]]["d"], got[urls[3]]["s"]) == ("a.com", "path")
    assert [got[u]["f"] for u in urls[4:]] == [True, False, False, False, False]
    abc = spark.createDataFrame([("abc",), (None,)], "s string").select(sha256_hex(F.col("s")).alias("h")).collect()
    assert abc[0]["h"].startswith("ba7816bf") and abc[0]["h"].endswith("f20015ad") and abc[1]["h"] is None


def test_decode_and_head_rules(spark):
    p = spark.createDataFrame([("x", bytes([0x41, 0xE9, 0x42])),
                               ("y", b'<META content="x &amp; y" NAME="description"><title> </title>'),
                               ("z", "�".encode() + b"\xff")], "content_id string, body binary")
    dec = {r["content_id"]: r for r in extract.decode_payloads(p).collect()}
    assert dec["x"]["html"] == "A�B" and dec["x"]["n_replaced"] == 1
    assert dec["z"]["n_replaced"] == 1
    heads = {r["content_id"]: r for r in extract.page_headers(extract.decode_payloads(p)).collect()}
    assert heads["y"]["description"] == "x & y" and heads["y"]["title"] is None


def test_fragment_json_rules(spark):
    rows = [("oops", "oops"), ("empty", "[]"), ("lists", '[{"type":["a",1]}]'), ("obj", '{"a":1}'),
            ("nul", "null"), ("nullel", '[{"author":["x",null]}]'), ("num", "[1]"),
            ("two", '[{"text":"same"},{"text":"same"}]'), ("dup", "oops")]
    resp = spark.createDataFrame(rows, schemas.SEGMENT_RESPONSES)
    parsed = extract.parse_responses(resp)
    failed = {r["content_id"]: r["error"] for r in extract.failed_pages(parsed).collect()}
    assert failed == {"oops": "not_json", "dup": "not_json", "obj": "not_array", "nul": "not_array",
                      "nullel": "bad_fragment", "num": "bad_fragment"}
    frags = {(r["content_id"], r["position"]): r for r in extract.explode_fragments(extract.usable_pages(parsed)).collect()}
    assert set(frags) == {("lists", 0), ("two", 0), ("two", 1)}
    f = frags[("lists", 0)]
    assert f["type"] == ["a", "1"] and f["author"] == [] and f["date"] == [] and f["text"] is None


def test_date_levels(spark):
    t = dt.datetime(2010, 1, 1)
    df = spark.createDataFrame([(t, t, t), (None, t, t), (None, None, t), (None, None, None)],
                               "frag_date_first timestamp, page_published_date timestamp, page_downl_date_first timestamp")
    assert [r[0] for r in df.select(date_level()).collect()] == ["1", "2", "3", "4"]


def test_event_line_escapes(spark):
    ev = spark.createDataFrame([("id", "a;b\nc", "http://x/;y", dt.datetime(2010, 1, 2, 3, 4, 5))],
                               "id string, title string, url string, date timestamp")
    assert event_lines(ev).first()["line"] == "id;a,b c;http://x/%3By;2010-01-02T03:04:05Z"


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_needs_small_rows_and_bytes(spark):
    lst = spark.createDataFrame([("a" * 100, "s1"), ("b" * 100, None), (None, "s2")], "url string, site string")
    assert broadcast.measure(lst) == (3, 3 * 24 + 200 + 4)
    assert _hinted(broadcast.small_side(lst))
    assert not _hinted(broadcast.small_side(lst, max_rows=2))
    assert not _hinted(broadcast.small_side(lst, max_bytes=200))
    # the row count is exact up to the cap whichever way the list is joined
    assert broadcast.sized(lst, max_bytes=10)[1] == 3
    assert broadcast.sized(lst, max_rows=1)[1] == 2


def test_a_very_long_number_or_deep_value_stays_within_its_answer(spark):
    """Made-up answers next to a healthy one."""
    deep = "[" * 3000 + "]" * 3000
    answers = [("long", '[{"offset": ' + "9" * 5000 + ', "text": "a"}]'), ("deep", f'[{{"text": {deep}, "author": [{deep}]}}]'),
               ("deeper", "[" * 200_000 + "]" * 200_000), ("good", '[{"offset": 7, "text": "b"}]')]
    parsed = extract.parse_responses(spark.createDataFrame(answers, "content_id string, response string"))
    assert {r.content_id: r.error for r in extract.failed_pages(parsed).collect()} == {"deeper": "not_json"}
    found = {r.content_id: r for r in extract.explode_fragments(extract.usable_pages(parsed)).collect()}
    assert (found["good"].offset, found["good"].text, found["long"].offset, found["long"].text) == (7, "b", None, "a")
    assert found["deep"].text == deep and found["deep"].author == [deep]


def test_captures_on_a_subdomain_are_on_the_site(spark):
    urls = ["http://m.a.com/x", "http://blog.a.com/", "http://www.a.com", "http://ba.com/", "http://a.com.b.org/"]
    captures = spark.createDataFrame([(u, "www.A.com", u) for u in urls] + [("no site", None, urls[3])], "record_id string, site string, url string")
    assert {r.url for r in profiles.offsite_captures(captures).collect()} == {"http://ba.com/", "http://a.com.b.org/"}
