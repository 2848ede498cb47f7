"""Extraction jobs checked against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import html
import json
import re

import pyarrow.parquet as pq
import pytest
from webstrata.functions import segment
from webstrata.functions.segment import segment_html
from webstrata.operators import extract

MONTHS = {m: i + 1 for i, m in enumerate(
    ["january", "february", "march", "april", "may", "june", "july", "august", "september",
     "october", "november", "december"])}
MONTHS.update({m: i + 1 for i, m in enumerate(
    ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août", "septembre",
     "octobre", "novembre", "décembre"])})


def py_date(raw):
    """Independent implementation of the accepted date forms."""
    if raw is None:
        return None
    t = raw.strip()
    try:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?", t)
        if m:
            y, mo, d, h, mi, s, z = m.groups()
            base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
            if z and z != "Z":
                sign = 1 if z[0] == "+" else -1
                hh, mm = int(z[1:3]), int(z[4:6])
                if hh > 18 or mm > 59:
                    return None
                base -= sign * dt.timedelta(hours=hh, minutes=mm)
            return base
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
        if m:
            return dt.datetime(*map(int, m.groups()))
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}))?", t)
        if m:
            d, mo, y, h, mi = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0))
        m = re.fullmatch(r"(\d{1,2}) (\S+) (\d{4})", t)
        if m and m.group(2).lower() in MONTHS:
            return dt.datetime(int(m.group(3)), MONTHS[m.group(2).lower()], int(m.group(1)))
    except ValueError:
        return None
    return None


def _responses(folder):
    rows = pq.read_table(f"{folder}/segment_responses.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["content_id"], r["response"])
    return seen


def py_classify(text):
    if text is None:
        return "not_json", None
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(v, list):
        return "not_array", None
    for f in v:
        if not isinstance(f, dict):
            return "bad_fragment", None
        for k in ("type", "author", "href", "node", "nodeId", "date"):
            if isinstance(f.get(k), list) and any(x is None for x in f[k]):
                return "bad_fragment", None
    return None, v


def _as_text(x):
    return x if isinstance(x, str) else json.dumps(x)


def test_date_forms():
    assert py_date("2010-12-10T23:30:00-05:00") == dt.datetime(2010, 12, 11, 4, 30)
    assert py_date("yesterday") is None and py_date("2010") is None and py_date("12:30") is None


def _clean(v):
    if v is None:
        return None
    out = " ".join(html.unescape(v).split())
    return out or None


def py_head(text):
    """Independent head extraction with the standard-library parser."""
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.metas, self.title, self._in_title, self._buf, self.closed = [], None, False, [], False

        def handle_starttag(self, tag, attrs):
            if tag == "meta":
                self.metas.append({k.lower(): (v or "") for k, v in attrs})
            if tag == "title" and self.title is None and not self.closed:
                self._in_title, self._buf = True, []

        def handle_endtag(self, tag):
            if tag == "title" and self._in_title:
                self.title, self._in_title, self.closed = "".join(self._buf), False, True

        def handle_data(self, d):
            if self._in_title:
                self._buf.append(d)

        def handle_entityref(self, name):
            if self._in_title:
                self._buf.append(f"&{name};")

        def handle_charref(self, name):
            if self._in_title:
                self._buf.append(f"&#{name};")

    p = P()
    p.feed(text)

    def first(key, value):
        for m in p.metas:
            if m.get(key, "").strip().lower() == value:
                return m.get("content", "")
        return None

    title = _clean(p.title)
    desc = _clean(first("name", "description")) or _clean(first("property", "og:description"))
    pub = _clean(first("name", "publisher")) or _clean(first("property", "og:site_name"))
    raw = _clean(first("property", "article:published_time"))
    return title, desc, pub, raw, py_date(raw)


ANSWERS = {  # invented answers, most of them broken
    '[] junk': "not_json", "[{'text':'a'}]": "not_json", '[{"text":"a"}] junk': "not_json", "[NaN]": "not_json", "": "not_json",
    '["{abc"]': "bad_fragment", '["{\\"text\\":\\"x\\"}"]': "bad_fragment", '[{"type":[null]}]': "bad_fragment", "null": "not_array", "{}": "not_array",
    "[]": None, '[{"type":[1.10, 1e3, 12345678901234567890123, true, "x", {"a": 1.0}], "text": "\\ud83d"}]': None,
}


def test_broken_answers_and_number_text(spark):
    frame = spark.createDataFrame(list(zip(map(str, range(len(ANSWERS))), ANSWERS)), "content_id string, response string")
    parsed = {int(r.content_id): r for r in extract.parse_responses(frame).collect()}
    assert [parsed[i].error for i in range(len(ANSWERS))] == list(ANSWERS.values())
    assert parsed[11].frags[0]["type"] == ["1.10", "1e3", "12345678901234567890123", "true", "x", '{"a":1.0}']


def test_attributes_with_quoted_marks(spark):
    page = """<html><head><title>T</title><META content='a > b' name=Description>
      <meta content="my name=foo" name="publisher"><meta property=article:published_time content=2010-01-02></head>"""
    frame = spark.createDataFrame([("x", page)], "content_id string, html string")
    row = extract.page_headers(frame).first()
    assert (row.title, row.description, row.publisher, row.published_raw) == ("T", "a > b", "my name=foo", "2010-01-02")


def texts(page):
    return [(f["node"][0], f["text"]) for f in segment_html(page)]


def test_segments_of_hand_written_pages():
    assert texts("<html><head><title>no</title><body>a<article>b <p>c</article>d") == [("body", "a d"), ("article", "b c")]
    assert texts("<head><title>no</title><p>unclosed head</p><section>s</section>") == [("body", "unclosed head"), ("section", "s")]
    assert texts("text only") == [("body", "text only")]
    assert texts("<article>x</article>after<body id=b>more") == [("article", "x"), ("body", "after more")]
    assert texts("<head><style>p{}</style></head><script>no()</script>") == []
    long_page = "<body>" + "<p>word</p>" * 300_000 + "<article>the end</article>"
    assert len(long_page) > 2_000_000 and texts(long_page)[-1] == ("article", "the end")
    posts = segment_html('<div class="post" id=7><b class=author>Ann</b><time datetime="2010-01-02">x</time><a href=/l>hi</a></div>')
    assert posts[0]["author"] == ["Ann"] and posts[0]["date"] == ["2010-01-02"] and posts[0]["href"] == ["/l"] and posts[0]["nodeId"] == ["7"]


def test_pages_that_cannot_be_segmented_are_reported(spark, monkeypatch):
    monkeypatch.setattr(segment, "segment_html", lambda html: (_ for _ in ()).throw(RecursionError()))
    frame = spark.createDataFrame([("x", segment.segment_json("<p>made up"))], "content_id string, response string")
    assert extract.failed_pages(extract.parse_responses(frame)).first().error == "not_json"
