"""Replayed links and monthly topics, compared with plain builds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.helpers import rows_of
from tests.test_study import split_url
from webstrata.operators import replay
from webstrata.plans import catalog


def plain_key(url):
    domain, rest = split_url(url.split("#")[0])
    return domain, (rest if rest.startswith("/") else "/" + rest).lower()


def plain_replay(captures, links):
    """``captures`` as (record, content, url, seconds), ``links`` by content."""
    shown = defaultdict(list)
    for record, _, url, at in captures:
        shown[plain_key(url)].append((at, record))
    for record, content, _, at in captures:
        for link in links.get(content, ()):
            best = min(((abs(t - at), t, r) for t, r in shown.get(plain_key(link), ())), default=None)
            yield record, link, best and best[2], best and best[1] - at


def test_nearest_copy_across_days_and_ties(spark):
    day = 86_400
    copies = spark.createDataFrame([("a", 10, "r2"), ("a", 10, "r1"), ("a", 20, "r0"), ("a", 5 * day, "r5"), ("b", 3 * day, "r3")], "url_key string, at long, record_id string")
    asked = [("a", 10), ("a", 15), ("a", 16), ("a", 0), ("a", 2 * day), ("a", 3 * day), ("a", 9 * day), ("b", 0), ("c", 1)]
    found = replay.nearest_copies(spark.createDataFrame(asked * 2, "url_key string, at long"), copies).collect()
    assert {(r.url_key, r.at): r["copy"].record_id for r in found} == {
        ("a", 10): "r1", ("a", 15): "r1", ("a", 16): "r0", ("a", 0): "r1", ("a", 2 * day): "r0", ("a", 3 * day): "r5", ("a", 9 * day): "r5", ("b", 0): "r3"}
    assert len(found) == 8


def test_often_captured_contents_are_joined_in_parts(spark):
    captures = spark.createDataFrame([(f"r{i}", "error" if i % 3 else f"c{i}") for i in range(300)], "record_id string, content_id string")
    contents = spark.createDataFrame([("error", 1), ("c0", 2), ("unused", 3)], "content_id string, x int")
    found = replay.with_contents(captures, contents, part_rows=20)
    assert rows_of(map(tuple, found.select("record_id", "x").collect())) == rows_of([(f"r{i}", 1) for i in range(300) if i % 3] + [("r0", 2)])
