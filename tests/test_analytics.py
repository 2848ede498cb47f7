"""Joined analytics checked against brute-force Python over whole tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from tests.helpers import rows_of, spark_rows
from tests.test_extraction import _responses, py_classify, py_date
from webstrata.plans import reports
from webstrata.plans.reference_sql import SCAN_CAPTURES_SQL

SCALES = ["sf0.01", "odd"]


def sha(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def domain(url):
    host = re.match(r"(?s)^(?:.*?://)?([^/?#]*)", url).group(1)
    host = re.sub(r"^.*@", "", host)
    host = re.sub(r":.*$", "", host).lower()
    return re.sub(r"^www\.", "", host)


FORUM_OUT = ["/forum/profil", "/forum/list", "/forum/login.php", "/forum/admin", "/forum/posting",
             "/forum/mods", "/forum/pm", "folder_id=", "forum/register", "forum/addon", "forum/control",
             "forum/read", "forum/login", "forum/edit", "forum/follow", "-quote", ".html?", ".php"]


def is_forum(url):
    return "/forum" in url and not any(s in url for s in FORUM_OUT)


def captures(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("capture_records", "watch_urls"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(SCAN_CAPTURES_SQL)
    cols = rel.columns
    caps = [dict(zip(cols, r)) for r in rel.fetchall()]
    watch = con.sql("SELECT url, site FROM watch_urls").fetchall()
    return caps, watch


def fragments(folder):
    out = defaultdict(list)
    for cid, text in _responses(folder).items():
        err, frags = py_classify(text)
        if err:
            continue
        for f in frags:
            dates = [d for d in (py_date(x if isinstance(x, str) else str(x)) for x in (f.get("date") or []))
                     if d is not None]
            out[cid].append({"text": f.get("text"), "author": [str(a) for a in (f.get("author") or [])],
                             "href": [str(h) for h in (f.get("href") or [])], "date": dates})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_url_state_asof(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    caps, watch = captures(folder)
    want = []
    for url, site in watch:
        points = {c["crawl_ts"] for c in caps if c["site"] == site and c["crawl_ts"] is not None}
        mine = [c for c in caps if c["url"] == url and c["download_ts"] is not None]
        for p in points:
            before = [c for c in mine if c["download_ts"] <= p]
            best = max(before, key=lambda c: (c["download_ts"], c["record_id"])) if before else None
            want.append((url, p, best and best["content_id"], best and best["download_ts"]))
    _, got = spark_rows(reports.url_state_asof(spark, folder))
    assert got == rows_of(want)


@pytest.mark.parametrize("scale", SCALES)
def test_outlink_edges_and_targets(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    caps, _ = captures(folder)
    frags = fragments(folder)
    urls_of = defaultdict(set)
    for c in caps:
        urls_of[c["content_id"]].add(c["url"])
    edges = defaultdict(int)
    for cid, fs in frags.items():
        for f in fs:
            for h in f["href"]:
                if h.lower().startswith(("http://", "https://")):
                    for u in urls_of.get(cid, ()):
                        edges[(u, h)] += 1
    _, got = spark_rows(reports.outlink_edges(spark, folder))
    assert got == rows_of([(u, t, sha(t), n) for (u, t), n in edges.items()])
    n_caps = defaultdict(int)
    for c in caps:
        n_caps[c["url"]] += 1
    srcs = defaultdict(set)
    for (u, t) in edges:
        srcs[t].add(u)
    want = [(t, sha(t), t in n_caps, n_caps.get(t, 0), len(s)) for t, s in srcs.items()]
    _, got = spark_rows(reports.archived_link_targets(spark, folder))
    assert got == rows_of(want)
    graph = defaultdict(lambda: [0, set()])
    for (u, t), n in edges.items():
        a, b = domain(u), domain(t)
        if a and b and a != b:
            graph[(a, b)][0] += n
            graph[(a, b)][1].add(u)
    _, got = spark_rows(reports.site_link_graph(spark, folder))
    assert got == rows_of([(a, b, n, len(s)) for (a, b), (n, s) in graph.items()])


def _posts(folder):
    caps, _ = captures(folder)
    frags = fragments(folder)
    forum_domains = defaultdict(set)
    for c in caps:
        if is_forum(c["url"]):
            forum_domains[c["content_id"]].add(domain(c["url"]))
    posts = []
    for cid, doms in forum_domains.items():
        for f in frags.get(cid, []):
            if f["author"] and f["date"] and f["text"] is not None:
                for d in doms:
                    posts.append((d, cid, sha(f["text"]), f["date"][0], f["author"]))
    return posts


@pytest.mark.parametrize("scale", SCALES)
def test_forum_post_timeline_and_authors(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    posts = _posts(folder)
    g = defaultdict(lambda: (set(), set()))
    for d, cid, pid, t, authors in posts:
        g[(d, t.date())][0].add(pid)
        g[(d, t.date())][1].update(authors)
    _, got = spark_rows(reports.forum_post_timeline(spark, folder))
    assert got == rows_of([(d, day, len(p), len(a)) for (d, day), (p, a) in g.items()])
    g2 = defaultdict(lambda: [set(), set(), [], []])
    for d, cid, pid, t, authors in posts:
        for a in authors:
            e = g2[(d, a)]
            e[0].add(pid)
            e[1].add(cid)
            e[2].append(t)
    _, got = spark_rows(reports.author_activity(spark, folder))
    assert got == rows_of([(d, a, len(p), len(c), min(ts), max(ts)) for (d, a), (p, c, ts, _) in g2.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_fragment_lifespan_and_cross_site(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    caps, _ = captures(folder)
    frags = fragments(folder)
    texts = defaultdict(set)
    for cid, fs in frags.items():
        for f in fs:
            if f["text"] is not None:
                texts[sha(f["text"])].add(cid)
    by_cid = defaultdict(list)
    for c in caps:
        by_cid[c["content_id"]].append(c)
    life, cross = [], []
    for tid, cids in texts.items():
        cs = [c for cid in cids for c in by_cid.get(cid, [])]
        timed = [c for c in cs if c["download_ts"] is not None]
        if timed:
            life.append((tid, len({c["content_id"] for c in timed}), len({c["url"] for c in timed}),
                         min(c["download_ts"] for c in timed), max(c["download_ts"] for c in timed)))
        doms = sorted({domain(c["url"]) for c in cs} - {""})
        if len(doms) >= 2:
            ts = [c["download_ts"] for c in cs if c["download_ts"] is not None]
            cross.append((tid, len(doms), doms, min(ts) if ts else None))
    _, got = spark_rows(reports.fragment_lifespan(spark, folder))
    assert got == rows_of(life)
    _, got = spark_rows(reports.cross_site_fragments(spark, folder))
    assert got == rows_of(cross)


@pytest.mark.parametrize("scale", SCALES)
def test_forum_thread_growth(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    caps, _ = captures(folder)
    usable = {}
    for cid, text in _responses(folder).items():
        err, frags = py_classify(text)
        if not err:
            usable[cid] = sum(1 for f in frags if f.get("author"))
    g = defaultdict(list)
    for c in caps:
        if is_forum(c["url"]) and c["content_id"] in usable:
            g[(c["url"], c["content_id"])].append(c["download_ts"])
    want = [(u, cid, usable[cid], min([t for t in ts if t is not None], default=None))
            for (u, cid), ts in g.items()]
    _, got = spark_rows(reports.forum_thread_growth(spark, folder))
    assert got == rows_of(want)
