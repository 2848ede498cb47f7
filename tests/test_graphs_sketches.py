"""Graph algorithms, near-duplicates and sketches against brute force."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tests.test_analytics import captures
from webstrata.operators import links, similarity
from webstrata.plans import reports
from webstrata.plans.catalog import scan_payloads


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c"), ("c", "e")]
    g = spark.createDataFrame(edges, "source_domain string, target_domain string")
    got = {r["domain"]: r for r in links.pagerank(g).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    r = np.full(n, 1 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        new += 0.85 * dangling / n
        for a, bs in out.items():
            for b in bs:
                new[idx[b]] += 0.85 * r[idx[a]] / len(bs)
        r = new
    for v in nodes:
        assert got[v]["rank"] == pytest.approx(r[idx[v]], abs=1e-9)
        assert got[v]["out_degree"] == len(out[v])
    assert sum(x["rank"] for x in got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(spark):
    pairs = [("x", "y"), ("y", "z"), ("p", "q"), ("r", "r"), ("m", "n"), ("n", "x")]
    g = spark.createDataFrame(pairs, "source_domain string, target_domain string")
    got = {r["domain"]: (r["component"], r["size"]) for r in links.site_link_components(g).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a
    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(set)
    for v in {x for p in pairs for x in p}:
        groups[find(v)].add(v)
    for members in groups.values():
        for v in members:
            assert got[v] == (min(members), len(members))


def test_url_alias_clusters_match_union_find(spark, data_root):
    folder = f"{data_root}/sf0.01"
    caps, _ = captures(folder)
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for c in caps:
        ra, rb = find("u" + c["url"]), find("c" + c["content_id"])
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(set)
    for key in list(parent):
        groups[find(key)].add(key)
    want = {}
    for members in groups.values():
        urls = sorted(m[1:] for m in members if m[0] == "u")
        n_c = sum(1 for m in members if m[0] == "c")
        for u in urls:
            want[u] = (urls[0], len(urls), n_c)
    got = {r["url"]: (r["cluster"], r["n_urls"], r["n_contents"])
           for r in reports.url_alias_clusters(spark, folder).collect()}
    assert got == want


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_pairs_recall_and_exactness(spark):
    # made-up texts for the test: a base text, light edits of it, and noise
    base = " ".join(f"w{i}" for i in range(60))
    texts = {"t0": base, "t1": base.replace("w7 ", "x7 "), "t2": base + " tail",
             "t3": " ".join(f"z{i}" for i in range(60)), "t4": base.replace("w30", "q30").replace("w50", "q50"),
             "t5": "too short"}
    df = spark.createDataFrame(list(texts.items()), "id string, text string").select(
        "id", similarity.token_shingles(F.col("text"), 3, lower=True).alias("shingles"))
    got = {(r["a"], r["b"]): r["similarity"] for r in similarity.similar_pairs(df, 0.8).collect()}

    def sh(t):
        tok = t.lower().split()
        return {" ".join(tok[i:i + 3]) for i in range(len(tok) - 2)}
    want = {}
    for (a, ta), (b, tb) in itertools.combinations(sorted(texts.items()), 2):
        sa, sb = sh(ta), sh(tb)
        if sa and sb and _jaccard(sa, sb) >= 0.8:
            want[(a, b)] = _jaccard(sa, sb)
    assert set(got) == set(want)
    for k, v in got.items():
        assert v == pytest.approx(want[k])


def test_buckets_are_not_broadcast(spark, capsys):
    """Each item has a row for each band, which would fill the memory of every task."""
    buckets = spark.createDataFrame([(1, "x", [5, 6]), (2, "x", [5, 7]), (3, "y", [9, 7]), (4, "x", [7, 5])], "n long, g string, buckets array<long>")
    for within, want in (((), [(1, 2), (2, 3)]), (("g",), [(1, 2)])):
        pairs = similarity.bucket_pairs(buckets, *within)
        pairs.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert sorted(map(tuple, pairs.collect())) == want


def test_near_duplicate_versions_match_all_pairs(spark, data_root):
    """Every pair of contents sharing a URL, scored in plain Python."""
    folder = f"{data_root}/sf0.01"
    got = {(r["content_a"], r["content_b"]): r["similarity"]
           for r in reports.near_duplicate_versions(spark, folder).collect()}
    caps, _ = captures(folder)
    by_url = defaultdict(set)
    for c in caps:
        by_url[c["url"]].add(c["content_id"])
    shingles = {}
    for r in pq.read_table(f"{folder}/payload_records.parquet").to_pylist():
        if r["kind"] == "data" and r["record_id"] not in shingles:
            text = regex.sub(r"<[^>]*>", "", r["body"].decode("utf-8", "replace"))
            tok = [t for t in regex.split(r"\p{White_Space}+", text) if t]
            shingles[r["record_id"]] = {" ".join(tok[i:i + 5]) for i in range(len(tok) - 4)}
    want = {}
    for ids in by_url.values():
        for a, b in itertools.combinations(sorted(i for i in ids if shingles.get(i)), 2):
            j = _jaccard(shingles[a], shingles[b])
            if j >= 0.8:
                want[(a, b)] = j
    assert want, "the archive should hold near-duplicate versions"
    assert set(got) == set(want)
    for k, v in got.items():
        assert v == pytest.approx(want[k], abs=1e-12)


def test_heavy_contents_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    caps, _ = captures(folder)
    n = defaultdict(int)
    for c in caps:
        n[c["content_id"]] += 1
    m = len(caps)
    got = {r["content_id"]: r["est_captures"] for r in reports.heavy_contents(spark, folder).collect()}
    for cid, k in n.items():
        if k > 0.01 * m:
            assert cid in got
        if k < 0.005 * m:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - n[cid]) <= 0.001 * m


def test_payload_size_quantiles_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = sorted(r["n_bytes"] for r in scan_payloads(spark, folder).collect())
    n = len(sizes)
    for r in reports.payload_size_quantiles(spark, folder).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r["n_bytes"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r["n_payloads"] == n


def test_approx_distinct_urls_within_5_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    caps, _ = captures(folder)
    exact = defaultdict(set)
    for c in caps:
        exact[c["site"]].add(c["url"])
    for r in reports.approx_distinct_urls(spark, folder).collect():
        assert abs(r["est_urls"] - len(exact[r["site"]])) <= 0.05 * len(exact[r["site"]])


def test_site_sample_is_sized_and_repeatable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    caps, _ = captures(folder)
    per = defaultdict(int)
    for c in caps:
        if c["site"] is not None:
            per[c["site"]] += 1
    a = reports.site_capture_sample(spark, folder, seed=3).collect()
    b = reports.site_capture_sample(spark, folder, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    got = defaultdict(int)
    for r in a:
        got[r["site"]] += 1
    assert dict(got) == {s: min(50, k) for s, k in per.items()}
    assert len({r["record_id"] for r in a}) == len(a)


def test_payload_selection_is_exact_on_both_paths(spark, data_root, monkeypatch):
    """Selections that are broadcast and larger ones keep the same payloads."""
    from webstrata.operators import broadcast
    from webstrata.operators.documents import selected_contents
    from webstrata.plans.inputs import Archive
    a = Archive(spark, f"{data_root}/sf0.01")
    caps = a.captures().where(F.col("day") < F.lit("2010-06-01").cast("date"))
    want = {r["content_id"] for r in caps.select("content_id").collect()}
    stored = {r["content_id"] for r in a.payload_sizes().collect()}
    small = {r["content_id"]: r["n_bytes"] for r in a.selected_payloads(selected_contents(caps)).collect()}
    monkeypatch.setattr(broadcast, "small_side", lambda df: df)
    large = {r["content_id"]: r["n_bytes"] for r in a.selected_payloads(selected_contents(caps)).collect()}
    assert set(small) == want & stored
    assert large == small


def test_components_of_long_chains(spark):
    """A 200-node path and a 50-node cycle, named so the smallest node sits
    at one end."""
    path = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(199)]
    cycle = [(f"c{i:02d}", f"c{(i + 1) % 50:02d}") for i in range(50)]
    edges = spark.createDataFrame(path + cycle, "a string, b string")
    got = {r["node"]: r["component"] for r in links.connected_components(edges).collect()}
    assert len(got) == 250
    assert all(got[f"p{i:03d}"] == "p000" for i in range(200))
    assert all(got[f"c{i:02d}"] == "c00" for i in range(50))
