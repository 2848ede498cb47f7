import numpy as np
import pytest

from webstrata.llm import nearest
from webstrata.llm.nearest import top_neighbours


def plain_search(rows, queries, k):
    """Best ``k`` by sorting every candidate."""
    out = []
    for q, v in queries:
        scored = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [50, 16_384])
def test_equals_a_plain_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 15)
    draw = np.random.default_rng(2)
    # few whole numbers, so many scores are tied
    rows = [(i, draw.integers(-3, 4, 5).astype(float).tolist()) for i in range(600)]
    rows += [(i, [1.0, float(i % 3)]) for i in range(600, 604)]
    odd = [(700, None), (701, []), (702, [1.0, None, 1.0, 1.0, 1.0]), (703, [float("nan")] * 5), (704, [float("inf")] * 5), (None, [9.0] * 5)]
    frame = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, embedding array<double>, score double")
    found = top_neighbours(frame, frame.where("vec_id % 20 = 0"), 4)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, [r for r in rows if r[0] % 20 == 0], 4)


def test_queries_from_another_table(spark):
    """Longer than any searched vector, the queries score higher with each other than with those."""
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 1, 4).tolist()) for i in range(40)]
    asked = [(100 + i, (draw.normal(0, 1, 4) * 50).tolist()) for i in range(20)]
    frames = [spark.createDataFrame(x, "vec_id long, embedding array<double>") for x in (rows, asked)]
    found = sorted(map(tuple, top_neighbours(*frames, 3).collect()))
    expected = plain_search(rows, asked, 3)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])


def test_repeated_ids_and_few_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [5.0, 0.0])], "vec_id long, embedding array<double>")
    found = top_neighbours(frame, frame.where("vec_id = 1"), 5)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 5.0)]


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert top_neighbours(frame.limit(0), frame, 3).count() == 0
    assert top_neighbours(frame, frame.limit(0), 3).count() == 0
