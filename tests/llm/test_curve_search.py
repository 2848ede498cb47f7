import numpy as np
import pytest
from pyspark.sql import functions as F

from webstrata.llm.curve_search import hilbert_index, near_neighbours


@pytest.mark.parametrize("axes, bits", [(2, 5), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    order = np.argsort(hilbert_index(cells, bits))
    assert sorted(hilbert_index(cells, bits)) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def exact(rows, asks, k):
    out = {}
    for q, v in rows:
        if asks(q):
            near = sorted((float(np.sqrt(((np.array(w) - np.array(v)) ** 2).sum())), i) for i, w in rows if i != q)
            out[q] = near[:k]
    return out


@pytest.mark.parametrize("clusters", [0, 12])
def test_finds_most_of_the_nearest(spark, clusters):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(3000, 24))
    if clusters:
        points = points * 0.1 + draw.normal(size=(clusters, 24))[draw.integers(0, clusters, 3000)]
    rows = [(i, x.tolist()) for i, x in enumerate(points.astype(np.float32).astype(float))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = near_neighbours(frame, 5, F.col("vec_id") % 30 == 0, block_rows=100).collect()
    expected = exact(rows, lambda i: i % 30 == 0, 5)
    assert len(found) == 500 and {r.query_id for r in found} == set(expected)
    hits = 0
    for r in found:
        assert r.score == pytest.approx(np.linalg.norm(np.array(rows[r.query_id][1]) - rows[r.vec_id][1]), abs=1e-12)
        hits += (r.vec_id in {i for _, i in expected[r.query_id]})
    assert hits / 500 >= 0.9


def test_odd_rows_and_ties(spark):
    """Equal vectors are a third of all rows; so few rows are all compared."""
    rows = [(i, [1.0, 2.0]) for i in range(20)] + [(i, [float(i), 1.0]) for i in range(20, 60)]
    odd = [(None, [1.0, 2.0]), (70, None), (71, []), (72, [0.0, 0.0]), (73, [1.0, None]), (74, [float("nan"), 1.0]), (75, [float("inf"), 1.0]), (76, [1.0])]
    frame = spark.createDataFrame([(*r, 0.5) for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, score double")
    found = near_neighbours(frame, 4, F.col("vec_id") % 5 == 0, recall=1.0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    expected = [(q, n, i, s) for q, near in exact(rows, lambda i: i % 5 == 0, 4).items() for n, (s, i) in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in near_neighbours(frame, 5, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 2.0)]
    assert near_neighbours(frame.where("vec_id = 1"), 5, F.col("vec_id") == 1).count() == 0
    assert near_neighbours(frame, 5, F.lit(False)).count() == 0
    assert near_neighbours(frame.limit(0), 5, F.lit(True)).count() == 0
