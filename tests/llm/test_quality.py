import random

from tests.llm.rows import prose
from webstrata.llm.quality import fit_quality_model, score_quality


def junk(seed: int) -> str:
    """Invented spam: shouting, repeated words and marks."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["BUY NOW!!!", "click click click", "$$$ free $$$", ">>> WIN <<<"]) for _ in range(8))


def tables(spark, n=150):
    docs = [(i, prose(i, 40) if i % 2 else junk(i)) for i in range(n)]
    labels = [(i, i % 2) for i in range(n)]
    return (spark.createDataFrame([*docs, (n, None), (n + 1, "")], "doc_id long, text string"),
            spark.createDataFrame([*labels, (n, 0), (n + 2, 1), (1, None), (None, 1)], "doc_id long, quality int"))


def test_unseen_texts_and_odd_rows(spark):
    model = fit_quality_model(*tables(spark))
    unseen = [(i, prose(i, 30) if i % 2 else junk(i), i % 2) for i in range(1000, 1060)]
    odd = [(1, None, None), (2, "", None), (3, prose(3, 50_000), 1), (4, prose(4, 20), 1), (4, prose(4, 20), 1)]
    docs = spark.createDataFrame([(*r, 7.0) for r in unseen + odd], "doc_id long, text string, truth int, Score double")
    found = score_quality(docs, model).collect()
    assert len(found) == len(unseen) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert [r.doc_id for r in found if r.truth is not None and r.predicted != r.truth] == []
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1


def test_same_model_whatever_the_order_of_rows(spark):
    docs, labels = tables(spark, 60)
    one, other = fit_quality_model(docs, labels), fit_quality_model(docs.orderBy("text").repartition(5), labels)
    assert one.bias == other.bias and (one.weights == other.weights).all()


def test_empty_tables(spark):
    docs, labels = tables(spark, 10)
    model = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0
