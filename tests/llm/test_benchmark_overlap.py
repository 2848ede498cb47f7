import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose
from webstrata.llm import benchmark_overlap
from webstrata.llm.benchmark_overlap import benchmark_overlaps


def item(seed: int, n: int = 40) -> str:
    """A passage whose invented words occur nowhere else."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(3, 8))) for _ in range(n))


def tables(spark):
    items = [(i, item(i)) for i in range(12)] + [(12, "Short but telling question?"), (13, "tiny"), (14, None), (3, item(3))]
    edited = item(2).replace("e", "E").replace(" ", "  ", 9)
    edited = edited[:30] + "x" + edited[30:90] + edited[91:]
    texts = {
        1: prose(1, 50) + " " + item(0) + " " + prose(2, 50),
        2: item(1).upper().replace(" ", "\n- "),
        3: prose(3, 20) + edited,
        4: prose(4, 30) + " " + item(3)[40:190] + " " + prose(5, 30),   # most of an item
        5: "so: SHORT, but telling question",
        6: prose(6, 200),
        7: item(5)[:60] + prose(7, 50),                                 # too little of one
        8: prose(8, 150_000) + " " + item(6) + item(7),                 # longer than a block
        9: "", 10: None, 11: "tiny",
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string").withColumn("item", F.lit("x"))
    return docs, spark.createDataFrame(items, "item_id long, text string")


EXPECTED = {(1, 0), (2, 1), (3, 2), (4, 3), (5, 12), (8, 6), (8, 7)}


def test_planted_passages_and_nothing_else(spark):
    docs, benchmark = tables(spark)
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == EXPECTED and len(found) == len(EXPECTED)
    texts = dict(docs.select("doc_id", "text").collect())
    spans = {(r.doc_id, r.item_id): texts[r.doc_id][r.start:r.end] for r in found}
    assert spans[1, 0] == item(0) and spans[8, 7] == item(7)
    assert {r.doc_id for r in found if r.edits == 0} >= {1, 2, 4, 5, 8}


def test_passages_from_any_letter(spark):
    """Excerpts of 100 letters and a few more, exact or with as many edits as are allowed."""
    letters = item(20, 60).replace(" ", "")[:326]
    spoilt = [letters[i:i + 100] for i in range(0, 226, 7)]
    for k in (10, 30, 50, 70, 90):  # digits occur in no item
        spoilt = [x[:k] + "7" + x[k + 1:] for x in spoilt]
    texts = [letters[10:140], *(letters[i:i + 100] for i in range(227)), *spoilt]
    short = [letters[i:i + 90] for i in range(0, 230, 9)]
    docs = spark.createDataFrame([(i, f"{prose(i, 30)} {x} {prose(-i, 30)}") for i, x in enumerate(texts + short)], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, letters)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(len(texts)))


@pytest.mark.parametrize("pairs", [50_000, 1 << 21])
def test_repetitive_texts(spark, monkeypatch, pairs):
    """Equal q-grams of a text and an item are many here, next to a plain copy."""
    monkeypatch.setattr(benchmark_overlap, "PAIRS", pairs)
    n = 3000 if pairs == 50_000 else 60_000
    texts = {1: "0" * n, 2: "01" * n, 3: f"{prose(1, 40)} {item(0)}", 4: "0" * 90, 5: f"{prose(2, 40)} {'0' * 110}"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame([(1, "0" * 300), (2, item(0))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (5, 1)}
    assert [(r.start, r.end) for r in found if r.doc_id == 1] == [(0, n)]


def test_portions_of_the_benchmark_find_the_same(spark, monkeypatch):
    docs, benchmark = tables(spark)
    monkeypatch.setattr(benchmark_overlap, "BENCHMARK_CHARS", 1000)
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()} == EXPECTED


def test_empty_tables(spark):
    docs, benchmark = tables(spark)
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
