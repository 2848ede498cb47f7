"""Python memory of page work in a task: it holds few pages at a time, however many a batch has."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from webstrata.functions import fragments
from webstrata.operators import extract


def _peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parsed_answers_do_not_pile_up():
    answer = '[{"text": "a b", "date": ["2010-01-01"], "author": ["x"]}, {"text": "c"}]'

    answers = pa.array([answer, "no JSON", None] * 4000)
    all_at_once = _peak(lambda: [fragments.parse_answer(a.as_py()) for a in answers])
    assert _peak(lambda: fragments.answer_array(answers, fragments.parse_answer)) < all_at_once / 10
    parsed = fragments.answer_array(pa.array([answer, None] * 100), fragments.parse_answer).to_pylist()
    assert [p["error"] for p in parsed] == [None, "not_json"] * 100 and parsed[198]["frags"][1]["text"] == "c"
    assert len(fragments.answer_array(pa.array([], pa.string()), fragments.parse_answer)) == 0


def test_parsed_answers_are_handed_back_in_parts():
    """A worker holds the fragments of a part of its batch, not of all of it."""
    answers = pa.array(['[{"text": "a b"}]', "no JSON"] * 4000)
    parts = list(fragments.answer_arrays(iter([answers, answers.slice(0, 3)]), fragments.parse_answer))
    assert max(len(p) for p in parts) <= len(answers) / 4
    assert [p["error"] for part in parts for p in part.to_pylist()] == [None, "not_json"] * 4001 + [None]


def test_answers_are_parsed_once(spark, capsys):
    """A filter on the parsed answers takes no second pass through Python."""
    answers = spark.createDataFrame([("a", '[{"text": "x"}]'), ("b", "no JSON")], "content_id string, response string")
    pages = extract.decode_fragment_json(answers)
    pages.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.content_id, r.text) for r in pages.collect()] == [("a", "x")]


def test_pages_are_segmented_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def segment(page: str) -> str:
        calls.add(1)
        return '[{"text": "x"}]'

    pages = spark.range(20).selectExpr("string(id) AS content_id", "'<p>x' AS html")
    assert len(extract.usable_pages(extract.segment_with(pages, segment)).collect()) == 20
    assert calls.value == 20


def test_segmented_pages_do_not_pile_up():
    class Pages:
        """Stands for a table of pages; gives the function that segments its batches."""

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    html = f"<html><head><script>{'x' * 50_000}</script></head><body><p>Text of 2010-01-01</p></body></html>"
    batch = pa.RecordBatch.from_pydict({"content_id": [str(i) for i in range(200)], "html": [html] * 200})
    assert _peak(lambda: list(extract.segment_pages(Pages())([batch]))) < 200 * len(html) / 4
