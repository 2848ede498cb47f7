"""The segmentation service's JSON answers as typed fragments.

An answer must be one JSON array of objects and nothing else; one nested too
deeply for the parser counts as no JSON.  Numbers keep
the digits they are written with, which is why the standard library reads
them here: the built-in JSON functions print them anew.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from webstrata import schemas

LIST_FIELDS = ("type", "author", "href", "node", "nodeId", "date")

# Texts whose fragments are held as Python objects at once.
AT_ONCE = 64
# Texts whose fragments a worker holds as one Arrow array.
PER_ARRAY = 1024


class Number(str):
    """A JSON number as written; also marks other text that is JSON already."""


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def json_text(value) -> str | None:
    """A string as it is, anything else as its JSON text."""
    if value is None or isinstance(value, str):
        # half of a surrogate pair cannot be stored as text
        return value if value is None or value.isascii() else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return _json(value)


def _json(value) -> str:
    """A value as JSON text; values can be nested deeper than functions can call each other."""
    out, todo = [], [value]
    while todo:
        value = todo.pop()
        if isinstance(value, Number):
            out.append(value)
        elif isinstance(value, (list, dict)):
            first, last = "[]" if isinstance(value, list) else "{}"
            inner = [Number(first)]
            for item in value:
                inner += [item, Number(":"), value[item], Number(",")] if first == "{" else [item, Number(",")]
            inner[max(1, len(inner) - 1):] = [Number(last)]
            todo += reversed(inner)
        else:
            out.append(json_text(json.dumps(value, ensure_ascii=False)))
    return "".join(out)


def _whole_number(value) -> int | None:
    """A JSON number that is whole and fits 64 bits; null for anything else."""
    if isinstance(value, Number) and value.lstrip("-").isdigit() and len(value) <= 20 and abs(int(value)) < 1 << 63:
        return int(value)
    return None


def strict_json(text: str):
    """The value that a JSON text holds, with numbers as written; raises ``ValueError`` for anything else."""
    return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_no_number)


def parse_answer(answer: str | None) -> tuple[str | None, list[dict] | None]:
    """Why an answer is unusable (null if it is not) and its fragments."""
    try:
        fragments = strict_json(answer or "")
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(fragments, list):
        return "not_array", None
    out = []
    for f in fragments:
        if not isinstance(f, dict):
            return "bad_fragment", None
        row = {k: [json_text(x) for x in f[k]] for k in LIST_FIELDS if isinstance(f.get(k), list)}
        if any(None in values for values in row.values()):
            return "bad_fragment", None
        row["ratio"] = float(f["ratio"]) if isinstance(f.get("ratio"), Number) else None
        row["offset"] = _whole_number(f.get("offset"))
        row["text"] = json_text(f.get("text"))
        out.append(row)
    return None, out


def answer_array(answers: pa.Array, parse: Callable[[str | None], tuple[str | None, list[dict] | None]]) -> pa.Array:
    """``parse`` of each text as an Arrow array.

    The fragments of a few texts at a time are Python objects, which take many
    times the room of the text.
    """
    kind = to_arrow_type(schemas.PARSED_ANSWER)
    parts = [pa.array([dict(zip(("error", "frags"), parse(a.as_py()))) for a in answers.slice(i, AT_ONCE)], kind)
             for i in range(0, len(answers), AT_ONCE)]
    return pa.concat_arrays(parts or [pa.array([], kind)])


def answer_arrays(batches: Iterator[pa.Array], parse: Callable[[str | None], tuple[str | None, list[dict] | None]]) -> Iterator[pa.Array]:
    """:func:`answer_array` of each part of the batches, so that a worker never holds the fragments of a whole batch."""
    for answers in batches:
        for i in range(0, len(answers), PER_ARRAY):
            yield answer_array(answers.slice(i, PER_ARRAY), parse)


def segmented(html: Column, segmenter: Callable[[str], str]) -> Column:
    """Struct of ``error`` and ``frags`` for each page, by a function of the caller.

    ``segmenter`` takes a page's text and gives an answer in the segmentation
    service's form.  An object with a method ``start`` is started once in each
    task and gives that function, for segmenters that load something first.  An
    exception is the error of its page only.
    """
    def answer_of(segment: Callable[[str], str], page: str) -> tuple[str | None, list[dict] | None]:
        try:
            return parse_answer(segment(page))
        except Exception as reason:
            return f"{type(reason).__name__}: {reason}", None

    @F.arrow_udf(schemas.PARSED_ANSWER)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment = segmenter.start() if hasattr(segmenter, "start") else segmenter
        yield from answer_arrays(batches, lambda page: answer_of(segment, page))

    return run.asNondeterministic()(html)  # see parse_fragments


def parse_fragments(answer: Column) -> Column:
    """Struct of ``error`` and ``frags`` for each answer.

    Marked as nondeterministic, because Spark would otherwise copy the call into
    a filter on ``error`` and parse every answer twice, in two Python workers.
    """
    @F.arrow_udf(schemas.PARSED_ANSWER)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return answer_arrays(batches, parse_answer)

    return parse.asNondeterministic()(answer)
