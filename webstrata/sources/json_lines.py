"""Capture records delivered as JSON lines, one object a line."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from webstrata import schemas
from webstrata.functions.fragments import json_text, strict_json
from webstrata.sources.archive import classify_captures

#: White space that may surround a value in JSON.
_SPACE = " \t\r\n"
_PARSED = T.StructType([T.StructField("is_object", T.BooleanType()), *schemas.CAPTURE_RECORDS.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``line_id, line``; ids rise within a file."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def parse_line(line: str) -> dict | None:
    """The record on a line, null for a blank line.

    Values of the metadata are taken as their JSON text if they are no strings,
    and left out if they are null.
    """
    if not line.strip(_SPACE):
        return None
    try:
        record = strict_json(line)
    except (ValueError, RecursionError):
        record = None
    if not isinstance(record, dict):
        return {"is_object": False}
    own = record.get("metadata")
    own = own if isinstance(own, dict) else {}
    plain = {k: str(record[k]) for k in ("record_id", "kind") if type(record.get(k)) is str}
    return {"is_object": True, **{k: json_text(v) for k, v in plain.items()},
            "metadata": [(json_text(k), json_text(v)) for k, v in own.items() if v is not None]}


def _parsed(line: Column) -> Column:
    kind = to_arrow_type(_PARSED)

    @F.arrow_udf(_PARSED)
    def parse(lines: pa.Array) -> pa.Array:
        return pa.array([parse_line(x.as_py() or "") for x in lines], kind)

    return parse(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line that should hold a capture, with the typed capture and why it can't be used.

    ``lines`` has ``line_id, line``.  Blank lines and objects of another kind than
    ``metadata`` are left out.  ``reason`` is null for a usable line, else
    ``not_json`` (no single JSON object), ``no_id``, a reason of the archive's own
    records, or ``repeated`` (an earlier usable line has the same record id).
    """
    record = lines.select("line_id", "line", _parsed(F.col("line")).alias("r")).where(F.col("r").isNotNull())
    broken = ~F.col("r.is_object")
    rows = record.where(broken | (F.col("r.kind") == "metadata")).select(
        "line_id", "line", broken.alias("broken"), "r.record_id", F.lit("metadata").alias("kind"), F.col("r.metadata").alias("metadata"))
    typed = classify_captures(rows, "line_id", "line", "broken").withColumn(
        "reason", F.when(F.col("broken"), "not_json").when(F.coalesce("record_id", F.lit("")) == "", "no_id").otherwise(F.col("reason")))
    first = typed.where("reason is null").groupBy("record_id").agg(F.min("line_id").alias("first_line"))
    return typed.join(first, "record_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & (F.col("line_id") != F.col("first_line")), "repeated").otherwise(F.col("reason"))
    ).select("line_id", "line", "reason", *schemas.CAPTURES.fieldNames())
