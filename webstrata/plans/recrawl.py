"""Adding an incremental recrawl to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata import schemas
from webstrata.functions.dates import utc_day, utc_text
from webstrata.operators.recrawl import confirmed_contents
from webstrata.plans.inputs import Archive
from webstrata.session import run_dir, stored
from webstrata.sources.archive import read_table
from webstrata.streaming.captures import CaptureStore


def run_recrawl_ingest(a: Archive, answers: DataFrame, out: str) -> DataFrame:
    """Add the answers whose content is known to the captures under ``out``.

    ``out`` can be the folder of an earlier ingest.  Captures that are there
    already are not added again, so a stopped run can simply be repeated.  All
    other answers are kept in ``unresolved_answers``.  Returns ``answer_id, url,
    download_ts, content_id`` of every full and "not modified" answer.
    """
    found = stored(confirmed_contents(answers, a.captures()), "recrawl")
    known = found.where(F.col("content_id").isNotNull() & (F.col("url") != ""))
    values = {"record_id": F.concat(F.lit("recrawl-"), F.col("answer_id")), "date": utc_text(F.col("download_ts")), "day": utc_day(F.col("download_ts")),
              **{c: F.col(c) for c in ("content_id", "url", "download_ts")}}
    captures = known.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.CAPTURES])
    store = CaptureStore(a.spark, out)
    store.append(store.unseen(captures), a.spark.createDataFrame([], schemas.REJECTS))
    answers.join(known.select("answer_id"), "answer_id", "left_anti").write.mode("overwrite").parquet(f"{out}/unresolved_answers")
    return found


def recrawl_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's recrawl into a new folder of captures."""
    a = Archive(spark, folder)
    return run_recrawl_ingest(a, read_table(spark, folder, "recrawl_answers", schemas.RECRAWL_ANSWERS), run_dir(spark, "recrawl-ingest"))
