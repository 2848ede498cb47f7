"""Turn a raw text corpus into training data, stage by stage.

``STAGES`` names the stages in their order.  Each takes the session, the
documents that the stage before it kept and the folder of the other tables,
and returns documents; all but the last keep the columns as they are.  Each
stage's output is written to the shared folder, so a stage never runs again
because a later one lost an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.llm import benchmark_overlap, language, mixing, quality, simhash
from webstrata.llm.queries import fold, table
from webstrata.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents written in a language of the corpus.

    Null texts and texts without a letter go.  The classifier learns from
    the raw documents that carry a language.
    """
    model = language.fit_language_model(table(spark, folder, "documents").where(fold("doc_id", 4) != 2))
    found = language.identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; it learns from the raw labelled ones."""
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(fold("doc_id", 5) != 0)
    model = quality.fit_quality_model(table(spark, folder, "documents").select("doc_id", "text"), labels)
    scored = quality.score_quality(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("predicted") == 1).select("doc.*")


def numbered(docs: DataFrame, job: str) -> DataFrame:
    """The documents with a number for each row, ``_row``, written so that the numbers stay the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), job)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of several rows with that id one stays.  A row without an id stays if no
    row of its group has one.
    """
    rows = numbered(docs, "near-duplicate-input")
    groups = simhash.near_duplicate_groups(rows, key="_row", shingle_words=4, max_bits=4)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min_by("_row", rank).alias("_row")).select("_row"))
    # most documents are first of their group, so their numbers are too many to broadcast
    return rows.join(stored(first, "first-of-group").hint("merge"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    rows = numbered(docs, "benchmark-input")
    found = benchmark_overlap.benchmark_overlaps(rows, table(spark, folder, "benchmark"), key="_row")
    tainted = stored(found.select("_row").distinct(), "benchmark-text")
    return rows.join(tainted, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; adds the pass and the reading order."""
    return mixing.mix_sources(docs, mixing.word_count(F.col("text")))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
