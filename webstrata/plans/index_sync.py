"""Bringing a search index in line with an archive that has changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webstrata.operators import documents as docs
from webstrata.operators.broadcast import small_side
from webstrata.plans.documents import FragmentRun
from webstrata.plans.inputs import DEFAULT_BOUNDARIES
from webstrata.session import stored
from webstrata.sinks import index as index_sink


def index_changes(indexed: DataFrame, target: DataFrame, fields: StructType) -> DataFrame:
    """What has to happen to the documents ``indexed`` so that they become ``target``.

    Both hold an ``id`` and its ``doc``, a JSON object with ``fields``; ids are
    unique.  Returns ``id``, ``action`` (``add``, ``replace`` or ``delete``) and
    the new ``doc``, null for deletions.  Documents are compared by value: the
    order of keys doesn't matter, and a missing field equals a null one.  Only
    their digests are joined; new documents are shuffled only if the changes are
    too many to broadcast.
    """
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"}

    def digests(side: DataFrame, name: str) -> DataFrame:
        return side.select("id", F.sha2(F.to_json(F.from_json("doc", fields, times), times), 256).alias(name))

    both = digests(indexed, "old").withColumn("indexed", F.lit(True)).join(digests(target, "new").withColumn("wanted", F.lit(True)), "id", "full")
    action = F.when(F.col("indexed").isNull(), "add").when(F.col("wanted").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "replace")
    changed = stored(both.select("id", action.alias("action")).where("action is not null"), "changed-ids")
    deleted = changed.where("action = 'delete'").select("id", "action", F.lit(None).cast("string").alias("doc"))
    return target.join(small_side(changed.where("action != 'delete'")), "id").select("id", "action", "doc").unionByName(deleted)


def apply_changes(indexed: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents (``id, doc``) of an index after ``changes``; applying them again changes nothing."""
    return (indexed.select("id", "doc").join(changes.select("id"), "id", "left_anti")
            .unionByName(changes.where("action != 'delete'").select("id", "doc")))


def run_index_sync(spark: SparkSession, folder: str, indexed: DataFrame, out: str, boundaries=DEFAULT_BOUNDARIES, sites=None,
                   send: Callable[[list[str]], None] | None = None, batch_size: int = index_sink.DEFAULT_BATCH_SIZE, **settings) -> DataFrame:
    """Send an index the difference between its documents and those of the archive in ``folder``.

    ``indexed`` holds what the index has (``id, doc``), such as the ``documents``
    of an earlier run.  Each change is sent as a JSON object with its ``id``,
    ``action`` and, unless it is a deletion, ``doc`` as JSON text; ``send`` gets lists
    of at most ``batch_size`` of them, and without it they are written as bulk files.

    The new documents and the changes are written under ``out`` before the first
    batch goes out.  ``indexed`` is never written to, so a run that was stopped can
    be repeated with it: the index gets the same changes again and ends up the same.
    Returns ``id, action``.  ``settings`` as for :class:`FragmentRun`.
    """
    fragment_docs = FragmentRun(spark, folder, boundaries, sites, **settings).fragment_documents()
    fields = fragment_docs.select(docs.DOCUMENT_FIELDS).schema
    docs.index_documents(fragment_docs).write.mode("overwrite").parquet(f"{out}/documents")
    index_changes(indexed, spark.read.parquet(f"{out}/documents"), fields).write.mode("overwrite").parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    messages = changes.select(F.to_json(F.struct("id", "action", "doc")).alias("doc"))
    if send is not None:
        index_sink.send_batches(messages, send, batch_size)
    else:
        index_sink.write_bulk_files(messages, f"{out}/bulk", batch_size)
    return changes.select("id", "action")
