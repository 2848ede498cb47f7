"""Search-index export in bounded batches.

Documents are keyed by a deterministic id, so a retried task or a rerun
sends the same ids again and leaves the index unchanged.  A batch never
spans two partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 5000


def batches(docs: Iterable[str], batch_size: int) -> Iterable[list[str]]:
    """Split an iterator of documents into lists of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    batch: list[str] = []
    for d in docs:
        batch.append(d)
        if len(batch) == batch_size:
            yield batch
            batch = []
    if batch:
        yield batch


def send_batches(index_docs: DataFrame, send: Callable[[list[str]], None],
                 batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Call ``send`` on each executor with batches of JSON documents."""
    def run(rows):
        for b in batches((r.doc for r in rows), batch_size):
            send(b)
    index_docs.select("doc").foreachPartition(run)


def write_bulk_files(index_docs: DataFrame, path: str,
                     batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Write JSON-lines bulk files of at most ``batch_size`` documents each,
    replacing earlier output under ``path``."""
    (index_docs.select("doc").write.mode("overwrite")
     .option("maxRecordsPerFile", batch_size).text(path))
