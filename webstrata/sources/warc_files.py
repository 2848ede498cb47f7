"""WARC files in storage as a Spark data source.

``spark.read.format("warc").load(folder)`` reads every file under a folder
whose name contains ``.warc``, each in a task of its own and a record at a
time, so files can be larger than a worker's memory.  Writing with
``mode("overwrite")`` gives a folder of compressed WARC files that other
web-archive tools can replay.

Storage is reached from the Python workers, through the file systems that
PyArrow knows (local and shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from webstrata.sources.warc import RECORD_SCHEMA, parse_records, record_batches

#: Fields of a record in a folder of files: the file's path instead of an id.
STORED_RECORD = T.StructType([T.StructField("file", T.StringType()), *RECORD_SCHEMA.fields[1:]])
_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "timestamp": pa.timestamp("us", tz="UTC")}
_STORED_ARROW = pa.schema([(f.name, _TYPES[f.dataType.simpleString()]) for f in STORED_RECORD])

#: Columns that records are written from; ``body`` is null for a revisit.
EXPORTED = ["record_id", "warc_type", "target_uri", "warc_date", "payload_digest", "mime_type", "body"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_PART = re.compile(r"records-(\d{5,})\.warc\.gz")


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    part: int
    path: str | None


def _record(warc_type: str, record_id: str, date: str, block: bytes, fields: dict[str, str | None]) -> bytes:
    """A WARC record as a gzip member of its own."""
    named = {"WARC-Type": warc_type, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_id)}>", "WARC-Date": date,
             **fields, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def file_head(name: str) -> bytes:
    """The ``warcinfo`` record that a file begins with."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _record("warcinfo", f"{name} {now}", now, b"software: webstrata\r\nformat: WARC File Format 1.0\r\n",
                   {"WARC-Filename": name, "Content-Type": "application/warc-fields"})


def capture_record(row: dict) -> bytes:
    """A capture as a ``response`` with its payload, or a ``revisit`` without."""
    date, block, profile = row["warc_date"].strftime("%Y-%m-%dT%H:%M:%SZ"), b"", REVISIT_PROFILE
    if row["warc_type"] == "response":
        kind = "" if row["mime_type"] is None else f"Content-Type: {row['mime_type']}\r\n"
        block = f"HTTP/1.1 200 OK\r\n{kind}Content-Length: {len(row['body'])}\r\n\r\n".encode() + row["body"]
        profile = None
    return _record(row["warc_type"], row["record_id"], date, block, {
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"], "WARC-Profile": profile,
        "Content-Type": "application/http; msgtype=response" if block else None})


class WarcReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        return [WarcFile(f.path) for f in found if f.is_file and ".warc" in f.base_name and f.base_name[0] not in "._"]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(partition.path, compression=None, buffer_size=1 << 20) as file:
            records = (record | {"file": partition.path, "position": i} for i, record in enumerate(parse_records(file)))
            yield from record_batches(records, _STORED_ARROW)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a name of its own; the commit gives the files their final names.

    Final names are numbered from 0, so a later run replaces the files of an
    earlier one.  Where the earlier run had more files, the rest are replaced
    with files that hold no captures.
    """

    def __init__(self, folder: str):
        self.folder, self.run = folder, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        task = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(self.folder)
        path, file = f"{folder}/.{self.run}-{task.taskAttemptId()}", None
        store.create_dir(folder, recursive=True)
        for batch in filter(len, iterator):
            if file is None:
                file = store.open_output_stream(path, compression=None)
                file.write(file_head(f"records-{task.partitionId():05}"))
            for i in range(batch.num_rows):
                file.write(capture_record(batch.slice(i, 1).to_pylist()[0]))
        if file is not None:
            file.close()
        return Written(task.partitionId(), path if file is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        written = [m.path for m in sorted(filter(None, messages), key=lambda m: m.part) if m.path]
        for i, path in enumerate(written):
            store.move(path, f"{folder}/records-{i:05}.warc.gz")
        for old in store.get_file_info(fs.FileSelector(folder)):
            name = _PART.fullmatch(old.base_name)
            if name and int(name[1]) >= len(written):
                with store.open_output_stream(old.path, compression=None) as file:
                    file.write(file_head(old.base_name))

    def abort(self, messages: list[Written | None]) -> None:
        """Remove the files that this run's tasks wrote."""
        store, _ = fs.FileSystem.from_uri(self.folder)
        for message in filter(None, messages):
            if message.path:
                store.delete_file(message.path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return STORED_RECORD

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if not overwrite or schema.fieldNames() != EXPORTED:
            raise ValueError(f"WARC files are written with mode('overwrite') from the columns {EXPORTED}")
        return WarcWriter(self.options["path"])


def read_warc_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``, in the form of :func:`webstrata.sources.warc.scan_containers`.

    ``file_id`` is a hash of the file's path.
    """
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path).select(F.xxhash64("file").alias("file_id"), *RECORD_SCHEMA.fieldNames()[1:])


def write_warc_folder(records: DataFrame, path: str) -> None:
    """Write captures (the columns ``EXPORTED``) as WARC files that replace an earlier run's."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select(*EXPORTED).write.format("warc").mode("overwrite").save(path)
