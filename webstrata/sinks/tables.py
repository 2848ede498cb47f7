"""Tables that grow batch by batch, and tables laid out for joins by content id.

They are plain Parquet folders on any file system that Spark writes to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a Parquet folder, none if nothing was written there yet.

    Any other problem is raised, since taking an unreadable table for an
    empty one would lose its rows at the next write.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_by_content(rows: DataFrame, path: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write one row of each ``content_id``, in buckets by that id.

    There is a bucket for each shuffle partition.  Later joins and groups by
    content id use the buckets as they are, so the rows are not moved again.
    ``finish`` adds to the rows after copies are removed.
    """
    spark = rows.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"by_content_{uuid.uuid4().hex}"
    once = finish(rows.repartition(buckets, "content_id").dropDuplicates(["content_id"]))
    once.write.mode("overwrite").bucketBy(buckets, "content_id").sortBy("content_id").option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog's entry; the files of a table with a path stay
    layout = spark.createDataFrame([(buckets, once.schema.json())], "buckets int, fields string")
    layout.coalesce(1).write.mode("overwrite").json(f"{path}_layout")


def read_by_content(spark: SparkSession, path: str) -> DataFrame:
    """Rows that :func:`write_by_content` wrote, with their buckets."""
    layout = spark.read.schema("buckets int, fields string").json(f"{path}_layout").first()
    fields = T.StructType.fromJson(json.loads(layout.fields))
    name = f"by_content_{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {layout.buckets}').hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (content_id) SORTED BY (content_id) "
              f"INTO {layout.buckets} BUCKETS LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


class BatchSet:
    """An append-only table written as one folder per batch.

    A replayed batch overwrites its own folder, so the set never holds a
    batch twice; readers see every batch folder written so far.  Batch tags
    that sort as text in arrival order (zero-padded numbers) also make the
    set an upsert log: :meth:`latest` keeps, per key, the row of the last
    batch, so each batch writes only its own rows.  Sets of partial aggregates
    are combined by whoever reads them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _tagged(self) -> DataFrame:
        tagged = T.StructType(self.schema.fields + [T.StructField("batch", T.StringType())])
        return read_if_there(self.spark, self.path, tagged)

    def read(self, exclude: str | None = None) -> DataFrame:
        """All rows, or those of every batch but ``exclude``."""
        rows = self._tagged()
        if exclude is not None:
            rows = rows.where(F.col("batch") != F.lit(exclude))
        return rows.select(*self.schema.fieldNames())

    def latest(self, key: str) -> DataFrame:
        """Per ``key``, the row of the last batch holding it."""
        fields = self.schema.fieldNames()
        best = F.max_by(F.struct(*fields), F.col("batch"))
        return self._tagged().groupBy(key).agg(best.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in fields])

    def add(self, batch: str, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
