"""Continuous fragment indexing as payloads arrive in the data archive.

Versions, the segmenter's answers and the site list are static inputs;
the versions are computed once and written before the stream starts.
Each micro-batch extracts only payloads that no other micro-batch has
processed, builds their documents for every window, and appends them, with
the processed payload ids, as folders of its own.  The index is the latest
row per id over those folders, which equals upserting each micro-batch in
turn; a micro-batch therefore writes its own rows only, and a replayed one
rewrites the same rows, since it never subtracts its own processed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webstrata.operators import documents as docs
from webstrata.operators import extract
from webstrata.sinks.tables import BatchSet
from webstrata.streaming.captures import run_stream

INDEX_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("page_downl_id", T.StringType()),
    T.StructField("frag_text_id", T.StringType()),
])

SEEN_SCHEMA = T.StructType([T.StructField("content_id", T.StringType())])


def stream_fragment_index(spark: SparkSession, payload_stream: DataFrame, versions: DataFrame,
                          responses: DataFrame, out: str) -> DataFrame:
    """Index the fragment documents of arriving payloads; returns the index."""
    versions.write.mode("overwrite").parquet(f"{out}/static/versions")
    extract.parse_responses(responses).write.mode("overwrite").parquet(f"{out}/static/parsed")
    index = BatchSet(spark, f"{out}/index", INDEX_SCHEMA)
    seen = BatchSet(spark, f"{out}/seen", SEEN_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        v = spark.read.parquet(f"{out}/static/versions")
        parsed = spark.read.parquet(f"{out}/static/parsed")
        fresh = (batch.where(F.col("kind") == "data")
                 .join(seen.read(exclude=tag), F.col("record_id") == F.col("content_id"), "left_anti"))
        payloads = docs.selected_payloads(fresh, docs.selected_contents(v)).persist()
        headers = extract.page_headers(extract.decode_payloads(payloads))
        usable = extract.usable_pages(parsed).join(payloads.select("content_id"), "content_id", "left_semi")
        vv = v.join(payloads.select("content_id"), "content_id", "left_semi") \
              .join(usable.select("content_id"), "content_id", "left_semi")
        frag_docs = docs.fragment_documents(docs.page_documents(vv, headers),
                                            extract.explode_fragments(usable))
        # without the other fields, since each document repeats the whole history of its version
        index.add(tag, docs.latest_per_id(frag_docs.select(*INDEX_SCHEMA.fieldNames())))
        seen.add(tag, payloads.select("content_id"))
        payloads.unpersist()

    run_stream(payload_stream, process, f"{out}/_checkpoint")
    return index.latest("id")
