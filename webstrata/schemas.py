"""Explicit schemas of the raw inputs and the typed tables."""

from pyspark.sql import types as T

S = T.StringType()

CAPTURE_RECORDS = T.StructType([
    T.StructField("record_id", S),
    T.StructField("kind", S),
    T.StructField("metadata", T.MapType(S, S)),
])

PAYLOAD_RECORDS = T.StructType([
    T.StructField("record_id", S),
    T.StructField("kind", S),
    T.StructField("body", T.BinaryType()),
])

SEGMENT_RESPONSES = T.StructType([
    T.StructField("content_id", S),
    T.StructField("response", S),
])

WARC_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", S),
    T.StructField("content", T.BinaryType()),
])

SITE_LIST = T.StructType([T.StructField("entry", S)])

WATCH_URLS = T.StructType([
    T.StructField("url", S),
    T.StructField("site", S),
])

LINK_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("url", S),
    T.StructField("date", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))),
    T.StructField("content", S),
])

RECRAWL_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("url", S),
    T.StructField("date", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))),
    T.StructField("content", S),
])

CAPTURE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", S),
])

SECTION_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("prefix", S),
    T.StructField("section", S),
])

CAPTURES = T.StructType([
    T.StructField("record_id", S),
    T.StructField("content_id", S),
    T.StructField("url", S),
    T.StructField("date", S),
    T.StructField("crawl_session", S),
    T.StructField("site", S),
    T.StructField("day", T.DateType()),
    T.StructField("download_ts", T.TimestampType()),
    T.StructField("crawl_ts", T.TimestampType()),
    T.StructField("active", S),
    T.StructField("corpus", S),
    T.StructField("mime_type", S),
    T.StructField("client_country", S),
    T.StructField("client_lang", S),
    T.StructField("level", S),
])

REJECTS = T.StructType([
    T.StructField("record_id", S),
    T.StructField("reason", S),
    T.StructField("url", S),
    T.StructField("date", S),
])

PAYLOADS = T.StructType([
    T.StructField("content_id", S),
    T.StructField("body", T.BinaryType()),
    T.StructField("n_bytes", T.LongType()),
])

# One element of the segmentation service's JSON answer; numbers in its
# lists keep their JSON text.
FRAGMENT_JSON = T.StructType([
    T.StructField("type", T.ArrayType(S)),
    T.StructField("author", T.ArrayType(S)),
    T.StructField("href", T.ArrayType(S)),
    T.StructField("node", T.ArrayType(S)),
    T.StructField("nodeId", T.ArrayType(S)),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("offset", T.LongType()),
    T.StructField("text", S),
    T.StructField("date", T.ArrayType(S)),
])

PARSED_ANSWER = T.StructType([
    T.StructField("error", S),
    T.StructField("frags", T.ArrayType(FRAGMENT_JSON)),
])
