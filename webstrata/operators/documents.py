"""Search documents and events built from versions, page heads and
fragments.

Every payload is decoded and parsed once per content id, whatever the
number of windows its versions fall in; the per-window rows are produced
by joining the small per-page results back to the versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.dates import free_text_date
from webstrata.functions.urls import sha256_hex, url_domain, url_space
from webstrata.operators import broadcast
from webstrata.session import stored

PAGE_FIELDS = [
    "archive_active", "archive_corpus", "archive_mime_type", "archive_country", "archive_lang",
    "crawl_id", "crawl_date", "crawl_date_first", "crawl_date_last",
    "page_downl_id", "page_downl_date", "page_downl_date_first", "page_downl_date_last",
    "page_domain", "page_url", "page_url_id", "page_space",
    "page_title", "page_description", "page_publisher", "page_published_date",
]

FRAGMENT_FIELDS = [
    "frag_type", "frag_author", "frag_node", "frag_date", "frag_date_first",
    "frag_href", "frag_href_id", "frag_ratio", "frag_offset", "frag_text",
    "frag_text_id", "frag_date_level",
]

# The 34 fields of a fragment document, in document order.
DOCUMENT_FIELDS = ["id"] + PAGE_FIELDS + FRAGMENT_FIELDS


def spread_by_content(df: DataFrame) -> DataFrame:
    """Hash-partition page work by content id over the shuffle partitions.

    Decoding and parsing are CPU-bound; an explicit partition count keeps
    them spread over the cluster even when the bytes involved are small
    enough for adaptive execution to merge the partitions, and the
    following de-duplication reuses this partitioning.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "content_id")


def selected_contents(versions: DataFrame) -> DataFrame:
    """Distinct content ids of the versions, to join other tables with.

    Ids that are proven few are broadcast, so no unselected row of the other
    table is shuffled.
    """
    return broadcast.small_side(stored(versions.select("content_id").distinct(), "selected-contents"))


def selected_payloads(payload_records: DataFrame, contents: DataFrame) -> DataFrame:
    """Payloads of the selected contents, one per content id.

    The selection runs on the raw data records before the copies are
    removed, so bodies of unselected pages are neither shuffled nor
    parsed.
    """
    data = (payload_records.where(F.col("kind") == "data")
            .select(F.col("record_id").alias("content_id"), "body"))
    return (spread_by_content(data.join(contents, "content_id", "left_semi"))
            .dropDuplicates(["content_id"])
            .withColumn("n_bytes", F.octet_length("body").cast("long")))


def page_documents(versions: DataFrame, headers: DataFrame) -> DataFrame:
    """One page-level document per version that has a payload."""
    v = versions.join(headers, "content_id", "inner")
    url = F.col("url")
    return v.select(
        "window_start",
        F.col("active").alias("archive_active"), F.col("corpus").alias("archive_corpus"),
        F.col("mime_type").alias("archive_mime_type"), F.col("client_country").alias("archive_country"),
        F.col("client_lang").alias("archive_lang"),
        "crawl_id", "crawl_date", "crawl_date_first", "crawl_date_last",
        F.col("content_id").alias("page_downl_id"),
        "page_downl_date", "page_downl_date_first", "page_downl_date_last",
        url_domain(url).alias("page_domain"), url.alias("page_url"),
        sha256_hex(url).alias("page_url_id"), url_space(url).alias("page_space"),
        F.col("title").alias("page_title"), F.col("description").alias("page_description"),
        F.col("publisher").alias("page_publisher"),
        F.col("published_date").alias("page_published_date"))


def date_level() -> Column:
    """'1' fragment date, '2' published date, '3' download date, '4' none."""
    return (F.when(F.col("frag_date_first").isNotNull(), F.lit("1"))
            .when(F.col("page_published_date").isNotNull(), F.lit("2"))
            .when(F.col("page_downl_date_first").isNotNull(), F.lit("3"))
            .otherwise(F.lit("4")))


def fragment_documents(page_docs: DataFrame, fragments: DataFrame) -> DataFrame:
    """One document per fragment of each page document."""
    f = fragments.select(
        F.col("content_id").alias("page_downl_id"), "position",
        F.col("type").alias("frag_type"), F.col("author").alias("frag_author"),
        F.col("node").alias("frag_node"), F.col("date").alias("frag_date"),
        F.try_element_at(F.col("date"), F.lit(1)).alias("frag_date_first"),
        F.col("href").alias("frag_href"),
        F.transform("href", lambda h: sha256_hex(h)).alias("frag_href_id"),
        F.col("ratio").alias("frag_ratio"), F.col("offset").alias("frag_offset"),
        F.col("text").alias("frag_text"), sha256_hex(F.col("text")).alias("frag_text_id"))
    d = page_docs.join(f, "page_downl_id", "inner")
    d = (d.withColumn("id", F.concat(F.col("page_downl_id"), F.col("position").cast("string")))
         .withColumn("frag_date_level", date_level()))
    return d.select("window_start", *DOCUMENT_FIELDS)


def first_dates(frags: Column, date_formats: Sequence[str] = ()) -> Column:
    """Each fragment's first valid date, for fragments that have one."""
    firsts = F.transform(frags, lambda f: F.try_element_at(
        F.filter(F.transform(F.coalesce(f["date"], F.array().cast("array<string>")), lambda d: free_text_date(d, date_formats)),
                 lambda d: d.isNotNull()), F.lit(1)))
    return F.filter(firsts, lambda d: d.isNotNull())


def page_events(versions: DataFrame, headers: DataFrame, usable: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """One event per titled version dated by its fragments.

    The date is the earliest of the fragments' first valid dates; pages
    with no dated fragment or no title give no event.  ``id`` hashes the
    title, so equal titles share an id without being merged.
    """
    pages = (usable.select("content_id", F.array_min(first_dates(F.col("frags"), date_formats)).alias("date"))
             .where(F.col("date").isNotNull())
             .join(headers.where(F.col("title").isNotNull()).select("content_id", "title"),
                   "content_id"))
    return (versions.select("window_start", "content_id", "url").join(pages, "content_id")
            .select("window_start", "content_id", sha256_hex(F.col("title")).alias("id"),
                    "title", "url", "date"))


def latest_per_id(docs: DataFrame) -> DataFrame:
    """Per id, the document of the latest window (a later write overwrites)."""
    fields = [c for c in docs.columns if c not in ("id", "window_start")]
    best = F.max_by(F.struct("window_start", *fields), F.col("window_start"))
    return docs.groupBy("id").agg(best.alias("d")).select("id", "d.window_start", *[f"d.{c}" for c in fields])


def index_documents(docs: DataFrame) -> DataFrame:
    """``(id, window_start, doc)`` with the document as a JSON object.

    Timestamps are written as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC and null
    fields are left out.
    """
    latest = latest_per_id(docs)
    doc = F.to_json(F.struct(*DOCUMENT_FIELDS), {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC",
        "ignoreNullFields": "true"})
    return latest.select("id", "window_start", doc.alias("doc"))
