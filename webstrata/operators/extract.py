"""Page extraction: payload decoding, HTML heads, the segmenter's fragment
answers and free-text dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata import schemas
from webstrata.functions.dates import free_text_date
from webstrata.functions.fragments import parse_fragments, segmented
from webstrata.functions.html import clean_value, raw_head

REPLACEMENT = "�"


def _count(hay: Column, needle: str) -> Column:
    return ((F.length(hay) - F.length(F.replace(hay, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("long")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Bodies as UTF-8 text, each maximal invalid byte run becoming U+FFFD.

    ``n_replaced`` counts the replacement characters that invalid bytes
    produced: all U+FFFD in the text minus the encoded ones (bytes EF BF BD)
    already in the body, counted on a byte-per-character Latin-1 view.
    """
    html = F.make_valid_utf8(F.col("body").cast("string"))
    latin = F.decode(F.col("body"), "ISO-8859-1")
    return payloads.select(
        "content_id", html.alias("html"),
        (_count(html, REPLACEMENT) - _count(latin, "ï¿½")).alias("n_replaced"))


def page_headers(decoded: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Title, description, publisher and published date of each page.

    The description falls back to ``og:description`` and the publisher to
    ``og:site_name`` when the named meta is absent or blank.
    """
    h = decoded.select("content_id", raw_head(F.col("html")).alias("h"))
    out = h.select(
        "content_id",
        clean_value("h.title").alias("title"),
        F.coalesce(clean_value("h.description"), clean_value("h.og_description")).alias("description"),
        F.coalesce(clean_value("h.publisher"), clean_value("h.og_site_name")).alias("publisher"),
        clean_value("h.published").alias("published_raw"))
    return out.withColumn("published_date", free_text_date(F.col("published_raw"), date_formats))


def normalize_dates(raw: Column) -> Column:
    """Free-text page date to a UTC instant; null when not a valid form."""
    return free_text_date(raw)


# ---------------------------------------------------------------- fragments

def parse_responses(responses: DataFrame) -> DataFrame:
    """Classify each answer and parse its fragments (one row per content id).

    ``error`` is ``not_json`` (not valid JSON), ``not_array`` (valid JSON
    but not an array), ``bad_fragment`` (an element is not an object or a
    list field holds a null) or null; ``frags`` holds the typed fragments.
    """
    answers = responses.dropDuplicates(["content_id"]).select("content_id", parse_fragments(F.col("response")).alias("answer"))
    return answers.select("content_id", "answer.error", "answer.frags")


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose answer cannot be used, with the reason."""
    return parsed.where(F.col("error").isNotNull()).select("content_id", "error")


def usable_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose answer parsed, including those with no fragments."""
    return parsed.where(F.col("error").isNull()).select("content_id", "frags")


def _list(c: Column) -> Column:
    return F.coalesce(c, F.array().cast("array<string>"))


def segment_with(decoded: DataFrame, segmenter: Callable[[str], str]) -> DataFrame:
    """Classified answers of a caller's own segmenter, as :func:`parse_responses` gives them."""
    answers = decoded.select("content_id", segmented(F.col("html"), segmenter).alias("answer"))
    return answers.select("content_id", "answer.error", "answer.frags")


def explode_fragments(pages: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """One row per fragment at its 0-based position, lists never null.

    ``date`` keeps the valid dates of ``date_raw`` in order, normalised.
    """
    f = F.col("f")
    ex = pages.select("content_id", F.posexplode("frags").alias("position", "f"))
    out = ex.select(
        "content_id", F.col("position").cast("int").alias("position"),
        _list(f["type"]).alias("type"), _list(f["author"]).alias("author"),
        _list(f["href"]).alias("href"), _list(f["node"]).alias("node"),
        _list(f["nodeId"]).alias("node_id"), f["ratio"].alias("ratio"),
        f["offset"].alias("offset"), f["text"].alias("text"),
        _list(f["date"]).alias("date_raw"))
    return out.withColumn("date", F.filter(F.transform("date_raw", lambda d: free_text_date(d, date_formats)),
                                           lambda d: d.isNotNull()))


def decode_fragment_json(responses: DataFrame) -> DataFrame:
    """Typed fragments of every usable answer."""
    return explode_fragments(usable_pages(parse_responses(responses)))


def fragment_date_texts(responses: DataFrame) -> DataFrame:
    """Every distinct date text written in usable answers, normalised."""
    frags = explode_fragments(usable_pages(parse_responses(responses)))
    raw = frags.select(F.explode("date_raw").alias("raw")).distinct()
    return raw.select("raw", free_text_date(F.col("raw")).alias("ts"))


# ------------------------------------------------------------ segmentation

def segment_pages(decoded: DataFrame) -> DataFrame:
    """Segment decoded pages in the executors into ``(content_id, response)``.

    The answer has the segmentation service's JSON shape, so the result
    feeds :func:`parse_responses` like cached service answers do.  Pages
    pass through Python in Arrow batches, one page at a time.
    """
    import pyarrow as pa

    from webstrata.functions.segment import segment_json

    def run(batches):
        for b in batches:
            ids = b.column("content_id")
            answers = pa.array((segment_json(h.as_py()) for h in b.column("html")), pa.string(), size=b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [ids, answers],
                names=["content_id", "response"])

    return decoded.select("content_id", "html").mapInArrow(run, schemas.SEGMENT_RESPONSES)
