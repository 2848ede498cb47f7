"""The fragment-document and page-event jobs and their sinks.

One lazy plan covers all date windows: captures are selected and grouped
into versions once, the referenced payloads are pruned before any page is
decoded, and each content id is decoded and parsed once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.segment import time_fragments
from webstrata.operators import documents as docs
from webstrata.operators import extract, selection, versions
from webstrata.operators.sections import url_sections
from webstrata.plans.catalog import selected_windowed
from webstrata.plans.inputs import DEFAULT_BOUNDARIES, Archive
from webstrata.session import run_dir, stored
from webstrata.sinks import index as index_sink
from webstrata.sinks import lines as line_sink


class FragmentRun:
    """The shared inputs of one fragment or event run.

    The versions, which choose the payloads and the segmenter's answers and
    feed every output, are written to the shared folder first, so the
    metadata archive, the largest input, is scanned and grouped once.  Their
    full capture histories are only built for documents.

    ``sites`` replaces the archive's own site list, and ``tables`` names the
    folder of an earlier ingest (see :class:`Archive`).  ``segmenter`` is a
    function from a page's text to an answer in the segmentation service's
    form, used instead of the stored answers.  ``date_formats`` are tried
    before the usual forms of dates.  ``rules`` (``rule_id, prefix, section``)
    give the pages' spaces.
    """

    def __init__(self, spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES, sites=None, tables: str | None = None,
                 segmenter: Callable[[str], str] | None = None, date_formats: Sequence[str] = (), rules: DataFrame | None = None):
        self.archive = Archive(spark, folder, sites, tables)
        self.days = selection.check_boundaries(boundaries)
        self.segmenter, self.date_formats, self.rules = segmenter, tuple(date_formats), rules

    @cached_property
    def versions(self) -> DataFrame:
        """Versions with their capture histories."""
        return stored(versions.version_history(selected_windowed(self.archive, self.days)), "versions")

    @cached_property
    def summaries(self) -> DataFrame:
        """Versions; without histories, unless these are there already."""
        if "versions" in self.__dict__:
            return self.versions
        return stored(versions.version_summary(selected_windowed(self.archive, self.days)), "versions")

    @cached_property
    def contents(self) -> DataFrame:
        """Content ids of the versions."""
        return docs.selected_contents(self.summaries)

    @cached_property
    def parsed(self) -> DataFrame:
        """The segmenter's answer for each selected content."""
        if self.segmenter:
            return extract.segment_with(extract.decode_payloads(self.payloads), self.segmenter)
        return extract.parse_responses(self.archive.responses().join(self.contents, "content_id", "left_semi"))

    @property
    def usable(self) -> DataFrame:
        return extract.usable_pages(self.parsed)

    @cached_property
    def payloads(self) -> DataFrame:
        """Selected payloads with their bodies."""
        return self.archive.selected_payloads(self.contents)

    @cached_property
    def headers(self) -> DataFrame:
        return extract.page_headers(extract.decode_payloads(self.payloads), self.date_formats)

    def store_pages(self) -> None:
        """Write the answers and page heads, for runs with several outputs."""
        self.parsed = stored(self.parsed, "answers")
        self.headers = stored(self.headers, "page-heads")

    def page_documents(self) -> DataFrame:
        pages = docs.page_documents(self.versions, self.headers)
        if self.rules is None:
            return pages
        sections = url_sections(self.versions.select("url"), self.rules).select(F.col("url").alias("page_url"), F.col("section").alias("page_space"))
        return pages.drop("page_space").join(sections, "page_url").select(pages.columns)

    def fragment_documents(self) -> DataFrame:
        """Documents of versions with a payload and a usable answer (the
        inner join with the fragments drops the others)."""
        pages = self.page_documents()
        return docs.fragment_documents(pages, extract.explode_fragments(self.usable, self.date_formats))

    def page_events(self) -> DataFrame:
        return docs.page_events(self.summaries, self.headers, self.usable, self.date_formats)

    def stage_counts(self) -> DataFrame:
        """Per window: versions, with payload, parsed, failed, fragments.

        Whether a version has a payload is decided on record ids alone, so
        no body is read into a shuffle.
        """
        has_payload = (self.archive.payload_sizes().select("content_id").join(self.contents, "content_id", "left_semi")
                       .withColumn("has_payload", F.lit(True)))
        answers = self.parsed.select("content_id", "error",
                                     F.coalesce(F.size("frags"), F.lit(0)).alias("n_frags"))
        v = (self.summaries.select("window_start", "content_id")
             .join(has_payload, "content_id", "left")
             .join(answers, "content_id", "left"))
        stored = F.col("has_payload").isNotNull()
        parsed = stored & F.col("n_frags").isNotNull() & F.col("error").isNull()
        failed = stored & F.col("error").isNotNull()
        per = v.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.count(F.when(stored, 1)).alias("n_payloads"),
            F.count(F.when(parsed, 1)).alias("n_parsed"),
            F.count(F.when(failed, 1)).alias("n_failed"),
            F.sum(F.when(parsed, F.col("n_frags")).otherwise(0)).alias("n_fragments"))
        spark = self.archive.spark
        windows = spark.createDataFrame([(d,) for d in self.days[:-1]], "window_start date")
        cols = ["n_versions", "n_payloads", "n_parsed", "n_failed", "n_fragments"]
        return windows.join(per, "window_start", "left").select(
            "window_start", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def selected_payloads(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Payloads referred to by a selected version, before any parsing."""
    a = Archive(spark, folder)
    contents = docs.selected_contents(selected_windowed(a, boundaries))
    return a.payload_sizes().join(contents, "content_id", "left_semi").select("content_id", "n_bytes")


def page_documents(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES, sites=None, **settings) -> DataFrame:
    """Page-level search documents of every selected version with a payload; ``settings`` as for :class:`FragmentRun`."""
    return FragmentRun(spark, folder, boundaries, sites, **settings).page_documents()


def fragment_documents(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES, sites=None, **settings) -> DataFrame:
    """Fragment search documents over all windows in one plan; ``settings`` as for :class:`FragmentRun`."""
    return FragmentRun(spark, folder, boundaries, sites, **settings).fragment_documents()


def stage_counts(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Versions, payloads, parsed and failed pages and fragments per window."""
    return FragmentRun(spark, folder, boundaries).stage_counts()


def send_documents(fragment_docs: DataFrame, out: str, send, batch_size: int) -> None:
    """Write the index documents under ``out`` and send them to the index, or to bulk files."""
    docs.index_documents(fragment_docs).write.mode("overwrite").parquet(f"{out}/documents")
    written = fragment_docs.sparkSession.read.parquet(f"{out}/documents")
    if send is not None:
        index_sink.send_batches(written, send, batch_size)
    else:
        index_sink.write_bulk_files(written, f"{out}/bulk", batch_size)


def run_fragment_index(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES,
                       sites=None, send=None, out: str | None = None,
                       batch_size: int = index_sink.DEFAULT_BATCH_SIZE, **settings) -> dict:
    """Build the fragment documents and hand them to the index.

    With ``send`` (a callable taking a list of JSON documents) the batches
    go to the index from the executors; otherwise bulk JSON files are
    written under ``out`` (by default a new folder in the shared folder).
    Failed pages are written as a rejects table next to the documents, and
    the run's stage counts are returned with the output locations.
    ``settings`` as for :class:`FragmentRun`.
    """
    run = FragmentRun(spark, folder, boundaries, sites, **settings)
    out = out or run_dir(spark, "fragment-index")
    run.versions  # with histories, also for the counts
    run.parsed = stored(run.parsed, "answers")
    send_documents(run.fragment_documents(), out, send, batch_size)
    extract.failed_pages(run.parsed).write.mode("overwrite").parquet(f"{out}/failed_pages")
    run.stage_counts().write.mode("overwrite").parquet(f"{out}/stage_counts")
    return {"out": out, "documents": f"{out}/documents", "failed_pages": f"{out}/failed_pages",
            "stage_counts": f"{out}/stage_counts"}


def export_index(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Run the fragment index export to bulk files and return what was sent:
    one ``(id, window_start, doc)`` row per id, the latest window winning."""
    written = run_fragment_index(spark, folder, boundaries)
    return spark.read.parquet(written["documents"])


def upsert_by_id(existing: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``new``, plus rows of ``existing`` whose key ``new`` lacks.

    A pure function of its inputs, so merging the same rows again, as after
    a restart, gives the same table.
    """
    return new.unionByName(existing.join(new.select(key), key, "left_anti"))


def index_upsert(spark: SparkSession, folder: str,
                 old_boundaries=("2009-06-01", "2010-06-01"),
                 new_boundaries=("2010-06-01", "2011-06-01")) -> DataFrame:
    """Merge one window's documents into an index built from earlier ones.

    The existing index table is written first; the merged table is written
    as a new snapshot next to it, and the upsert is repeated once to show
    that the merge is idempotent.
    """
    out = run_dir(spark, "index-upsert")
    cols = ["id", "window_start", "page_downl_id", "frag_text_id"]
    old = docs.latest_per_id(FragmentRun(spark, folder, old_boundaries).fragment_documents())
    old.select(*cols).write.mode("overwrite").parquet(f"{out}/v0")
    new = docs.latest_per_id(FragmentRun(spark, folder, new_boundaries).fragment_documents()).select(*cols)
    new.write.mode("overwrite").parquet(f"{out}/incoming")
    incoming = spark.read.parquet(f"{out}/incoming")
    upsert_by_id(spark.read.parquet(f"{out}/v0"), incoming).write.mode("overwrite").parquet(f"{out}/v1")
    upsert_by_id(spark.read.parquet(f"{out}/v1"), incoming).write.mode("overwrite").parquet(f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def page_events(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES, sites=None, **settings) -> DataFrame:
    """One event per titled, dated page version; ``settings`` as for :class:`FragmentRun`."""
    return FragmentRun(spark, folder, boundaries, sites, **settings).page_events()


def run_page_events(spark: SparkSession, folder: str, out: str,
                    boundaries=DEFAULT_BOUNDARIES, sites=None) -> DataFrame:
    """Write the event lines under ``out``; failed pages go to a rejects table."""
    run = FragmentRun(spark, folder, boundaries, sites)
    run.parsed = stored(run.parsed, "answers")
    extract.failed_pages(run.parsed).write.mode("overwrite").parquet(f"{out}/failed_pages")
    return line_sink.write_event_lines(run.page_events(), f"{out}/events")


def write_event_lines(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Event lines written to a new folder, returned as read back."""
    return run_page_events(spark, folder, run_dir(spark, "page-events"), boundaries)


def first_days(captures: DataFrame) -> DataFrame:
    """Day each distinct content of a URL was first seen."""
    return captures.groupBy("url", "content_id").agg(F.min("day").alias("first_day"))


def change_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per watched URL, the first day of each distinct version."""
    a = Archive(spark, folder)
    return first_days(a.captures(lambda c: selection.watched_captures(c, a.watch())))


def run_change_timeline(spark: SparkSession, folder: str, watch: DataFrame, out: str) -> DataFrame:
    """Change lines for a watch list, written under ``out``."""
    watched = Archive(spark, folder).captures(lambda c: selection.watched_captures(c, watch))
    return line_sink.write_change_lines(first_days(watched), out)


def write_change_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Change lines of the archive's watch list, written to a new folder."""
    a = Archive(spark, folder)
    return run_change_timeline(spark, folder, a.watch(), run_dir(spark, "change-lines"))


STUDY_BOUNDARIES = ("2010-12-01", "2011-03-01")


def run_site_study(spark: SparkSession, folder: str, sites, boundaries, out: str, send=None,
                   batch_size: int = index_sink.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Fragment documents and page events of one study, from one pass over the archive.

    ``sites`` names the sites to study (all if empty).  Documents go to the
    index, event lines and failed pages to ``out``.  Returns each page version
    with its number of documents and the date of its event.
    """
    run = FragmentRun(spark, folder, boundaries, sites)
    run.versions  # with histories, also for the events
    run.store_pages()
    fragment_docs = stored(run.fragment_documents(), "fragment-documents")
    send_documents(fragment_docs, out, send, batch_size)
    events = stored(run.page_events(), "page-events")
    line_sink.write_event_lines(events, f"{out}/events")
    extract.failed_pages(run.parsed).write.mode("overwrite").parquet(f"{out}/failed_pages")
    key = ["window_start", "content_id"]
    counts = (fragment_docs.groupBy("window_start", F.col("page_downl_id").alias("content_id"))
              .agg(F.count("*").alias("n_documents")))
    return (run.versions.select(*key, "url").join(counts, key, "left")
            .join(events.select(*key, F.col("date").alias("event_date")), key, "left")
            .select(*key, "url", F.coalesce("n_documents", F.lit(0)).cast("long").alias("n_documents"), "event_date"))


def site_study(spark: SparkSession, folder: str, sites=None, boundaries=STUDY_BOUNDARIES) -> DataFrame:
    """Study some sites, by default the one with the most captures."""
    if sites is None:
        largest = (Archive(spark, folder).captures().where("site is not null").groupBy("site").count()
                   .orderBy(F.desc("count"), "site").first())
        sites = [largest["site"]] if largest else []
    return run_site_study(spark, folder, sites, boundaries, run_dir(spark, "site-study"))


def run_custom_study(spark: SparkSession, folder: str, out: str, send=None, batch_size: int = index_sink.DEFAULT_BATCH_SIZE,
                     **settings) -> DataFrame:
    """Fragment documents built with a researcher's own settings (see :class:`FragmentRun`).

    The documents go to the index, or to bulk files under ``out``.  Pages whose
    segmenter failed are set aside in ``failed_pages`` with their error.
    """
    run = FragmentRun(spark, folder, **settings)
    run.versions  # with histories, also to select the contents by
    run.store_pages()
    extract.failed_pages(run.parsed).write.mode("overwrite").parquet(f"{out}/failed_pages")
    fragment_docs = stored(run.fragment_documents(), "fragment-documents")
    send_documents(fragment_docs, out, send, batch_size)
    return fragment_docs


def custom_study(spark: SparkSession, folder: str, segmenter: Callable[[str], str] = time_fragments,
                 date_formats: Sequence[str] = ("MM/dd/yyyy", "yyyy")) -> DataFrame:
    """A study of the dated elements of pages, with American dates and bare years."""
    found = run_custom_study(spark, folder, run_dir(spark, "custom-study"), segmenter=segmenter, date_formats=date_formats)
    return found.select("window_start", "id", "frag_text", "frag_date_first", "page_published_date", "frag_date_level")
