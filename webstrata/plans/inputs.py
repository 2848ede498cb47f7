"""Shared inputs of the jobs: the typed tables derived from an archive
folder, built once per job as lazy plans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from webstrata import schemas
from webstrata.operators import documents
from webstrata.session import use_utc
from webstrata.sinks.tables import read_by_content
from webstrata.sources import archive

# Window boundaries and date range used when a job is given none.
DEFAULT_BOUNDARIES = ("2009-06-01", "2010-06-01", "2011-06-01")
DEFAULT_RANGE = ("2010-01-01", "2011-01-01")


class Archive:
    """Lazy typed views of one archive folder.

    ``sites`` names the sites to study; by default the archive's own list
    does.  An empty list stands for all sites.  ``tables`` is the folder of
    typed tables that an ingest of this archive wrote; captures and payloads
    are then read from there, days and contents at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, sites: Sequence[str] | None = None, tables: str | None = None):
        self.spark = use_utc(spark)
        self.folder = folder
        self.site_names = sites
        self.tables = tables

    def capture_records(self) -> DataFrame:
        return archive.capture_records(self.spark, self.folder)

    def payload_records(self) -> DataFrame:
        return archive.payload_records(self.spark, self.folder)

    def responses(self) -> DataFrame:
        return archive.segment_responses(self.spark, self.folder)

    def captures(self, select: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        if self.tables:
            captures = self.spark.read.schema(schemas.CAPTURES).parquet(f"{self.tables}/captures").select(*schemas.CAPTURES.fieldNames())
            return select(captures) if select else captures
        return archive.scan_captures(self.capture_records(), select)

    def rejects(self) -> DataFrame:
        return archive.capture_rejects(self.capture_records())

    def payloads(self) -> DataFrame:
        return read_by_content(self.spark, f"{self.tables}/payloads") if self.tables else archive.scan_payloads(self.payload_records())

    def payload_sizes(self) -> DataFrame:
        return self.payloads().select("content_id", "n_bytes") if self.tables else archive.payload_sizes(self.payload_records())

    def selected_payloads(self, contents: DataFrame) -> DataFrame:
        """Payloads of the given contents; ingested ones are joined where they lie."""
        if self.tables:
            return self.payloads().join(contents, "content_id", "left_semi")
        return documents.selected_payloads(self.payload_records(), contents)

    def sites(self) -> DataFrame:
        if self.site_names is not None:
            return self.spark.createDataFrame([(s,) for s in self.site_names], "site string")
        return archive.load_site_list(archive.site_list_lines(self.spark, self.folder))

    def section_rules(self) -> DataFrame:
        return archive.read_table(self.spark, self.folder, "section_rules", schemas.SECTION_RULES)

    def watch(self) -> DataFrame:
        return archive.watch_urls(self.spark, self.folder)
