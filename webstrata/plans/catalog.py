"""Jobs that scan the archive into typed tables and select captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.urls import sha256_hex, url_domain, url_space
from webstrata.operators import sections, selection, versions
from webstrata.plans.inputs import DEFAULT_BOUNDARIES, DEFAULT_RANGE, Archive
from webstrata.session import stored


def scan_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, usable captures, one per metadata record id."""
    return Archive(spark, folder).captures()


def capture_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata records that cannot be captures, with the first reason."""
    return Archive(spark, folder).rejects()


def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One payload per content id with its size in bytes."""
    return Archive(spark, folder).payloads()


def load_site_list(spark: SparkSession, folder: str) -> DataFrame:
    """The site allow-list as distinct, cleaned site names."""
    return Archive(spark, folder).sites()


def select_captures(spark: SparkSession, folder: str, start=DEFAULT_RANGE[0],
                    end=DEFAULT_RANGE[1]) -> DataFrame:
    """Captures of the listed sites in ``[start, end)`` minus forum archives."""
    a = Archive(spark, folder)
    return (a.captures(lambda c: selection.select_captures(c, a.sites(), start, end))
            .select("record_id", "content_id", "url", "site", "day"))


ASSIGN_BOUNDARIES = ("2009-06-01", "2010-01-01", "2010-02-01", "2011-06-01")


def assign_windows(spark: SparkSession, folder: str, boundaries=ASSIGN_BOUNDARIES) -> DataFrame:
    """Each usable capture with its date window among uneven boundaries."""
    a = Archive(spark, folder)
    return (a.captures(lambda c: selection.assign_windows(c, boundaries))
            .select("record_id", "day", "window_start", "window_end"))


def selected_windowed(a: Archive, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Captures of the listed sites, forum archives removed, in windows."""
    return a.captures(lambda c: selection.assign_windows(
        selection.exclude_urls(selection.filter_sites(c, a.sites())), boundaries))


def version_history(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """Page versions per window with their full capture history."""
    a = Archive(spark, folder)
    return versions.version_history(selected_windowed(a, boundaries)).select(*versions.VERSION_COLUMNS)


def version_captures(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """The captures behind each page version, numbered in the order of its history."""
    selected = selected_windowed(Archive(spark, folder), boundaries)
    return versions.version_captures(stored(selected, "selected-captures"))


def window_version_report(spark: SparkSession, folder: str, boundaries=DEFAULT_BOUNDARIES) -> DataFrame:
    """New and carried-over versions per window."""
    a = Archive(spark, folder)
    days = selection.check_boundaries(boundaries)
    return versions.window_version_report(
        versions.version_summary(selected_windowed(a, boundaries)), days)


def forum_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Each captured URL flagged as a forum thread page or not."""
    return selection.forum_flags(Archive(spark, folder).captures())


def url_attributes_of(urls: DataFrame) -> DataFrame:
    """``url_id``, ``domain`` and ``space`` of each distinct URL."""
    u = F.col("url")
    return urls.select("url").distinct().select(
        "url", sha256_hex(u).alias("url_id"), url_domain(u).alias("domain"),
        url_space(u).alias("space"))


def url_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Section of every captured URL, by the study's own rules."""
    a = Archive(spark, folder)
    return sections.url_sections(a.captures(), a.section_rules())


def url_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Id, domain and site space of every captured URL."""
    return url_attributes_of(Archive(spark, folder).captures())
