"""Jobs compared with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.helpers import duck_rows, spark_rows
from webstrata.plans import catalog, documents, reports
from webstrata.plans.reference_sql import BY_QUERY

JOBS = {
    "scan_captures": catalog.scan_captures,
    "capture_rejects": catalog.capture_rejects,
    "scan_payloads": catalog.scan_payloads,
    "load_site_list": catalog.load_site_list,
    "select_captures": catalog.select_captures,
    "assign_windows": catalog.assign_windows,
    "forum_threads": catalog.forum_threads,
    "url_attributes": catalog.url_attributes,
    "version_history": catalog.version_history,
    "version_captures": catalog.version_captures,
    "window_version_report": catalog.window_version_report,
    "change_timeline": documents.change_timeline,
    "url_change_days": reports.url_change_days,
    "crawl_session_summary": reports.crawl_session_summary,
    "site_capture_summary": reports.site_capture_summary,
    "daily_captures": reports.daily_captures,
    "missing_payloads": reports.missing_payloads,
    "orphan_payloads": reports.orphan_payloads,
    "client_mix": reports.client_mix,
    "version_lifetimes": reports.version_lifetimes,
    "capture_intervals": reports.capture_intervals,
    "url_version_counts": reports.url_version_counts,
    "content_reverts": reports.content_reverts,
    "session_new_urls": reports.session_new_urls,
    "shared_content_urls": reports.shared_content_urls,
    "top_shared_contents": reports.top_shared_contents,
    "offsite_captures": reports.offsite_captures,
    "mime_profile": reports.mime_profile,
}


def test_every_reference_has_a_job():
    assert set(BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    cols, got = spark_rows(JOBS[name](spark, folder))
    dcols, want = duck_rows(folder, BY_QUERY[name])
    assert cols == dcols
    assert len(got) == len(want)
    assert got == want
