"""WARC container parsing on files built by the test."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from webstrata.sources.warc_files import read_warc_folder, write_warc_folder


def record(wtype, uri, date, block, digest=None, extra=""):
    head = [f"WARC/1.0", f"WARC-Type: {wtype}", f"WARC-Record-ID: <urn:uuid:{wtype}-{date}>",
            f"WARC-Date: {date}"]
    if uri:
        head.append(f"WARC-Target-URI: {uri}")
    if digest:
        head.append(f"WARC-Payload-Digest: {digest}")
    head.append(f"Content-Length: {len(block)}")
    return ("\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


BODY = b"<html><title>made-up page for the test</title></html>"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + BODY
DIGEST = "sha256:" + hashlib.sha256(BODY).hexdigest().upper()


def make_files():
    info = record("warcinfo", None, "2010-01-01T00:00:00Z", b"software: test\r\n")
    resp = record("response", "http://A.example.com:80/x", "2010-01-01T00:00:01Z", HTTP, DIGEST)
    resp_nodigest = record("response", "http://b.example/y", "2010-01-01T00:00:02Z", HTTP)
    revisit = record("revisit", "http://c.example/z", "2010-01-02T00:00:00Z", b"", DIGEST)
    orphan_revisit = record("revisit", "http://d.example/", "2010-01-02T00:00:00Z", b"", "sha256:00")
    req = record("request", "http://b.example/y", "2010-01-01T00:00:02Z", b"GET /y HTTP/1.1\r\n\r\n")
    cut = record("response", "http://e.example/", "2010-01-03T00:00:00Z", HTTP, DIGEST)[:-40]
    gz = b"".join(gzip.compress(r) for r in (info, resp, revisit))
    gz_cut = b"".join(gzip.compress(r) for r in (info, resp_nodigest)) + gzip.compress(cut)[:-15]
    plain = info + req + resp_nodigest + orphan_revisit
    plain_cut = info + cut
    return [(1, "seg-1.warc.gz", gz), (2, "seg-2.warc.gz", gz_cut), (3, "seg-3.warc", plain),
            (4, "seg-4.warc", plain_cut)]


def test_odd_captures_of_an_export(spark, scratch_dir):
    at = "timestamp '2010-01-01 00:00:00'"
    rows = spark.sql(f"""select * from values
        ('a', 'response', 'http://a.example/\u2028x y', {at}, 'sha256:0', null, cast('' as binary)),
        ('b', 'response', 'http://b.example/é', {at}, 'sha256:1', 'text/html; charset=é', cast('x' as binary)),
        ('c', 'revisit', 'c', {at}, 'sha256:1', null, null)
        as t(record_id, warc_type, target_uri, warc_date, payload_digest, mime_type, body)""")
    write_warc_folder(rows.coalesce(1), scratch_dir)
    found = read_warc_folder(spark, scratch_dir).orderBy("position").collect()
    assert [(r.target_uri, r.payload, r.error) for r in found] == [
        (None, None, None), ("http://a.example/\u2028x y", b"", None), ("http://b.example/é", b"x", None), ("c", None, None)]
    write_warc_folder(rows.limit(0), scratch_dir)
    assert [r.warc_type for r in read_warc_folder(spark, scratch_dir).collect()] == ["warcinfo"]
    with pytest.raises(Exception, match="overwrite"):
        rows.write.format("warc").mode("append").save(scratch_dir)
