"""Resolve "not modified" records of a web archive to the responses they repeat.

A crawler that asks for a page again and is told 304 Not Modified stores a
record without a body.  The page is that of the latest earlier full
response for the same canonical URL, if the validators of both agree, and
its headers are those of that response, updated by the new answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NOT_MODIFIED = 304
#: Headers of a 304 answer that do not update a stored response: those of the
#: connection, and those that describe the stored body.
KEPT_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
                "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade", "content-encoding",
                "content-length", "content-range", "content-type")
SECONDS_OF_PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, user and fragment, with a lower-case host."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)?$", ""), r"^www\.", "")
    rest = F.regexp_replace(bare, r"^(?:[A-Za-z][\w+.-]*:)?//[^/?]*", "")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, in any case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, update: Column) -> Column:
    """Headers of a stored response after a 304 answer: permitted new ones replace those of their name."""
    named = F.transform(F.split(F.lower(F.coalesce(header(update, "connection"), F.lit(""))), ","), lambda name: F.trim(name))
    new = F.filter(update, lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*KEPT_HEADERS)
                   & ~F.array_contains(named, F.lower(h["name"])))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def _agree(stored: Column, update: Column) -> Column:
    """Whether the validators of two answers agree; null if they have none in common."""
    tags = [F.regexp_replace(header(h, "etag"), r"^\s*W/", "") for h in (stored, update)]
    dates = [F.trim(header(h, "last-modified")) for h in (stored, update)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1])


def resolve_not_modified(records: DataFrame) -> DataFrame:
    """Find the full response behind every "not modified" record.

    ``records`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``status`` and ``headers`` (array of name and value); a full response has
    status 200.  Returns one row per 304 record with its ``record_id``, ``url``
    and ``captured_at``, the ``response_id``, the merged ``headers`` and an
    ``outcome``:

    * ``resolved``: the validators agree;
    * ``unchecked``: the two have no validator in common;
    * ``modified``: the validators differ, so the page meant is not stored;
    * ``missing``: there is no earlier response (or no URL or time).

    The last two have no ``response_id`` and keep their own headers.  A
    response of the same instant is not earlier; of several at one instant
    the one with the largest id counts.  Repeated rows stay.

    The latest response is found in two steps, within a day and among the
    last responses of the days before, so the captures of one URL, however
    many, are spread over many tasks.
    """
    headers = F.coalesce("headers", F.array().cast(records.schema["headers"].dataType))
    rows = records.select("record_id", "url", "captured_at", "status", headers.alias("headers"),
                          canonical_url(F.col("url")).alias("page"))
    asked = rows.where(F.col("status") == NOT_MODIFIED)
    full = F.when(F.col("status") == 200, F.struct("record_id", "headers"))
    moments = (rows.where(F.col("status").isin(200, NOT_MODIFIED) & F.col("page").isNotNull() & F.col("captured_at").isNotNull())
               .groupBy("page", "captured_at").agg(F.max_by(full, F.when(F.col("status") == 200, F.col("record_id"))).alias("full"))
               .withColumn("period", F.floor(F.unix_timestamp("captured_at") / SECONDS_OF_PERIOD)))
    latest = F.max_by("full", F.when(F.col("full").isNotNull(), F.col("captured_at")))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = (moments.groupBy("page", "period").agg(latest.alias("full"))
               .select("page", "period", F.last("full", ignorenulls=True).over(before).alias("carried")))
    today = Window.partitionBy("page", "period").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    known = (moments.withColumn("earlier", F.last("full", ignorenulls=True).over(today))
             .join(periods, ["page", "period"])
             .select("page", "captured_at", F.coalesce("earlier", "carried").alias("response")))
    agree = _agree(F.col("response.headers"), F.col("headers"))
    outcome = (F.when(F.col("response").isNull(), "missing").when(agree, "resolved")
               .when(~agree, "modified").otherwise("unchecked"))
    usable = F.col("outcome").isin("resolved", "unchecked")
    return (asked.join(known, ["page", "captured_at"], "left").withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", "outcome", F.when(usable, F.col("response.record_id")).alias("response_id"),
                    F.when(usable, merge_headers(F.col("response.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers")))
