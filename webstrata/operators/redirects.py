"""Where redirecting URLs lead in the end, from the log of a link check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.dates import iso_instant
from webstrata.session import stored

REDIRECTS = (301, 302, 303, 307, 308)


def redirect_target(url: Column, headers: Column) -> Column:
    """Absolute URL that the ``Location`` header names; null if it cannot be told."""
    named = F.filter(headers, lambda h: (F.lower(h["name"]) == "location") & h["value"].isNotNull())
    location = F.get(named, F.lit(0))["value"]
    host = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    return (F.when(location.rlike("(?i)^https?://"), location)
            .when(location.rlike("^/(?!/)") & (host != ""), F.concat(host, location)))


def latest_answers(checks: DataFrame) -> DataFrame:
    """Each URL's latest answer: its ``status`` and, if it redirects, its ``target``."""
    target = F.when(F.col("status").isin(*REDIRECTS), redirect_target(F.col("url"), F.col("headers")))
    answer = F.struct(iso_instant(F.col("date")).alias("at"), "check_id", "status", target.alias("target"))
    return checks.groupBy("url").agg(F.max(answer).alias("a")).select("url", "a.status", "a.target")


def resolve_redirects(checks: DataFrame) -> DataFrame:
    """Follow every redirecting URL to the end of its chain.

    Each round joins the URLs that are still on their way with the others'
    known ways, so the number of redirects followed doubles and the rounds
    grow with the logarithm of the longest chain.  A way that is longer than
    there are redirecting URLs is a loop.
    """
    answers = stored(latest_answers(checks), "answers")
    ways = stored(answers.where("target is not null").select("url", F.col("target").alias("at"), F.lit(1).cast("long").alias("n_hops")), "ways")
    n_redirecting, followed = ways.count(), 1
    while followed <= n_redirecting:
        onward = ways.select(F.col("url").alias("at"), F.col("at").alias("next"), F.col("n_hops").alias("more"))
        joined = stored(ways.join(onward, "at", "left"), "ways")
        moved = joined.where("next is not null").head(1)
        ways = joined.select("url", F.coalesce("next", "at").alias("at"), (F.col("n_hops") + F.coalesce("more", F.lit(0))).alias("n_hops"))
        if not moved:
            break
        followed *= 2
    loop = F.col("n_hops") > n_redirecting
    ends = answers.select(F.col("url").alias("at"), F.col("status").alias("final_status"))
    return ways.join(ends, "at", "left").select(
        "url", F.when(~loop, F.col("at")).alias("final_url"), F.when(~loop, F.col("n_hops")).alias("n_hops"),
        F.when(~loop, F.col("final_status")).alias("final_status"), loop.alias("is_loop"))
