"""Sections of a study, assigned to URLs by a researcher's list of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.urls import url_domain, url_rest, url_space
from webstrata.operators.broadcast import small_side


def url_sections(urls: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Section of each distinct ``url``, with the rule that gave it.

    ``rules`` has ``rule_id, prefix, section``.  A rule holds for the URLs on its
    domain whose rest (path and query, case kept) begins with its own; of several
    the smallest ``rule_id`` decides, and of several rows with that id the first
    section.  A URL without a rule has its space as section and no ``rule_id``.
    Rules with a null id or prefix are ignored.

    Only beginnings as long as some rule of the URL's domain are looked up, so
    the work for a URL does not grow with the number of rules.
    """
    url = F.col("url")
    urls = urls.where(url.isNotNull()).select("url").distinct()
    if rules is None:
        return urls.select("url", url_space(url).alias("section"), F.lit(None).cast("long").alias("rule_id"))
    prefix = F.col("prefix")
    first = F.min(F.struct("rule_id", "section"))
    own = (rules.where(prefix.isNotNull() & F.col("rule_id").isNotNull())
           .groupBy(url_domain(prefix).alias("domain"), url_rest(prefix).alias("start")).agg(first.alias("rule")))
    lengths = own.groupBy("domain").agg(F.collect_set(F.length("start")).alias("lengths"))
    starts = (urls.select("url", url_domain(url).alias("domain"), url_rest(url).alias("rest")).join(small_side(lengths), "domain")
              .select("url", "domain", "rest", F.explode("lengths").alias("n")).where(F.col("n") <= F.length("rest"))
              .select("url", "domain", F.substring("rest", F.lit(1), F.col("n")).alias("start")))
    found = starts.join(small_side(own), ["domain", "start"]).groupBy("url").agg(F.min("rule").alias("rule"))
    return urls.join(found, "url", "left").select(
        "url", F.when(F.col("rule").isNull(), url_space(url)).otherwise(F.col("rule.section")).alias("section"), F.col("rule.rule_id").alias("rule_id"))
