"""Removing sites from the archive for good."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.urls import url_domain
from webstrata.operators.broadcast import small_side
from webstrata.plans.inputs import Archive
from webstrata.session import run_dir, stored


def parent_domains(domain: Column) -> Column:
    """A domain and every domain above it: ``a.b.c`` gives itself, ``b.c`` and ``c``."""
    labels = F.split(domain, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def run_takedown(spark: SparkSession, folder: str, sites: DataFrame, out: str) -> DataFrame:
    """Write the three archive tables without ``sites`` under ``out``.

    A capture goes if its URL lies in a site or, without a URL, if it was made
    in a session of one.  A content goes with its payload and its segmenter
    answer once no remaining capture has it.  Returns ``table_name, id`` of
    what was removed; a rerun writes the same tables.
    """
    a = Archive(spark, folder)
    metadata = F.col("metadata")
    captures = a.capture_records().where("kind = 'metadata'").select(
        "record_id", F.nullif(metadata["content"], F.lit("")).alias("content_id"),
        F.nullif(metadata["url"], F.lit("")).alias("url"), F.substring_index(metadata["crawl_session"], "@", 1).alias("site"))
    names = small_side(sites.select("site").where("site != ''").distinct())
    domains = small_side(sites.where("site != ''").select(F.lower("site").alias("domain")).distinct())
    by_url = (captures.where("url is not null").withColumn("domain", F.explode(parent_domains(url_domain(F.col("url")))))
              .join(domains, "domain", "left_semi"))
    gone = stored(by_url.select("record_id", "content_id").union(
        captures.where("url is null").join(names, "site", "left_semi").select("record_id", "content_id")).distinct(), "removed-captures")
    kept = captures.join(gone.select("record_id"), "record_id", "left_anti").select("content_id").distinct()
    contents = stored(gone.where("content_id is not null").select("content_id").distinct()
                      .join(kept, "content_id", "left_anti"), "removed-contents")
    removed = []
    for name, rows, ids in (("capture_records", a.capture_records(), gone.select("record_id")),
                            ("payload_records", a.payload_records(), contents), ("segment_responses", a.responses(), contents)):
        key = rows.columns[0]
        ids = small_side(ids.toDF(key))
        rows.join(ids, key, "left_anti").select(rows.columns).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        removed.append(rows.select(key).join(ids, key, "left_semi").distinct().select(F.lit(name).alias("table_name"), F.col(key).alias("id")))
    return removed[0].union(removed[1]).union(removed[2])


def takedown(spark: SparkSession, folder: str, sites: Sequence[str] | None = None) -> DataFrame:
    """Remove sites, by default those of the watch list, and list what went."""
    a = Archive(spark, folder, sites)
    return run_takedown(spark, folder, a.watch() if sites is None else a.sites(), run_dir(spark, "takedown"))
