"""Answers of an incremental recrawl, matched with the copies that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webstrata.functions.dates import iso_instant
from webstrata.operators.broadcast import small_side


def header(headers: Column, name: str) -> Column:
    """First non-null value of a header, whatever the case of its name."""
    own = F.filter(headers, lambda h: (F.lower(h["name"]) == name) & h["value"].isNotNull())
    return F.get(own, F.lit(0))["value"]


def confirmed_contents(answers: DataFrame, captures: DataFrame) -> DataFrame:
    """Content of every full (200) and "not modified" (304) answer with a valid time.

    A 304 answer confirms an earlier copy of the same URL: with an ``ETag`` the
    latest 200 answer of that tag (weak or not), without one the latest 200 answer
    or capture.  At one time an answer counts as later than a capture, and a larger
    id as later than a smaller one.  ``content_id`` is null if there is no such copy
    or its content is unknown.

    Answers and copies are put in one order for each URL and tag, so each answer
    finds its copy in a single pass.
    """
    content, tag = F.nullif("content", F.lit("")), F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "")
    rows = answers.where(F.col("status").isin(200, 304)).select(
        "answer_id", "url", "status", iso_instant(F.col("date")).alias("download_ts"), content.alias("content_id"), tag.alias("tag"))
    rows = rows.where(F.col("download_ts").isNotNull())
    full, asks = rows.where("status = 200"), rows.where("status = 304")
    # what comes first at one time: questions, which only see earlier copies, then captures, then answers
    event = ["url", "tag", "download_ts", "kind", "answer_id", "record_id", "copy"]
    none = F.lit(None).cast("string")
    any_tag = F.struct(F.lit(True).alias("any"), none.alias("tag"))
    own_tag = F.struct(F.lit(False).alias("any"), F.col("tag").alias("tag"))
    copy = F.struct(F.col("content_id").alias("content_id"))
    copies = full.select("url", F.explode(F.when(F.col("tag").isNull(), F.array(any_tag)).otherwise(F.array(any_tag, own_tag))).alias("tag"),
                         "download_ts", F.lit(2).alias("kind"), "answer_id", none.alias("record_id"), copy.alias("copy"))
    asked = small_side(asks.where("tag is null").select("url").distinct())
    stored = (captures.where("download_ts is not null").join(asked, "url", "left_semi")
              .select("url", any_tag.alias("tag"), "download_ts", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("answer_id"), "record_id", copy.alias("copy")))
    questions = asks.select("url", F.when(F.col("tag").isNull(), any_tag).otherwise(own_tag).alias("tag"), "download_ts", F.lit(0).alias("kind"),
                            "answer_id", none.alias("record_id"), F.lit(None).cast("struct<content_id:string>").alias("copy"))
    order = Window.partitionBy("url", "tag").orderBy("download_ts", "kind", "answer_id", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (copies.union(stored).union(questions).select(*event, F.last("copy", ignorenulls=True).over(order).alias("latest"))
             .where("kind = 0").select("answer_id", "url", "download_ts", F.col("latest.content_id").alias("content_id")))
    return full.select("answer_id", "url", "download_ts", "content_id").union(found)
