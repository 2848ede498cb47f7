"""Forum threads rebuilt from all captures of their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webstrata.functions.urls import is_forum_thread, url_domain, url_rest


def thread_posts(captures: DataFrame, fragments: DataFrame) -> DataFrame:
    """Every post that any capture of a thread's pages held, deleted ones included.

    A thread's pages are the forum URLs that are equal up to their first ``?`` or
    ``#``, whatever their scheme, port or ``www.``.  Posts are fragments with an
    author, a date and a text; equal ones of a thread are one post.  ``position``
    counts them by time, text and authors.  A post is ``deleted`` if a page that
    still held it when it was last seen was captured again later.

    ``captures`` are those whose page has a usable answer, ``fragments`` come from
    these answers.
    """
    page = F.regexp_replace("url", r"(?s)[?#].*$", "")
    seen = (captures.where(F.col("download_ts").isNotNull() & is_forum_thread(page))
            .groupBy("url", "content_id").agg(F.min("download_ts").alias("first"), F.max("download_ts").alias("last"))
            .withColumn("url_last", F.max("last").over(Window.partitionBy("url")))
            .withColumns({"domain": url_domain(page), "thread": F.concat(url_domain(page), url_rest(page))}))
    posts = (fragments.where((F.size("author") > 0) & (F.size("date") > 0) & F.col("text").isNotNull())
             .select("content_id", F.get("date", F.lit(0)).alias("posted_at"), "author", "text").distinct())
    held = (seen.join(posts, "content_id").groupBy("domain", "thread", "posted_at", "author", "text")
            .agg(F.min("first").alias("first_seen"), F.max(F.struct("last", "url_last")).alias("end")))
    order = Window.partitionBy("thread").orderBy("posted_at", "text", "author")
    return held.select("domain", "thread", F.row_number().over(order).cast("long").alias("position"), "posted_at", "author", "text",
                       "first_seen", F.col("end.last").alias("last_seen"), (F.col("end.url_last") > F.col("end.last")).alias("deleted"))


def author_network(posts: DataFrame) -> DataFrame:
    """Pairs of authors of a domain and the number of threads that both wrote in."""
    wrote = posts.select("domain", "thread", F.explode("author").alias("author")).where("author is not null").distinct()
    other = wrote.select("thread", F.col("author").alias("author_b"))
    return (wrote.withColumnRenamed("author", "author_a").join(other, "thread").where("author_a < author_b")
            .groupBy("domain", "author_a", "author_b").agg(F.count("*").alias("n_threads")))
