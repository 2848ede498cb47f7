"""Semicolon-separated text-line sinks for events and change days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.dates import utc_text
from webstrata.functions.urls import sha256_hex


def event_lines(events: DataFrame) -> DataFrame:
    """``id;title;url;yyyy-MM-ddTHH:mm:ssZ`` per event.

    In the title ``;`` becomes ``,`` and CR or LF a space; in the URL ``;``
    is written ``%3B``.  The id stays the hash of the original title.
    """
    title = F.translate(F.col("title"), ";\r\n", ",  ")
    url = F.replace(F.col("url"), F.lit(";"), F.lit("%3B"))
    return events.select(F.concat_ws(";", "id", title, url, utc_text(F.col("date"))).alias("line"))


def write_event_lines(events: DataFrame, path: str) -> DataFrame:
    """Write the event lines as text files, replacing earlier output."""
    lines = event_lines(events)
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")


def change_lines(timeline: DataFrame) -> DataFrame:
    """``yyyy-MM-dd;True`` per first-seen version, with its URL."""
    return timeline.select(
        "url", F.concat(F.date_format("first_day", "yyyy-MM-dd"), F.lit(";True")).alias("line"))


def write_change_lines(timeline: DataFrame, path: str) -> DataFrame:
    """Write change lines in one folder per watched URL.

    Each folder is named by the SHA-256 of its URL; earlier output under
    ``path`` is replaced.  Returns the lines as read back.
    """
    spark, lines = timeline.sparkSession, change_lines(timeline).withColumn("url_id", sha256_hex(F.col("url")))
    lines.select("url_id", "line").write.mode("overwrite").partitionBy("url_id").text(path)
    # Spark names the folders url_id=<hash>; there is one for each watched URL
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    files = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for entry in files.globStatus(to_path(f"{path}/url_id=*")):
        files.rename(entry.getPath(), to_path(path, entry.getPath().getName().removeprefix("url_id=")))
    written = spark.read.option("recursiveFileLookup", "true").text(path)
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return (written.select(folder.alias("url_id"), F.col("value").alias("line"))
            .join(lines.select("url", "url_id").distinct(), "url_id").select("url", "line"))
