"""The corpus operators applied to whole tables of a data folder.

Each function takes the session and the folder and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.llm import (benchmark_overlap, curve_search, language, main_text, mixing, nearest, pseudo_likelihood,
                            quality, simhash, token_alignment, token_counts)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, n: int) -> Column:
    """Number of the fold (0 to ``n`` - 1) that a key belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.fit_language_model(docs.where(fold("doc_id", 4) != 2))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(fold("doc_id", 5) != 0)
    model = quality.fit_quality_model(docs, labels)
    return (quality.score_quality(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate component."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def documents_with_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the span and edits of what was found."""
    return benchmark_overlap.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by inner product of whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("embedding"))
    found = nearest.top_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Masked language model score of every document, by a network trained on all of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counts = pseudo_likelihood.word_counts(docs)
    frequent = pseudo_likelihood.most_frequent(counts)
    scored = pseudo_likelihood.score_documents(docs, pseudo_likelihood.fit_network(docs, frequent), frequent, counts=counts, keep=["doc_id"])
    return scored.select("doc_id", "n_words", "log_likelihood",
                         (F.col("log_likelihood") / F.greatest("n_words", F.lit(1))).alias("per_word"))


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    """Content of a tokenizer's file in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_line_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    lines = F.split("text", r"(?<=\n)")
    counted = table(spark, folder, "documents").select("doc_id", token_counts.part_token_counts(lines, ranks).alias("line_tokens"))
    total = F.aggregate("line_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("doc_id", F.coalesce(total, F.lit(0)).alias("n_tokens"), "line_tokens")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in training order, with the sources at evened-out weights."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_words")), F.col("n_words"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    return token_alignment.align_tokenizers(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), tokenizer_file("piece_bpe_32k.model", tokenizers))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten embeddings nearest to every hundredth one, by Euclidean distance."""
    return curve_search.near_neighbours(table(spark, folder, "embeddings"), 10, F.col("vec_id") % 100 == 0)
