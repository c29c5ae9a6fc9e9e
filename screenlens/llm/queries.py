"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.llm import (
    bpe,
    collocations,
    decontaminate,
    filter_audit,
    line_dedup,
    minhash,
    neighbours,
    quality,
    substring_dedup,
    token_archive,
    url_filter,
    warc,
)
from screenlens.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and line-first verdict of every document."""
    return quality.document_quality(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are boilerplate at its source."""
    return line_dedup.line_report(table(spark, data_dir, "documents"))


def token_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's ids lie in a compressed archive, with their checksum, read back from it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_archive.archive_documents(spark, table(spark, data_dir, "documents"), path)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of the text decoded from it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoding_digests(table(spark, data_dir, "documents"), path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record read back from seekable web archives."""
    return warc.archive_pages(spark, table(spark, data_dir, "pages"), "2024-01-01T00:00:00Z")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    left = substring_dedup.drop_repeated_strings(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of two or three words in every language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes, by language, in every order of the filters."""
    docs, failing = filter_audit.text_failures(table(spark, data_dir, "documents"))
    return filter_audit.audit(docs, failing, table(spark, data_dir, "labels"))
