"""The operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from smogwatch.llm import (
    bpe,
    centroids,
    idfile,
    langid,
    mixing,
    neighbours,
    quality,
    simhash,
    surrogates,
    tokencounts,
    urlfilter,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mix_documents(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return warc.archived_payloads(table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpe.encoding_digests(table(spark, data_dir, "documents"), word_tokenizer())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.nearest_of_twentieth(table(spark, data_dir, "embeddings"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogates.private_texts(table(spark, data_dir, "documents"), surrogates.session_key(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return urlfilter.judge_urls(table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.document_quality(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return idfile.indexed_ids(table(spark, data_dir, "documents"), word_tokenizer())


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return langid.held_out_languages(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """cache: a folder whose counts this run reads and adds to; without one it starts afresh."""
    return tokencounts.count_tokens(table(spark, data_dir, "documents"), word_tokenizer(), cache)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
