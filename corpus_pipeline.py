"""From raw documents to token ids: the stages that a training corpus passes through.

Each stage takes (spark, docs, data_dir) and returns a table that is stored and read back before the
next one. All but the last return documents in the columns of COLUMNS; other columns are left out.
An empty table passes through all stages and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import bpe, mixing, quality, simhash, surrogates
from smogwatch.llm.queries import table, word_tokenizer
from smogwatch.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    return quality.judge_quality(docs.select(COLUMNS)).where("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the least id, then the least text hash.

    Different texts that share an id count as different documents. Documents without an id come last.
    """
    row = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    docs = docs.select(*COLUMNS, row.alias("_row"))
    first = simhash.near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text")).where(
        "doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(first, "_row").dropDuplicates(["_row"]).select(COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data; n_chars follows the new text."""
    hidden = surrogates.replace_personal_data(docs.select(COLUMNS), surrogates.session_key(spark))
    return hidden.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document returns as often as the mix takes it, twice at most. One that the mix takes in part
    counts as taken from one half on. Documents without words have no place in a mix.
    """
    sized = docs.select(*COLUMNS, mixing.word_count("text").alias("size"))
    copies = F.when(F.col("size") > 0, F.expr("(2 * taken + size) div (2 * size)")).otherwise(0)
    return mixing.mix_sources(sized).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the digest of the text that they decode to."""
    return bpe.encode_documents(docs, word_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_prose),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
