"""Token counts of whole texts, with a cache of counts that later runs share.

A count depends on a text and on a tokenizer, so the cache is keyed by a digest of each. A run
joins the digests of its texts to the stored counts, encodes one text for each digest that has
none, and appends what it found. Copies are encoded once, and a text that an earlier run met
isn't encoded at all. A new tokenizer file, or another version of its library, has another digest
and begins with no counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import bpe
from smogwatch.llm.store import new_folder, stored
from smogwatch.llm.words import slices
from smogwatch.sources.tables import is_directory

#: Texts above so many tokens are flagged.
TOKEN_LIMIT = 2048
SPACE = " \t\n\x0b\x0c\r"
COUNTS = "content string, n_tokens long"


@lru_cache(maxsize=1)
def token_counter(path: str) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of a column of texts: a SentencePiece `.model`, or a tokenizers `.json`."""
    if not path.endswith(".model"):
        encoder = bpe.encoder(path, decodes=False)
        return lambda texts: np.diff(encoder.encode(texts)[1])
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    return lambda texts: np.fromiter(map(len, pieces.encode(texts.to_pylist(), num_threads=1)), np.int64, len(texts))


def tokenizer_digest(path: str) -> str:
    """Digest of everything but the text that a count depends on."""
    if path.endswith(".model"):
        import sentencepiece as library
    else:
        import tokenizers as library
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + file.read()).hexdigest()


def folds_space(path: str) -> bool:
    """Whether the tokenizer itself turns every run of white space into one space."""
    if path.endswith(".model"):
        return False
    tokenizer = bpe.load_tokenizer(path)
    added = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return (tokenizer.normalizer is not None and not set(added) & set(SPACE)
            and all(tokenizer.normalizer.normalize_str(f"a{x}{y}b") == "a b" for x in SPACE for y in SPACE))


def content_digest(text: Column, folded: bool) -> Column:
    """SHA-256 of a text, in which differences that the tokenizer doesn't see are levelled."""
    return F.sha2(F.regexp_replace(text, f"[{SPACE}]+", " ") if folded else text, 256)


def cached_counts(spark: SparkSession, cache: str) -> DataFrame:
    """One count for each digest, even if runs at the same time stored one twice."""
    if not is_directory(spark, cache):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(cache).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer: str, cache: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    documents: doc_id and text; other columns are ignored. tokenizer: path of a file that every
    executor can read. No begin, end or other special tokens are added; their names within a text
    count as the library takes them. cache: folder that keeps counts from run to run; without one
    the run starts with none and keeps its own in the session's shared folder.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows stay repeated, rows without an id
    are counted like others, and an empty table gives an empty one. Texts are never cut.
    """
    spark = documents.sparkSession
    cache = f"{cache or new_folder(spark, 'token-counts')}/{tokenizer_digest(tokenizer)}"
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), content_digest(text, folds_space(tokenizer)).alias("content"))
    different = texts.groupBy("content").agg(F.first("text").alias("text"))
    joined = different.join(cached_counts(spark, cache), "content", "left").select(
        "content", "n_tokens", F.when(F.col("n_tokens").isNull(), F.col("text")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                known = part.column("n_tokens")
                counts = pc.coalesce(known, pa.array(count(part.column("text")), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), counts, pc.is_null(known)], ["content", "n_tokens", "missed"])

    counted = stored(joined.mapInArrow(run, f"{COUNTS}, missed boolean"), "counted-texts")
    counted.where("missed").select("content", "n_tokens").write.mode("append").parquet(cache)
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").join(
        counted, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
