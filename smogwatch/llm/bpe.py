"""Encoding whole texts to token ids, and back, with content-defined chunks that are reused.

A text is cut into short chunks at gaps between words. Whether a gap is a cut depends only on the
word before it, through its rolling hash, so equal passages fall into equal chunks wherever they
stand. A task encodes each distinct chunk once and puts texts together from the stored ids.

Cutting must not change the ids. Before a kind of join is first used, its two neighbours are
encoded together and compared with their separate ids; where these disagree, texts aren't cut at
such joins and the neighbours are encoded as one chunk. What remains agrees with encoding the
whole text at once.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.words import Texts, byte_hashes, slices, spread

CHUNK_WORDS = 1
LONG_CHUNK = 64
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARKS = np.array([b < 127 and chr(b).isprintable() and not chr(b).isalnum() and b != 32 for b in range(256)])
#: A worker keeps so many chunks, and a third as many if it keeps their decoded texts too.
KEPT_CHUNKS = 1_500_000


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key for each chunk. Rolling hashes of long chunks can be made to agree, so these have a digest."""
    keys = byte_hashes(data, start, end)
    for i in np.flatnonzero(end - start > LONG_CHUNK):
        keys[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest())
    return keys


class ChunkEncoder:
    """A tokenizer with the chunks that it has met; it forgets them when they are too many.

    chunk_words: mean number of words in a chunk. Short chunks are shared by the most texts.
    decodes: keep each chunk's decoded text too.
    """

    def __init__(self, path: str, chunk_words: int = CHUNK_WORDS, decodes: bool = True):
        self.tokenizer = load_tokenizer(path)
        self.chunk_words = chunk_words
        self.decodes = decodes
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.joins: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.lengths = np.zeros(1024, np.int64)
        self.places = np.zeros(1024, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = self.count = 0
        self.pieces: list[str] = []

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        gc.disable()  # a collection would look through millions of ids and find nothing to free
        try:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        finally:
            gc.enable()

    def agreeing(self, texts: Texts, at: np.ndarray) -> np.ndarray:
        """Which of the cuts at bytes `at` leave the ids as they are."""
        data = texts.data
        following = data[np.minimum(at + 1, len(data) - 1)]
        kinds = (data[at - 1].astype(np.int64) << 16) | (data[at].astype(np.int64) << 8) | following
        codes, found = pd.factorize(kinds)
        example = np.zeros(len(found), np.int64)
        example[codes] = np.arange(len(codes))
        new = [i for i, kind in enumerate(found.tolist()) if kind not in self.joins]
        if new:
            cuts = at[example[new]]
            bounds = np.sort(np.concatenate([at, texts.rows]))
            before = bounds[np.searchsorted(bounds, cuts) - 1]
            after = bounds[np.searchsorted(bounds, cuts, side="right")]
            left, right = ([data[a:b].tobytes().decode() for a, b in zip(x, y)] for x, y in ((before, cuts), (cuts, after)))
            for i, a, b, both in zip(new, self.encode_texts(left), self.encode_texts(right),
                                     self.encode_texts([a + b for a, b in zip(left, right)])):
                self.joins[int(found[i])] = a + b == both
        return np.array([self.joins[kind] for kind in found.tolist()], bool)[codes]

    def cut(self, texts: Texts) -> np.ndarray:
        """Where chunks begin and end: every text's bounds and the cuts inside it."""
        start, end, first = texts.words()
        inner = np.ones(len(start), bool)
        inner[first[1:][np.diff(first) > 0] - 1] = False
        if self.chunk_words > 1:
            inner &= byte_hashes(texts.data, start, end) % np.uint64(self.chunk_words) == 0
        at = end[inner]
        data = texts.data
        if self.chunk_words == 1 and not any(name in data.tobytes() for name in self.special):
            # Marks after a word are chunks too, so the word is the same with and without them.
            marks = np.flatnonzero(MARKS[data[1:]] & LETTERS[data[:-1]]) + 1
            at = np.concatenate([at, marks[~np.isin(marks, texts.rows)]])
        if len(at):
            at = at[self.agreeing(texts, at)]
        bounds = np.sort(np.concatenate([at, texts.rows]))
        return bounds[np.diff(bounds, prepend=-1) > 0]

    def remember(self, texts: list[str]) -> None:
        found = self.encode_texts(texts)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.used + np.cumsum(lengths)
        count, used = self.count + len(found), int(ends[-1])
        while count > len(self.lengths):
            self.lengths, self.places = (np.concatenate([x, np.zeros_like(x)]) for x in (self.lengths, self.places))
        while used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.lengths[self.count:count], self.places[self.count:count] = lengths, ends - lengths
        self.ids[self.used:used] = np.fromiter(chain.from_iterable(found), np.int32, used - self.used)
        self.count, self.used = count, used
        if self.decodes:
            self.pieces += self.tokenizer.decode_batch(found, skip_special_tokens=False)

    def chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all chunks of a column, and where each text's chunks begin."""
        texts = Texts.of(column)
        if self.count > KEPT_CHUNKS // (1 + 2 * self.decodes):
            self.forget()
        bounds = self.cut(texts)
        start, end = bounds[:-1], bounds[1:]
        codes, found = pd.factorize(chunk_keys(texts.data, start, end))
        keys = found.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.slots]
        if new:
            example = np.zeros(len(found), np.int64)
            example[codes] = np.arange(len(codes))
            data = texts.data.tobytes()
            for i, slot in zip(new, range(self.count, self.count + len(new))):
                self.slots[keys[i]] = slot
            self.remember([data[start[i]:end[i]].decode() for i in example[new]])
        slots = np.array([self.slots[key] for key in keys], np.int64)
        return slots[codes] if len(codes) else np.zeros(0, np.int64), np.searchsorted(start, texts.rows)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text's bounds in them, and its chunks and their bounds."""
        slots, first = self.chunks(column)
        lengths = self.lengths[slots]
        ids = self.ids[spread(lengths, self.places[slots])]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[first]
        return ids, bounds, slots, first

    def decode(self, ids: np.ndarray, bounds: np.ndarray, slots: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of the encoded ids. Without a decoder, tokens are joined by spaces, and so are
        the stored pieces of chunks; otherwise a text's ids are decoded together."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode_batch(
                [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])], skip_special_tokens=False)
        full = slots[self.lengths[slots] > 0]
        first = np.concatenate([[0], np.cumsum(self.lengths[slots] > 0)])[first]
        pieces = [self.pieces[slot] for slot in full.tolist()]
        return [" ".join(pieces[a:b]) for a, b in zip(first.tolist(), first[1:].tolist())]


@lru_cache(maxsize=1)
def encoder(path: str, chunk_words: int = CHUNK_WORDS, decodes: bool = True) -> ChunkEncoder:
    """One encoder for each worker process, so later tasks find the chunks of earlier ones."""
    return ChunkEncoder(path, chunk_words, decodes)


def encode_documents(documents: DataFrame, tokenizer: str, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    documents: doc_id and text; other columns are ignored. tokenizer: path of a tokenizer file
    that every executor can read. Special tokens are not added, but their names within a text
    count as such tokens. Returns doc_id, ids (array of int) and decoded for every row; a null or
    empty text has no ids and decodes to an empty text. Repeated rows stay repeated.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer, chunk_words)
        for batch in batches:
            for part in slices(batch, "text"):
                found = own.encode(part.column("text"))
                ids, bounds = found[:2]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                    pa.array(own.decode(*found), pa.string())], schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def encoding_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids in decimal and of its decoded text."""
    return encode_documents(documents, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
