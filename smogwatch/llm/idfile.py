"""Token ids of a corpus in binary files, with document boundaries in Elias-Fano form.

A file holds the ids of its documents end to end, as 16-bit numbers where the vocabulary allows
and 32-bit numbers otherwise. Where documents end is a rising sequence: each value's low bits are
stored as they are, its high bits as gaps in a bit array, which takes about two bits and the low
bits for a document instead of a 64-bit number. Positions of every 256th set bit let `select`
find one document without reading the whole array. Document ids rise too and are kept alike.

    magic | ids | low bits, high bits and samples of the ends | those of the document ids |
    description (JSON) | its length (8 bytes) | magic
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.bpe import encoder
from smogwatch.llm.store import create_file, new_folder, open_file, stored
from smogwatch.llm.words import slices

MAGIC = b"TOKENIDS"
END_OF_TEXT = 2
SAMPLED = 256
READ_IDS = 4 << 20


@dataclass
class EliasFano:
    """A sequence of numbers from 0 that never falls."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        return cls(count, low_bits, low, np.packbits(high, bitorder="little"),
                   places[::SAMPLED].astype(np.uint64))

    def lows(self, start: int, end: int) -> np.ndarray:
        first = start * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-end * self.low_bits // 8)], bitorder="little")
        bits = bits[first % 8:first % 8 + (end - start) * self.low_bits]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(end - start, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value, found from the nearest sampled bit before it."""
        place = int(self.samples[i // SAMPLED])
        byte, left = place // 8, i % SAMPLED + 1
        window = self.high[byte:byte + 64].copy()
        window[0] &= 0xFF << place % 8 & 0xFF
        while (ones := int(np.bitwise_count(window).sum())) < left:
            left, byte = left - ones, byte + len(window)
            window = self.high[byte:byte + 64]
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(window, bitorder="little"))[left - 1])
        return (place - i << self.low_bits) + int(self.lows(i, i + 1)[0])

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (places - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        return high + self.lows(0, self.count)

    def blocks(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.astype("<u8").tobytes()]


class Writer:
    """Writes one file: documents in ascending order of their id, nulls first."""

    def __init__(self, folder: str, vocabulary: int):
        self.kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
        self.path, self.stream = create_file(folder, ".ids")
        self.stream.write(MAGIC)
        self.lengths: list[np.ndarray] = []
        self.doc_ids: list[int] = []
        self.nulls = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.stream.write(ids.astype(self.kind).tobytes())
        self.lengths.append(lengths)
        known = [x for x in doc_ids if x is not None]
        self.nulls += len(doc_ids) - len(known)
        self.doc_ids += known

    def close(self) -> tuple[int, int]:
        """Number of documents and of ids."""
        ends = np.cumsum(np.concatenate(self.lengths))
        least = self.doc_ids[0] if self.doc_ids else 0
        rising = np.array([x - least for x in self.doc_ids], np.uint64)
        about = {"kind": self.kind, "ids": int(ends[-1]), "nulls": self.nulls, "least": least}
        for name, values in (("ends", ends), ("documents", rising)):
            packed = EliasFano.of(values)
            blocks = packed.blocks()
            about[name] = [packed.count, packed.low_bits, *map(len, blocks)]
            for block in blocks:
                self.stream.write(block)
        text = json.dumps(about).encode()
        self.stream.write(text + struct.pack("<q", len(text)) + MAGIC)
        self.stream.close()
        return len(ends), int(ends[-1])


class Reader:
    """Opens one file; only its boundaries are read at once."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        length, magic = struct.unpack("<q8s", self.file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a complete file of token ids")
        about = json.loads(self.file.read_at(length, size - 16 - length))
        self.kind, self.ids, self.nulls, self.least = (about[k] for k in ("kind", "ids", "nulls", "least"))
        self.width = np.dtype(self.kind).itemsize
        at = len(MAGIC) + self.ids * self.width
        packed = []
        for name in ("ends", "documents"):
            count, low_bits, *sizes = about[name]
            blocks = []
            for n in sizes:
                blocks.append(self.file.read_at(n, at) if n else b"")
                at += n
            low, high = (np.frombuffer(b, np.uint8) for b in blocks[:2])
            packed.append(EliasFano(count, low_bits, low, high, np.frombuffer(blocks[2], "<u8")))
        self.ends, self.documents = packed

    def read(self, start: int, end: int) -> np.ndarray:
        data = self.file.read_at((end - start) * self.width, len(MAGIC) + start * self.width) if end > start else b""
        return np.frombuffer(data, self.kind)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the file."""
        return self.read(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + [self.least + x for x in self.documents.values().tolist()]

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All documents in order, a few megabytes at a time: (first document, ids, bounds)."""
        bounds = np.concatenate([[0], self.ends.values().astype(np.int64)])
        low = 0
        while low < self.ends.count:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + READ_IDS, side="right")) - 1)
            yield low, self.read(int(bounds[low]), int(bounds[high])), bounds[low:high + 1] - bounds[low]
            low = high


def write_ids(documents: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Encode whole texts, add `end_id` to each, and write them in ascending order of doc_id.

    documents: doc_id (long) and text; other columns are ignored. Null texts count as empty, null
    doc_ids come first, rows with equal ids are ordered by a hash of their text. Each task writes
    one file for its range of ids. Returns a row for each file: path, number of documents and of
    ids, and `start`, the ids in all files before it. An empty table gives no file.
    """
    folder = new_folder(documents.sparkSession, "token-ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, writer = encoder(tokenizer, decodes=False), None
        for batch in batches:
            for part in slices(batch, "text"):
                writer = writer or Writer(folder, max(own.tokenizer.get_vocab_size(), end_id + 1))
                ids, bounds = own.encode(part.column("text"))[:2]
                writer.add(part.column("doc_id").to_pylist(), np.insert(ids, bounds[1:], end_id),
                           np.diff(bounds) + 1)
        if writer:
            counts = writer.close()
            yield pa.RecordBatch.from_pylist([{
                "place": TaskContext.get().partitionId(), "path": writer.path,
                "n_documents": counts[0], "n_ids": counts[1]}])

    files = stored(
        documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(run, "place long, path string, n_documents long, n_ids long"), "token-id-files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.select("path", "n_documents", "n_ids",
                        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_ids(files: DataFrame) -> DataFrame:
    """Every document of the files that `write_ids` lists, from those files alone.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32, the checksum of its ids as little-endian 32-bit numbers.
    """
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader = Reader(path)
                doc_ids, at = reader.doc_ids(), start
                for first, ids, bounds in reader.runs():
                    wide = memoryview(ids.astype("<u4")).cast("B")
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[first:first + len(bounds) - 1], pa.int64()),
                        pa.array(at + bounds[:-1]), pa.array(np.diff(bounds)),
                        pa.array([zlib.crc32(wide[4 * a:4 * b]) for a, b in zip(
                            bounds.tolist(), bounds[1:].tolist())], pa.int64())], schema.names)
                    at += int(bounds[-1])

    return files.select("path", "start").repartition(
        files.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(run, schema)


def indexed_ids(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write a corpus's ids and read every document back; see `write_ids` and `read_ids`."""
    return read_ids(write_ids(documents, tokenizer))
