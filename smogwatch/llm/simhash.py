"""Near-duplicate documents by SimHash, found by hashing the surroundings of each fingerprint.

Two fingerprints that differ in at most three bits have a value between them: one bit away from
one of them (or equal to it) and two bits away from the other at most. Every distinct fingerprint
emits such values around it, the values are brought together, and those that meet are linked.
A value gathers at most the fingerprints around it, a number fixed by the method, so no group of
copies, however large, meets in one place, and a group is linked through one member instead of
pair by pair.

What is emitted follows from two observations. Fingerprints one or three bits apart differ in the
parity of their set bits, so only those with even parity need to reach two bits far. And of
three differing bits two lie in the same half of the fingerprint, so both far bits may be taken
from one half: 992 values instead of 2,016.

Most texts have no near copy, and values around their fingerprints would travel for nothing. So
only fingerprints emit that agree with another one in three of six blocks of bits: any three
differing bits leave three blocks untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.components import connected_components, local_stars
from smogwatch.llm.store import stored
from smogwatch.llm.words import Texts, mixed, slices, spread

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
FLIPS = np.concatenate([
    np.zeros(1, np.uint64), BITS,
    np.array([BITS[i] | BITS[j] for half in (range(32), range(32, 64))
              for i, j in combinations(half, 2)], np.uint64)])
NEAR = 1 + len(BITS)  # the first flips: none and single bits
BLOCKS = np.array([block.sum() for block in np.array_split(BITS, 2 * MOST_BITS)], np.uint64)
PART_VALUES = 1_000_000  # a task may get several parts, and holds them all at once
EMITTING = 1024  # fingerprints whose surroundings are held together


def text_fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text, as unsigned 64-bit numbers."""
    texts = Texts.of(column)
    start, end, first = texts.words()
    prints = np.zeros(len(column), np.uint64)
    if not len(start):
        return prints
    length = end - start
    joined = texts.data[np.minimum(spread(length + 1, start), len(texts.data) - 1)]
    place = np.cumsum(length + 1) - length - 1
    joined[place + length] = 32
    joined[(joined >= 65) & (joined <= 90)] += 32
    row = np.repeat(np.arange(len(column)), np.diff(first))
    last = first[row + 1] - 1
    word = np.arange(len(start))
    whole = (word + shingle - 1 <= last) | (word == first[row])
    word, until = word[whole], np.minimum(word + shingle - 1, last)[whole]
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], HASH_SEED) for a, b in zip(
        place[word].tolist(), (place + length)[until].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    edges = np.searchsorted(word, first)
    for r in np.flatnonzero(np.diff(edges)):
        low, high = edges[r], edges[r + 1]
        ones = bits[low:high].sum(axis=0, dtype=np.int64)
        prints[r] = np.packbits(2 * ones > high - low, bitorder="little").view(np.uint64)[0]
    return prints


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a long) for every row; see `near_duplicates`."""
    schema = documents.select("doc_id").withColumn("fingerprint", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = text_fingerprints(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(prints.view(np.int64))],
                    ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def with_shared_blocks(prints: DataFrame) -> DataFrame:
    """Those of the distinct fingerprints that may have another one at most three bits away.

    They agree with another one in half of the blocks. Each fingerprint is compared by every choice
    of blocks, as a row of its own; rows that agree are counted, never paired. One with two blocks
    of zeros agrees with itself and stays, which only costs its values.
    """
    masks = np.array([sum(chosen) for chosen in combinations(BLOCKS, MOST_BITS)], np.uint64).view(np.int64)
    rows = prints.select("fingerprint", F.explode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks.tolist()])).alias("shared"))
    return rows.withColumn("alike", F.count("*").over(Window.partitionBy("shared"))).where(
        "alike > 1").select("fingerprint").distinct()


def surroundings(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All values that the fingerprints emit, and which of FLIPS leads to each."""
    odd = (np.bitwise_count(prints) & 1).astype(bool)
    near = np.arange(1, NEAR, dtype=np.uint16)
    everything = np.arange(len(FLIPS), dtype=np.uint16)
    values = [np.bitwise_xor.outer(prints[odd], FLIPS[near]).ravel(),
              np.bitwise_xor.outer(prints[~odd], FLIPS).ravel()]
    flips = [np.tile(near, odd.sum()), np.tile(everything, (~odd).sum())]
    return np.concatenate(values), np.concatenate(flips)


def links_at_shared_values(values: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints linked through a value that both emitted, each pair verified.

    A value links its fingerprints only if one of them is at most one bit away. That one becomes
    the centre and all others are linked to it.
    """
    order = np.argsort(values)
    values, flips = values[order], flips[order]
    same = values[1:] == values[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    values, flips = values[shared], flips[shared]
    order = np.lexsort((flips, values))
    values, flips = values[order], flips[order]
    prints = values ^ FLIPS[flips]
    opens = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    centre = np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(values) else np.zeros(0, int)
    apart = np.bitwise_count(prints ^ prints[centre])
    linked = (flips[centre] < NEAR) & (apart > 0) & (apart <= MOST_BITS)
    return prints[centre][linked], prints[linked]


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most three bits apart, not every pair.

    `prints` holds distinct fingerprints. Emitted values travel in packets, one for each part of
    the value space and batch; a part is sized to some fifty megabytes of a task's memory.
    """
    prints = stored(with_shared_blocks(prints), "shared-blocks")
    parts = max(1, -(-prints.count() * len(FLIPS) // 2 // PART_VALUES))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy().view(np.uint64)
            for low in range(0, len(column), EMITTING):
                values, flips = surroundings(column[low:low + EMITTING])
                part = (mixed(values) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                values, flips = values[order], flips[order]
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(full),
                    pa.array([values[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()),
                    pa.array([flips[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()),
                ], ["part", "emitted", "flips"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(packets: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
            a, b = links_at_shared_values(
                np.frombuffer(b"".join(x for x, _ in packets), np.uint64),
                np.frombuffer(b"".join(x for _, x in packets), np.uint16))
            a, b = local_stars(a.view(np.int64), b.view(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        part, packets = None, []
        for batch in batches:
            for now, values, flips in zip(*(c.to_pylist() for c in batch.columns)):
                if now != part and packets:
                    yield links(packets)
                    packets = []
                part = now
                packets.append((values, flips))
        if packets:
            yield links(packets)

    # What a fingerprint emits is hundreds of times its own size, so few of them keep a task busy.
    return (prints.repartition(parts, "fingerprint")
            .mapInArrow(emit, "part long, emitted binary, flips binary")
            .repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(meet, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to.

    documents: doc_id (long) and text; other columns are ignored. A text's fingerprint has a bit
    set where more than half of its shingles' hashes have it. Shingles are runs of `shingle` words
    in lower case (A-Z only), repeats included; a shorter text is one shingle. Documents are
    linked at three differing bits or fewer; a group is what links reach.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the least doc_id of the
    group, for every row. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Repeated rows stay repeated. A null doc_id takes part but never names a group,
    unless the group has no other. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    grouped = distinct.join(
        connected_components(linked_fingerprints(distinct.select("fingerprint"))),
        F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    grouped = stored(grouped, "grouped")
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
