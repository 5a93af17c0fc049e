"""Quality rules for texts: lengths, repetition, and distance from how a language usually looks.

Each text is described by two histograms, of its characters' classes and of the most common words
of all languages in the table. The same histograms summed over all texts of a language that pass
the counting rules are that language's reference; its common words are counted over the same texts.
A text whose histograms lie far from every reference, by Jensen-Shannon distance, is not ordinary
prose: symbol litter, shouting, lists of keywords.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.store import stored
from smogwatch.llm.words import SPACE, Texts, byte_hashes, mixed, slices, span_hashes

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
#: Common words that each language adds, and the texts it needs for a reference: in fewer, the words
#: of their topics pass for common ones.
MOST_COMMON, LEAST_TEXTS = 20, 20
LETTERS, CAPITALS, DIGITS, BLANKS, PUNCTUATION, MARKS, OTHERS = range(7)
#: Distances from which a text is rejected, and the words that a fair comparison needs: the
#: histogram of a few words is rough, more so for common words than for characters.
MOST_CLASS_DISTANCE, LEAST_WORDS_FOR_CLASSES = 0.28, 30
MOST_WORD_DISTANCE, LEAST_WORDS_FOR_COMMON = 0.30, 100

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What a text adds to its language's sums, split among its words or characters.
UNIT = 1 << 30


@dataclass
class References:
    """Shares of each language in `langs`, a row each; the last of common_words is for all other words.

    any_script: character classes of these languages and of the whole table, for texts of other
    languages. Letters of all scripts are one class there."""

    langs: list[str]
    words: np.ndarray
    classes: np.ndarray
    common_words: np.ndarray
    any_script: np.ndarray


@cache
def character_classes() -> np.ndarray:
    """The class of each byte that begins a character; -1 for those inside one."""
    kinds = np.full(256, MARKS, np.int8)
    kinds[ord("a"):ord("z") + 1] = LETTERS
    kinds[ord("A"):ord("Z") + 1] = CAPITALS
    kinds[ord("0"):ord("9") + 1] = DIGITS
    kinds[SPACE] = BLANKS
    kinds[list(b".,;:!?'\"()-")] = PUNCTUATION
    kinds[128:192], kinds[192:] = -1, OTHERS
    return kinds


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and character classes of each text, and the text and hash of each word; see `judge_quality`."""
    texts, count = Texts.of(column), len(column)
    data, rows = texts.data, texts.rows
    start, end, first = texts.words()
    row = np.repeat(np.arange(count), np.diff(first))
    found = {"n_words": np.diff(first)}

    kinds = character_classes()[data]
    found["word_chars"] = texts.per_row((kinds != BLANKS) & (kinds >= 0))
    found["n_symbols"] = texts.per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    found["classes"] = np.stack([texts.per_row(kinds == k) for k in range(7)], axis=1)

    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([rows[:-1], breaks + 1]))
    line_row = np.searchsorted(rows[1:-1], begins, side="right") if count else begins
    # A break that ends a text opens an empty line, which may sort into the next text: it has no word.
    ends = np.append(begins[1:], len(data))
    ends = np.where((ends > begins) & np.isin(ends - 1, breaks), ends - 1, ends)
    words_before = np.searchsorted(start, np.stack([begins, ends]))
    real = words_before[1] > words_before[0]
    begins, ends, line_row = begins[real], ends[real], line_row[real]
    lines = mixed(byte_hashes(data, begins, ends) + mixed(line_row.astype(np.uint64)))
    found["n_dup_lines"] = np.bincount(line_row[pd.Series(lines).duplicated().to_numpy()], minlength=count)

    hashes = byte_hashes(data, start, end)
    window = np.flatnonzero(np.arange(len(start)) + WINDOW_WORDS <= first[row + 1]) if len(start) else row
    keys = mixed(span_hashes(hashes, window, window + WINDOW_WORDS) + mixed(row[window].astype(np.uint64)))
    again = window[pd.Series(keys).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(start) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.subtract.at(edges, again + WINDOW_WORDS, 1)
    found["n_repeat_words"] = np.bincount(row[np.cumsum(edges)[:-1] > 0], minlength=count)

    small = data.copy()
    small[(small >= 65) & (small <= 90)] += 32
    found["word_row"], found["word_hash"] = row, byte_hashes(small, start, end).view(np.int64)
    return found


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """The counting rules: too few words, or too large a share of them in repeated passages."""
    words = found["n_words"]
    return (words < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * words)


def references(documents: DataFrame) -> References:
    """What the texts of each language look like that pass the counting rules.

    Each text counts alike, so a few long ones can't shape a reference. Tasks add up their own
    texts first, and only the sums of common words return.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"))
                lang, names = pd.factorize(np.array(part.column("lang").to_pylist(), object))
                sound = ~base_failed(found)
                good = sound & (lang >= 0)
                row = found["word_row"]
                used = good[row]
                row = row[used]
                words = pd.DataFrame({"lang": lang[row], "bin": found["word_hash"][used], "n": (
                    UNIT // np.maximum(found["n_words"], 1))[row]}).groupby(["lang", "bin"], sort=False).n.sum().reset_index()
                classes = np.rint(shares(found["classes"][good]) * UNIT).astype(np.int64)
                kinds = classes.shape[1]
                sums = [("word", words.lang, words.bin, words.n),
                        ("class", np.repeat(lang[good], kinds), np.tile(np.arange(kinds), len(classes)), classes.ravel()),
                        ("texts", lang[good], np.zeros(len(classes), np.int64), np.ones(len(classes), np.int64)),
                        ("all classes", np.full(kinds, len(names)), np.arange(kinds),
                         np.rint(shares(found["classes"][sound]) * UNIT).astype(np.int64).sum(axis=0))]
                for name, langs, bins, n in sums:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([*names, None], pa.string()).take(pa.array(np.asarray(langs))), pa.array([name] * len(n), pa.string()),
                        pa.array(np.asarray(bins)), pa.array(np.asarray(n))], ["lang", "name", "bin", "n"])

    sums = stored(documents.select("text", "lang").mapInArrow(run, "lang string, name string, bin long, n long").groupBy(
        "lang", "name", "bin").agg(F.sum("n").alias("n")), "reference-sums")
    langs = sorted(r.lang for r in sums.where(f"name = 'texts' AND n >= {LEAST_TEXTS}").select("lang").collect())
    whole = np.zeros((1, 7))
    for row in sums.where("name = 'all classes'").collect():
        whole[0, row.bin] = row.n
    sums = sums.where(F.col("lang").isin(langs))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "bin")
    common = sums.where("name = 'word'").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= MOST_COMMON).select("bin").distinct()
    words = np.sort(np.array([r.bin for r in common.collect()], np.int64))

    def table(name: str, bins: np.ndarray) -> np.ndarray:
        chosen = sums.where(F.col("name") == name).join(F.broadcast(common), "bin") if name == "word" else sums.where(
            F.col("name") == name)
        rows = chosen.select("lang", "bin", "n").toPandas()
        out = np.zeros((len(langs), len(bins)))
        out[pd.Index(langs, dtype=object).get_indexer(rows.lang), np.searchsorted(bins, rows.bin)] = rows.n
        return out

    texts = table("texts", np.zeros(1, np.int64)) * UNIT
    shared = table("word", words) / texts
    classes = table("class", np.arange(7))
    seen = np.vstack([classes, whole[whole.sum(axis=1) > 0]])
    return References(langs, words, shares(classes), np.hstack([shared, 1 - shared.sum(axis=1, keepdims=True)]),
                      shares(one_script(seen)))


def one_script(classes: np.ndarray) -> np.ndarray:
    """Class counts in which letters of other scripts count as letters."""
    return np.hstack([classes[:, :OTHERS] + classes[:, OTHERS:] * (np.arange(OTHERS) == LETTERS), 0 * classes[:, OTHERS:]])


def shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def divergence(row: np.ndarray, bins: np.ndarray, share: np.ndarray, count: int, reference: np.ndarray) -> np.ndarray:
    """The least Jensen-Shannon distance (0 to 1) of each of `count` histograms to any row of `reference`.

    Histograms are given by their shares above zero. A bin that a histogram lacks adds half the
    reference's share, so work follows the bins in use, not all. Without a reference nothing is far.
    """
    def part(p: np.ndarray) -> np.ndarray:
        return p * np.log2(np.where(p > 0, p, 1))

    least = np.full(count, 1.0 if len(reference) else 0.0)
    own = part(share)
    for line in reference:
        q = line[bins]
        apart = (own + part(q) - q) / 2 - part((share + q) / 2)
        apart = line.sum() / 2 + np.bincount(row, apart, minlength=count)
        least = np.minimum(least, np.sqrt(np.clip(apart, 0, 1)))
    return least


def distances(found: dict[str, np.ndarray], known: References, named: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each text is from the nearest reference, by character classes and by common words.

    named: whether the text's language has a reference; the script of others doesn't count."""
    count = len(found["n_words"])

    def class_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
        classes = shares(counts)
        row, kind = np.nonzero(classes)
        return divergence(row, kind, classes[row, kind], len(counts), reference)

    by_class = np.zeros(count)
    by_class[named] = class_distance(found["classes"][named], known.classes)
    by_class[~named] = class_distance(one_script(found["classes"][~named]), known.any_script)
    size = len(known.words)
    place = np.searchsorted(known.words, found["word_hash"])
    place[place == size] = 0
    common = known.words[place] == found["word_hash"] if size else np.zeros(len(place), bool)
    keys, n = np.unique(found["word_row"] * (size + 1) + np.where(common, place, size), return_counts=True)
    row, place = np.divmod(keys, size + 1)
    return by_class, divergence(row, place, n / found["n_words"][row], count, known.common_words)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measure every text and say which to keep.

    documents: text, lang and any other columns that aren't called like those added: n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance, base_failed
    and kept. All rows return. A null or empty text has no words and fails. Texts too short to
    compare are judged by the counting rules alone. All others are compared with every language of
    the table, so prose is accepted where `lang` names another one. Common words tell nothing about a
    language that has fewer than LEAST_TEXTS sound texts, nor about a text without `lang`: these are
    compared by their characters, whatever their script. An empty table gives an empty one.
    """
    known = references(documents)
    langs = pa.array(known.langs, pa.string())
    names = documents.columns
    schema = T.StructType([
        *documents.schema, *(T.StructField(n, T.LongType()) for n in COUNTS),
        *(T.StructField(n, T.DoubleType()) for n in ("class_distance", "word_distance")),
        *(T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = measure(part.column("text"))
                words, failed = found["n_words"], base_failed(found)
                named = pc.is_in(part.column("lang"), langs).to_numpy(zero_copy_only=False)
                classes, common = distances(found, known, named)
                odd = (classes > MOST_CLASS_DISTANCE) & (words >= LEAST_WORDS_FOR_CLASSES)
                odd |= (common > MOST_WORD_DISTANCE) & (words >= LEAST_WORDS_FOR_COMMON) & named
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), *(pa.array(found[n].astype(np.int64)) for n in COUNTS),
                     pa.array(classes), pa.array(common), pa.array(failed), pa.array(~failed & ~odd)], schema.names)

    return documents.mapInArrow(run, schema)


def document_quality(documents: DataFrame) -> DataFrame:
    """doc_id with the measures and verdict of every document of a table."""
    return judge_quality(documents.select("doc_id", "text", "lang")).drop("text", "lang")
