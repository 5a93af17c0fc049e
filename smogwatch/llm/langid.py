"""Language of a text from averaged embeddings of hashed subwords and a linear softmax.

Every run of three and of four bytes of a lower-case text is a subword; its hash picks one of
65,536 embeddings. A text's embedding is their mean, and a linear layer turns it into a
probability for each language. Training takes a bounded sample of labelled texts, by stochastic
gradient descent in numpy. As the layer is linear, embeddings and layer are then multiplied into
one table, so a prediction only averages rows of that table over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.words import Texts, slices

UNKNOWN = "und"
BUCKETS = 1 << 16
SAMPLE_ROWS = 4000
LANGUAGE_ROWS = 1000
SALTS = 64
DIMENSIONS = 16
WINDOW = 256
PASSAGE = 20 * WINDOW
BATCH = 64
EPOCHS = 12
CALIBRATION_SHARE = 0.2
#: A prediction is confident if texts with such a score were right this often in calibration.
PRECISION = 0.99


def folded_bytes() -> np.ndarray:
    """Capitals as small letters; all else below 128 that isn't a letter as a space."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[[b for b in range(128) if not 97 <= table[b] <= 122]] = 32
    return table


FOLDED = folded_bytes()


def subwords(data: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """(2, n) buckets: the subwords of three and of four bytes that begin at each byte.

    ends: where texts end in the data, without empty ones. Behind a text's last byte there are only
    spaces, whatever text comes next.
    """
    small = np.concatenate([FOLDED[data], np.full(3, 32, np.uint32)])
    four = small[:-3] | small[1:-2] << np.uint32(8) | small[2:-1] << np.uint32(16) | small[3:] << np.uint32(24)
    if ends is not None:
        sizes = np.diff(ends, prepend=0)
        for left in (1, 2, 3):
            at = ends[sizes >= left] - left
            inside = np.uint32((1 << 8 * left) - 1)
            four[at] = (four[at] & inside) | (np.uint32(0x20202020) & ~inside)
    three = four & np.uint32(0xFFFFFF)
    return np.stack([(three * np.uint32(2654435761)) >> np.uint32(16),
                     (four * np.uint32(2246822519)) >> np.uint32(16)])


@dataclass
class Model:
    """languages, the score of each bucket for each of them, and the least confident score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least_score: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """A row for each text; the whole text counts."""
        texts = Texts.of(column)
        sizes = np.diff(texts.rows)
        scores = np.zeros((len(column), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            table = self.table.T.copy()
            three, four = subwords(texts.data, texts.rows[1:][full])
            for k, weights in enumerate(table):
                scores[full, k] = np.add.reduceat(weights[three] + weights[four], texts.rows[:-1][full])
        scores = scores / np.maximum(2 * sizes, 1)[:, None] + self.bias
        return softmax(scores)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def labelled_sample(documents: DataFrame, usable: Column, rows: int) -> list[tuple[str, str]]:
    """At most about `rows` labelled texts, the same in every run, spread evenly over the languages.

    Each language brings its texts of the least row hashes, LANGUAGE_ROWS at most, and languages take
    turns until there are enough. Only hashes are ranked, a language's first in SALTS parts and then the
    least of these together. Texts are read once the greatest hash to take is known for each language.
    """
    # Ids are the only column that tells rows with equal texts apart.
    ranked = documents.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "text", "lang", F.xxhash64("doc_id").alias("rank"))

    def least(hashes: DataFrame, *keys: str | Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("rank"))
        return hashes.withColumn("place", place).where(F.col("place") <= LANGUAGE_ROWS)

    parts = least(ranked.select("lang", "rank"), "lang", F.pmod("rank", F.lit(SALTS)))
    chosen = least(parts, "lang").orderBy("place", "rank").limit(rows)
    greatest = chosen.groupBy("lang").agg(F.max("rank").alias("greatest"))
    # Training takes windows of texts, so a very long text brings a passage from anywhere in it.
    start = F.pmod("rank", F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1) + 1
    return [tuple(r) for r in ranked.join(F.broadcast(greatest), "lang").where("rank <= greatest").orderBy(
        "rank", "lang").limit(rows).select(F.substring("text", start.cast("int"), F.lit(PASSAGE)), "lang").collect()]


def train(sample: list[tuple[str, str]], seed: int = 7) -> Model | None:
    """Fit the model on (text, language) pairs; None if there are none."""
    languages = sorted({lang for _, lang in sample})
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    buckets = [subwords(np.frombuffer(text.encode(), np.uint8)) for text, _ in sample]
    labels = np.array([languages.index(lang) for _, lang in sample])
    order = rng.permutation(len(sample))
    held = order[:int(len(order) * CALIBRATION_SHARE)]
    fitted = order[len(held):]
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = max(1, EPOCHS * len(fitted) // BATCH)
    for step in range(steps):
        rate = 1 - step / steps
        rows = rng.choice(fitted, BATCH)
        picked = [b[:, int(rng.integers(max(1, b.shape[1] - WINDOW))):][:, :WINDOW].ravel()
                  for b in (buckets[r] for r in rows)]
        sizes = np.array([len(p) for p in picked])
        flat, owner = np.concatenate(picked), np.repeat(np.arange(BATCH), sizes)
        mean = np.add.reduceat(embeddings[flat], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
        error = softmax(mean @ layer + bias)
        error[np.arange(BATCH), labels[rows]] -= 1
        change = (error @ layer.T) / sizes[:, None]
        layer -= rate * 2 * mean.T @ error / BATCH
        bias -= rate * 0.1 * error.mean(axis=0)
        np.subtract.at(embeddings, flat, rate * 20 * change[owner] / BATCH * 16)
    model = Model(languages, (embeddings @ layer).astype(np.float32), bias, 0.0)
    if len(held):
        calibrate(model, [sample[i][0] for i in held], labels[held])
    return model


def calibrate(model: Model, texts: list[str], labels: np.ndarray) -> None:
    """Scale scores so that they match how often they are right, and set the least confident one.

    Both come from texts that training didn't see.
    """
    scores = np.log(np.maximum(model.probabilities(pa.array(texts)), 1e-30))
    def loss(scale: float) -> float:
        return -np.log(np.maximum(softmax(scores * scale)[np.arange(len(labels)), labels], 1e-12)).mean()

    scale = min(np.geomspace(0.25, 16, 25), key=loss)
    model.table, model.bias = model.table * np.float32(scale), model.bias * scale
    chances = softmax(scores * scale)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels
    order = np.argsort(-best)
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    model.least_score = float(best[order[good[-1]]]) if len(good) else 1.0


def predict_language(documents: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict the language of every whole text with a model fitted to some labelled ones.

    documents: doc_id, text and lang; other columns are ignored. usable: which rows may be learnt
    from; of these, at most `rows` with a language are taken, and at most LANGUAGE_ROWS of each. Returns doc_id, lang_pred, score (the
    calibrated probability) and confident for every row. A null text or one without any letter is
    `und` with score 0; so are all texts if nothing can be learnt.
    """
    model = train(labelled_sample(documents, usable, rows))
    schema = T.StructType([documents.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("confident", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                if model is None:
                    known[:] = False
                    chances = np.zeros((len(part), 1))
                else:
                    chances = model.probabilities(text)
                best = chances.argmax(axis=1)
                score = np.where(known, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]),
                    pa.array(score), pa.array(known & (score >= (model.least_score if model else 1)))],
                    schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Predict every text's language, learning from three quarters of the ids and marking the rest."""
    def held() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))

    return predict_language(documents, ~held()).select(
        "doc_id", held().alias("held_out"), "lang_pred", "score", "confident")
