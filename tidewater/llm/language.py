"""Language of a text by averaged embeddings of hashed subwords.

A text's words are cut into runs of two to four bytes. Each run is hashed to one of
``BUCKETS`` learned vectors; their mean, put through a linear softmax, gives a probability
for each language. Vectors and weights are trained together by stochastic gradient descent
on a bounded sample of labelled rows, then broadcast. Part of the sample is kept out of the
training: on it the probabilities are calibrated, and the score is chosen below which a
prediction is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.shingles import text_blocks
from tidewater.llm.stored import stored

SAMPLE_ROWS = 1000  # expected rows to learn from for each language; bounds what is collected
BITS, DIMENSIONS = 15, 16
BUCKETS = 1 << BITS
SIZES = (2, 3, 4)  # bytes of a subword
EPOCHS, BATCH, RATE = 5, 64, 1.0
STEPS = 300  # at least, when there are few rows
SHORT_BYTES = 40  # of the second training row that each text gives, so that short texts are learned too
BLOCK = 1 << 18  # bytes of text whose vectors are in memory at once
PRECISION = 0.99  # wanted among the predictions that count as reliable
NO_LETTERS = "und"

#: Bytes as subwords see them: letters in lower case, everything else in ASCII a space.
_LETTER = np.full(256, ord(" "), np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subwords(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of a run of texts, and where each text's begin (with the end).

    Every text is read as if it stood between two spaces; a subword has spaces at its ends only.
    """
    begin = starts + 2 * np.arange(len(starts))
    padded = np.full(begin[-1] + max(SIZES), ord(" "), np.uint8)
    padded[np.arange(len(data)) + np.repeat(2 * np.arange(len(starts) - 1) + 1, np.diff(starts))] = _LETTER[data]
    space, n = padded == ord(" "), begin[-1]
    code, inside = padded[:n].astype(np.uint32), np.ones(n, np.bool_)
    codes, wanted = np.empty((n, len(SIZES)), np.int32), np.empty((n, len(SIZES)), np.bool_)
    for i, size in enumerate(SIZES):
        code = code << np.uint32(8) | padded[size - 1:size - 1 + n]
        codes[:, i] = code * np.uint32(0x9E3779B1 + 2 * size) >> np.uint32(32 - BITS)
        inside = inside & ~space[size - 2:size - 2 + n] if i else inside
        wanted[:, i] = inside if i else ~(space[:n] & space[1:1 + n])
    return codes[wanted], np.concatenate([[0], np.cumsum(wanted.sum(1))])[begin]


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    """Vectors of the buckets, weights of the languages, and what calibration found."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0  # factor of the logits, so that scores are right as often as they say
    reliable: float = 0.0

    def logits(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row for each text of a run; zero where there are no subwords."""
        codes, at = subwords(data, starts)
        n = np.diff(at)
        some, out = n > 0, np.zeros((len(n), len(self.languages)))
        if some.any():
            for i, logit in enumerate((self.vectors @ self.weights).T.copy()):  # the mean's logit is the mean of the logits
                out[some, i] = np.add.reduceat(logit[codes], at[:-1][some], dtype=np.float64) / n[some]
        return out


def train(rows: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit a model to ``rows`` of buckets and their shares of a text, by stochastic gradient descent."""
    random = np.random.Generator(np.random.PCG64(11))
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    epochs = max(EPOCHS, STEPS * BATCH // max(1, len(rows)))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        order = random.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            batch = order[at:at + BATCH]
            used, place = np.unique(np.concatenate([rows[i][0] for i in batch]), return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            mean_of = np.zeros((len(batch), len(used)), np.float32)
            mean_of[owner, place] = np.concatenate([rows[i][1] for i in batch])
            means = mean_of @ vectors[used]
            error = _softmax(means @ weights)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            steps = mean_of.T @ (error @ weights.T), means.T @ error
            most = max(1.0, *(np.linalg.norm(s) for s in steps))  # no step is longer than the rate
            vectors[used] -= rate / most * steps[0]
            weights -= rate / most * steps[1]
    return LanguageModel(languages, vectors, weights)


def calibrate(model: LanguageModel, logits: np.ndarray, wanted: np.ndarray) -> None:
    """Set the model's sharpness and least reliable score from rows that it was not trained on."""
    if not len(wanted):
        return
    factors = np.geomspace(0.1, 10, 41)
    loss = [-np.log(np.maximum(_softmax(logits * f)[np.arange(len(wanted)), wanted], 1e-12)).mean() for f in factors]
    model.sharpness = float(factors[np.argmin(loss)])
    scores = _softmax(logits * model.sharpness)
    best = scores.max(1)
    order = np.argsort(-best)
    right = np.cumsum(scores.argmax(1)[order] == wanted[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= PRECISION)
    model.reliable = float(best[order[good[-1]]]) if len(good) else 1.0


def _training_rows(docs: DataFrame) -> DataFrame:
    """``at, share, lang, held`` for each whole text of ``docs(text, lang, pick)``, and for a short part of it."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(0), BLOCK):
                pick = batch.column(2).slice(first, len(starts) - 1).to_numpy()
                length = np.diff(starts)
                begin = starts[:-1] + pick % np.maximum(length - SHORT_BYTES, 1)
                short = [data[a:min(a + SHORT_BYTES, b)] for a, b in zip(begin, starts[1:])]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in short])])
                for part, offsets in ((data, starts), (np.concatenate([data[:0], *short]), ends)):
                    codes, at = subwords(part, offsets)
                    counts = [np.unique(codes[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c.astype("<i4").tobytes() for c, _ in counts]),
                         pa.array([(n / max(1, n.sum())).astype("<f4").tobytes() for _, n in counts]),
                         batch.column(1).slice(first, len(counts)), pa.array(pick % 5 == 0)], names=["at", "share", "lang", "held"])

    return docs.mapInArrow(extract, "at binary, share binary, lang string, held boolean")


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model of the languages in ``labelled(doc_id, text, lang)``, or None if there are none.

    About ``sample_rows`` texts of each language are used, chosen by a hash of the id. A fifth of
    them is kept for calibration.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("n")), "language")
    pick = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("pick")
    few = F.col("pick") < F.lit(float(1 << 63)) * F.lit(sample_rows) / F.col("n")
    chosen = labelled.select("*", pick).join(F.broadcast(counts), "lang").where(few).select("text", "lang", "pick")
    found = _training_rows(chosen).toPandas().sort_values(["lang", "at", "share"])
    found = found[found["at"].str.len() > 0]
    if found.empty:
        return None
    languages = sorted(found["lang"].unique(), key=str.encode)
    wanted = found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    rows = [(np.frombuffer(a, "<i4"), np.frombuffer(s, "<f4")) for a, s in zip(found["at"], found["share"])]
    held = found["held"].to_numpy()
    seen = np.flatnonzero(~held) if not held.all() else np.arange(len(held))
    model = train([rows[i] for i in seen], wanted[seen], languages)
    means = np.array([s @ model.vectors[a] for a, s in rows])[held].reshape(-1, DIMENSIONS)
    calibrate(model, means @ model.weights, wanted[held])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id, lang_pred, score, reliable``: the likeliest language, its calibrated probability,
    and whether predictions with such a score are right often enough. A text that is null or has no
    letter, and every text if there is no model, gets ``und``, 0 and false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = StructType([docs.schema["doc_id"]]).add("lang_pred", "string").add("score", "double").add("reliable", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*(model.languages if model else []), NO_LETTERS])
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(1), BLOCK):
                known = batch.column(2).slice(first, len(starts) - 1).to_numpy(zero_copy_only=False) & (model is not None)
                best, score, least = np.full(len(known), len(names) - 1), np.zeros(len(known)), 0.0
                if known.any():
                    p, least = _softmax(model.logits(data, starts) * model.sharpness), model.reliable
                    best[known], score[known] = p.argmax(1)[known], p.max(1)[known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(known)), names.take(pa.array(best)), pa.array(score),
                     pa.array(known & (score >= least))], names=result.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(predict, result)
