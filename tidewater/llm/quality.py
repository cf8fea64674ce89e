"""Text quality by votes of the nearest labelled documents.

A document becomes a vector of its words and of their shapes (kinds of the first,
second and last character, and whether the word repeats the one before), reduced by
latent semantic analysis: the leading singular directions of a labelled sample.
The sample's vectors are broadcast; every document is compared with all of them by
exact cosine products, a block at a time, and its most similar neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.shingles import mix, text_blocks, word_hashes, word_spans
from tidewater.llm.stored import stored

SAMPLE_ROWS = 4000  # most labelled rows used; bounds what is collected and broadcast
TOPICS = 64
NEIGHBOURS = 15
WORDS, SHAPES = 4096, 1024

#: Kind of each byte: 0 lower case or part of a letter beyond ASCII, 1 upper case, 2 digit, else the byte itself.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2


def text_features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Damped counts of hashed words and word shapes, one row for each text of a run."""
    words, at = word_hashes(data, starts)
    begin, end = word_spans(data, starts)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    repeats = np.zeros(len(words), np.uint64)
    repeats[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    second = np.minimum(begin + 1, end - 1)
    shape = mix(((_KIND[data[begin]] * np.uint64(256) + _KIND[data[second]]) * np.uint64(256) + _KIND[data[end - 1]])
                * np.uint64(2) + repeats + np.uint64(1))
    parts = []
    for code, size in ((words, WORDS), (shape, SHAPES)):
        counts = np.bincount(text * size + (code % np.uint64(size)).astype(np.int64), minlength=(len(at) - 1) * size)
        parts.append(np.log1p(counts.reshape(-1, size)).astype(np.float32))
    return np.concatenate(parts, axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class SemanticSpace:
    """Term weights and singular directions of a sample of feature rows."""

    def __init__(self, features: np.ndarray):
        self.weight = np.log((1 + len(features)) / (1 + (features > 0).sum(0))).astype(np.float32) + 0.1
        weighted = self._weighted(features)
        random = np.random.Generator(np.random.PCG64(5))
        basis = random.standard_normal((weighted.shape[1], min(TOPICS + 16, *weighted.shape))).astype(np.float32)
        for _ in range(4):  # randomized range finder
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        _, _, directions = np.linalg.svd(weighted @ basis, full_matrices=False)
        self.directions = (basis @ directions.T)[:, :TOPICS]

    def _weighted(self, features: np.ndarray) -> np.ndarray:
        rows = features * self.weight
        return np.concatenate([_unit(rows[:, :WORDS]), _unit(rows[:, WORDS:])], axis=1)

    def place(self, features: np.ndarray) -> np.ndarray:
        """Unit vectors of feature rows in the space; zero where there are no words."""
        return _unit(self._weighted(features) @ self.directions)


def _features_of(docs: DataFrame) -> DataFrame:
    """``at, value, label`` of the non-zero features of every row of ``docs(text, label)``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(0)):
                rows = text_features(data, starts)
                at = [np.flatnonzero(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a.astype("<i4").tobytes() for a in at]), pa.array([r[a].tobytes() for a, r in zip(at, rows)]),
                     batch.column(1).slice(first, len(rows))], names=["at", "value", "label"])

    return docs.select("text", F.col("label").cast("double").alias("label")).mapInArrow(
        extract, "at binary, value binary, label double")


def fit_neighbours(labelled: DataFrame) -> tuple[SemanticSpace | None, np.ndarray, np.ndarray]:
    """Space, vectors and labels of ``labelled(text, label)``, which the caller has bounded."""
    rows = _features_of(labelled).toPandas().sort_values(["label", "at", "value"])
    features = np.zeros((len(rows), WORDS + SHAPES), np.float32)
    for row, at, value in zip(features, rows["at"], rows["value"]):
        row[np.frombuffer(at, "<i4")] = np.frombuffer(value, np.float32)
    if not features.any():
        return None, features, rows["label"].to_numpy()
    space = SemanticSpace(features)
    return space, space.place(features), rows["label"].to_numpy()


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Rows of ``docs`` that :func:`score_quality` gives at least ``least``, all columns as they were."""
    numbered = [f"c{i}" for i in range(len(docs.columns))]
    scored = score_quality(docs, labels, sample_rows).toDF(*numbered, "score")
    return scored.where(F.col("score") >= least).drop("score").toDF(*docs.columns)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, put last: the weighted vote for label 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are left out); the rows to learn
    from are at most ``sample_rows``, chosen by a hash of the id. A text without words
    scores the sample's mean label. With no labelled rows at all every score is 0.5.
    """
    chosen = (labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    chosen = stored(chosen, "quality")
    space, vectors, votes = fit_neighbours(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").limit(sample_rows))
    mean = float(votes.mean()) if len(votes) else 0.5
    model = docs.sparkSession.sparkContext.broadcast((space, vectors, votes))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, vectors, votes = model.value
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(column)):
                scores = np.full(len(starts) - 1, mean)
                if space is not None:
                    near = space.place(text_features(data, starts)) @ vectors.T
                    k = min(NEIGHBOURS, len(votes))
                    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64)
                    total = weight.sum(1)
                    scores = np.where(total > 1e-6, (weight * votes[best]).sum(1) / np.maximum(total, 1e-6), mean)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(scores)).columns, pa.array(scores)],
                                                 names=names)

    named = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column, names = docs.columns.index("text"), [*named.columns, "score"]
    return named.mapInArrow(vote, StructType(list(named.schema.fields)).add("score", "double")).toDF(*docs.columns, "score")
