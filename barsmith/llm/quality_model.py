"""A quality classifier on random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.labelled import class_counts, held_out, labelled_sample
from barsmith.llm.text_hashing import BY_KIND, hashes, slices, utf8, words
from barsmith.session import read_table

#: Words are hashed to this many rows, so the vectors have a fixed size however large the vocabulary grows.
WORDS = 1 << 14
DIMENSIONS = 32
WINDOW = 2
#: Labelled documents the network is fitted on: at most this many of each class.
SAMPLE_PER_CLASS = 8000
THRESHOLD = 0.3
_SLICE = 1 << 19


def index_vectors(seed: int = 11) -> np.ndarray:
    """A fixed sparse vector for each word row: two entries of 1 and two of -1."""
    places = np.random.default_rng(seed).random((WORDS, DIMENSIONS)).argsort(1)[:, :4]
    out = np.zeros((WORDS, DIMENSIONS), np.int16)
    np.put_along_axis(out, places, np.array([1, 1, -1, -1], np.int16), 1)
    return out


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector row of every word and punctuation run, and the first word of each text."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets, BY_KIND)
    return (hashes(data, starts, ends) >> np.uint64(64 - 14)).astype(np.uint16), first


def context_sums(column: pa.Array, index: np.ndarray, table: np.ndarray) -> None:
    """Add to each word's row of ``table`` the index vectors of the words up to WINDOW places away in its text."""
    rows, first = word_rows(column)
    if not len(rows):
        return
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = index[rows]
    context = np.zeros_like(own)
    for step in range(1, WINDOW + 1):
        near = (text[step:] == text[:-step]).astype(np.int16)[:, None]
        context[:-step] += own[step:] * near
        context[step:] += own[:-step] * near
    order = np.argsort(rows, kind="stable")
    found, at = np.unique(rows[order], return_index=True)
    table[found] += np.add.reduceat(context[order], at, axis=0, dtype=np.int64)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length from the neighbours of every word in all ``docs``."""
    names = [f"c{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table = index_vectors(), np.zeros((WORDS, DIMENSIONS), np.int64)
        for batch in batches:
            for part in slices(batch, limit=_SLICE):
                context_sums(part.column("text"), index, table)
        used = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, i]) for i in range(DIMENSIONS))], ["word", *names])

    sums = (docs.select("text").mapInArrow(count, ", ".join(f"{n} long" for n in ["word", *names]))
            .groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    out = np.zeros((WORDS, DIMENSIONS), np.float32)
    out[sums["word"]] = sums[names]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and how alike neighbours are; zeros for a text without words."""
    rows, first = word_rows(column)
    out = np.zeros((len(column), 2 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        own, n = vectors[rows], np.diff(first)[full, None]
        mean = np.add.reduceat(own, first[full], axis=0) / n
        out[full, :DIMENSIONS] = mean
        out[full, DIMENSIONS:-1] = np.sqrt(np.maximum(np.add.reduceat(own * own, first[full], axis=0) / n - mean ** 2, 0))
        alike = np.zeros(len(rows), np.float32)
        alike[1:] = np.einsum("ij,ij->i", own[1:], own[:-1])
        out[full, -1] = np.add.reduceat(alike, first[full]) / n[:, 0]
    return out


class Network:
    """Two layers, a logistic output and a temperature that calibrates it.

    ``shift`` is added to the calibrated logit; it turns the class shares of the sample into those of all documents.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.02, decay: float = 1e-4):
        rng = np.random.default_rng(5)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        calibration = rng.random(len(y)) < 0.2
        if len(set(y[calibration])) < 2 or len(set(y[~calibration])) < 2:
            calibration[:] = False
        z, t = (x[~calibration] - self.mean) / self.scale, y[~calibration]
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(())]
        self.temperature, self.shift = 1.0, 0.0
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.layers]
        for step in range(1, steps + 1):
            w1, b1, w2, b2 = self.layers
            h = np.tanh(z @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - t) / len(t)
            back = np.outer(error, w2) * (1 - h * h)
            slopes = [z.T @ back + decay * w1, back.sum(0), h.T @ error + decay * w2, error.sum()]
            for i, (g, m) in enumerate(zip(slopes, moments)):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                self.layers[i] = self.layers[i] - rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if calibration.any():
            logit, t = self.logits(x[calibration]), y[calibration]
            loss = lambda temperature: np.logaddexp(0, np.where(t == 1, -logit, logit) / temperature).mean()
            self.temperature = min(np.geomspace(0.25, 8, 60), key=loss)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature + self.shift, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> Network | float:
    """A network fitted on a bounded sample of labelled ``docs``.

    The sample is drawn by class, so its class shares can differ from those of
    all labelled documents; scores are corrected for that.  With fewer than two classes the result is their share of 1 (0.5 without labels).
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SLICE):
                x = pooled(part.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float32())), part.column("label")], ["x", "label"])

    found = labelled_sample(docs, labels, label, per_class).select("text", "label").mapInArrow(features, "x array<float>, label int").toPandas()
    if found.label.nunique() < 2:
        return float(found.label.mean()) if len(found) else 0.5
    x, y = np.stack(found.x.to_numpy()).astype(np.float64), found.label.to_numpy()
    order = np.lexsort((y, *x.T[:4]))                      # the result must not depend on the order of arrival
    model = Network(x[order], y[order])
    poor, good = class_counts(docs, labels, label)
    model.shift = float(np.log(good / poor) - np.log((y == 1).sum() / (y == 0).sum()))
    return model


def score_quality(docs: DataFrame, vectors: np.ndarray, model: Network | float) -> DataFrame:
    """``doc_id, score`` of every row: the calibrated probability of label 1, for null and empty texts too."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SLICE):
                p = np.full(part.num_rows, model) if isinstance(model, float) else model.score(pooled(part.column("text"), vectors))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p.astype(np.float64))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out from learning."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    vectors = learn_word_vectors(docs)
    model = fit_quality(docs, labels.filter(~held_out(5, 0)), vectors)
    return (score_quality(docs, vectors, model).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, unchanged."""
    vectors = learn_word_vectors(docs)
    model = fit_quality(docs, labels, vectors)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SLICE):
                p = np.full(part.num_rows, model) if isinstance(model, float) else model.score(pooled(part.column("text"), vectors))
                yield part.filter(pa.array(p >= threshold))
    return docs.mapInArrow(keep, docs.schema)
