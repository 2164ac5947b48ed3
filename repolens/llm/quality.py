"""Document quality: random-indexing word vectors and a small neural network.

Each word of a labelled sample gets a sparse random index vector; the vector
that represents a word is the sum of its own index vector and those of its
neighbours.  A document is the mean of its words' vectors, with the share of
words that repeat their predecessors.  A two-layer network
maps it to the probability of good quality, and a temperature fitted on unseen
labelled documents calibrates that probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import batches, held_out, labelled_sample, slices

#: Words outside the vocabulary are represented by their shape: lower case,
#: capitalized, upper case or other; ending in a letter or digit, in one
#: punctuation mark, or in more symbols.
SHAPES = 12


def shape(word: str) -> int:
    case = 0 if word.islower() else 1 if word.istitle() else 2 if word.isupper() else 3
    if word[-1].isalnum():
        return case
    return case + (4 if word[-2:-1].isalnum() else 8)


class _Vocabulary(dict):
    def __missing__(self, word: str) -> int:
        return shape(word)


def _read(text: str, vocabulary: _Vocabulary) -> tuple[np.ndarray, int]:
    """The ids of a text's words, and how many words repeat one of the two
    words before them."""
    found, repeats = [], 0
    for part in slices(text):
        words = part.split()
        found.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
        repeats += sum(map(eq, words, words[1:])) + sum(map(eq, words, words[2:]))
    return (found[0] if len(found) == 1 else np.concatenate(found)), repeats


def word_vectors(ids: np.ndarray, size: int, dims: int, rng: np.random.Generator, reach: int = 2) -> np.ndarray:
    """Random indexing over one token stream; id -1 separates documents."""
    places, index = rng.integers(0, dims, (4, size)), np.zeros((size, dims), np.float32)
    vectors = np.zeros(size * dims)
    for place, sign in zip(places, (1, -1, 1, -1), strict=True):
        index[np.arange(size), place] += sign
        for step in range(1, reach + 1):
            left, right = ids[:-step], ids[step:]
            both = (left >= 0) & (right >= 0)
            for word, other in ((left[both], right[both]), (right[both], left[both])):
                vectors += sign * np.bincount(word.astype(np.int64) * dims + place[other], minlength=size * dims)
    vectors = vectors.reshape(size, dims)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors += index / 2
    return vectors.astype(np.float32)


@dataclass
class QualityModel:
    """What scoring needs; its size depends on the vocabulary bound only."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean word vector and share of repeated words of each text; zeros
        for a text without words."""
        vocabulary = _Vocabulary(self.vocabulary)
        out = np.zeros((len(texts), self.vectors.shape[1] + 1), np.float32)
        for k, text in enumerate(texts):
            ids, out[k, -1] = _read(text, vocabulary)
            for part in np.array_split(ids, len(ids) // 200_000 + 1):
                out[k, :-1] += self.vectors[part].sum(axis=0)
            out[k] /= max(len(ids), 1)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.mean) / self.scale
        h = np.tanh(_with_ones(x) @ self.hidden)
        return _with_ones(h) @ self.output

    def scores(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.logits(self.pool(texts)) / self.temperature)


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, rng: np.random.Generator,
           epochs: int = 40, batch: int = 64, rate: float = 0.005, decay: float = 1e-4) -> None:
    """Adam on the cross-entropy of the two-layer network."""
    x = _with_ones((x - model.mean) / model.scale)
    weights = [model.hidden, model.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(x) // batch)):
            step += 1
            h = np.tanh(x[rows] @ weights[0])
            error = (_sigmoid(_with_ones(h) @ weights[1]) - y[rows]) / len(rows)
            slopes = [x[rows].T @ (np.outer(error, weights[1][:-1]) * (1 - h * h)), _with_ones(h).T @ error]
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4000,
                vocabulary: int = 50_000, dims: int = 64, units: int = 24, seed: int = 7) -> QualityModel:
    """Fit on at most ``sample`` labelled documents (the bound that keeps the
    fit on one machine), with at most ``vocabulary`` words.

    ``docs`` has doc_id and text, ``labels`` has doc_id and ``label`` (1: good).
    Without any labelled document every score is 0.5."""
    rng = np.random.default_rng(seed)
    rows = labelled_sample(docs, labels, label, sample).toPandas().sort_values("doc_id", ignore_index=True)
    seen: dict[str, int] = {}
    for text in rows.text:
        for token in {t for part in slices(text) for t in part.split()}:
            seen[token] = seen.get(token, 0) + 1
    words = sorted((w for w, n in seen.items() if n >= 3), key=lambda w: (-seen[w], w))[:vocabulary]
    known = _Vocabulary({w: k + SHAPES for k, w in enumerate(words)})
    stream = [np.array([-1], np.int32)]
    for text in rows.text:
        stream += [_read(text, known)[0], stream[0]]
    vectors = word_vectors(np.concatenate(stream), len(known) + SHAPES, dims, rng)
    model = QualityModel(dict(known), vectors, np.zeros(dims + 1, np.float32), np.ones(dims + 1, np.float32),
                         rng.normal(0, dims**-0.5, (dims + 2, units)), np.zeros(units + 1))
    if rows.empty:
        return model
    x, y = model.pool(list(rows.text)), rows.label.to_numpy(float)
    unseen = rng.random(len(x)) < 0.2
    if unseen.all():
        unseen[:] = False
    model.mean, model.scale = x[~unseen].mean(axis=0), x[~unseen].std(axis=0) + 1e-3
    _train(model, x[~unseen], y[~unseen], rng)
    if unseen.any():
        z = model.logits(x[unseen])
        loss = lambda t: np.mean(np.logaddexp(0, z / t) - y[unseen] * z / t)
        model.temperature = min(np.geomspace(0.5, 8, 60), key=loss)
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is of good quality.  Null texts score
    like empty ones."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = [shared.value.scores(group) for group in batches(text.as_py() for text in column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text)


def score_documents(spark, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned outside the evaluation fold.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, unchanged."""
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(quality_score(model, F.col("text")) >= threshold)
