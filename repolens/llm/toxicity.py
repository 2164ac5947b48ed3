"""Toxicity by nearest labelled examples.

Texts become TF-IDF vectors over all words of a labelled sample, in which words
that mark toxic examples weigh more.  The nearest examples by exact cosine are
found in posting lists.  Those of common words are long and add little, so at
first only their largest weights in each block of examples count; blocks that
could still hold one of the nearest by this bound are then compared in full.  Votes
weighted by similarity give a score, which a logistic curve fitted on examples
outside the index calibrates.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm.texts import batches, held_out, labelled_sample, slices
from repolens.storage import save

_WORD = re.compile(r"[^\W_]+")
BLOCK = 64
#: Texts that are compared together.
BATCH = 256


def word_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the distinct words of a text, in order, and their counts."""
    found: Counter = Counter()
    for part in slices(text):
        found.update(_WORD.findall(part.lower()))
    keys = pd.util.hash_array(np.array(list(found), object), categorize=False).view(np.int64)
    order = np.argsort(keys)
    return keys[order], np.fromiter(found.values(), np.int32, len(found))[order]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors; equal texts are one entry that carries
    how many examples and toxic examples it stands for.

    ``words`` holds the fingerprints of all words in order and ``worth`` their
    weights; ``vectors`` has the (words, counts) of each entry."""

    words: np.ndarray
    worth: np.ndarray
    vectors: list[tuple[np.ndarray, np.ndarray]]
    total: np.ndarray
    toxic: np.ndarray
    example: np.ndarray
    neighbours: int = 15
    prior: float = 0.1
    curve: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self) -> None:
        found = [(terms.astype(np.int32), weights.astype(np.float32)) for terms, weights in (self.vector(*v) for v in self.vectors)]
        self.vectors = []
        size = np.array([len(terms) for terms, _ in found], int)
        terms = np.concatenate([np.zeros(0, np.int32), *[t for t, _ in found]])
        weights = np.concatenate([np.zeros(0, np.float32), *[w for _, w in found]])
        del found
        order = np.argsort(terms, kind="stable")
        self.entries = np.repeat(np.arange(len(size), dtype=np.int32), size)[order]
        self.postings = weights[order]
        self.start = np.append(0, np.cumsum(np.bincount(terms, minlength=len(self.words))))
        common = np.flatnonzero(np.diff(self.start) > max(len(size) // 32, BLOCK))
        self.common = np.full(len(self.words), -1, np.int32)
        self.common[common] = np.arange(len(common))
        self.heads = np.zeros((len(common), -(-len(size) // BLOCK)), np.float32)
        for k, term in enumerate(common):
            part = slice(self.start[term], self.start[term + 1])
            np.maximum.at(self.heads[k], self.entries[part] // BLOCK, self.postings[part])

    def vector(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Known words and weights (1 + log count) x worth, of a vector whose
        length is 1 with its unknown words left out."""
        if not len(self.words):
            return np.zeros(0, int), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[at] == keys
        weights = (1 + np.log(counts[known])) * self.worth[at[known]]
        return at[known], weights / max(np.linalg.norm(weights), 1e-12)

    def _sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        size = self.start[terms + 1] - self.start[terms]
        at = _ranges(self.start[terms], size)
        return np.bincount(self.entries[at], np.repeat(weights, size) * self.postings[at], len(self.total))

    def _blocks(self) -> np.ndarray:
        """The weights of common words by block of examples, word and place in
        the block.  Each task fills them in from the posting lists."""
        if self.__dict__.get("_dense") is None:
            self._dense = np.zeros((self.heads.shape[1], len(self.heads), BLOCK), np.float32)
            for k, term in enumerate(np.flatnonzero(self.common >= 0)):
                part = slice(self.start[term], self.start[term + 1])
                self._dense[self.entries[part] // BLOCK, k, self.entries[part] % BLOCK] = self.postings[part]
        return self._dense

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "_dense"}

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Similarities of the examples to each of ``vectors`` (words, weights);
        blocks that can't hold one of the nearest are left at -1.

        Rare words are looked up in their posting lists.  For common ones the
        largest weights of a block give a bound; the most promising block is
        compared first, then every block whose bound reaches what was found."""
        size = self.heads.shape[1] * BLOCK
        sims, weights = np.zeros((len(vectors), size), np.float32), np.zeros((len(vectors), len(self.heads)), np.float32)
        for row, (terms, own) in enumerate(vectors):
            often = self.common[terms] >= 0
            sims[row, :len(self.total)] = self._sums(terms[~often], own[~often])
            weights[row, self.common[terms[often]]] = own[often]
        sims[:, len(self.total):] = -1
        by_block = sims.reshape(len(vectors), -1, BLOCK)
        bound = by_block.max(axis=2) + weights @ self.heads
        open_ = np.zeros(bound.shape, bool)

        def compare(blocks: np.ndarray) -> None:
            for block in np.flatnonzero(blocks.any(axis=0)):
                rows = np.flatnonzero(blocks[:, block])
                by_block[rows, block] += weights[rows] @ self._blocks()[block]
            np.logical_or(open_, blocks, out=open_)

        compare(np.arange(bound.shape[1]) == bound.argmax(axis=1)[:, None])
        found = np.where(open_[:, :, None], by_block, -1).reshape(len(vectors), -1)
        least = np.partition(found, -min(self.neighbours, size), axis=1)[:, -min(self.neighbours, size)]
        compare((bound >= least[:, None] - 1e-4) & ~open_)
        by_block[~open_] = -1
        return sims

    def nearest(self, sims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries and similarities of the nearest examples, best first; ties
        go to the entry whose first example has the smaller id."""
        sims = sims[:len(self.total)]
        k = min(self.neighbours, len(sims))
        entries = np.flatnonzero(sims >= np.partition(sims, -k)[-k] - 2e-5)
        close = np.round(sims[entries].astype(float), 5)
        best = np.lexsort((self.example[entries], -close))[:k]
        best = best[close[best] > 0]
        return entries[best], close[best]

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """For the (words, counts) of each text the uncalibrated share of toxic
        votes, and the examples behind it.  A text without any known word gets
        the share among texts without words."""
        out: list[tuple[float, list[int]]] = [(self.prior, [])] * len(texts)
        vectors = [self.vector(*text) for text in texts]
        known = [k for k, (terms, _) in enumerate(vectors) if len(terms)]
        for low in range(0, len(known), BATCH):
            rows = known[low:low + BATCH]
            for k, sims in zip(rows, self.similarities([vectors[k] for k in rows]), strict=True):
                entries, close = self.nearest(sims)
                weight = 1 / (1.02 - np.minimum(close, 1))
                votes = np.minimum(self.total[entries], self.neighbours) * weight
                share = self.toxic[entries] / np.maximum(self.total[entries], 1)
                out[k] = float((votes @ share + self.prior) / (votes.sum() + 1)), [int(x) for x in self.example[entries[:5]]]
        return out

    def calibrated(self, share: float) -> float:
        slope, shift = self.curve
        p = min(max(share, 1e-4), 1 - 1e-4)
        return float(1 / (1 + np.exp(-(slope * np.log(p / (1 - p)) + shift))))


def _fit_curve(shares: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the log odds of the votes (Newton
    steps; a small penalty keeps separable data finite)."""
    p = np.clip(shares, 1e-4, 1 - 1e-4)
    x, w = np.stack([np.log(p / (1 - p)), np.ones(len(p))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - y) + 0.5 * (w - [1, 0])
        w = w - np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.5 * np.eye(2), slope)
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)


def word_worth(docs: np.ndarray, toxic: np.ndarray, total: int, share: float) -> np.ndarray:
    """IDF of words that occur in ``docs`` of ``total`` documents, ``toxic`` of
    them toxic.  It grows with the square of the standard deviations by which
    a word is more frequent in toxic documents than chance."""
    z = (toxic - docs * share) / np.sqrt(np.maximum(docs * share * (1 - share), 1))
    return (np.log((1 + total) / (1 + docs)) + 1) * (1 + (np.maximum(z, 0) / 3) ** 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 12_000,
                 neighbours: int = 15) -> ExampleIndex:
    """Index at most ``sample`` labelled documents with all their words."""
    rows = save(labelled_sample(docs, labels, label, sample), "toxicity-sample")

    @F.pandas_udf("keys array<long>, counts array<int>")
    def counted(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([word_counts(text) for text in column], columns=["keys", "counts"])

    found = rows.select("doc_id", "label", counted("text").alias("found")).select("doc_id", "label", "found.*").toArrow()
    # Views of the collected columns: the words of all examples are held once.
    vectors = [(keys.values.to_numpy(), counts.values.to_numpy()) for part in found.to_batches()
               for keys, counts in zip(part["keys"], part["counts"], strict=True)]
    ids, y = found["doc_id"].to_numpy(), found["label"].to_numpy().astype(float)
    order = np.argsort(ids, kind="stable")
    vectors, ids, y = [vectors[k] for k in order], ids[order], y[order]
    unseen = np.random.default_rng(5).random(len(y)) < 0.2
    entries: dict = {}
    for v, label_, doc, out in zip(vectors, y, ids, unseen, strict=True):
        if len(v[0]) and not out:
            entry = entries.setdefault(blake2b(v[0].tobytes() + v[1].tobytes(), digest_size=16).digest(), [v, 0, 0, doc])
            entry[1] += 1
            entry[2] += label_
    learned = [(v[0], label_) for v, label_, out in zip(vectors, y, unseen, strict=True) if not out]
    words = np.unique(np.concatenate([np.zeros(0, np.int64), *[keys for keys, _ in learned]]))
    count, toxic = np.zeros((2, len(words)))
    for keys, label_ in learned:
        place = np.searchsorted(words, keys)
        count[place] += 1
        toxic[place] += label_
    share = float(np.mean([label_ for _, label_ in learned])) if learned else 0.0
    worth = word_worth(count, toxic, len(learned), share)
    plain = y[[not len(v[0]) for v in vectors]] if len(y) else y
    data = list(entries.values())
    index = ExampleIndex(words, worth, [e[0] for e in data], *[np.array([e[k] for e in data], kind) for k, kind in
                         ((1, float), (2, float), (3, np.int64))], neighbours, float((plain.sum() + 0.1) / (len(plain) + 1)))
    if unseen.any():
        shares = [share for share, _ in index.votes([v for v, out in zip(vectors, unseen, strict=True) if out])]
        index.curve = _fit_curve(np.array(shares), y[unseen])
    return index


def toxicity(index: ExampleIndex, text: Column) -> Column:
    """Struct of score (0 to 1) and evidence (ids of the nearest labelled
    examples).  Null texts score like empty ones."""
    # Each worker reads the index once for all its tasks, and texts become Python strings a few at a time.
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<bigint>")
    def score(column: pa.Array) -> pa.Array:
        known = shared.value
        votes = [vote for texts in batches(text.as_py() for text in column) for vote in known.votes([word_counts(text) for text in texts])]
        return pa.StructArray.from_arrays([pa.array([known.calibrated(share) for share, _ in votes], pa.float64()),
                                           pa.array([evidence for _, evidence in votes], pa.list_(pa.int64()))], ["score", "evidence"])

    return score(text)


def score_documents(spark, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned outside the evaluation fold.

    Returns doc_id, held_out, score, predicted (1 from ``threshold`` on) and
    evidence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    index = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity(index, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.evidence")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity score stays below ``threshold``, unchanged."""
    index = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(index, F.col("text"))["score"] < threshold)
