"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of character 4-grams,
counted over all its labelled texts.  Spark aggregates the counts of all orders
and writes them as sorted tables of packed n-grams to the shared folder; every
machine gets these files and its tasks search them as arrays.  A text belongs to
the language with the lowest cross-entropy per character.  A bounded sample of
texts that a second set of models hasn't seen calibrates the score and the
cross-entropy beyond which a text is unlike every known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.texts import batches, held_out
from repolens.storage import save

ORDER, BITS, DISCOUNT = 4, 16, 0.75
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all other characters."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def symbols(text: str) -> np.ndarray:
    """The text's letters as UTF-16 units, so that four fit in 64 bits and no two
    letters share one; anything else is 0."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    wide = codes > 0xFFFF
    if not wide.any():
        return codes
    units, last = np.repeat(codes, 1 + wide), np.cumsum(1 + wide)[wide] - 1
    units[last - 1], units[last] = 0xD7C0 + (codes[wide] >> 10), 0xDC00 + (codes[wide] & 0x3FF)
    return units


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed character n-grams of all texts, one for each letter and word end,
    and the number of them in each text."""
    found, sizes = [], []
    for text in texts:
        codes = np.concatenate([np.zeros(ORDER - 1, np.int64), symbols(text), [0]])
        stays = np.ones(len(codes), bool)
        stays[ORDER - 1:] = (codes[ORDER - 1:] != 0) | (codes[ORDER - 2:-1] != 0)
        codes = codes[stays]
        packed = codes[ORDER - 1:]
        for back in range(1, ORDER):
            packed = packed | codes[ORDER - 1 - back:-back] << BITS * back
        found.append(packed)
        sizes.append(len(packed))
    return np.concatenate(found), np.array(sizes)


def _ending(gram, n: int):
    """The last n symbols of packed n-grams (numbers, arrays or columns)."""
    return gram if n == ORDER else gram & ((1 << BITS * n) - 1)


def _model_files(counted: DataFrame, names: list[str]) -> tuple[str, ...]:
    """Write the models of ``counted`` (lang, gram, n) and send the files to every
    machine; returns their names.

    A row holds a slot (for language, order, and n-gram or context), a key, how
    often it counts and, for contexts, how many symbols follow it.  Rows are
    sorted by slot and key."""
    first = 2 * ORDER * (F.array_position(F.lit(names), F.col("lang")) - 1)
    tables = []
    for n in range(ORDER, 0, -1):
        slot = (first + 2 * (n - 1)).cast("int")
        contexts = (counted.groupBy("lang", F.shiftrightunsigned("gram", BITS).alias("gram"))
                    .agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))
        tables += [counted.select(slot.alias("slot"), "gram", F.col("n").cast("float"), F.lit(0).cast("float").alias("kinds")),
                   contexts.select((slot + 1).alias("slot"), "gram", F.col("n").cast("float"), F.col("kinds").cast("float"))]
        # Shorter n-grams count in how many contexts they occur.
        counted = (counted.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << BITS * (n - 1)) - 1)).alias("gram"))
                   .agg(F.count("*").alias("n")))
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.union(table)
    files = sorted(save(rows.orderBy("slot", "gram"), "language-models").inputFiles())
    for file in files:
        counted.sparkSession.sparkContext.addFile(file)
    return tuple(file.rsplit("/", 1)[1] for file in files)


@lru_cache(maxsize=1)
def _arrays(files: tuple[str, ...], slots: int) -> list[tuple[np.ndarray, ...]]:
    """Sorted keys, counts and numbers of followers of each slot."""
    parts = [pq.read_table(SparkFiles.get(file), partitioning=None) for file in files]
    slot, *columns = (np.concatenate([part[name].to_numpy() for part in parts]) for name in ("slot", "gram", "n", "kinds"))
    bounds = np.searchsorted(slot, np.arange(slots + 1))
    return [tuple(column[low:high] for column in columns) for low, high in zip(bounds, bounds[1:], strict=False)]


def _look_up(table: tuple[np.ndarray, ...], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts, kinds = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, counts[at], 0).astype(float), np.where(known, kinds[at], 0).astype(float)


@dataclass
class LanguageModels:
    """One model for each language, with a calibrated score and rejection."""

    names: list[str]
    files: tuple[str, ...] = ()
    sharpness: float = 10.0
    limit: float = np.inf

    def surprise(self, language: int, wanted: np.ndarray) -> np.ndarray:
        """-log of the probability of each n-gram's last symbol."""
        tables = _arrays(self.files, 2 * ORDER * len(self.names))[2 * ORDER * language:]
        p = np.full(len(wanted), 2.0**-BITS)
        for n in range(1, ORDER + 1):
            part = _ending(wanted, n)
            count, _ = _look_up(tables[2 * n - 2], part)
            total, kinds = _look_up(tables[2 * n - 1], _ending(part >> BITS, n - 1))
            p = np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * p) / np.maximum(total, 1), p)
        return -np.log(p)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of each text under each language; NaN
        for a text without letters."""
        packed, sizes = grams(texts)
        codes, unique = pd.factorize(packed)
        out = np.full((len(texts), len(self.names)), np.nan)
        some = np.flatnonzero(sizes)
        if len(some):
            starts = (np.cumsum(sizes) - sizes)[some]
            for k in range(len(self.names)):
                out[some, k] = np.add.reduceat(self.surprise(k, unique)[codes], starts) / sizes[some]
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, score and whether the text is like the language's texts."""
        if not self.names:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        out = []
        for row in self.entropies(texts):
            if np.isnan(row[0]):
                out.append((UNKNOWN, 0.0, False))
                continue
            best = int(np.argmin(row))
            score = 1 / np.exp(-self.sharpness * (row - row[best])).sum()
            out.append((self.names[best], float(score), bool(row[best] <= self.limit)))
        return out

    def calibrate(self, found: np.ndarray, right: np.ndarray) -> None:
        """Fit score and rejection to the cross-entropies of texts whose languages
        are the columns ``right``."""
        gaps = found - found.min(axis=1, keepdims=True)
        loss = lambda s: np.mean(s * gaps[np.arange(len(gaps)), right] + np.log(np.exp(-s * gaps).sum(axis=1)))
        self.sharpness = float(min(np.geomspace(1, 100, 40), key=loss))
        self.limit = float(np.quantile(found.min(axis=1), 0.995) * 1.1)


def _unseen(rows: DataFrame, models: LanguageModels, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropies and languages of ``sample`` different texts that lie aside."""
    @F.pandas_udf("array<double>")
    def entropies(column: pd.Series) -> pd.Series:
        return pd.Series([row for group in batches(column) for row in models.entropies(group)], dtype=object)

    aside = rows.where("aside").withColumn("pick", F.xxhash64("text"))
    picks = aside.select("pick").distinct().orderBy("pick").limit(sample)
    texts = aside.join(F.broadcast(picks), "pick").groupBy("pick").agg(F.min("lang").alias("lang"), F.min("text").alias("text"))
    found = [(r.found, models.names.index(r.lang)) for r in texts.select("lang", entropies("text").alias("found")).collect()
             if r.lang in models.names and not np.isnan(r.found[0])]
    return np.array([row for row, _ in found]), np.array([k for _, k in found], int)


def fit_languages(docs: DataFrame, sample: int = 1000) -> LanguageModels:
    """Models of every language in ``docs`` (text, lang), from all n-grams of all
    its rows.

    Null texts and rows without a language are left out; a language whose texts
    have no letters has no model.  Models grow with the number of different
    4-grams, by 16 bytes for each entry; they never pass through the driver's
    memory.  A tenth of the texts lies aside while ``sample`` of them calibrate
    the score; the final models count them too."""
    rows = (docs.where("text is not null and lang is not null")
            .select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(10)) == 0).alias("aside")))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for (language, aside), group in part.groupby(["lang", "aside"]):
                for texts in batches(group.text, 1 << 22):
                    codes, unique = pd.factorize(grams(texts)[0])
                    yield pd.DataFrame({"lang": language, "aside": aside, "gram": unique,
                                        "n": np.bincount(codes, minlength=len(unique))})

    counted = save(rows.mapInPandas(count, "lang string, aside boolean, gram long, n long")
                   .groupBy("lang", "aside", "gram").agg(F.sum("n").alias("n")), "character-counts")
    names = sorted(row.lang for row in counted.select("lang").distinct().collect())
    if not names:
        return LanguageModels([])
    models = LanguageModels(names, _model_files(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), names))
    seen = counted.where("not aside").drop("aside")
    known = sorted(row.lang for row in seen.select("lang").distinct().collect())
    if known:
        found, right = _unseen(rows, LanguageModels(known, _model_files(seen, known)), sample)
        if len(found):
            models.calibrate(found, right)
    return models


def language(models: LanguageModels, text: Column) -> Column:
    """Struct of lang, score (0 to 1) and accepted.  A null text, or one without
    letters, has the language ``und`` and the score 0; of equally likely languages
    the first by name is taken."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([row for group in batches(column) for row in models.predict(group)],
                            columns=["lang", "score", "accepted"])

    return identify(text)


def identify_documents(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the evaluation fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(models, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))
