"""Toxicity of texts by gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities of a lexicon learned from the labels, also near
second-person words and after undoing letter substitutions, and rates of
capitals, punctuation and mixed-character words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.kernels import LOWERED, UPPER, blocks, byte_class, span_hashes, sums_by_row, word_spans
from tablefit.llm.text_features import DIGITS, LETTERS, MARKS
from tablefit.session import cut_lineage

# Words that address the reader in the corpus languages.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "ihr", "tu", "te", "toi", "ton", "vous", "votre", "ti", "usted", "vos")
NEAR = 5
LEXICON_SIZE = 300
FOLDS = 3

# Characters often written for a letter, and that letter.
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_UNMASKED = LOWERED.copy()
for _mark, _letter in _SUBSTITUTES.items():
    _UNMASKED[ord(_mark)] = ord(_letter)
_PLAIN = LETTERS
_MASKED = LETTERS | byte_class("".join(_SUBSTITUTES))


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(span_hashes(data, np.concatenate([[0], ends[:-1]]), ends))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a text, as (word hash, label)."""
    for batch in batches:
        labels, at = batch.column(1).to_numpy(zero_copy_only=False), 0
        for data, bounds in blocks(batch.column(0)):
            starts, ends, rows = word_spans(data, bounds, _PLAIN)
            hashes = span_hashes(LOWERED[data], starts, ends)
            sets = [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
            own = np.repeat(labels[at : at + len(sets)], [len(s) for s in sets])
            at += len(sets)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(own, pa.float64())], ["word", "label"])


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> np.ndarray:
    """Sorted hashes of the words most over-represented in toxic texts of ``sample`` (text, label).

    A word's weight is the lower end of its log-odds: the estimate less two standard errors.
    """
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not totals[0] or not totals[1]:
        return np.zeros(0, np.uint64)
    counts = sample.select("text", "label").mapInArrow(_document_words, "word bigint, label double")
    counts = counts.groupBy("word").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).where("a >= 3")
    odds = F.expr(f"ln((a + 0.5) / ({totals[0]} - a + 0.5)) - ln((b + 0.5) / ({totals[1]} - b + 0.5)) - 2 * sqrt(1 / (a + 0.5) + 1 / (b + 0.5))")
    best = counts.select("word", odds.alias("weight")).where("weight > 0.5").orderBy(F.desc("weight"), "word").limit(size)
    return np.sort(np.array([r["word"] for r in best.collect()], np.int64).view(np.uint64))


def toxic_features(lexicon: np.ndarray):
    """A function of the text column that returns the dense features as an array."""
    persons = _hashes(SECOND_PERSON)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        found = [np.zeros((0, 8))]
        for data, bounds in blocks(text):
            starts, ends, rows = word_spans(data, bounds, _PLAIN)
            hashes = span_hashes(LOWERED[data], starts, ends)
            words, size = np.maximum(np.diff(rows), 1), np.maximum(np.diff(bounds), 1)
            hits = _among(hashes, lexicon)
            before = np.concatenate([[0], np.cumsum(_among(hashes, persons))])
            row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            place = np.arange(len(hashes))
            low, high = np.maximum(place - NEAR, rows[:-1][row]), np.minimum(place + NEAR + 1, rows[1:][row])
            addressed = hits & (before[high] > before[low])

            m_starts, m_ends, m_rows = word_spans(data, bounds, _MASKED)
            inner = np.concatenate([[0], np.cumsum(~LETTERS[data])])
            letters = m_ends - m_starts - (inner[m_ends] - inner[m_starts])
            mixed = (letters > 1) & (letters < m_ends - m_starts) & LETTERS[data[m_starts]] & LETTERS[data[m_ends - 1]]
            disguised = np.zeros(len(mixed), bool)
            disguised[mixed] = _among(span_hashes(_UNMASKED[data], m_starts[mixed], m_ends[mixed]), lexicon)

            n_hits = sums_by_row(hits, rows)
            columns = [n_hits, 100 * n_hits / words, sums_by_row(addressed, rows), sums_by_row(disguised, m_rows)]
            columns += [sums_by_row(mixed, m_rows) / words, sums_by_row(UPPER[data], bounds) / size, sums_by_row(MARKS[data], bounds) / words]
            columns += [sums_by_row(DIGITS[data], bounds) / size]
            found.append(np.stack(columns, axis=1).astype(float))
        return pa.array(list(np.concatenate(found)), pa.list_(pa.float64()))

    return features


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees (none if the labels don't differ) and calibration steps (raw score, probability)."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    steps: list[tuple[float, float]]
    constant: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` (with a text column) and a ``score`` from 0 to 1; null texts count as empty."""
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.constant))
        rows = documents.withColumn("toxic_features", array_to_vector(toxic_features(self.lexicon)("text")))
        return _raw(self.trees, rows).withColumn("score", _calibrated(F.col("raw_score"), self.steps)).drop("raw_score")


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    found = trees.transform(rows).withColumn("raw_score", vector_to_array("toxic_probability")[1])
    return found.drop("toxic_features", "toxic_margin", "toxic_probability", "toxic_class")


def _calibrated(raw: Column, steps: list[tuple[float, float]]) -> Column:
    """Linear interpolation between the steps of the isotonic fit; constant outside them."""
    result = F.lit(steps[-1][1])
    for (x0, y0), (x1, y1) in reversed(list(zip(steps[:-1], steps[1:]))):
        inside = F.lit(y0) + (raw - x0) * ((y1 - y0) / (x1 - x0) if x1 > x0 else 0.0)
        result = F.when(raw < x1, inside).otherwise(result)
    return F.when(raw <= steps[0][0], steps[0][1]).otherwise(result)


def _fit_trees(rows: DataFrame) -> GBTClassificationModel:
    trees = GBTClassifier(featuresCol="toxic_features", maxIter=15, maxDepth=3, stepSize=0.3, seed=3).fit(rows)
    return trees.setPredictionCol("toxic_class").setProbabilityCol("toxic_probability").setRawPredictionCol("toxic_margin")


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on ``sample`` (doc_id, text, label); documents of one id stay together.

    The sample is dealt into folds. The trees see each document through a word
    list learned on the other folds, as they will see new texts, and the
    calibration sees scores of trees fitted on the other folds.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    sample = cut_lineage(sample.select("text", "label", F.coalesce(fold, F.lit(0)).alias("fold")))
    mean = sample.agg(F.avg("label")).first()[0]
    if mean is None or mean in (0.0, 1.0):
        return ToxicityModel(np.zeros(0, np.uint64), None, [], mean or 0.0)
    seen = [sample.where(F.col("fold") == k).select("label", "fold", toxic_features(learn_lexicon(sample.where(F.col("fold") != k)))("text").alias("f")) for k in range(FOLDS)]
    rows = cut_lineage(reduce(DataFrame.unionByName, seen)).select("label", "fold", array_to_vector("f").alias("toxic_features"))
    held = []
    for k in range(FOLDS):
        others = rows.where(F.col("fold") != k)
        if others.select("label").distinct().count() == 2:
            held.append(_raw(_fit_trees(others), rows.where(F.col("fold") == k)).select("raw_score", "label"))
    steps = [(0.0, 0.0), (1.0, 1.0)]
    if held:
        fit = IsotonicRegression(featuresCol="raw_score", labelCol="label").fit(cut_lineage(reduce(DataFrame.unionByName, held)))
        steps = list(zip(map(float, fit.boundaries), map(float, fit.predictions)))
    return ToxicityModel(learn_lexicon(sample), _fit_trees(rows), steps)
