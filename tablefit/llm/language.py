"""Language identification by error-correcting output codes over byte n-grams.

Each language has a codeword of bits. For every bit a binary classifier weighs
n-grams by how much likelier they are in the languages whose bit is set. The
codeword with the smallest total log-loss against the classifiers' answers
wins, so one misled classifier is outvoted by the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.kernels import LOWERED, blocks, byte_class, sums_by_row

NGRAMS = (2, 4)
BUCKETS = 1 << 14
UNDETERMINED = "und"
# Neighbouring n-grams overlap, so their evidence counts for less than its sum.
EVIDENCE_SHARE = 0.1

_LETTERS = byte_class(tuple(range(0x61, 0x7B)) + tuple(range(0x80, 0x100)))


def _ngram_codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length the bucket of the n-gram that starts at every byte; cases are folded, non-letters are blanks."""
    data = LOWERED[data]
    capital = np.zeros(len(data), bool)  # À to Þ are two bytes, 32 below their small letters
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = np.where(_LETTERS[data], data + 32 * capital.astype(np.uint8), 32).astype(np.uint64)
    for number, length in enumerate(NGRAMS):
        codes = np.zeros(len(data), np.uint64)
        for k in range(length):
            codes[: len(data) - k] += data[k:] << np.uint64(8 * k)
        yield (((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)) + np.uint64(number * BUCKETS)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language (first column) over the texts (second column) of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for language in set(languages):
            total = totals.setdefault(language, np.zeros(len(NGRAMS) * BUCKETS, np.int64))
            for data, _ in blocks(batch.column(1).filter(pa.array(languages == language))):
                for codes in _ngram_codes(data):
                    total += np.bincount(codes, minlength=len(total))
    for language, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "bucket", "n"]
        )


def codewords(languages: int) -> np.ndarray:
    """A distinct row of bits per language: every split of up to five languages, else well separated random splits."""
    if languages <= 5:
        splits = [(1, *rest) for rest in itertools.product((0, 1), repeat=languages - 1) if not all(rest)]
        return np.array(splits, int).reshape(-1, languages).T
    rng, best, apart = np.random.default_rng(5), None, -1
    for _ in range(200):
        words = rng.integers(0, 2, (languages, 5 * int(np.ceil(np.log2(languages)))))
        distances = (words[:, None] != words[None]).sum(axis=2) + np.eye(languages, dtype=int) * words.shape[1]
        split = words.any(axis=0).all() and not words.all(axis=0).any()
        if split and distances.min() > apart:
            best, apart = words, distances.min()
    return best


def has_letter(text: str | Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass
class LanguageModel:
    """Languages, their codewords, and n-gram weights per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """A struct (lang, score, ambiguous) for every text.

        ``lang`` is ``und`` with score 0 for a null text, a text without a
        letter, or a model without languages. ``ambiguous`` marks texts whose
        second codeword comes close to the first (score below 0.6).
        """
        text = F.col(text) if isinstance(text, str) else text
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
        if not self.languages:
            return nothing
        return F.when(has_letter(text), _decoder(self)(text)).otherwise(nothing)


def _decoder(model: LanguageModel):
    names, codes, weights = np.array(model.languages, object), model.codes, model.weights

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def decode(text: pa.Array) -> pa.Array:
        margins = []
        for data, bounds in blocks(text):
            margin = np.zeros((len(bounds) - 1, codes.shape[1]))
            for grams in _ngram_codes(data):
                for bit in range(codes.shape[1]):
                    margin[:, bit] += sums_by_row(weights[bit][grams], bounds)
            margins.append(margin * EVIDENCE_SHARE)
        margin = np.concatenate(margins) if margins else np.zeros((0, codes.shape[1]))
        losses = np.logaddexp(0, -margin) @ codes.T + np.logaddexp(0, margin) @ (1 - codes.T)
        best = losses.argmin(axis=1) if len(losses) else np.zeros(0, int)
        score = 1 / np.exp(np.minimum(losses.min(axis=1, keepdims=True, initial=np.inf) - losses, 0)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score), pa.array(score < 0.6)], ["lang", "score", "ambiguous"]
        )

    return decode


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Fit the binary classifiers on all rows of ``texts`` (lang, text); rows without a language are skipped.

    What reaches the driver is one count per language and n-gram bucket.
    """
    texts = texts.where("lang IS NOT NULL").select("lang", "text")
    counts = texts.mapInArrow(_count_ngrams, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0), int), np.zeros((0, len(NGRAMS) * BUCKETS), np.float32))
    table = np.zeros((len(languages), len(NGRAMS), BUCKETS))
    rows = np.searchsorted(languages, counts["lang"].to_numpy(str))
    table.reshape(len(languages), -1)[rows, counts["bucket"].to_numpy(int)] = counts["n"]
    table = (table + 0.5) / (table + 0.5).sum(axis=2, keepdims=True)
    codes = codewords(len(languages))
    weights = [np.log(table[c == 1].mean(axis=0) / table[c == 0].mean(axis=0)).ravel() for c in codes.T]
    return LanguageModel(languages, codes, np.array(weights, np.float32).reshape(codes.shape[1], len(NGRAMS) * BUCKETS))
