"""Dense statistics of texts for the classifiers, computed on raw bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.kernels import LOWERED, UPPER, blocks, byte_class, span_hashes, sums_by_row, word_spans

DIGITS = byte_class("0123456789")
LETTERS = byte_class(tuple(range(0x41, 0x5B)) + tuple(range(0x61, 0x7B)) + tuple(range(0x80, 0x100)))
SYMBOLS = byte_class("#*$%&|<>@^~=+_/\\")
MARKS = byte_class("!?")
STOPS = byte_class(".,;:")
NAMES = (
    "log_words", "word_length", "symbols", "capitals", "digits", "marks", "stops", "distinct_words", "repeated_next", "line_words", "beyond_ascii",
)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(text: pa.Array) -> pa.Array:
    """The statistics of NAMES for every text, in that order; zeros for an empty or null text."""
    found = [np.zeros((0, len(NAMES)))]
    for data, bounds in blocks(text):
        starts, ends, rows = word_spans(data, bounds)
        hashes = span_hashes(LOWERED[data], starts, ends)
        words = np.maximum(np.diff(rows), 1)
        size = np.maximum(np.diff(bounds), 1)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        own = np.array([len(np.unique(hashes[a:b])) for a, b in zip(rows[:-1], rows[1:])])

        def rate(table: np.ndarray, data=data, bounds=bounds) -> np.ndarray:
            return sums_by_row(table[data], bounds)

        columns = [np.log1p(np.diff(rows)), sums_by_row(ends - starts, rows) / words, rate(SYMBOLS) / words, rate(UPPER) / size, rate(DIGITS) / size]
        columns += [rate(MARKS) / words, rate(STOPS) / words, own / words, sums_by_row(again, rows) / words]
        columns += [np.diff(rows) / (rate(byte_class("\n")) + 1), rate(byte_class(tuple(range(0x80, 0x100)))) / size]
        found.append(np.stack(columns, axis=1))
    return pa.array(list(np.concatenate(found)), pa.list_(pa.float64()))
