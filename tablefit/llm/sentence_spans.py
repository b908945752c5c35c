"""Passages that repeat across documents, found as runs of consecutive sentences and as windows of words.

Every run of a few sentences is hashed and joined over the whole corpus. The
first place of a run stays; sentences inside any later one are removed. A long
sentence counts as several parts.

Sentences line up only where both copies start one, so windows of 40 words are
joined as well, wherever they start. Of every 11 neighbouring windows the one
with the smallest hash is taken. The words alone decide which, so any 50 words
that two places share hold a window taken in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.kernels import LOWERED, blocks, byte_class, run_hashes, span_hashes, word_spans
from tablefit.session import cut_lineage

PART_WORDS = 16
SHARED_WORDS, WINDOW_WORDS = 50, 40
FOUND_TYPE = T.StructType().add("text", T.StringType()).add("n_parts", T.LongType()).add("n_removed", T.LongType())
_SENTENCE_END = byte_class(".!?")


def part_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first word of every sentence part, given the words' start and end bytes and each row's bounds among them.

    A part ends with a word that ends in ``.``, ``!`` or ``?``, at a line
    break, at the end of the text, or after 16 words.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    last = _SENTENCE_END[data[ends - 1]]
    last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    first = np.concatenate([[True], last[:-1]])
    first[rows[:-1][np.diff(rows) > 0]] = True
    return np.flatnonzero(_places(np.flatnonzero(first), len(starts)) % PART_WORDS == 0)


def _places(first: np.ndarray, words: int) -> np.ndarray:
    """Each word's place in its group, given the first word of every group."""
    return np.arange(words) - np.repeat(first, np.diff(np.append(first, words)))


def _whole_runs(codes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first member of every run of ``length`` codes; shorter rows have none."""
    hashes, runs = run_hashes(codes, bounds, length)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(runs))
    whole = (np.diff(bounds) >= length)[rows]
    at = np.arange(len(hashes)) + (bounds - runs)[:-1][rows]
    return hashes[whole], rows[whole], at[whole]


def _smallest(hashes: np.ndarray, rows: np.ndarray, among: int) -> np.ndarray:
    """Where the smallest of every ``among`` neighbouring hashes of a row stands."""
    if len(hashes) < among:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, among).argmin(axis=1) + np.arange(len(hashes) - among + 1)
    return np.unique(lowest[rows[: len(lowest)] == rows[among - 1 :]])


def _run_rows(run: int):
    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for data, bounds in blocks(batch.column(1)):
                starts, ends, words = word_spans(data, bounds)
                if len(starts):
                    first = part_starts(data, starts, ends, words)
                    codes = span_hashes(LOWERED[data], starts, ends)
                    parts = np.add.reduceat(codes * (2 * _places(first, len(codes)).astype(np.uint64) + np.uint64(3)), first)
                    hashes, rows, at = _whole_runs(parts, np.searchsorted(first, words), run)
                    yield _batch(ids, done, words, hashes, rows, first[at], np.append(first, len(codes))[at + run], 1)
                    hashes, rows, at = _whole_runs(codes, words, WINDOW_WORDS)
                    taken = _smallest(hashes, rows, SHARED_WORDS - WINDOW_WORDS + 1)
                    yield _batch(ids, done, words, hashes[taken], rows[taken], at[taken], at[taken] + WINDOW_WORDS, WINDOW_WORDS)
                done += len(bounds) - 1

    return run_rows


def _batch(ids: pa.Array, done: int, words: np.ndarray, hashes: np.ndarray, rows: np.ndarray, at: np.ndarray, to: np.ndarray, apart: int) -> pa.RecordBatch:
    places = [pa.array((place - words[rows]).astype(np.int32)) for place in (at, to)]
    apart = pa.array(np.full(len(rows), apart, np.int32))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows + done)), *places, apart, pa.array(hashes.view(np.int64))], ["doc_id", "at", "to", "apart", "run"])


@F.arrow_udf(FOUND_TYPE)
def _without_words(text: pa.Array, repeated: pa.Array) -> pa.Array:
    kept, totals, removed, lists, done = [], [], [], repeated.to_pylist(), 0
    for data, bounds in blocks(text):
        starts, ends, words = word_spans(data, bounds)
        first = part_starts(data, starts, ends, words)
        parts = np.searchsorted(first, words)
        gone = np.zeros(len(starts) + 1, bool)
        for row, places in enumerate(lists[done : done + len(bounds) - 1]):
            for place in places or ():
                gone[words[row] + place["at"] : words[row] + place["to"]] = True
        done += len(bounds) - 1
        opens = np.zeros(len(gone), bool)  # white space between parts stays
        opens[first] = opens[-1] = True
        cuts = starts[np.flatnonzero(gone[:-1] & (opens[:-1] | ~np.roll(gone, 1)[:-1]))]
        resumes = ends[np.flatnonzero(gone[:-1] & (opens[1:] | ~gone[1:]))]
        touched = np.concatenate([[0], np.cumsum(np.logical_or.reduceat(gone[:-1], first))]) if len(first) else np.zeros(1, int)
        for row, (cut, last) in enumerate(zip(np.searchsorted(cuts, bounds[:-1]), np.searchsorted(cuts, bounds[1:]))):
            edges = [bounds[row], *np.column_stack([cuts[cut:last], resumes[cut:last]]).ravel(), bounds[row + 1]]
            kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
        totals += np.diff(parts).tolist()
        removed += np.diff(touched[parts]).tolist()
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_parts", "n_removed"]
    )


def _merged(spans: DataFrame) -> DataFrame:
    """The words covered by ``spans`` (doc_id, at, to) as ranges that don't touch."""
    ordered = Window.partitionBy("doc_id").orderBy("at", "to")
    reached = F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.select("doc_id", "at", "to", F.coalesce(F.col("at") > reached, F.lit(True)).alias("opens"))
    ranges = opened.select("doc_id", "at", "to", F.count_if("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("range"))
    return ranges.groupBy("doc_id", "range").agg(F.min("at").alias("at"), F.max("to").alias("to"))


def without_repeated_passages(documents: DataFrame, run: int = 3) -> DataFrame:
    """Remove what lies in a repeat of ``run`` consecutive sentences, or of 40 words, seen before by document id and place.

    Of any 50 or more words that repeat, at most ten at either end stay.

    Returns a row per row of ``documents`` (doc_id, text): doc_id, text (an
    empty one for null), n_parts (its sentence parts) and n_removed (parts that
    lost words). A-Z and the white space between words don't matter for equality. Rows of one
    doc_id are treated alike, and a row without doc_id is left as it is.
    """
    documents = documents.select("doc_id", "text")
    # The runs outgrow the texts, so they are found twice rather than kept as a table.
    runs = documents.where("doc_id IS NOT NULL").mapInArrow(_run_rows(run), "doc_id bigint, at int, to int, apart int, run bigint")
    first = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1")
    first = cut_lineage(first)  # as a table of its own, so that the join can split a run found everywhere
    first = first.hint("merge")  # hashes hardly compress, so a small file can still be too much to broadcast
    later = runs.join(first, "run").where("doc_id <> first.doc_id OR at >= first.at + apart")  # a window doesn't repeat itself
    later = cut_lineage(_merged(later).groupBy("doc_id").agg(F.collect_list(F.struct("at", "to")).alias("repeated")))
    found = documents.join(later, "doc_id", "left").select("doc_id", _without_words("text", "repeated").alias("found"))
    return found.select("doc_id", "found.*")
