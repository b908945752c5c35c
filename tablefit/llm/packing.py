"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence give full sequences and a rest. The rests are
packed by a plan over their length histogram: combinations of two or three
lengths that fill a sequence exactly are repeated as often as a non-negative
least-squares fit to the histogram says, and what rounding leaves over is
packed greedily, longest first. The histogram and the plan have a size set by
the sequence length alone; pieces find their place by length and rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.token_counts import read_tokenizer
from tablefit.session import cut_lineage

END_TOKEN = 1
# How a text is split before byte pairs are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part bigint, place bigint"


def _cut_documents(vocabulary: dict[bytes, int], added: dict[str, int], window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=added)
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_TOKEN], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7, names)

    return cut


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that add up to ``window``, from lengths that occur.

    All pairs, and for every length triples with each of 24 companions spread
    evenly over the documents.
    """
    lengths = np.flatnonzero(histogram)
    lengths = lengths[(lengths > 0) & (lengths < window)]
    if not len(lengths):
        return np.zeros((0, 3), np.int64)
    share = np.cumsum(histogram[lengths]) / histogram[lengths].sum()
    companions = np.unique(lengths[np.minimum(np.searchsorted(share, (np.arange(24) + 0.5) / 24), len(lengths) - 1)])
    companions = np.concatenate([[0], companions])
    a, b = (x.ravel() for x in np.meshgrid(lengths, companions))
    found = np.sort(np.stack([a, b, window - a - b], axis=1), axis=1)
    found = found[found[:, 0] >= 0]
    present = histogram > 0
    present[0] = True
    found = found[present[found].all(axis=1) & (found[:, 1] > 0)]
    return np.unique(found, axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram in least squares, by accelerated projected gradients."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    used = np.bincount(patterns.ravel(), minlength=len(wanted))
    scale = 3.0 * max(1, used[1:].max(initial=1))  # bounds the largest eigenvalue
    repeats = ahead = np.zeros(len(patterns))
    for k in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(ahead, 3), len(wanted))
        short = wanted - made
        short[0] = 0
        after = np.maximum(0, ahead + short[patterns].sum(axis=1) / scale)
        ahead = after + k / (k + 3) * (after - repeats)
        repeats = after
    return repeats


def packing_plan(histogram: np.ndarray, window: int) -> np.ndarray:
    """Where pieces go: rows (length, first rank, first sequence, offset), sorted.

    The piece of a length with rank r lies in the last block with a first rank
    of at most r, in sequence first sequence + r - first rank. Sequences are
    numbered without gaps.
    """
    left, placed = histogram.astype(np.int64).copy(), np.zeros(window + 1, np.int64)
    rows, sequences = [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            rows.append((length, placed[length], sequences, offset))
            placed[length] += times
            left[length] -= times
            offset += length
        sequences += times

    if left[window]:
        place([window], int(left[window]))
    patterns = combinations(left, window)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = [int(x) for x in patterns[at][::-1] if x]
        times = min(int(repeats[at]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if times > 0:
            place(lengths, times)
    while left.any():
        lengths, room, free = [], window, left.copy()
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        place(lengths, min(int(left[x]) // lengths.count(x) for x in set(lengths)))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _places(plan: np.ndarray):
    starts = (plan[:, 0] << 48) + plan[:, 1]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        block = plan[np.searchsorted(starts, (length << 48) + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(block[:, 2] + rank - block[:, 1]), pa.array(block[:, 3])], ["sequence_id", "offset"])

    return places


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, window: int = 2048) -> DataFrame:
    """Tokenize all ``documents`` (doc_id, text) and place every token in a sequence of at most ``window`` tokens.

    ``tokenizer_file`` is a byte-level tokenizer of the ``tokenizers`` library, by
    default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR; only the
    driver reads it. The text of an added token, such as an end mark, gets that
    token's id. Each
    document ends with token 1, so a null or empty text is that token alone.
    Returns a row per piece of a document: doc_id, start (tokens of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset (there).
    Repeated rows are packed like any other; more columns are ignored.
    """
    vocabulary, added = read_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Written once: a piece's place in its partition holds even if a task is run again later.
    pieces = cut_lineage(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_cut_documents(vocabulary, added, window), _PIECES))
    counts = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.withColumn("to", _places(packing_plan(histogram, window))("length", "rank"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "to.sequence_id", "to.offset")
