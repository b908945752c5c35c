"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's distinct word shingles fall into 256 buckets by the top byte of
their hash. Of each bucket's smallest hash the sketch stores a register: its
count of leading zeros and the bits after the leading one. Bands of registers
propose pairs, the share of equal registers (less the share equal by chance)
estimates their similarity, and the shingle sets themselves decide.

Pairs within a group of copies are never listed. Documents with equal sets are
one node. In each band bucket, all nodes are compared with the node that
shares most buckets with others, usually the text the others derive from.
Only what is still unconnected there is compared further, and only where two
nodes share one of the rare shingles that any similar pair must share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.common import components, small_side
from tablefit.llm.kernels import distinct_shingles
from tablefit.session import cut_lineage

REGISTERS = 256
MANTISSA_BITS = 26
# 42 bands of six registers: two sets of similarity 0.8 share no band in 3 of a million cases.
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
# Five standard deviations of an estimate from 256 registers.
ESTIMATE_SLACK = 0.14

_TOPS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
_EMPTY_SEEDS = np.random.default_rng(7).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = np.random.default_rng(8).integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of 64-bit hashes: 256 registers of 6 + 26 bits.

    A bucket without a shingle takes the smallest hash of all shingles under a
    function of its own, so that short texts fill every register too.
    """
    first = np.searchsorted(shingles, _TOPS)
    lowest = shingles[np.minimum(first, len(shingles) - 1)]
    empty = (first == len(shingles)) | (lowest >> np.uint64(56) != _TOPS >> np.uint64(56))
    lowest = lowest << np.uint64(8)
    for at in range(0, len(shingles) if empty.any() else 0, 4096):
        part = (shingles[at : at + 4096, None] * _EMPTY_SEEDS[empty]).min(axis=0)
        lowest[empty] = part if at == 0 else np.minimum(lowest[empty], part)
    value = lowest >> np.uint64(11)
    zeros = (53 - np.frexp(value.astype(np.float64))[1]).astype(np.uint64)
    mantissa = ((value << zeros) & np.uint64((1 << 52) - 1)) >> np.uint64(52 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint32)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a sketch."""
    rows = sketch[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    keys = (rows * _BAND_SEEDS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def chance_matches(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Expected share of equal registers of two unrelated sets of these sizes."""
    zeros = np.arange(1, 54)[:, None]

    def share(size):  # of buckets whose smallest hash has that many leading zeros
        rate = np.maximum(size, 1) / REGISTERS
        return np.exp(-rate * 2.0**-zeros) - np.exp(-rate * 2.0 ** (1 - zeros))

    return (share(size_a) * share(size_b)).sum(axis=0) / 2**MANTISSA_BITS


def _sketch_sets(shingle: int):
    @F.arrow_udf("n_shingles bigint, set_id binary, bands array<bigint>")
    def sketch_sets(text: pa.Array) -> pa.Array:
        sizes, ids, keys = [], [], []
        for words in distinct_shingles(text, shingle):
            sizes.append(len(words))
            ids.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
            keys.append(band_keys(registers(words)).view(np.int64) if len(words) else None)
        lists = pa.array(keys, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), lists], ["n_shingles", "set_id", "bands"]
        )

    return sketch_sets


def _sketch_registers(shingle: int):
    @F.arrow_udf("size bigint, registers binary")
    def sketch_registers(text: pa.Array) -> pa.Array:
        found = [(len(words), registers(words).tobytes() if len(words) else b"") for words in distinct_shingles(text, shingle)]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())], ["size", "registers"]
        )

    return sketch_registers


@F.arrow_udf(T.DoubleType())
def _estimate(size_a: pa.Array, sketch_a: pa.Array, size_b: pa.Array, sketch_b: pa.Array) -> pa.Array:
    """Jaccard similarity by the share of equal registers, corrected for chance matches."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, REGISTERS) for x in (sketch_a, sketch_b))
    chance = chance_matches(size_a.to_numpy(zero_copy_only=False), size_b.to_numpy(zero_copy_only=False))
    return pa.array(np.maximum(0.0, ((a == b).mean(axis=1) - chance) / (1 - chance)))


def _similar(shingle: int, percent: int):
    @F.arrow_udf("boolean")
    def similar(text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(distinct_shingles(text_a, shingle), distinct_shingles(text_b, shingle)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    return similar


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose estimate comes near the threshold and whose full sets reach it."""
    sketches, words = texts.drop("text"), texts.select("doc_id", "text")
    near = (
        pairs.join(sketches.toDF("a", "size_a", "registers_a"), "a")
        .join(sketches.toDF("b", "size_b", "registers_b"), "b")
        .where(_estimate("size_a", "registers_a", "size_b", "registers_b") >= percent / 100 - ESTIMATE_SLACK)
        .select("a", "b")
    )
    both = near.join(words.toDF("a", "text_a"), "a").join(words.toDF("b", "text_b"), "b")
    return both.where(_similar(shingle, percent)("text_a", "text_b")).select("a", "b")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each node of a bucket with the bucket's most shared node."""
    shared = buckets.groupBy("node").agg(F.sum("size").alias("shared"))
    rows = buckets.join(shared, "node")
    centres = rows.groupBy("key").agg(F.max(F.struct("shared", (-F.col("node")).alias("low"))).alias("centre"))
    return rows.join(centres, "key").selectExpr("node AS a", "-centre.low AS b").where("a <> b").distinct()


def _shingle_rows(shingle: int):
    def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for at in range(0, len(nodes), 100):
                sets = list(distinct_shingles(batch.column(2)[at : at + 100], shingle))
                sizes = [len(x) for x in sets]
                columns = [np.repeat(x[at : at + 100], sizes) for x in (nodes, labels)] + [np.concatenate(sets).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["node", "label", "shingle"])

    return shingle_rows


def _rest_pairs(buckets: DataFrame, labels: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs between components met in one bucket that may still be similar enough.

    Only shingles found in several components count here. Each node lists its
    own from the most frequent to the rarest, in one order for all nodes. The
    first shingle that a pair shares, seen from the rare end, stands at a place
    no lower than the number of shingles they share. Two sets of sizes x and y
    need percent / (100 + percent) * (x + y) of them, so only the few rare ones
    at or above that place are joined. Texts of one template that differ in
    more than the threshold allows have none, however many they are.
    """
    rows = buckets.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("label"))
    mixed = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    nodes = cut_lineage(rows.join(mixed.select("key"), "key").select("node", "label").distinct())
    # The label travels with the text: a row per shingle is shuffled by its shingle alone.
    words = texts.withColumnRenamed("doc_id", "node").join(nodes, "node").select("node", "label", "text")
    words = words.mapInArrow(_shingle_rows(shingle), "node bigint, label bigint, shingle bigint")
    across = words.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
    common = words.select("node", "shingle").join(across.where("low <> high").select("shingle", "n"), "shingle")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
    sizes = texts.select(F.col("doc_id").alias("node"), "size").join(nodes, "node")
    rare = common.select("node", "shingle", place.alias("place")).join(sizes, "node")
    rare = cut_lineage(rare.where(f"100 * place >= {percent} * size"))
    a, b = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "size", "place"))) for side in "ab")
    a = a.where(f"(100 + {percent}) * place_a >= 2 * {percent} * size_a")  # the smaller set of a pair
    enough = f"(100 + {percent}) * least(place_a, place_b) >= {percent} * (size_a + size_b)"
    pairs = a.join(b, "shingle").where("label_a <> label_b AND (size_a, node_a) < (size_b, node_b)").where(enough)
    return pairs.selectExpr("node_a AS a", "node_b AS b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent``, directly or through others.

    Returns a row per row of ``documents`` (doc_id, text; more columns are
    ignored): doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (true for that document). Words are runs of characters
    other than white space, with A-Z in lower case; a text of fewer words
    than a shingle is one shingle. Null and wordless texts have no shingle,
    stand alone and are kept. Rows of one doc_id are one document and share
    its fate. Rows without a doc_id are kept, with a null component_id.
    """
    sets = _sketch_sets(shingle)("text")
    sketched = cut_lineage(documents.select("doc_id", sets.alias("set")).select("doc_id", "set.*"))
    nodes = sketched.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
    nodes = cut_lineage(nodes.agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))

    rows = nodes.select("node", F.explode("bands").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = cut_lineage(rows.join(small_side(cut_lineage(sizes)), "key"))
    proposed = small_side(cut_lineage(buckets.selectExpr("node AS doc_id").distinct()))
    texts = documents.select("doc_id", "text").join(proposed, "doc_id", "left_semi")
    texts = cut_lineage(texts.withColumn("sketch", _sketch_registers(shingle)("text")).select("doc_id", "text", "sketch.*").where("size > 0"))
    texts = texts.select("doc_id", "size", "registers", "text")

    # One id with several texts is one node of the graph, so its sets are linked through it.
    links = cut_lineage(_confirmed(_star_pairs(buckets), texts, shingle, percent))
    rest = _rest_pairs(buckets, components(links), texts, shingle, percent)
    same_id = sketched.where("set_id IS NOT NULL").join(nodes.select("set_id", "node"), "set_id").where("doc_id <> node")
    same_id = same_id.join(sketched.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high"), "doc_id")
    links = links.unionByName(_confirmed(rest, texts, shingle, percent)).unionByName(same_id.selectExpr("doc_id AS a", "node AS b"))
    labels = components(links)

    found = sketched.drop("bands").join(nodes.select("set_id", "node"), "set_id", "left").join(labels, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
