"""Clusters against a plain reading of the same steps in whole numbers."""

import hashlib
import math

import numpy as np

from tablefit.llm import queries
from tablefit.llm.common import corpus_session


def brute_force(rows):
    vectors = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centroids = [vectors[i] for i in first]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(5):
        near = assigned()
        for k in range(len(centroids)):
            if own := [vectors[i] for i, (_, cluster) in near.items() if cluster == k]:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    near = assigned()
    per = {k: sum(d for d, c in near.values() if c == k) for k in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, per[c], sum(per.values()), digests[c]) for i, (d, c) in near.items())


def found_in(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return sorted(tuple(r) for r in queries.embedding_clusters(spark, str(folder)).fillna(-1).collect())


def test_clusters_equal_brute_force(spark, tmp_path):
    corpus_session(spark)
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(0, 0.2, (150, 64)), 2).astype(np.float32)
    vectors[20:60] = vectors[20]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [[], [0.5] * 63, [0.5] * 65, None, [None] + [0.1] * 63, [float("nan")] + [0.1] * 63, [float("inf")] + [0.1] * 63]
    assert found_in(spark, tmp_path, rows + [(200 + k, v, "x") for k, v in enumerate(odd)]) == brute_force([r[:2] for r in rows])


def test_few_huge_and_no_vectors(spark, tmp_path):
    assert found_in(spark, tmp_path / "none", []) == []
    found = found_in(spark, tmp_path / "few", [(1, [1e30] * 64, "x"), (2, [-1e30] * 64, "x"), (None, [0.0] * 64, "x")])
    assert len(found) == 3 and {r[2] for r in found} == {0}
