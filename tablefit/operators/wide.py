"""Least squares over categories with very many levels, without a matrix of all features.

Rows become sparse vectors, which hold only the few features that aren't zero,
and an iterative solver keeps a handful of vectors as long as the feature list.

Features that depend on earlier ones are found in parts. Within a level of the
widest category, everything that its levels explain is gone once the level's
means are taken off the other features. What still depends on each other there,
together with those means, gives every dependency of the whole design. Of each,
the feature that comes last goes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.operators.factor import factors, independent_columns
from tablefit.operators.regression import MODEL_NUMERIC, TARGET
from tablefit.session import cut_lineage, temporary_table

# Share of the largest part of a dependency below which a feature has no part in it.
NO_PART = 1e-8


def feature_names(levels: dict[str, list[str]], numeric: Sequence[str]) -> list[str]:
    """All features in order: const, the numbers, and a dummy per level but each column's first."""
    return ["const", *numeric, *(f"{c}_{v}" for c, values in levels.items() for v in values[1:])]


def sparse_features(df: DataFrame, levels: dict[str, list[str]], numeric: Sequence[str], name: str = "features") -> DataFrame:
    """``df`` with all features but const as one sparse vector. Levels that aren't listed have no dummy."""
    tokens = F.array_compact(F.array(*[F.concat(F.lit(f"{c}\0"), F.col(c)) for c in levels]))
    words = [f"{c}\0{v}" for c, values in levels.items() for v in values[1:]]
    parts, found = list(numeric), df
    if words:
        dummies = CountVectorizerModel.from_vocabulary(words, inputCol="_levels", outputCol="_dummies")
        parts, found = [*parts, "_dummies"], dummies.transform(df.withColumn("_levels", tokens))
    return VectorAssembler(inputCols=parts, outputCol=name).transform(found).drop("_levels", "_dummies")


def dependent_features(train: DataFrame, levels: dict[str, list[str]], numeric: Sequence[str]) -> set[int]:
    """The places, in ``feature_names``, of features that are constant or a linear combination of earlier ones.

    The driver holds a number per feature and dependency, and a matrix of the
    features outside the widest category.
    """
    widest = max(levels, key=lambda c: len(levels[c]), default=None)
    names = feature_names(levels, numeric)
    others: dict[int, Column] = {i + 1: F.col(c).cast("double") for i, c in enumerate(numeric)}
    place, at = {}, len(numeric) + 1
    for column, values in levels.items():
        for value in values[1:]:
            if column == widest:
                place[value] = at
            else:
                others[at] = F.coalesce((F.col(column) == value).cast("double"), F.lit(0.0))
            at += 1
    group = F.when(F.col(widest) != levels[widest][0], F.col(widest)) if place else F.lit(None).cast("string")
    table = train.select(group.alias("level"), *(e.alias(f"x{i}") for i, e in others.items()))
    with temporary_table(table) as rows:
        spread = rows.agg(F.count("*").alias("n"), *(F.stddev_pop(f"x{i}").alias(f"x{i}") for i in others)).first()
        varying = [i for i in others if spread[f"x{i}"]]
        means = cut_lineage(rows.groupBy("level").agg(F.count("*").alias("n"), *(F.avg(f"x{i}").alias(f"m{i}") for i in varying)))
        within = rows.join(means.withColumnRenamed("level", "of"), F.expr("level <=> of")).select(*((F.col(f"x{i}") - F.col(f"m{i}")).alias(f"x{i}") for i in varying))
        factor = factors(within, within.columns).get(0)
    lengths = np.sqrt(spread["n"]) * np.array([0.0, *(spread[f"x{i}"] for i in varying)])
    combinations = []
    if factor is not None and varying:
        kept, basis = independent_columns(factor, len(varying) + 1, lengths=lengths)
        inside = basis.T @ factor.r
        for j in set(range(1, len(varying) + 1)) - set(kept):
            weights = np.zeros(len(varying) + 1)
            weights[kept] = -np.linalg.solve(np.triu(inside[:, kept]), inside[:, j])
            weights[j] = 1.0
            combinations.append(weights)
    # A combination that is constant within every level is a combination of the levels' dummies.
    per_level = [sum((F.col(f"m{i}") * float(w) for i, w in zip(varying, weights[1:]) if w), F.lit(0.0)) for weights in combinations]
    found = {r["level"]: r for r in means.select("level", "n", F.array(*per_level).cast("array<double>").alias("value")).toLocalIterator()}
    base = np.array(found[None]["value"]) if None in found else np.zeros(len(combinations))
    size = np.zeros(len(names))
    size[0] = np.sqrt(spread["n"])
    size[varying] = lengths[1:]
    parts = np.zeros((len(combinations) + (None not in found), len(names)))
    for row, weights in enumerate(combinations):
        parts[row, varying], parts[row, 0] = weights[1:], -base[row]
    for level, r in found.items():
        if level is not None:
            size[place[level]] = np.sqrt(r["n"])
            parts[: len(combinations), place[level]] = base - np.array(r["value"])
    if None not in found:  # without the first level, the others' dummies add up to const
        parts[-1] = np.where(size > 0, -1.0, 0.0)
        parts[-1, varying], parts[-1, 0] = 0.0, 1.0
    return {i for i in range(1, len(names)) if size[i] == 0} | set(_last_parts(parts * size))


def _last_parts(combinations: np.ndarray) -> list[int]:
    """For every dependency, a row each, the last feature that has a part in it once earlier ones are used up."""
    last = []
    while len(combinations):
        combinations = combinations / np.abs(combinations).max(axis=1, keepdims=True)
        last.append(int(np.flatnonzero(np.abs(combinations).max(axis=0) > NO_PART)[-1]))
        row = int(np.abs(combinations[:, last[-1]]).argmax())
        used = combinations[row] / combinations[row, last[-1]]
        combinations = np.delete(combinations, row, axis=0)
        combinations = combinations - np.outer(combinations[:, last[-1]], used)
        combinations[:, last[-1]] = 0.0
    return last


def fit_iteratively(train: DataFrame, levels: dict[str, list[str]], numeric: Sequence[str] = MODEL_NUMERIC, target: str = TARGET) -> list[tuple[str, float]]:
    """(term, estimate) of the least squares of ``fit_ols``, found by MLlib's L-BFGS on sparse rows."""
    names = feature_names(levels, numeric)
    train = train.where(F.col(target).isNotNull())
    dropped = dependent_features(train, levels, numeric)
    kept = [i for i in range(1, len(names)) if i not in dropped]
    if not kept:
        return [("Intercept", float(train.agg(F.avg(target)).first()[0]))]
    rows = sparse_features(train, levels, numeric, "all_features").select(target, "all_features")
    rows = VectorSlicer(inputCol="all_features", outputCol="features", indices=[i - 1 for i in kept]).transform(rows)
    solver = LinearRegression(labelCol=target, solver="l-bfgs", regParam=0.0, elasticNetParam=0.0, maxIter=2000, tol=1e-15, standardization=True, fitIntercept=True)
    with temporary_table(rows.select(target, "features")) as written:
        model = solver.fit(written)
    return [("Intercept", float(model.intercept)), *[(names[i], float(b)) for i, b in zip(kept, model.coefficients.toArray())]]
