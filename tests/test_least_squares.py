"""Fits from triangular factors, and of very wide designs, against NumPy on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import regression as rg
from tablefit.operators.factor import factors
from tablefit.operators.wide import dependent_features, feature_names, fit_iteratively


def table(spark, columns):
    names = list(columns)
    rows = [(i, *map(float, r)) for i, r in enumerate(zip(*columns.values()))]
    return spark.createDataFrame(rows, "s_no long, " + ", ".join(f"{c} double" for c in names)).repartition(5)


@pytest.fixture(scope="module")
def nearly_dependent(spark):
    """b differs from a by a ten-millionth of its length, c not at all, and d is constant; the numbers lie far from zero."""
    random = np.random.default_rng(1)
    a, noise, e = random.normal(5e4, 3.0, 400), random.normal(0, 3e-7, 400), random.normal(size=400)
    x = {"a": a, "b": a + noise, "c": 2 * a - 7, "d": np.full(400, 3.5), "e": e}
    x["y"] = 2 + 0.5 * (a - 5e4) + 4e6 * noise + e + random.normal(0, 0.1, 400)
    return x


def test_small_independent_parts_are_kept(spark, nearly_dependent):
    design = rg.build_design({}, ["a", "b", "c", "d", "e"])
    fit = rg.fit_ols(table(spark, nearly_dependent), design, "y")
    assert [n for n, kept in zip(design.names, fit.kept) if not kept] == ["c", "d"]
    x = np.column_stack([np.ones(400), *(nearly_dependent[c] - nearly_dependent[c][0] for c in "abe")])
    beta, ssr, *_ = np.linalg.lstsq(x / np.linalg.norm(x, axis=0), nearly_dependent["y"], rcond=None)
    beta = beta / np.linalg.norm(x, axis=0)
    assert [fit.estimate[i] for i in (1, 2, 5)] == pytest.approx(beta[1:].tolist(), rel=1e-3)
    assert fit.ssr == pytest.approx(ssr[0], rel=1e-6)


@pytest.fixture(scope="module")
def plain(spark):
    random = np.random.default_rng(2)
    x = {c: random.normal(size=300) for c in "abcd"}
    return x | {"twice": 2 * x["a"] + 1, "sum": x["a"] - x["b"], "none": np.zeros(300), "y": x["a"] + 0.5 * x["b"] + random.normal(size=300)}


def test_minimum_norm_equals_the_pseudo_inverse(spark, plain):
    names = ["a", "b", "twice", "sum", "none", "c"]
    fit = rg.fit_ols(table(spark, plain), rg.build_design({}, names), "y")
    x = np.column_stack([np.ones(300), *(plain[c] for c in names)])
    inverse = np.linalg.pinv(x)
    expected = inverse @ plain["y"]
    variance = ((plain["y"] - x @ expected) ** 2).sum() / (300 - 4)
    estimates, errors = rg.minimum_norm(fit)
    assert estimates == pytest.approx(expected, abs=1e-9)
    assert errors == pytest.approx(np.sqrt(variance * (inverse**2).sum(axis=1)), abs=1e-9)


def test_simpler_models_equal_fits_of_the_remaining_terms(spark, plain):
    rows = table(spark, plain)
    names = ["a", "b", "c", "d"]
    removed, left = rg.simplified(rg.fit_ols(rows, rg.build_design({}, names), "y"))
    remaining = list(names)
    for place, p_value in removed:
        fit = rg.fit_ols(rows, rg.build_design({}, remaining), "y")
        worst = max(rg.coefficient_table(spark, fit).where("term <> 'Intercept'").collect(), key=lambda r: r["p_value"])
        assert worst["term"] == names[place - 1] and worst["p_value"] == pytest.approx(p_value) and p_value > 0.05
        remaining.remove(worst["term"])
    last = rg.fit_ols(rows, rg.build_design({}, remaining), "y")
    assert removed and [left[0], *(left[names.index(n) + 1] for n in remaining)] == pytest.approx([e for e in last.estimate if e is not None])


def test_spread_of_predictions(spark, plain):
    rows = table(spark, plain)
    design = rg.build_design({}, ["a", "twice", "b"])
    fit = rg.fit_ols(rows, design, "y")
    x = np.column_stack([np.ones(300), plain["a"], plain["b"]])
    expected = np.sqrt(1 + np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x))
    found = {r["s_no"]: r["spread"] for r in rows.select("s_no", rg.prediction_spread(fit, design).alias("spread")).collect()}
    assert [found[i] for i in range(300)] == pytest.approx(expected)


def test_dependent_levels_are_those_the_direct_fit_drops(spark):
    random = np.random.default_rng(3)
    rows = []
    for i in range(600):
        city = int(random.integers(1, 12))
        rows.append((i, f"c{city:02}", f"r{city % 3}", "only", float(city * 2), float(random.normal()), float(random.normal())))
    df = spark.createDataFrame(rows, "s_no long, city string, region string, kind string, by_city double, x double, y double")
    everything = df.unionByName(df.limit(2).withColumns({"city": F.lit("c00"), "kind": F.lit("rare"), "y": F.lit(None).cast("double")}))
    for numeric in (["x"], ["by_city", "x"]):
        for columns in (["city", "region", "kind"], ["region", "city"], ["kind"]):
            levels = rg.category_levels(everything, columns)
            fit = rg.fit_ols(df, rg.build_design(levels, numeric), "y")
            names = feature_names(levels, numeric)
            assert names == fit.names
            assert {names[i] for i in dependent_features(df, levels, numeric)} == {n for n, kept in zip(names, fit.kept) if not kept}


def test_twenty_thousand_levels(spark):
    levels = 20_000
    df = spark.range(3 * levels).selectExpr("id AS s_no", f"id % {levels} AS city", "sin(id) AS x", "0.01 * cos(id * 7) AS noise")
    df = df.selectExpr("s_no", "concat('c', lpad(city, 6, '0')) AS city", "x", "city % 100 + 3 * x + noise AS y")
    found = dict(fit_iteratively(df, rg.category_levels(df, ["city"]), ["x"], "y"))
    i = np.arange(3 * levels)
    city, x = i % levels, np.sin(i)
    y = city % 100 + 3 * x + 0.01 * np.cos(i * 7)
    mean_x, mean_y = (np.bincount(city, v) / 3 for v in (x, y))
    slope = ((x - mean_x[city]) * y).sum() / ((x - mean_x[city]) ** 2).sum()
    effects = mean_y - slope * mean_x
    assert len(found) == levels + 1 and found["x"] == pytest.approx(slope, rel=1e-4)
    assert [found[f"city_c{k:06}"] for k in range(1, levels, 97)] == pytest.approx((effects - effects[0])[1::97].tolist(), rel=1e-3, abs=1e-3)


def test_levels_reach_the_fit_as_places(spark):
    """A column of places counts like the dummies it stands for, wherever it stands among the columns."""
    places = [2, 0, 3, 1, 3, 2, 1, 0, 2, 3]
    rows = [(k % 2, float(k * k), place, 1.5 * k + place) for k, place in enumerate(places)]
    short = spark.createDataFrame(rows, "fold int, x double, place int, y double")
    wide = short.select("fold", "x", *(F.when(F.col("place") == n, 1.0).otherwise(0.0).alias(f"d{n}") for n in (1, 2, 3)), "y")
    found, expected = factors(short, ["x", "place", "y"], "fold", {"place": 3}), factors(wide, ["x", "d1", "d2", "d3", "y"], "fold")
    assert found.keys() == expected.keys() == {0, 1}
    for fold, factor in found.items():
        assert factor.rows == 5 and (factor.low == expected[fold].low).all() and (factor.high == expected[fold].high).all()
        np.testing.assert_allclose(factor.r.T @ factor.r, expected[fold].r.T @ expected[fold].r, atol=1e-9)
