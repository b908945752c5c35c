import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import regression as rg
from tablefit.plans import jobs, price_model as pm


def small_fit(spark, extra=None):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    df = spark.createDataFrame(rows, "s_no long, x double, y double")
    numeric = ["x"]
    if extra == "copy":
        df, numeric = df.withColumn("x2", F.col("x")), ["x", "x2"]
    if extra == "zero":
        df, numeric = df.withColumn("z", F.lit(0.0)), ["x", "z"]
    design = rg.build_design({}, numeric)
    return df, design, rg.fit_ols(df, design, target="y")


@pytest.mark.parametrize("extra", [None, "copy", "zero"])
def test_hand_worked_regression(spark, extra):
    df, design, fit = small_fit(spark, extra)
    coef = rg.coefficient_table(spark, fit).collect()
    by = {r["term"]: r for r in coef}
    assert by["x"]["estimate"] == pytest.approx(0.6) and by["Intercept"]["estimate"] == pytest.approx(2.2)
    assert by["x"]["std_error"] == pytest.approx(0.282843, abs=1e-6)
    assert by["Intercept"]["std_error"] == pytest.approx(0.938083, abs=1e-6)
    assert by["x"]["t_value"] == pytest.approx(2.121320, abs=1e-6)
    assert by["x"]["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert by["Intercept"]["p_value"] == pytest.approx(0.100743, abs=1e-6)
    if extra:
        dropped = [r["term"] for r in coef if r["dropped"]]
        assert dropped == [design.names[2]]
    s = rg.fit_summary(spark, fit).first()
    assert fit.ssr == pytest.approx(2.4)
    assert (s["r2"], s["adj_r2"], s["f_stat"]) == (pytest.approx(0.6), pytest.approx(0.466667, abs=1e-6), pytest.approx(4.5))
    assert s["log_likelihood"] == pytest.approx(-5.259770, abs=1e-6)
    assert s["aic"] == pytest.approx(14.519539, abs=1e-6) and s["bic"] == pytest.approx(13.738415, abs=1e-6)
    pred = df.select("s_no", (F.col("y") - rg.prediction_expr(fit, design)).alias("e"))
    d = rg.residual_diagnostics(spark, pred, fit).first()
    assert d["durbin_watson"] == pytest.approx(2.016667, abs=1e-6)
    assert d["omnibus"] is None


def test_price_model_matches_least_squares(spark, data_root):
    model = pm.train_price_model(spark, os.path.join(data_root, "sf0.001"))
    fit, design = model.fit, model.design
    kept = [i for i in range(design.k) if fit.kept[i]]
    train = rg.design_wide(model.rows.where(F.col("split") == "Train"), design, ["Price_log"]).toPandas()
    x = train[[f"f{i}" for i in kept]].to_numpy()
    y = train["Price_log"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.linalg.matrix_rank(x) == len(kept)
    for pos, i in enumerate(kept):
        assert fit.estimate[i] == pytest.approx(beta[pos], rel=1e-6, abs=1e-9)
    resid = y - x @ beta
    assert fit.ssr == pytest.approx(float(resid @ resid), rel=1e-9)
    # residuals are orthogonal to every kept feature
    assert np.abs(x.T @ resid).max() < 1e-6 * np.abs(x).max() * len(y)


def test_split_is_deterministic_and_about_thirty_percent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "s_no")
    a = rg.assign_split(df).groupBy("split").count().collect()
    b = rg.assign_split(df.repartition(13)).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    test_share = dict(map(tuple, a))["Test"] / 20000
    assert 0.28 < test_share < 0.32


def test_md5_hash_of_key(spark):
    import hashlib

    row = spark.createDataFrame([(17,)], "s_no long").select(rg.seeded_hash_unit(F.col("s_no")).alias("h")).first()
    assert row["h"] == int(hashlib.md5(b"42:17").hexdigest()[:8], 16)


def test_iterative_fit_agrees_with_direct_solve(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    exact = {r["term"]: r["estimate"] for r in jobs.price_model_fit(spark, d).collect() if not r["dropped"]}
    approx = {r["term"]: r["estimate"] for r in pm.price_model_iterative_fit(spark, d).collect()}
    assert set(exact) == set(approx)
    for term, est in exact.items():
        assert approx[term] == pytest.approx(est, rel=1e-4, abs=1e-6), term


def test_category_levels_have_no_limit(spark):
    from tablefit.operators.regression import category_levels

    levels = category_levels(spark.range(5000).selectExpr("cast(id as string) AS city"), ["city"])
    assert levels == {"city": sorted(str(i) for i in range(5000))}


def test_rows_find_their_dummies_by_place(spark):
    """The long design and predictions match the wide one, without an expression per level."""
    levels = {"colour": [f"c{i:03}" for i in range(200)], "size": ["one"], "shape": ["flat", "round"]}
    rows = [(1, 2.0, "c000", "one", "round"), (2, None, "c150", "one", "flat"), (3, 4.0, None, None, "new"), (4, 5.0, "c199", "one", None)]
    df = spark.createDataFrame(rows, "id int, x double, colour string, size string, shape string")
    design = rg.build_design(levels, ["x"])
    wide = {r["id"]: list(r[1:]) for r in rg.design_wide(df, design, ["id"]).collect()}
    long = rg.design_long(df, design, ["id"])
    found = {i: [None] * design.k for i in wide}
    for r in long.collect():
        assert r["feature"] == design.names[r["feature_index"]]
        found[r["id"]][r["feature_index"]] = r["value"]
    assert long.count() == len(wide) * design.k and found == wide
    estimates = {name: 0.5 + i for i, name in enumerate(design.names) if i % 3 != 1 or i == 1}
    predicted = df.select("id", rg.weighted_sum(design, estimates).alias("y"))
    for r in predicted.collect():
        values = wide[r["id"]]
        assert r["y"] == (None if None in values else sum(estimates.get(n, 0.0) * v for n, v in zip(design.names, values)))
    for part in (long, predicted):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") < 10
