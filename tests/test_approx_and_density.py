import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.distributions import correlation_matrix, kernel_density, pair_bins
from tablefit.operators.impute import Level, impute
from tablefit.plans import listings, reports


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = sorted((r["point"], r["x"], r["density"]) for r in kernel_density(df, ["v"], points=50).collect())
    x = np.array([v for v in vals if v is not None])
    n, sd = len(x), x.std(ddof=1)
    bw = sd * n ** (-0.2)
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 50)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
    assert [g[0] for g in got] == list(range(50))
    assert np.allclose([g[1] for g in got], grid, rtol=1e-12, atol=1e-9)
    assert np.allclose([g[2] for g in got], dens, rtol=1e-9, atol=1e-15)


def test_kernel_density_keeps_its_precision_between_far_values(spark):
    x = np.append(np.random.default_rng(3).lognormal(0, 1, 3000), [60.0, 61.0, 2000.0])
    df = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(4)
    got = sorted((r["point"], r["density"]) for r in kernel_density(df, ["v"]).collect())
    bw = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (len(x) * bw * math.sqrt(2 * math.pi))
    assert len(got) == 200 and dens.min() < 1e-100
    assert np.allclose([g[1] for g in got], dens, rtol=1e-9, atol=1e-290)


def test_pair_bins_counts_every_cell_without_a_row_per_pair(spark):
    table = np.random.default_rng(5).normal(size=(500, 3)).round(1)
    df = spark.createDataFrame(table.tolist(), "x double, y double, z double").repartition(3)
    low, high = table.min(axis=0), table.max(axis=0)
    bins = np.minimum(49, np.floor(50.0 * (table - low) / (high - low))).astype(int).tolist()
    names = ["x", "y", "z"]
    expected = Counter((names[i], names[j], row[i], row[j]) for row in bins for i in range(3) for j in range(i + 1))
    found = pair_bins(df, names)
    assert {tuple(r)[:4]: r["rows"] for r in found.collect()} == expected
    assert "Generate" not in found._jdf.queryExecution().toString()


def test_kernel_density_skips_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    assert {r["column_name"] for r in kernel_density(df, ["a", "b"], points=10).collect()} == {"a"}


def _rank_ok(sorted_vals, value, target, slack):
    positions = np.nonzero(sorted_vals == value)[0] + 1
    return len(positions) > 0 and min(abs(positions - target)) <= slack


def test_approx_price_quantiles_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    complete = listings.complete_listings(spark, d).select("Brand", "Price").toPandas()
    for r in reports.approx_price_quantiles(spark, d).collect():
        prices = np.sort(complete.loc[complete.Brand == r["Brand"], "Price"].to_numpy())
        m = len(prices)
        assert _rank_ok(prices, r["price"], math.ceil(r["p"] * m), 0.01 * m), (r["Brand"], r["p"])


def test_approx_distinct_within_bounds(spark, data_root):
    d = os.path.join(data_root, "odd")
    exact = {r["column_name"]: r["distinct_values"] for r in reports.distinct_counts(spark, d).collect()}
    for r in reports.approx_distinct_counts(spark, d).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= (2 if e < 40 else 0.05 * e), r["column_name"]


def test_approx_imputation_keeps_known_values_and_fills_same_gaps(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    exact = {r["s_no"]: r for r in listings.imputed_listings(spark, d).collect()}
    approx = {r["s_no"]: r for r in listings.approx_impute_listings(spark, d).collect()}
    parsed = {r["s_no"]: r for r in listings.parsed_listings(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, row in approx.items():
        for c in ["Engine", "Power", "Mileage", "Seats", "new_price_num"]:
            if parsed[k][c] is not None:
                assert row[c] == parsed[k][c]
            assert (row[c] is None) == (exact[k][c] is None)


def test_sketched_medians_keep_their_rank_error(spark):
    """One large group and its gaps, filled from the group and then from the whole table."""
    rows = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 'a', 'b') AS name", "CAST(IF(id % 20 = 7, NULL, pow(sin(id), 3) * 1000) AS double) AS v", "id"
    ).withColumn("v", F.when(F.col("name") == "a", F.col("v")).otherwise(F.when(F.col("id") % 2 == 0, F.col("v"))))
    rows = rows.unionByName(spark.createDataFrame([("c", None, -1)], "name string, v double, id long"))
    filled = impute(rows, [[Level(("name",), ("v",))], [Level((), ("v",))]], exact=False).toPandas().set_index("id")["v"]
    known = rows.toPandas().set_index("id")
    for name, values in (("a", known[known.name == "a"]["v"]), ("b", known[known.name == "b"]["v"]), ("c", filled.drop(-1))):
        gap = -1 if name == "c" else known[(known.name == name) & known.v.isna()].index[0]
        ordered = np.sort(values.dropna().to_numpy())
        assert _rank_ok(ordered, filled[gap], math.ceil(len(ordered) / 2), 0.005 * len(ordered)), name


def test_correlations_on_pairwise_complete_rows(spark):
    random = np.random.default_rng(6)
    table = random.normal(1e6, 1, (400, 4))
    table[:, 1] += table[:, 0]
    table[random.random((400, 4)) < 0.2] = np.nan
    table[:, 3] = 7.1
    table[3, 3] = np.nan
    names = ["a", "b", "c", "constant"]
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in table], ", ".join(f"{n} double" for n in names)).repartition(5)
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, names).collect()}
    assert len(found) == 16
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = ~np.isnan(table[:, i]) & ~np.isnan(table[:, j])
            expected = None if "constant" in (a, b) else pytest.approx(np.corrcoef(table[both, i], table[both, j])[0, 1], rel=1e-7)
            assert found[a, b] == expected
    assert {r["r"] for r in correlation_matrix(df.limit(0), names).collect()} == {None}
