import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.quantiles import approx_group_medians, group_medians, group_quantiles


def brute(values, p):
    v = np.sort(np.array([x for x in values if x is not None], dtype=float))
    if len(v) == 0:
        return None
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo]) if hi != lo else v[lo]


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    # one hot group holding most rows, with many distinct values and ties
    for i in range(3000):
        rows.append(("hot", float(rng.integers(0, 500))))
    for g in range(40):
        for i in range(int(rng.integers(1, 12))):
            rows.append((f"g{g}", float(rng.normal(100, 30))))
    rows += [("nulls", None), ("nulls", None), (None, 5.0), ("one", 3.5)]
    return spark.createDataFrame(rows, "k string, v double")


@pytest.mark.parametrize("max_distinct,buckets", [(1_000_000, 256), (3, 4), (20, 8)])
def test_exact_quantiles_match_brute_force(spark, groups, max_distinct, buckets):
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = group_quantiles(groups, ["k"], ["v"], probs, max_distinct=max_distinct, buckets=buckets).collect()
    pdf = groups.toPandas()
    expected = {}
    for k, sub in pdf.groupby("k"):
        vals = [x for x in sub["v"].tolist() if x == x]
        if vals:
            for p in probs:
                expected[(k, p)] = brute(vals, p)
    assert {(r["k"], r["p"]) for r in got} == set(expected)
    for r in got:
        assert r["quantile"] == pytest.approx(expected[(r["k"], r["p"])], rel=1e-12, abs=1e-12)


def test_null_key_and_all_null_groups_form_no_median(spark, groups):
    med = {r["k"]: r["v"] for r in group_medians(groups, ["k"], ["v"]).collect()}
    assert None not in med
    assert "nulls" not in med
    assert med["one"] == 3.5


def test_even_count_median_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0)], "k int, v double")
    assert group_medians(df, ["k"], ["v"]).first()["v"] == 2.5


def test_approx_median_rank_error(spark, groups):
    hot = [r["v"] for r in groups.where(F.col("k") == "hot").collect()]
    got = approx_group_medians(groups.where(F.col("k") == "hot"), ["k"], ["v"]).first()["v"]
    s = np.sort(hot)
    g = len(s)
    target = int(np.ceil(g / 2))
    positions = np.nonzero(s == got)[0] + 1
    assert min(abs(positions - target)) <= 0.01 * g + 1


def test_long_input_takes_the_checked_path(spark, groups):
    # max_distinct below the row count forces the per-group size check and
    # the materialized value counts; results must not change
    got = {r["k"]: r["v"] for r in group_medians(groups, ["k"], ["v"], max_distinct=50).collect()}
    want = {r["k"]: r["v"] for r in group_medians(groups, ["k"], ["v"]).collect()}
    assert got == want
