from pyspark.sql import functions as F

from tablefit.operators.ordering import global_row_number, rank_within, top_k


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("x"))
    out = global_row_number(df, ["x"], "rn", ranges=7).collect()
    pairs = sorted((r["rn"], r["x"]) for r in out)
    assert [p[0] for p in pairs] == list(range(1, 5001))
    xs = [p[1] for p in pairs]
    assert xs == sorted(xs)


def test_rank_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 5), ("a", 2), ("b", 4)], "g string, v int")
    got = {(r["g"], r["v"]): r["rank"] for r in rank_within(df, ["g"], [F.col("v")]).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("a", 3): 3, ("b", 4): 1, ("b", 5): 2}


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("x", 2), ("y", 2), ("z", 5), ("w", 1)], "v string, n int")
    got = [(r["rank"], r["v"]) for r in top_k(df, [F.col("n").desc(), F.col("v")], 3).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "x"), (3, "y")]
