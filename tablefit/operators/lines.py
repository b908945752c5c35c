"""One-variable straight-line fits from five sums, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_sums(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: n, sum x, sum y, sum xy, sum x^2 over points with both values, as doubles."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    zero = F.lit(0.0)
    return df.groupBy(*keys).agg(
        F.count_if(both).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(both, xd)), zero).alias("sum_x"),
        F.coalesce(F.sum(F.when(both, yd)), zero).alias("sum_y"),
        F.coalesce(F.sum(F.when(both, xd * yd)), zero).alias("sum_xy"),
        F.coalesce(F.sum(F.when(both, xd * xd)), zero).alias("sum_x2"),
    )


def slope_intercept(sums: DataFrame) -> DataFrame:
    """Least-squares slope and intercept from the five sums; NULL when x does not vary."""
    n = F.col("n").cast("double")
    denom = n * F.col("sum_x2") - F.col("sum_x") * F.col("sum_x")
    slope = F.when(denom != 0, (n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")) / denom)
    return sums.withColumn("slope", slope).withColumn(
        "intercept", F.when(F.col("slope").isNotNull(), (F.col("sum_y") - F.col("slope") * F.col("sum_x")) / n)
    )


def fit_lines(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    return slope_intercept(line_sums(df, keys, x, y))


def predict_lines(points: DataFrame, fits: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Each point's prediction from its group's line (NULL when x or the slope is missing)."""
    joined = points.join(fits.select(*keys, "slope", "intercept"), list(keys), "left")
    return joined.withColumn("predicted_y", F.col("slope") * F.col(x).cast("double") + F.col("intercept"))
