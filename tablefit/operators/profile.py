"""Column and row profiles of listing tables: gaps, distinct values, ranges and shares.

Per-column reports unpivot the columns into ``(column_name, value)`` rows so
one scan and one aggregation serve every column; aggregations combine on the
map side, so a value repeated across a large share of rows is reduced before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.operators.ordering import rank_within, top_k
from tablefit.operators.quantiles import group_quantiles


# Two to this power counters in a distinct-value sketch.
SKETCH_BITS = 14


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _as_text_pairs(df: DataFrame, columns: Sequence[str]) -> F.Column:
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("kv")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", F.col("kv.nulls").cast("bigint").alias("nulls"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (values compared as stored)."""
    columns = list(columns or df.columns)
    pairs = df.select(_as_text_pairs(df, columns)).select("kv.*").where(F.col("value").isNotNull())
    counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    )


def distinct_sketches(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A small HyperLogLog sketch of each column's non-null values: (column_name, sketch).

    Sketches of parts of a table can be kept and merged later, so that new rows
    never need the old ones. Columns are unpivoted first, so each task keeps one
    sketch per column name rather than one very wide aggregation buffer.
    """
    columns = list(columns or df.columns)
    pairs = df.select(_as_text_pairs(df, columns)).select("kv.*")
    return pairs.groupBy("column_name").agg(F.hll_sketch_agg("value", F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_from_sketches(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The approximate number of distinct values per column over everything that ``sketches`` saw."""
    merged = sketches.groupBy("column_name").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"))
    names = sketches.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(merged, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per column from HyperLogLog sketches (one pass, fixed memory, about 1 % off)."""
    return distinct_from_sketches(distinct_sketches(df, columns), list(columns or df.columns))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, distinct values, and minimum and maximum as text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            F.min(c).cast("string").alias(f"{f.name}__min"),
            F.max(c).cast("string").alias(f"{f.name}__max"),
        ]
    summary = df.agg(*aggs)
    rows = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                        F.col(f"{f.name}__min").alias("min_value"),
                        F.col(f"{f.name}__max").alias("max_value"),
                    )
                    for f in df.schema.fields
                ]
            )
        ).alias("kv")
    ).select("kv.*")
    distinct = distinct_counts(df)
    return rows.join(distinct, "column_name").select(
        "column_name", "data_type", "rows", "nulls", "distinct_values", "min_value", "max_value"
    )


def missing_per_row_count(columns: Sequence[str]) -> F.Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def missing_per_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows have each number of gaps among ``columns``."""
    return (
        df.select(missing_per_row_count(columns).alias("n_missing"))
        .groupBy("n_missing")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For rows with exactly n > 0 gaps, the number of gaps falling in each column.

    Each row emits one ``(n_missing, column_name)`` pair per gap, so the work
    follows the number of gaps rather than rows times columns.
    """
    gaps = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return (
        df.select(missing_per_row_count(columns).alias("n_missing"), F.explode(gaps).alias("column_name"))
        .groupBy("n_missing", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def table_info(df: DataFrame) -> DataFrame:
    """Each column's type and non-null count, with the table's row count."""
    summary = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col(f.name).alias("non_null"),
                        F.col("_rows").alias("total_rows"),
                    )
                    for f in df.schema.fields
                ]
            )
        ).alias("kv")
    ).select("kv.*")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per column."""
    columns = list(columns)
    moments = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
            ).alias(c)
            for c in columns
        ]
    )
    long = moments.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.m.*")
    q = group_quantiles(df, [], columns, [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
    )
    return long.join(quart, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column: ``(column_name, value, rows)``."""
    return (
        df.select(_as_text_pairs(df, columns))
        .select("kv.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, percentage of all rows (one decimal) and frequency rank of each value."""
    total = df.count()
    counts = value_counts(df, columns)
    ranked = rank_within(counts, ["column_name"], [F.col("rows").desc(), F.col("value")], "rank")
    return ranked.select(
        "column_name",
        "value",
        "rows",
        F.round(F.col("rows") * 100.0 / F.lit(total), 1).alias("pct"),
        F.col("rank").cast("int").alias("rank"),
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent values of each column, ties by value."""
    counts = value_counts(df, columns)
    out = None
    for c in columns:
        best = top_k(counts.where(F.col("column_name") == c), [F.col("rows").desc(), F.col("value")], k)
        out = best if out is None else out.unionByName(best)
    return out.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "rows")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows, with how many and whether all those rows are identical."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*others)).alias("_versions"),
        )
        .where(F.col("copies") > 1)
        .select(key, "copies", (F.col("_versions") == 1).alias("identical"))
    )


def sample_by_hash(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows chosen by a seeded hash of the key; the same whatever the partitioning."""
    from tablefit.functions.text import seeded_hash_unit

    hashed = df.withColumn("_h", seeded_hash_unit(F.col(key), seed))
    best = top_k(hashed, [F.col("_h"), F.col(key)], n, "sample_rank")
    return best.select(F.col("sample_rank").cast("int").alias("sample_rank"), *df.columns)
