"""The numbers behind distribution and relationship charts, as tables.

Per-column statistics that fix bin edges or grids (a handful of numbers per
column) are computed first; the row-level work is then a projection that tags
each row with its bins, followed by a partially aggregated count. Nothing
emits pairs of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.quantiles import counted_quantiles, group_quantiles, long_values
from tablefit.session import cut_lineage

MAX_BINS = 50
Z95 = 1.96
# Kernel density: cells per bandwidth, and terms of the series in each.
KERNEL_CELLS = 16
KERNEL_TERMS = 18


def _column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Count, min, max and sample deviation per column, read back as a few numbers each."""
    row = df.agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.min(c).cast("double").alias("lo"),
                F.max(c).cast("double").alias("hi"),
                F.stddev_samp(F.col(c).cast("double")).alias("sd"),
            ).alias(c)
            for c in columns
        ]
    ).first()
    return {c: row[c].asDict() for c in columns}


def histograms(df: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS) -> DataFrame:
    """Equal-width histograms; bin count by the Freedman-Diaconis rule, capped at ``max_bins``.

    Values are counted once; range, quartiles and bins all come from those counts.
    """
    counts = long_values(df, [], columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    counts = cut_lineage(counts)
    ranges = counts.groupBy("column_name").agg(F.sum("cnt").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = {r["column_name"]: r for r in ranges.collect()}
    quart = {(r["column_name"], r["p"]): r["quantile"] for r in counted_quantiles(counts, [], [0.25, 0.75]).collect()}
    spec = []
    for c in (c for c in columns if c in stats):
        n, lo, hi = stats[c]["n"], stats[c]["lo"], stats[c]["hi"]
        iqr = quart[(c, 0.75)] - quart[(c, 0.25)]
        h = 2.0 * iqr * n ** (-1.0 / 3.0)
        if hi == lo:
            bins = 1
        elif h > 0:
            bins = min(max_bins, math.ceil((hi - lo) / h))
        else:
            bins = min(max_bins, math.floor(math.sqrt(n)))
        spec.append((c, int(n), float(lo), float((hi - lo) / bins), int(bins)))
    if not spec:
        return df.sparkSession.createDataFrame(
            [], "column_name string, bin int, bin_lo double, bin_hi double, rows bigint, density double"
        )
    # One row per column: its size is fixed by the column list, so it is broadcast.
    grid = df.sparkSession.createDataFrame(spec, "column_name string, n bigint, lo double, w double, bins int")
    tagged = counts.join(F.broadcast(grid), "column_name").select(
        "column_name",
        "cnt",
        F.when(F.col("w") == 0, F.lit(0))
        .otherwise(F.least(F.col("bins") - 1, F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")))
        .alias("bin"),
    )
    binned = tagged.groupBy("column_name", "bin").agg(F.sum("cnt").alias("rows"))
    all_bins = grid.select("*", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = all_bins.join(binned, ["column_name", "bin"], "left")
    bin_lo = F.col("lo") + F.col("bin") * F.col("w")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        bin_lo.alias("bin_lo"),
        (bin_lo + F.col("w")).alias("bin_hi"),
        rows.alias("rows"),
        F.when(F.col("w") != 0, rows / (F.col("n") * F.col("w"))).alias("density"),
    )


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid reaching three bandwidths past each end.

    Bandwidth by Scott's rule, ``sd * n^(-1/5)``. A fast Gauss transform: with
    u and t the distances of a value and a grid point from the middle of the
    value's cell, in bandwidths, the kernel is exp(-t^2/2) exp(-u^2/2) exp(tu).
    Expanding exp(tu) splits it into sums over each cell's values and powers
    of t, so a row's work doesn't depend on the number of grid points, and only
    cells are shuffled. As |u| <= 1/32 and the kernel is 0 in double precision
    beyond t = 39, ``KERNEL_TERMS`` terms leave a relative error below 1e-12.
    """
    df = cut_lineage(df.select(*columns))  # read twice: for the bandwidths and for the sums
    stats = _column_stats(df, columns)
    spec = []
    for c in columns:
        n, sd = stats[c]["n"], stats[c]["sd"]
        if n is None or n < 2 or sd is None or sd == 0:
            continue
        bw = sd * n ** (-0.2)
        start = stats[c]["lo"] - 3 * bw
        step = (stats[c]["hi"] + 3 * bw - start) / (points - 1)
        spec.append((c, int(n), float(bw), float(start), float(step)))
    if not spec:
        return df.sparkSession.createDataFrame([], "column_name string, point int, x double, density double")
    # One row per column: its size is fixed by the column list, so it is broadcast.
    grid = df.sparkSession.createDataFrame(
        spec, "column_name string, n bigint, bw double, start double, step double"
    )
    width = F.col("bw") / KERNEL_CELLS
    offset = (F.col("value") - F.col("start")) / width
    values = long_values(df, [], [s[0] for s in spec]).join(F.broadcast(grid), "column_name")
    values = values.select("column_name", F.floor(offset).alias("cell"), ((offset - F.floor(offset) - 0.5) / KERNEL_CELLS).alias("u"))
    weight = F.exp(-0.5 * F.col("u") * F.col("u"))
    cells = values.groupBy("column_name", "cell").agg(*(F.sum(weight * F.pow("u", F.lit(k))).alias(f"m{k}") for k in range(KERNEL_TERMS)))
    points_of = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    spread = cells.join(F.broadcast(grid), "column_name").select("*", points_of)
    spread = spread.withColumn("t", (F.col("point") * F.col("step") - (F.col("cell") + 0.5) * width) / F.col("bw"))
    series = F.lit(0.0)
    for k in reversed(range(KERNEL_TERMS)):
        series = F.col(f"m{k}") + series * F.col("t") / (k + 1)
    kernel = F.exp(-0.5 * F.col("t") * F.col("t")) / math.sqrt(2 * math.pi)
    summed = spread.groupBy("column_name", "point").agg(
        F.sum(kernel * series).alias("_k"),
        F.first("n").alias("n"), F.first("bw").alias("bw"), F.first("start").alias("start"), F.first("step").alias("step"),
    )
    return summed.select(
        "column_name",
        F.col("point").cast("int").alias("point"),
        (F.col("start") + F.col("point") * F.col("step")).alias("x"),
        (F.col("_k") / (F.col("n") * F.col("bw"))).alias("density"),
    )


def mean_interval(value: str = "Price") -> list:
    """Aggregates for rows, mean and a 95% normal interval of ``value`` (NULL for one row)."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(value).alias("mean_price"),
        F.stddev_samp(value).alias("_sd"),
    ]


def _finish_interval(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    half = F.lit(Z95) * F.col("_sd") / F.sqrt(F.col("rows"))
    ok = F.col("rows") > 1
    return df.select(
        *keys,
        "rows",
        "mean_price",
        F.when(ok, F.col("mean_price") - half).alias("ci_low"),
        F.when(ok, F.col("mean_price") + half).alias("ci_high"),
    )


def group_mean_ci(df: DataFrame, group_columns: Sequence[str], value: str = "Price") -> DataFrame:
    """Mean and 95% interval of ``value`` per value of each group column, in one scan."""
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(g).alias("group_column"), F.col(g).cast("string").alias("group_value")) for g in group_columns]
        )
    ).alias("g")
    tagged = df.select(pairs, F.col(value).alias(value)).select("g.*", value)
    agg = tagged.groupBy("group_column", "group_value").agg(*mean_interval(value))
    return _finish_interval(agg, ["group_column", "group_value"])


def trend_by_group(df: DataFrame, x: str, series_columns: Sequence[str], value: str = "Price") -> DataFrame:
    """Mean and 95% interval of ``value`` by ``x``, one series per value of each series column."""
    pairs = F.explode(
        F.array(
            *[F.struct(F.lit(s).alias("series_column"), F.col(s).cast("string").alias("series_value")) for s in series_columns]
        )
    ).alias("s")
    tagged = df.select(pairs, x, value).select("s.*", x, value)
    agg = tagged.groupBy("series_column", "series_value", x).agg(*mean_interval(value))
    return _finish_interval(agg, ["series_column", "series_value", x])


def box_fences(df: DataFrame, key: str, value: str = "Price") -> DataFrame:
    """Exact quartiles per group and the 1.5 IQR fences."""
    q = group_quantiles(df, [key], [value], [0.25, 0.5, 0.75])
    wide = q.groupBy(key).agg(
        F.first("n").alias("rows"),
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]],
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.withColumns({"iqr": iqr, "fence_lo": F.col("q1") - 1.5 * iqr, "fence_hi": F.col("q3") + 1.5 * iqr})


def box_stats(df: DataFrame, key: str, value: str = "Price") -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and outlier count per group."""
    fences = box_fences(df, key, value)
    tagged = df.select(key, value).join(fences.select(key, "fence_lo", "fence_hi"), key)
    v = F.col(value)
    inside = (v >= F.col("fence_lo")) & (v <= F.col("fence_hi"))
    edges = tagged.groupBy(key).agg(
        F.min(F.when(v >= F.col("fence_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("fence_hi"), v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return fences.join(edges, key).select(
        key, F.col("rows").cast("bigint").alias("rows"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"),
    )


def outlier_rows(df: DataFrame, key: str, row_key: str, value: str = "Price") -> DataFrame:
    """Rows beyond their group's box fences, with the side they fall on."""
    fences = box_fences(df, key, value)
    tagged = df.select(row_key, key, value).join(fences.select(key, "fence_lo", "fence_hi"), key)
    side = F.when(F.col(value) < F.col("fence_lo"), "low").when(F.col(value) > F.col("fence_hi"), "high")
    return tagged.select(row_key, key, value, side.alias("side")).where(F.col("side").isNotNull())


def axis_bins(df: DataFrame, columns: Sequence[str], bins: int = MAX_BINS) -> dict[str, F.Column]:
    """Bin expressions with ``bins`` equal-width bins between each column's min and max."""
    stats = _column_stats(df, columns)
    out = {}
    for c in columns:
        lo, hi = stats[c]["lo"], stats[c]["hi"]
        v = F.col(c).cast("double")
        if lo is None or hi == lo:
            out[c] = F.when(v.isNotNull(), F.lit(0))
        else:
            scaled = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int")
            out[c] = F.least(F.lit(bins - 1), scaled)
    return out


def scatter_bins(
    df: DataFrame, y: str, panels: Sequence[tuple[str, str | None]], facet_panels: Sequence[tuple[str, str, str]] = ()
) -> DataFrame:
    """Binned counts of ``y`` against x, per hue value (and facet value for facet panels)."""
    cols = sorted({y, *[p[0] for p in panels], *[p[0] for p in facet_panels]})
    b = axis_bins(df, cols)
    structs = []
    for x, hue in panels:
        structs.append(
            F.struct(
                F.lit(x).alias("x_column"), F.lit(hue).cast("string").alias("hue_column"),
                F.lit(None).cast("string").alias("facet_column"), F.lit(None).cast("string").alias("facet_value"),
                (F.col(hue).cast("string") if hue else F.lit(None).cast("string")).alias("hue_value"),
                b[x].alias("x_bin"), b[y].alias("y_bin"),
            )
        )
    for x, hue, facet in facet_panels:
        structs.append(
            F.struct(
                F.lit(x).alias("x_column"), F.lit(hue).alias("hue_column"),
                F.lit(facet).alias("facet_column"), F.col(facet).cast("string").alias("facet_value"),
                F.col(hue).cast("string").alias("hue_value"),
                b[x].alias("x_bin"), b[y].alias("y_bin"),
            )
        )
    cells = df.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    cells = cells.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return cells.groupBy("x_column", "hue_column", "facet_column", "facet_value", "hue_value", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _cell_counts(columns: int, bins: int):
    """The number of a task's rows in every cell of every column pair; missing values have the bin ``bins``."""
    pairs = [(i, j) for i in range(columns) for j in range(i + 1)]

    def cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), (bins + 1) ** 2), np.int64)
        for batch in batches:
            places = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
            for counts, (i, j) in zip(total, pairs):
                counts += np.bincount(places[i] * (bins + 1) + places[j], minlength=len(counts))
        total = total.reshape(-1, bins + 1, bins + 1)[:, :bins, :bins]
        pair, a, b = np.nonzero(total)
        columns_ab = np.array(pairs)[pair]
        found = [columns_ab[:, 0], columns_ab[:, 1], a, b]
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in found), pa.array(total[pair, a, b])], ["a", "b", "bin_a", "bin_b", "rows"])

    return cell_counts


def pair_bins(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Binned counts for every column pair (later column first) plus each column's diagonal.

    A task counts its rows in one small table per pair, so no row is repeated for each pair.
    """
    binned = df.select(*(F.coalesce(place, F.lit(MAX_BINS)).alias(c) for c, place in axis_bins(df, columns).items()))
    cells = binned.mapInArrow(_cell_counts(len(columns), MAX_BINS), "a int, b int, bin_a int, bin_b int, rows bigint")
    names = F.array(*(F.lit(c) for c in columns))
    return cells.groupBy("a", "b", "bin_a", "bin_b").agg(F.sum("rows").alias("rows")).select(
        F.get(names, "a").alias("column_a"), F.get(names, "b").alias("column_b"), "bin_a", "bin_b", "rows"
    )


def _pair_sums(shift: np.ndarray):
    """The products of values, squares and presence marks of all column pairs, summed over a task's rows."""

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3 * len(shift), 3 * len(shift)))
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shift
            present = ~np.isnan(table)
            values = np.where(present, table, 0.0)
            parts = np.hstack([values, values**2, present.astype(float)])
            total += parts.T @ parts
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    return pair_sums


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows.

    NULL when either column is constant on those rows or fewer than two remain.
    One product of matrices per batch of rows gives the sums of all pairs; NaN
    counts as missing. Values are measured from their mean, so large ones lose
    no digits.
    """
    spark, k = df.sparkSession, len(columns)
    numbers = df.select(*(F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in columns))
    means = numbers.agg(*(F.avg(c) for c in columns)).first()
    sums = numbers.mapInArrow(_pair_sums(np.array([m or 0.0 for m in means])), "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(9 * k * k)
    for row in sums.collect():  # nine numbers per pair
        total[row["place"]] = row["total"]
    value, square, present = total.reshape(3, k, 3, k).transpose(0, 2, 1, 3)
    n, own, squares = present[2], value[2], square[2]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - own**2 / n
        varies = (n >= 2) & (spread > 1e-12 * squares)
        r = (value[0] - own * own.T / n) / np.sqrt(spread * spread.T)
    known = varies & varies.T
    rows = [(a, b, (1.0 if i == j else float(r[i, j])) if known[i, j] else None) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")
