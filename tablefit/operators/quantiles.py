"""Exact and approximate quantiles per group, safe for very large groups.

``F.median`` or ``F.percentile`` over a group gathers the whole group's values in
one task, which fails when one key holds a large share of a big table. Here the
work is split so no task holds more than a bounded number of distinct values:

1. Count each distinct value per group (``groupBy(group, value).count()``);
   partial aggregation on the map side collapses repeats before the shuffle.
2. For every group and requested rank, keep a value window ``(lo, hi]`` and the
   number of rows below it. A group with at most ``max_distinct`` distinct
   values is resolved directly: a running count over its sorted distinct values
   finds the value at each rank.
3. A group with more distinct values is narrowed in rounds. A mergeable
   quantile sketch (``percentile_approx``, aggregated partially on every
   executor) cuts the window into ``buckets`` ranges of similar distinct count;
   counting rows per range (again partially aggregated) tells which range holds
   the rank. Each round shrinks the window by about ``buckets``.

Quantiles use linear interpolation between the order statistics at position
``p * (n - 1)``, as ``percentile`` and ``median`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.session import cut_lineage

DEFAULT_MAX_DISTINCT = 1_000_000
DEFAULT_BUCKETS = 256
MAX_ROUNDS = 16


def long_values(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``value_cols`` to rows ``(*keys, column_name, value)``, non-null values only."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in value_cols
        ]
    )
    return (
        df.select(*keys, F.explode(pairs).alias("kv"))
        .select(*keys, "kv.column_name", "kv.value")
        .where(F.col("value").isNotNull())
    )


def _in_window(value: Column, lo: Column, hi: Column) -> Column:
    return (lo.isNull() | (value > lo)) & (hi.isNull() | (value <= hi))


def _refine(vc: DataFrame, big: DataFrame, group: list[str], buckets: int) -> DataFrame:
    """One narrowing round for the rank requests in ``big``."""
    rk = [*group, "r"]
    win = vc.join(big.select(*rk, "lo", "hi"), group).where(
        _in_window(F.col("value"), F.col("lo"), F.col("hi"))
    )
    fractions = [j / buckets for j in range(1, buckets)]
    cuts = win.groupBy(*rk).agg(
        F.percentile_approx("value", fractions, 100 * buckets).alias("cuts")
    )
    bucketed = win.join(cuts, rk).withColumn(
        "b", F.size(F.filter("cuts", lambda c: c < F.col("value")))
    )
    stats = bucketed.groupBy(*rk, "b").agg(
        F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("distinct_in")
    )
    running = Window.partitionBy(*rk).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumn("end", F.sum("rows").over(running)).withColumn(
        "start", F.col("end") - F.col("rows")
    )
    chosen = (
        stats.join(big, rk)
        .join(cuts, rk)
        .where(
            (F.col("below") + F.col("start") <= F.col("r"))
            & (F.col("r") < F.col("below") + F.col("end"))
        )
    )
    return chosen.select(
        *rk,
        F.when(F.col("b") > 0, F.get("cuts", F.col("b") - 1)).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("b") < buckets - 1, F.get("cuts", F.col("b"))).otherwise(F.col("hi")).alias("hi"),
        (F.col("below") + F.col("start")).alias("below"),
        F.col("distinct_in").alias("wd"),
    )


def value_at_ranks(
    vc: DataFrame,
    ranks: DataFrame,
    group: list[str],
    *,
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact order statistics.

    ``vc`` holds ``(*group, value, cnt)`` with one row per distinct value;
    ``ranks`` holds ``(*group, r, d)`` with 0-based ranks ``r`` and the group's
    distinct count ``d``. Returns ``(*group, r, value)``.
    """
    state = ranks.select(
        *group,
        "r",
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
        F.lit(0).cast("bigint").alias("below"),
        F.col("d").alias("wd"),
    )
    for _ in range(MAX_ROUNDS):
        big = state.where(F.col("wd") > max_distinct)
        if big.limit(1).count() == 0:
            break
        small = state.where(F.col("wd") <= max_distinct)
        refined = _refine(vc, cut_lineage(big), group, buckets)
        state = cut_lineage(small.unionByName(refined))
    rk = [*group, "r"]
    win = vc.join(state.select(*rk, "lo", "hi", "below"), group).where(
        _in_window(F.col("value"), F.col("lo"), F.col("hi"))
    )
    running = Window.partitionBy(*rk).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    win = win.withColumn("end", F.col("below") + F.sum("cnt").over(running)).withColumn(
        "start", F.col("end") - F.col("cnt")
    )
    return win.where((F.col("start") <= F.col("r")) & (F.col("r") < F.col("end"))).select(
        *rk, "value"
    )


def _direct(vc: DataFrame, group: list[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles of groups small enough to sort in one task: one running count per group."""
    whole = Window.partitionBy(*group)
    running = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        vc.withColumn("n", F.sum("cnt").over(whole))
        .withColumn("end", F.sum("cnt").over(running))
        .withColumn("start", F.col("end") - F.col("cnt"))
        .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("pos", F.col("p") * (F.col("n") - 1))
        .withColumn("r_lo", F.floor("pos").cast("bigint"))
        .withColumn("r_hi", F.ceil("pos").cast("bigint"))
    )
    covers_lo = (F.col("start") <= F.col("r_lo")) & (F.col("r_lo") < F.col("end"))
    covers_hi = (F.col("start") <= F.col("r_hi")) & (F.col("r_hi") < F.col("end"))
    picked = ranked.where(covers_lo | covers_hi)
    return picked.groupBy(*group, "p").agg(
        F.first("n").alias("n"),
        F.first(F.col("pos") - F.col("r_lo")).alias("frac"),
        F.max(F.when(covers_lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col("value"))).alias("v_hi"),
    )


def _refined(vc: DataFrame, sizes: DataFrame, group: list[str], probs: Sequence[float], max_distinct: int, buckets: int) -> DataFrame:
    """Quantiles of groups with more than ``max_distinct`` distinct values, by narrowing rounds."""
    req = sizes.select(
        *group, "n", "d", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).withColumn("pos", F.col("p") * (F.col("n") - 1))
    req = (
        req.withColumn("r_lo", F.floor("pos").cast("bigint"))
        .withColumn("r_hi", F.ceil("pos").cast("bigint"))
        .withColumn("frac", F.col("pos") - F.col("r_lo"))
    )
    ranks = req.select(*group, "d", F.explode(F.array("r_lo", "r_hi")).alias("r")).dropDuplicates([*group, "r"])
    values = value_at_ranks(vc, ranks, group, max_distinct=max_distinct, buckets=buckets)
    lo = values.withColumnRenamed("r", "r_lo").withColumnRenamed("value", "v_lo")
    hi = values.withColumnRenamed("r", "r_hi").withColumnRenamed("value", "v_hi")
    out = req.join(lo, [*group, "r_lo"]).join(hi, [*group, "r_hi"])
    return out.select(*group, "p", "n", "frac", "v_lo", "v_hi")


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    probs: Sequence[float],
    *,
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of each value column per group of ``keys``.

    Returns rows ``(*keys, column_name, p, n, quantile)``, one per group,
    column and probability, for groups with at least one non-null value. Rows
    whose key holds a NULL form no group.
    """
    keys = list(keys)
    long = long_values(df.where(_keys_present(keys)), keys, value_cols)
    return long_quantiles(long, keys, probs, max_distinct=max_distinct, buckets=buckets)


def long_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    *,
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``(*keys, column_name)`` of a long table of non-null values."""
    once = long.withColumn("cnt", F.lit(1))
    return counted_quantiles(once, keys, probs, max_distinct=max_distinct, buckets=buckets)


def counted_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    *,
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``long_quantiles`` of a table whose rows each stand for ``cnt`` equal values."""
    group = [*keys, "column_name"]
    vc = counts.groupBy(*group, "value").agg(F.sum("cnt").alias("cnt"))
    # The value counts are written once; both the size check and the final
    # pass read them. No group holds more distinct values than there are rows.
    vc = cut_lineage(vc)
    short = vc.count() <= max_distinct
    sizes = vc.groupBy(*group).agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("d"))
    large = sizes.where(F.col("d") > max_distinct)
    if short or large.limit(1).count() == 0:
        out = _direct(vc, group, probs)
    else:
        large = cut_lineage(large)
        small_vc = vc.join(large.select(*group), group, "left_anti")
        large_vc = vc.join(large.select(*group), group, "left_semi")
        out = _direct(small_vc, group, probs).unionByName(
            _refined(large_vc, large, group, probs, max_distinct, buckets)
        )
    quantile = (1.0 - F.col("frac")) * F.col("v_lo") + F.col("frac") * F.col("v_hi")
    return out.select(
        *group, "p", "n", F.when(F.col("frac") == 0, F.col("v_lo")).otherwise(quantile).alias("quantile")
    )


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    max_distinct: int = DEFAULT_MAX_DISTINCT,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact median of each value column per group, in wide form ``(*keys, <col>...)``."""
    q = group_quantiles(df, keys, value_cols, [0.5], max_distinct=max_distinct, buckets=buckets)
    return widen(q, list(keys), value_cols)


def approx_group_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], *, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median per group from a mergeable sketch; rank error about 1/accuracy."""
    keys = list(keys)
    long = long_values(df.where(_keys_present(keys)), keys, value_cols)
    q = long.groupBy(*keys, "column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("quantile")
    )
    return widen(q, keys, value_cols)


def widen(q: DataFrame, keys: list[str], value_cols: Sequence[str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("column_name") == c, F.col("quantile"))).alias(c) for c in value_cols]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)
