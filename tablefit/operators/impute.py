"""Gap filling with cascades of grouped medians, fine to coarse.

Each column has its own ordered list of levels; a level replaces a NULL with the
median of the column among rows sharing the level's key values, as the column
stands after its earlier levels. Rows whose key holds a NULL skip the level and
a group with no value leaves the NULL.

Rows that agree in every key of the cascade get the same fills. So the cascade
never touches the rows: it runs on *cells*, the counts of each column's values
per combination of keys. Levels of different columns that read independent data
run together in one *pass*, which takes one table of medians (see ``quantiles``)
and settles the gaps it can. The fills are joined to the rows once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.operators.quantiles import counted_quantiles
from tablefit.session import cut_lineage, temporary_table


# Size of the sketches behind approximate medians: their rank error stays below half a percent.
SKETCH_SIZE = 800


@dataclass(frozen=True)
class Level:
    """Fill ``columns`` by the median over ``keys``; ``constant`` fills with a fixed value instead."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    constant: float | None = None


# The listing cascade, as passes. Per column the levels are:
#   Engine, Power, Mileage: (Name, Year), (Brand, Model), whole table
#   Seats:                  (Name), (Model), constant 5
#   new_price_num:          (Name, Year), (Name), (Brand, Model), (Brand)
LISTING_PASSES: list[list[Level]] = [
    [Level(("Name", "Year"), ("Engine", "Power", "Mileage", "new_price_num"))],
    [
        Level(("Brand", "Model"), ("Engine", "Power", "Mileage")),
        Level(("Name",), ("Seats", "new_price_num")),
    ],
    [
        Level((), ("Engine", "Power", "Mileage")),
        Level(("Model",), ("Seats",)),
        Level(("Brand", "Model"), ("new_price_num",)),
    ],
    [Level(("Brand",), ("new_price_num",)), Level((), ("Seats",), constant=5.0)],
]

def column_levels(passes: Sequence[Sequence[Level]]) -> dict[str, list[int]]:
    """For each filled column, the pass index of its 1st, 2nd, ... level."""
    out: dict[str, list[int]] = {}
    for i, levels in enumerate(passes):
        seen: set[str] = set()
        for level in levels:
            for c in level.columns:
                if c in seen:
                    raise ValueError(f"column {c} is filled twice in pass {i}")
                seen.add(c)
                out.setdefault(c, []).append(i)
    return out


def cascade_keys(passes: Sequence[Sequence[Level]] = LISTING_PASSES) -> list[str]:
    """Every column that some level groups by."""
    return list(dict.fromkeys(k for levels in passes for level in levels for k in level.keys))


def value_counts(df: DataFrame, passes: Sequence[Sequence[Level]] = LISTING_PASSES) -> DataFrame:
    """All that the exact cascade needs to know of the rows: ``(*keys, column_name, value, cnt)``, gaps included."""
    return _cells(df, cascade_keys(passes), list(column_levels(passes)), True)


def updated_counts(counts: DataFrame, gone: DataFrame, come: DataFrame, passes: Sequence[Sequence[Level]] = LISTING_PASSES) -> DataFrame:
    """``value_counts`` of a table after the rows ``gone`` were replaced by ``come``, without reading the others."""
    keys, columns = cascade_keys(passes), list(column_levels(passes))
    less, more = (_long(df, keys, columns).withColumn("cnt", F.lit(cnt)) for df, cnt in ((gone, -1), (come, 1)))
    every = counts.unionByName(less).unionByName(more)  # summed together, with a single shuffle
    return every.groupBy(*(c for c in counts.columns if c != "cnt")).agg(F.sum("cnt").alias("cnt")).where("cnt > 0")


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keys, F.explode(pairs).alias("kv")).select(*keys, "kv.*")


def _cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str], exact: bool) -> DataFrame:
    """Rows ``(*keys, column_name, value, cnt)``, gaps included; equal values are counted, map-side first.

    For approximate medians a column's known values under one combination of
    keys become a single row with their ``sketch``, and no value.
    """
    long = _long(df, keys, columns)
    if exact:
        return long.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    sketched = long.groupBy(*keys, "column_name", F.col("value").isNull().alias("gap")).agg(
        F.count(F.lit(1)).alias("cnt"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return sketched.select(*keys, "column_name", F.lit(None).cast("double").alias("value"), "cnt", F.when(~F.col("gap"), F.col("sketch")).alias("sketch"))


def _pass_key(levels: Sequence[Level]) -> Column:
    """The key values by which a pass groups a cell's column; NULL if the pass skips the cell."""
    key = F.lit(None).cast("array<string>")
    for level in levels:
        if level.constant is None:
            values = F.array(*[F.col(k).cast("string") for k in level.keys]).cast("array<string>")
            known = F.lit(True)
            for k in level.keys:
                known = known & F.col(k).isNotNull()
            key = F.when(F.col("column_name").isin(*level.columns) & known, values).otherwise(key)
    return key


def _sketched_medians(known: DataFrame, filled: DataFrame) -> DataFrame:
    """Approximate median per ``(key, column_name)``, by merging the sketches of known values and one of the fills."""
    again = filled.select("key", "column_name", "value", F.explode(F.sequence(F.lit(1).cast("bigint"), "cnt")))
    fills = again.groupBy("key", "column_name").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    merged = known.select("key", "column_name", "sketch").unionByName(fills).groupBy("key", "column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("key", "column_name", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"))


def gap_fills(
    df: DataFrame,
    passes: Sequence[Sequence[Level]] = LISTING_PASSES,
    *,
    exact: bool = True,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run the cascade: one row per combination of keys and column with a gap.

    ``counts`` may hold the ``value_counts`` of ``df``, which is then not read.
    Returns the keys, column_name, cnt (rows with that gap), value (the fill;
    NULL if no level had one) and filled_in (the index of the pass that set it).
    """
    columns = list(column_levels(passes))
    keys = cascade_keys(passes)
    with nullcontext(counts) if counts is not None else temporary_table(_cells(df, keys, columns, exact)) as cells:
        known = cells.where("value IS NOT NULL" if exact else "sketch IS NOT NULL")
        gaps = cells.where("value IS NULL" if exact else "sketch IS NULL").select(*keys, "column_name", "value", "cnt", F.lit(None).cast("int").alias("filled_in"))
        for i, levels in enumerate(passes):
            key = _pass_key(levels)
            fill = F.lit(None).cast("double")
            for level in levels:
                if level.constant is not None:
                    fill = F.when(F.col("column_name").isin(*level.columns), F.lit(level.constant)).otherwise(fill)
            if any(level.constant is None for level in levels):
                seen, filled = (part.withColumn("key", key).where("key IS NOT NULL") for part in (known, gaps.where("value IS NOT NULL").drop("filled_in")))
                if exact:
                    medians = counted_quantiles(seen.unionByName(filled), ["key"], [0.5]).select("key", "column_name", F.col("quantile").alias("median"))
                else:
                    medians = _sketched_medians(seen, filled)
                gaps = gaps.withColumn("key", key).join(medians, ["key", "column_name"], "left")
                fill = F.coalesce(F.col("median"), fill)
            found = F.col("value").isNull() & fill.isNotNull()
            gaps = cut_lineage(
                gaps.select(
                    *keys,
                    "column_name",
                    "cnt",
                    F.coalesce("value", fill).alias("value"),
                    F.when(found, F.lit(i)).otherwise(F.col("filled_in")).alias("filled_in"),
                )
            )
    return gaps


def impute(df: DataFrame, passes: Sequence[Sequence[Level]] = LISTING_PASSES, **kw) -> DataFrame:
    """The table with gaps filled by the cascade, written once; options as for ``gap_fills``."""
    with temporary_table(df) as rows:
        return cut_lineage(_filled(rows, passes, **kw))


def impute_lazily(df: DataFrame, passes: Sequence[Sequence[Level]] = LISTING_PASSES, **kw) -> DataFrame:
    """``impute`` for a caller that reads the result once: fills are joined while it is read, not written out.

    ``df`` itself is written once, as it is read twice, unless ``counts`` says all about its values.
    """
    return _filled(df if kw.get("counts") is not None else cut_lineage(df), passes, **kw)


def _filled(rows: DataFrame, passes: Sequence[Sequence[Level]], **kw) -> DataFrame:
    columns = list(column_levels(passes))
    fills = gap_fills(rows, passes, **kw)
    keys = [c for c in fills.columns if c not in ("column_name", "cnt", "value", "filled_in")]
    wide = fills.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_fill_{c}") for c in columns]
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    filled = rows.join(wide, same, "left").withColumns({c: F.coalesce(c, f"_fill_{c}") for c in columns})
    return filled.select(*rows.columns)


def fill_audit(df: DataFrame, passes: Sequence[Sequence[Level]] = LISTING_PASSES) -> DataFrame:
    """Gaps per column before any fill (level 0) and after each of its levels."""
    steps = [(c, 0, -1) for c in column_levels(passes)]
    steps += [(c, j + 1, i) for c, found in column_levels(passes).items() for j, i in enumerate(found)]
    steps = df.sparkSession.createDataFrame(steps, "column_name string, level int, pass int")
    gaps = gap_fills(df, passes).groupBy("column_name", "filled_in").agg(F.sum("cnt").alias("cnt"))
    left = F.when(F.col("filled_in").isNull() | (F.col("filled_in") > F.col("pass")), F.col("cnt"))
    return steps.join(gaps, "column_name", "left").groupBy("column_name", "level").agg(F.coalesce(F.sum(left), F.lit(0)).alias("gaps"))
