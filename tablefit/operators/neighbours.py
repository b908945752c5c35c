"""Joins to the nearest rows in an order, without comparing all rows of a group.

Both sides are sorted together once. A row's place among the rows of the other
side is then a number, and its neighbours are found by an equality join on it.
So a group that holds much of the table is split like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.operators.ordering import running_total
from tablefit.session import cut_lineage


def sorted_neighbours(left: DataFrame, right: DataFrame, order: Sequence[str], tie: str, before: int, after: int) -> DataFrame:
    """Every row of ``left`` beside the ``before`` rows of ``right`` up to it in ``order`` and the ``after`` next ones.

    Both sides have the columns ``order`` and ``tie``; a right row with equal
    ``order`` counts as before, and ``tie`` orders equal rows of one side. NULLs
    come first. The neighbours' columns come as a struct ``near``. They may
    belong to other groups; rows at the ends have fewer.
    """
    sides = [df.select(*order, tie, F.struct(*df.columns).alias(name)) for df, name in ((right, "near"), (left, "own"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    placed = cut_lineage(running_total(both, [*order, F.col("own").isNotNull(), tie], F.col("near").isNotNull().cast("int"), "place"))
    wanted = placed.where("own IS NOT NULL").select("own", F.explode(F.sequence(F.col("place") - (before - 1), F.col("place") + after)).alias("place"))
    return wanted.join(placed.where("near IS NOT NULL").select("place", "near"), "place").select("own.*", "near")


def nearest_listings(targets: DataFrame, candidates: DataFrame, group: Sequence[str], first: str, second: str, key: str, count: int = 5) -> DataFrame:
    """The ``count`` candidates of each target's group that lie nearest in ``first``, then in ``second``, then by ``key``.

    Both sides have the columns ``group``, ``first`` (a whole number of few
    values, such as a year), ``second`` and ``key``. Returns the target's columns,
    position from 1 and the candidate as a struct ``near``.
    """
    near = [*group, first]
    equal = Window.partitionBy(*near, second).orderBy(key)
    # Of candidates that agree in everything but the key, only the first few can be among the nearest.
    candidates = cut_lineage(candidates.withColumn("_place", F.row_number().over(equal)).where(F.col("_place") <= count).drop("_place"))
    # Which values of ``first`` to look at: outwards from the target's own until they hold enough candidates.
    sizes = candidates.groupBy(*group, F.col(first).alias("_other")).agg(F.count("*").alias("_size"))
    apart = F.abs(F.col("_other") - F.col(first))
    closer = Window.partitionBy(*near).orderBy("_apart").rangeBetween(Window.unboundedPreceding, -1)
    looked = targets.select(*near).distinct().join(sizes, list(group)).withColumn("_apart", apart)
    looked = looked.withColumn("_closer", F.coalesce(F.sum("_size").over(closer), F.lit(0))).where(F.col("_closer") < count)
    asked = targets.join(looked.select(*near, "_other", "_apart"), near)
    asked = asked.withColumn("_own", F.col(first)).withColumn(first, F.col("_other")).drop("_other")
    # Going down, equal values of ``second`` come last key first, so the whole last one of them is needed.
    found = sorted_neighbours(asked, candidates, [*near, second], key, before=2 * count - 1, after=count)
    same = F.lit(True)
    for c in near:
        same = same & (F.col(c) == F.col("near")[c])
    best = Window.partitionBy(key).orderBy("_apart", F.abs(F.col("near")[second] - F.col(second)), F.col("near")[key])
    ranked = found.where(same).withColumn("position", F.row_number().over(best)).where(F.col("position") <= count)
    return ranked.withColumn(first, F.col("_own")).select(*targets.columns, "position", "near")


def version_at(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, tie: str) -> DataFrame:
    """Every event beside the last version of its ``key`` that existed at its time, as a struct ``near`` (NULL: none yet).

    A version without a time has always existed. ``tie`` orders equal rows of either side.
    """
    asked = events.withColumn("_at", F.col(event_time))
    found = sorted_neighbours(asked, versions.withColumn("_at", F.col(version_time)), [key, "_at"], tie, before=1, after=0)
    found = found.where(F.col(key) == F.col("near")[key]).select(tie, F.col("near").dropFields("_at").alias("near"))
    return events.join(found, tie, "left")
