"""Row numbering and top-k without gathering a table in one task.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned on the sort key, numbered inside each range,
and shifted by the number of rows in earlier ranges. The offsets table has one
row per range, so its size is fixed by ``ranges`` and it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.session import cut_lineage

DEFAULT_RANGES = 64


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order`` over the whole table (order must be total)."""
    return running_total(df, order, F.lit(1), name, ranges=ranges)


def running_total(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    name: str,
    *,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value``, whole numbers, over all rows up to this one in ``order`` (which must be total)."""
    if ranges is None:
        ranges = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    bucketed = cut_lineage(
        df.withColumn("_value", value).repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    )
    sizes = bucketed.groupBy("_range").agg(F.sum("_value").alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"),
    )
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.withColumn("_within", F.sum("_value").over(so_far)).join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_within") + F.col("_offset")).cast("bigint").alias(name)
    )


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Dense 1-based numbering inside each ``partition`` group, computed as a global numbering.

    Avoids a window per group, so a group with very many rows is still split
    across tasks.
    """
    numbered = global_row_number(df, [*[F.col(p) for p in partition], *order], "_global")
    firsts = numbered.groupBy(*partition).agg(F.min("_global").alias("_first"))
    return numbered.join(firsts, list(partition)).select(
        *df.columns, (F.col("_global") - F.col("_first") + 1).alias(name)
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` keeps only the best ``k`` rows of each partition
    before merging, so no task sees more than ``k`` rows per input partition.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))
