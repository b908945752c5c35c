"""What the corpus operators share: session settings, row selection and graph components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.session import apply_job_conf, cut_lineage

# Rows and bytes sent to a Python worker at once, so that very long texts don't fill its memory.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def corpus_session(spark: SparkSession) -> SparkSession:
    """The session with the settings the corpus operators rely on."""
    apply_job_conf(spark)
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` in ``folder``."""
    return corpus_session(spark).read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the evaluation fold: the CRC-32 of its id as text, modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b): a row (node, component) per linked node.

    The component is its smallest node. Every round links each node's larger
    neighbours, then its smaller ones, to the smallest node around it, which
    turns every component into a star in a few rounds. Each round is written
    to the shared folder. A node's neighbours are never gathered: the smallest
    is a partial aggregate, and the join that spreads it can be split.
    """
    links = cut_lineage(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").selectExpr("b AS a", "low AS b").where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = cut_lineage(
            smaller.selectExpr("b AS a", "low AS b").unionByName(lowest.selectExpr("a", "low AS b")).where("a <> b").distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.selectExpr("a AS node", "b AS component")
    return nodes.unionByName(links.selectExpr("b AS node", "b AS component").distinct())


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a table of a few short columns, if counting shows it small enough; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def running_sums(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` summed over the rows of its ``key`` up to this one in ``order`` (a unique number within the key).

    Rows are dealt by ranges of (key, order), so a key with very many rows is
    split; at most two keys a range carry a sum over from earlier ranges.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(df.repartitionByRange(ranges, key, order).withColumn("_range", F.spark_partition_id()))
    edges = dealt.groupBy("_range").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    totals = dealt.join(F.broadcast(edges), "_range").where(f"{key} IN (_first, _last)")  # a row per range
    totals = totals.groupBy("_range", key).agg(*(F.sum(c).alias(c) for c in columns))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", key, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns))
    so_far = Window.partitionBy("_range", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumns({c: F.sum(c).over(so_far) for c in columns}).join(F.broadcast(before), ["_range", key], "left")
    return summed.withColumns({c: F.col(c) + F.coalesce(f"_before_{c}", F.lit(0)) for c in columns}).select(df.columns)
