"""Batch reports over the delivered listing feed: parsed lines, rejects, late and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import date_start_micros
from tablefit.sources import feed as fd
from tablefit.sources.tables import read_table


def classified_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.classify_lines(fd.distinct_lines(read_table(spark, data_dir, "listing_feed")))


def listing_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that cannot become listing rows, with the first reason each fails."""
    return fd.rejected_rows(classified_feed(spark, data_dir))


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery: a distinct (feed_file, arrived_at)."""
    return feed.select(*fd.DELIVERY).distinct()


def file_date(feed_file: F.Column) -> F.Column:
    """The yyyy-mm-dd date after 'used_listings_' in a feed file name; null if it has no valid one."""
    return F.regexp_extract(feed_file, r"used_listings_(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def feed_late_files(spark: SparkSession, data_dir: str, max_hours: float = 48.0) -> DataFrame:
    """Deliveries arriving more than ``max_hours`` after midnight UTC of their file date."""
    d = deliveries(read_table(spark, data_dir, "listing_feed")).withColumn("file_date", file_date(F.col("feed_file")))
    start = date_start_micros(F.col("file_date"))
    delay = (F.unix_micros("arrived_at") - start) / F.lit(3.6e9)
    return d.select("feed_file", "arrived_at", "file_date", delay.alias("delay_hours")).where(F.col("delay_hours") > max_hours)


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, and whether every delivery holds the same lines.

    Deliveries agree exactly when each one's distinct (line_no, line) count
    equals the count over the union of all of them.
    """
    feed = read_table(spark, data_dir, "listing_feed").select("feed_file", "arrived_at", "line_no", "line").distinct()
    per_delivery = feed.groupBy("feed_file", "arrived_at").agg(F.count(F.lit(1)).alias("size"))
    union = feed.select("feed_file", "line_no", "line").distinct().groupBy("feed_file").agg(F.count(F.lit(1)).alias("union_size"))
    per_file = per_delivery.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
    ).where(F.col("deliveries") > 1)
    return per_file.join(union, "feed_file").select(
        "feed_file",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_arrival",
        "last_arrival",
        ((F.col("min_size") == F.col("union_size")) & (F.col("max_size") == F.col("union_size"))).alias("same_lines"),
    )


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed lines per delivery and reason, with the first and last line affected."""
    rejects = listing_feed_rejects(spark, data_dir)
    return rejects.groupBy("feed_file", "arrived_at", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
