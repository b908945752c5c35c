"""Evidence beside the price model: comparable listings, and the listing versions that quotes referred to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.neighbours import nearest_listings, version_at
from tablefit.plans import listings as ls
from tablefit.session import cut_lineage, work_dir
from tablefit.sources.tables import read_table
from tablefit.streaming.feed import listing_history_job


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listing without a price, the five priced ones of its model nearest in year, then in kilometres."""
    columns = ["s_no", "Brand", "Model", "Year", "Kilometers_Driven"]
    rows = ls.imputed_listings(spark, data_dir).where("Year IS NOT NULL AND Kilometers_Driven IS NOT NULL AND Brand IS NOT NULL")
    targets, candidates = rows.where("Price IS NULL").select(columns), rows.where("Price > 0").select(*columns, "Price")
    found = nearest_listings(targets, candidates, ["Brand", "Model"], "Year", "Kilometers_Driven", "s_no")
    return found.select("s_no", "position", F.col("near.s_no").alias("comparable_s_no"), F.col("near.Price").alias("comparable_price"))


def request_versions_job(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Which version of its listing each price request referred to, and how the asking price has changed since.

    The versions are those of the merged feed, kept under ``work``.
    """
    history = listing_history_job(spark, data_dir, work).select("s_no", "version", "is_current", "arrived_at", "Price")
    requests = read_table(spark, data_dir, "price_requests").select("request_id", "s_no", "requested_at").dropDuplicates(["request_id"])
    # One name for what orders equal rows: requests by their id, versions by their number.
    requests = cut_lineage(requests.withColumn("tie", F.col("request_id")))
    # Most listings are never asked about, so their versions are left out before the rest is put in order.
    history = cut_lineage(history.join(requests.select("s_no").distinct(), "s_no", "left_semi"))
    then = version_at(requests, history.withColumn("tie", F.col("version")), "s_no", "requested_at", "arrived_at", "tie")
    now = history.where("is_current").select("s_no", F.col("version").alias("version_now"), F.col("Price").alias("price_now"))
    found = then.join(now, "s_no", "left").withColumn("price_then", F.col("near.Price"))
    return found.select(
        "request_id", "s_no", "requested_at", F.col("near.version").alias("version_then"), "version_now", "price_then", "price_now",
        (F.col("price_now") - F.col("price_then")).alias("price_change"),
    )


def price_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_versions_job(spark, data_dir, work_dir(spark, "price_request_versions"))
