"""Streaming jobs over what-if price requests: scoring under a saved model, and hourly counts.

A retried request repeats its whole row, so requests are de-duplicated by
``request_id``. Each micro-batch's output is written under its batch id, and
reads of the results drop repeats across batches, so a restart neither loses
nor repeats a quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.text import utc_hour
from tablefit.operators import regression as rg
from tablefit.sources.tables import REQUEST_SCHEMA
from tablefit.streaming.common import batch_path, file_stream, read_batches, run_to_completion, write_batch

BUCKETS = 256
OVERRIDE_COLUMNS = ["Kilometers_Driven", "Fuel_Type", "Transmission", "Owner_Type", "Location", "Brand_Class"]
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()), T.StructField("s_no", T.LongType()),
        T.StructField("requested_at", T.TimestampType()), T.StructField("predicted_log_price", T.DoubleType()),
        T.StructField("predicted_price", T.DoubleType()),
    ]
)
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def save_model(spark: SparkSession, design: rg.Design, fit: rg.OlsFit, path: str) -> None:
    """Keep the fitted terms and the category levels for later scoring."""
    save_terms(spark, design, fit.coefficients(), path)


def save_terms(spark: SparkSession, design: rg.Design, terms: list[tuple[str, float]], path: str) -> None:
    """``save_model`` for given (feature, estimate) pairs; const is among them."""
    coefs = [(name, float(est)) for name, est in terms]
    spark.createDataFrame(coefs, "feature string, estimate double").write.mode("overwrite").parquet(f"{path}/coefficients")
    rg.levels_frame(spark, design.levels).write.mode("overwrite").parquet(f"{path}/levels")


def load_model(spark: SparkSession, path: str) -> tuple[rg.Design, dict[str, float]]:
    """The design and the kept terms' estimates saved by ``save_model`` (small tables)."""
    lv = spark.read.parquet(f"{path}/levels").orderBy("column_name", "level_index").collect()
    levels: dict[str, list[str]] = {c: [] for c in rg.MODEL_CATEGORIES}
    for r in lv:
        levels.setdefault(r["column_name"], []).append(r["level"])
    coefs = {r["feature"]: r["estimate"] for r in spark.read.parquet(f"{path}/coefficients").collect()}
    return rg.build_design(levels), coefs


def prediction_from(design: rg.Design, coefs: dict[str, float]) -> F.Column:
    return rg.weighted_sum(design, coefs)


def listing_bucket(s_no: F.Column) -> F.Column:
    """The bucket, 0 to 255, of a listing in a table written for look-ups."""
    return F.pmod(F.xxhash64(s_no), F.lit(BUCKETS)).cast("int")


def write_bucketed(listings: DataFrame, path: str) -> None:
    """Write ``listings`` at ``path``, replacing it, with a folder per bucket of s_no."""
    bucketed = listings.withColumn("bucket", listing_bucket(F.col("s_no"))).repartition("bucket")
    bucketed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)


def own_buckets(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """The bucketed ``listings`` without the buckets that no request needs; Spark doesn't open their files."""
    wanted = [r[0] for r in requests.select(listing_bucket(F.col("s_no"))).distinct().collect()]  # at most 256 numbers
    return listings.where(F.col("bucket").isin(wanted)).drop("bucket")


def score_price_requests_job(spark: SparkSession, data_dir: str, work: str, model_path: str, clean_path: str, max_files: int | None = None) -> DataFrame:
    """Quote each streamed request from its listing with the request's overrides applied.

    The cleaned table is first written by buckets of s_no, so that a small batch reads few of its files.
    """
    design, coefs = load_model(spark, model_path)
    pred = prediction_from(design, coefs)
    write_bucketed(spark.read.parquet(clean_path), f"{work}/listings")
    listings = spark.read.parquet(f"{work}/listings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.dropDuplicates(["request_id"])
        clean = own_buckets(listings, requests)
        listing = clean.select("s_no", *[F.col(c).alias(f"_l_{c}") for c in OVERRIDE_COLUMNS], *[c for c in clean.columns if c not in OVERRIDE_COLUMNS and c != "s_no"])
        write_batch(requests.join(listing.withColumn("known", F.lit(True)), "s_no", "left"), f"{work}/matched", batch_id)
        matched = spark.read.parquet(batch_path(f"{work}/matched", batch_id))
        write_batch(matched.where("known IS NULL").select(requests.columns), f"{work}/unknown", batch_id)
        merged = matched.where("known").withColumns({c: F.coalesce(F.col(c), F.col(f"_l_{c}")) for c in OVERRIDE_COLUMNS})
        merged = rg.override_columns(merged, {})
        quotes = merged.select(
            "request_id", "s_no", "requested_at", pred.alias("predicted_log_price")
        ).withColumn("predicted_price", F.exp("predicted_log_price"))
        write_batch(quotes, f"{work}/quotes", batch_id)

    stream = file_stream(spark, data_dir, "price_requests", REQUEST_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/score", "score_price_requests")
    return read_batches(spark, f"{work}/quotes", QUOTE_SCHEMA).dropDuplicates(["request_id"])


def request_counts_hourly_job(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Requests per request hour, split by whether they arrived within a day."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("request_id", "requested_at", "received_at").dropDuplicates(["request_id"])
        write_batch(arrivals, f"{work}/arrivals", batch_id)

    stream = file_stream(spark, data_dir, "price_requests", REQUEST_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/hourly", "request_counts_hourly")
    arrivals = read_batches(spark, f"{work}/arrivals", ARRIVAL_SCHEMA).dropDuplicates(["request_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("requested_at")) > F.lit(24 * 3600 * 1_000_000)
    return arrivals.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count_if(~late).cast("bigint").alias("on_time"),
        F.count_if(late).cast("bigint").alias("late"),
    )
