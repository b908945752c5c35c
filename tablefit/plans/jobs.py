"""End-to-end jobs that write their outputs, and the streaming reports built on them.

Job functions take an output folder; the query functions of ``(spark,
data_dir)`` run the job in a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and return the result table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.text import utc_date
from tablefit.operators import clean as cl
from tablefit.operators import impute as im
from tablefit.operators import regression as rg
from tablefit.plans import listings as ls
from tablefit.plans import price_model as pm
from tablefit.plans.feed import classified_feed
from tablefit.session import cut_lineage, work_dir
from tablefit.sources import feed as fd
from tablefit.sources.tables import read_csv, read_listings, read_listings_csv, read_table, write_csv
from tablefit.streaming import feed as sf
from tablefit.streaming import requests as sr
from tablefit.streaming.common import path_exists

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = ["s_no", "split", "actual_price", "predicted_log_price", "predicted_price"]


def write_clean(raw: DataFrame, aliases: DataFrame, tiers: DataFrame, out: str) -> DataFrame:
    """Clean raw listings (one row per s_no) into the model-ready table at ``out/clean`` (replacing it).

    Also writes ``out/filter_audit``: row counts before and after the name,
    model and completeness filters.
    """
    imputed = im.impute(cl.parse_listings(raw, aliases))
    cl.finish_clean(cl.complete_rows(imputed), tiers).write.mode("overwrite").parquet(f"{out}/clean")
    ls.filter_counts(raw, imputed).write.mode("overwrite").parquet(f"{out}/filter_audit")
    return raw.sparkSession.read.parquet(f"{out}/clean")


def clean_listings_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """``write_clean`` for the listing table in ``data_dir``."""
    return write_clean(read_listings(spark, data_dir), *_lookups(spark, data_dir), out)


def clean_listings_csv_job(spark: SparkSession, csv: str, data_dir: str, out: str, line_breaks: bool = True) -> DataFrame:
    """``write_clean`` for listings delivered as a headed CSV file or folder; ``data_dir`` holds the brand lookups.

    Large files are read by many tasks if ``line_breaks`` is false, which cells with line breaks don't allow.
    """
    return write_clean(read_listings_csv(spark, csv, line_breaks), *_lookups(spark, data_dir), out)


def _lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "brand_aliases"), read_table(spark, data_dir, "brand_tiers")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings_job(spark, data_dir, work_dir(spark, "clean_listings"))


def price_model_fit_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Fit the price model, keep it at ``out/model`` for later scoring, and report its terms."""
    model = pm.train_price_model(spark, data_dir)
    sr.save_model(spark, model.design, model.fit, f"{out}/model")
    return rg.coefficient_table(spark, model.fit)


def price_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_model_fit_job(spark, data_dir, work_dir(spark, "price_model_fit"))


def _written_csv(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def predictions_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the predictions of both splits as a headed CSV folder at ``out`` (replacing it); returns its rows."""
    pred = pm.predictions(pm.train_price_model(spark, data_dir))
    return _written_csv(pred.select(*PREDICTION_COLUMNS), out)


def price_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions_job(spark, data_dir, work_dir(spark, "price_model_predictions"))


def prediction_pairs_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write both splits' predictions side by side as a headed CSV folder at ``out`` (replacing it); returns its rows."""
    pred = pm.predictions(pm.train_price_model(spark, data_dir)).select("s_no", "split", "actual_price", "predicted_price")
    return _written_csv(pm.prediction_pairs(cut_lineage(pred)), out)


def prediction_pairs_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_pairs_job(spark, data_dir, work_dir(spark, "prediction_pairs_by_position"))


def read_listing_feed_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Accepted feed lines as typed listing rows; rejected lines go to ``out/rejected`` with their reason."""
    classified = cut_lineage(classified_feed(spark, data_dir))  # parsed once, for both outputs
    fd.rejected_rows(classified).write.mode("overwrite").parquet(f"{out}/rejected")
    return fd.accepted_rows(classified)


def read_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_feed_job(spark, data_dir, work_dir(spark, "read_listing_feed"))


def used_car_price_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The whole job: clean, fit the log-price model, write predictions and reports.

    Writes under ``out``: ``clean`` and ``scored`` (Parquet), ``predictions`` and
    ``prediction_pairs`` (headed CSV folders), ``model`` (kept terms and
    category levels), ``coefficients``, ``fit_summary``,
    ``residual_diagnostics``, ``what_if`` and ``metrics``. Every output is
    replaced on a rerun. Returns the error table per split.
    """
    clean = clean_listings_job(spark, data_dir, out)
    model = pm.train(pm.model_table(clean))
    sr.save_model(spark, model.design, model.fit, f"{out}/model")
    rg.coefficient_table(spark, model.fit).write.mode("overwrite").parquet(f"{out}/coefficients")
    rg.fit_summary(spark, model.fit).write.mode("overwrite").parquet(f"{out}/fit_summary")
    pm.predictions(model).write.mode("overwrite").parquet(f"{out}/scored")
    pred = spark.read.parquet(f"{out}/scored")
    write_csv(pred.select(*PREDICTION_COLUMNS), f"{out}/predictions")
    write_csv(pm.prediction_pairs(pred), f"{out}/prediction_pairs")
    pm.diagnostics(pred, model.fit).write.mode("overwrite").parquet(f"{out}/residual_diagnostics")
    first = clean.orderBy("s_no").limit(1)
    pm.what_if(model, first).select("s_no", "predicted_log_price", "predicted_price").write.mode("overwrite").parquet(f"{out}/what_if")
    pm.metrics(pred).write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def used_car_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return used_car_price_job(spark, data_dir, work_dir(spark, "used_car_price_job"))


def upsert_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table after merging the streamed feed (latest arrival wins)."""
    return sf.upsert_listing_feed_job(spark, data_dir, work_dir(spark, "upsert_listing_feed"))


def upsert_listing_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each listing has had, with the delivery that brought it."""
    return sf.listing_history_job(spark, data_dir, work_dir(spark, "upsert_listing_feed_history"))


def refreshed_table_job(spark: SparkSession, data_dir: str, work: str, build: Callable[[DataFrame, DataFrame], DataFrame], **stream) -> DataFrame:
    """Merge the streamed feed and rebuild ``build(listings, counts)`` at ``work/refreshed`` after every batch.

    ``counts`` are the value counts behind the medians. They are kept up to date
    with the listings that a batch replaces, so medians of the whole table are
    found without reading the untouched ones. ``stream`` goes to the merge.
    Running it again over the same ``work`` takes up the stream where it stopped.
    """
    aliases, _ = _lookups(spark, data_dir)

    def counted(listings: DataFrame) -> DataFrame:
        return im.value_counts(cl.parse_listings(listings, aliases))

    def updated(counts: DataFrame, gone: DataFrame, come: DataFrame) -> DataFrame:
        return im.updated_counts(counts, cl.parse_listings(gone, aliases), cl.parse_listings(come, aliases))

    def rebuild(listings: DataFrame, batch_id: int) -> None:
        counts = sf.merged_counts(spark, work, batch_id, counted, updated)
        build(listings, counts).write.mode("overwrite").parquet(f"{work}/refreshed")

    merged = sf.upsert_listing_feed_job(spark, data_dir, work, on_merged=rebuild, **stream)
    if not path_exists(spark, f"{work}/refreshed"):
        rebuild(merged, sf.START)
    return spark.read.parquet(f"{work}/refreshed")


def refreshed_brand_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases, _ = _lookups(spark, data_dir)
    work = work_dir(spark, "refreshed_brand_price_stats")
    return refreshed_table_job(spark, data_dir, work, lambda listings, counts: ls.brand_stats_from(listings, aliases, counts))


def refreshed_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases, tiers = _lookups(spark, data_dir)
    work = work_dir(spark, "refreshed_clean_listings")
    return refreshed_table_job(spark, data_dir, work, lambda listings, counts: ls.clean_from(listings, aliases, tiers, counts))


def feed_drift_job(spark: SparkSession, data_dir: str, out: str, feed: str = "listing_feed") -> DataFrame:
    """Monthly error of the saved price model on the listings whose current row a delivery set.

    The model is fitted on the listing table alone and read back from
    ``out/model``; delivered rows are only scored. Its error per split lies in
    ``out/metrics``.
    """
    model = pm.train_price_model(spark, data_dir)
    sr.save_model(spark, model.design, model.fit, f"{out}/model")
    pm.metrics(pm.predictions(model)).write.mode("overwrite").parquet(f"{out}/metrics")
    predicted = sr.prediction_from(*sr.load_model(spark, f"{out}/model"))
    sf.upsert_listing_feed_job(spark, data_dir, out, feed=feed)
    # Gaps are filled from the whole table; only delivered rows are then read on.
    clean = ls.clean_from(sf.current_versions(spark, out), *_lookups(spark, data_dir), carry=("arrived_at",))
    scored = rg.model_rows(clean).where("arrived_at IS NOT NULL").select(
        F.trunc(utc_date(F.col("arrived_at")), "month").alias("month"),
        "Price_log", F.col("Price").alias("actual_price"), predicted.alias("predicted_log_price"),
    ).withColumn("predicted_price", F.exp("predicted_log_price"))
    residual = F.avg(F.col("Price_log") - F.col("predicted_log_price")).alias("mean_log_residual")
    return scored.groupBy("month").agg(residual, *rg.error_metrics()).select("month", "rows", "mean_log_residual", "RMSE", "MAPE")


def price_model_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_drift_job(spark, data_dir, work_dir(spark, "price_model_feed_drift"))


def drift_alert_job(spark: SparkSession, data_dir: str, out: str, feed: str = "listing_feed_2021", margin: float = 0.1) -> DataFrame:
    """Months whose error exceeds the test split's by more than ``margin``, written to ``out/alerts``.

    A warning is logged if there are any: the model is due for a refit.
    """
    drift = feed_drift_job(spark, data_dir, out, feed)
    test = spark.read.parquet(f"{out}/metrics").where("Data = 'Test'").select(F.col("MAPE").alias("test_MAPE"))  # one row
    alerts = drift.join(F.broadcast(test), F.col("MAPE") > (1 + margin) * F.col("test_MAPE"))
    alerts.select("month", "rows", "mean_log_residual", "MAPE", "test_MAPE").write.mode("overwrite").parquet(f"{out}/alerts")
    found = spark.read.parquet(f"{out}/alerts")
    months = found.count()
    if months:
        log.warning("The price model is due for a refit: its error is too large in %d months", months)
    return found


def price_model_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_alert_job(spark, data_dir, work_dir(spark, "price_model_drift_alert"))


def refit_job(spark: SparkSession, data_dir: str, out: str, feed: str = "listing_feed_2021") -> DataFrame:
    """Merge the feed, refit the price model on the merged listings, and keep the better of the old and the new model.

    Writes the merged and cleaned table to ``out/clean`` and the chosen model to
    ``out/model``; rejected lines are in ``out/quarantine``. Both models predict
    the test rows of the merged table. Returns their errors.
    """
    saved = pm.train_price_model(spark, data_dir)
    merged = sf.upsert_listing_feed_job(spark, data_dir, out, feed=feed)
    refitted = pm.train(pm.model_table(write_clean(merged, *_lookups(spark, data_dir), out)))
    models = {"Saved": saved, "Refitted": refitted}
    test = refitted.rows.where("split = 'Test'").select(
        F.col("Price").alias("actual_price"), *(F.exp(rg.prediction_expr(m.fit, m.design)).alias(name) for name, m in models.items())
    )
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("predicted_price")) for name in models))).alias("by")
    errors = test.select("actual_price", each).select("actual_price", "by.*").groupBy("model").agg(*rg.error_metrics())
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    errors = spark.read.parquet(f"{out}/errors")
    # Of equally good models, the saved one stays.
    mape = {r["model"]: r["MAPE"] for r in errors.collect()}
    chosen = "Refitted" if mape and mape["Refitted"] < mape["Saved"] else "Saved"
    sr.save_model(spark, models[chosen].design, models[chosen].fit, f"{out}/model")
    return errors.withColumn("chosen", F.col("model") == chosen)


def price_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return refit_job(spark, data_dir, work_dir(spark, "price_model_refit"))


def simplify_job(spark: SparkSession, data_dir: str, out: str, level: float = 0.05) -> DataFrame:
    """Reduce the price regression to its significant terms and keep the reduced model at ``out/model``."""
    model = pm.train_price_model(spark, data_dir)
    fit, names = model.fit, model.fit.names
    removed, left = rg.simplified(fit, level)
    sr.save_terms(spark, model.design, [(names[i], b) for i, b in sorted(left.items())], f"{out}/model")
    rows = [("Intercept" if i == 0 else names[i], i, None, None, b) for i, b in left.items()]
    rows += [(names[i], i, place + 1, p_value, None) for place, (i, p_value) in enumerate(removed)]
    return spark.createDataFrame(rows, "term string, term_index int, removed_at int, p_value double, estimate double")


def price_model_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    return simplify_job(spark, data_dir, work_dir(spark, "price_model_simplify"))


def _measures(df: DataFrame, report: str, item: F.Column, measures: list[str]) -> DataFrame:
    """One row (report, item, measure, value) per row of ``df`` and measure."""
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.explode(values).alias("m")).select("report", "item", "m.*")


def model_report_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Every report on the price model from one fit, as one long table.

    ``used_car_price_job`` cleans and fits once and saves the model, its reports
    and the scored rows under ``out``; everything here is read from there.
    """
    used_car_price_job(spark, data_dir, out)
    terms, summary, errors = (spark.read.parquet(f"{out}/{name}") for name in ("coefficients", "fit_summary", "metrics"))
    groups = pm.errors_by_group(spark.read.parquet(f"{out}/scored"))
    found = _measures(terms.where("NOT dropped"), "coefficients", F.col("term"), ["estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"])
    found = found.unionByName(_measures(summary, "fit", F.lit("Train"), summary.columns))
    found = found.unionByName(_measures(errors, "errors", F.col("Data"), ["rows", "RMSE", "MAE", "MAPE"]))
    group = F.concat_ws("=", "group_column", "group_value")
    return found.unionByName(_measures(groups, "groups", group, ["rows", "mean_log_residual", "RMSE", "MAPE"]))


def price_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_report_job(spark, data_dir, work_dir(spark, "price_model_report"))


def parse_feed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.parse_feed_listings_job(spark, data_dir, work_dir(spark, "parse_feed_listings"))


def feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column of the delivered listings, from sketches kept per batch."""
    return sf.feed_distinct_counts_job(spark, data_dir, work_dir(spark, "feed_distinct_counts"))


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sf.feed_daily_counts_job(spark, data_dir, work_dir(spark, "feed_daily_counts"))


def score_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model once, then quote the streamed requests with it."""
    out = work_dir(spark, "score_price_requests")
    used_car_price_job(spark, data_dir, out)
    return sr.score_price_requests_job(spark, data_dir, f"{out}/requests", f"{out}/model", f"{out}/clean")


def request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.request_counts_hourly_job(spark, data_dir, work_dir(spark, "request_counts_hourly"))
