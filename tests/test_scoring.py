import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablefit.plans import jobs, price_model as pm
from tablefit.sources.tables import read_table
from tablefit.streaming.requests import score_price_requests_job


def test_streamed_quotes_agree_with_what_if(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="job-")
    metrics = {r["Data"]: r for r in jobs.used_car_price_job(spark, d, out).collect()}
    assert set(metrics) == {"Train", "Test"}
    quotes = {r["request_id"]: r for r in score_price_requests_job(spark, d, f"{out}/requests", f"{out}/model", f"{out}/clean").collect()}
    requests = read_table(spark, d, "price_requests").dropDuplicates(["request_id"])
    clean = spark.read.parquet(f"{out}/clean")
    known = requests.join(clean.select("s_no"), "s_no", "left_semi")
    assert set(quotes) == {r["request_id"] for r in known.select("request_id").collect()}
    standard = known.where(
        (F.col("Kilometers_Driven") == 50000) & (F.col("Fuel_Type") == "Petrol") & (F.col("Transmission") == "Manual")
        & (F.col("Owner_Type") == "First") & (F.col("Location") == "Mumbai") & (F.col("Brand_Class") == "Low")
    ).collect()
    assert standard
    model = pm.train(pm.model_table(clean))
    sample = {r["s_no"]: r for r in pm.what_if(model, clean.where(F.col("s_no").isin([r["s_no"] for r in standard]))).collect()}
    for r in standard:
        assert quotes[r["request_id"]]["predicted_log_price"] == pytest.approx(sample[r["s_no"]]["predicted_log_price"], rel=1e-12)
