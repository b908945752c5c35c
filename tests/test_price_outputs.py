"""Every output of the price job, and the reports drawn from it, against NumPy on the cleaned rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import regression as rg
from tablefit.plans import jobs, listings as ls, price_model as pm
from tablefit.sources.tables import read_csv
from tablefit.streaming.requests import load_model, prediction_from


@pytest.fixture(scope="module")
def job(spark, data_root, tmp_path_factory):
    """The job's folder, its report, and the same fit by NumPy: the design's rows and the predicted log prices."""
    out = str(tmp_path_factory.mktemp("job") / "out")
    report = jobs.model_report_job(spark, os.path.join(data_root, "sf0.001"), out).toPandas()
    rows = pm.model_table(spark.read.parquet(f"{out}/clean"))
    design = rg.build_design(rg.category_levels(rows))
    table = rg.design_wide(rows, design, ["s_no", "split", "Price", "Price_log", "Location"]).toPandas().sort_values("s_no")
    x, train = table[[f"f{i}" for i in range(design.k)]].to_numpy(), (table["split"] == "Train").to_numpy()
    # Levels that only test rows have are left out, as they are dropped from the fit.
    x = x[:, spark.read.parquet(f"{out}/coefficients").where("NOT dropped").orderBy("term_index").toPandas()["term_index"]]
    scale = np.abs(x[train]).max(axis=0)
    beta = np.linalg.lstsq(x[train] / scale, table["Price_log"][train])[0] / scale
    return out, report, table, x @ beta, train


def value(report, *key):
    found = report[(report[["report", "item", "measure"]] == list(key)).all(axis=1)]["value"]
    assert len(found) == 1, key
    return found.iloc[0]


def test_errors_per_split_and_group(job):
    _, report, table, predicted, train = job
    price = table["Price"].to_numpy()
    for item, rows in (("Train", train), ("Test", ~train)):
        error = price[rows] - np.exp(predicted[rows])
        expected = {"rows": rows.sum(), "RMSE": np.sqrt((error**2).mean()), "MAE": np.abs(error).mean(), "MAPE": 100 * np.abs(error / price[rows]).mean()}
        assert {m: value(report, "errors", item, m) for m in expected} == pytest.approx(expected, rel=1e-6)
    own = ~train & (table["Location"] == "Mumbai").to_numpy()
    assert value(report, "groups", "Location=Mumbai", "rows") == own.sum()
    assert value(report, "groups", "Location=Mumbai", "mean_log_residual") == pytest.approx((table["Price_log"].to_numpy() - predicted)[own].mean(), rel=1e-6)


def test_predictions_and_pairs(spark, job):
    out, _, table, predicted, train = job
    written = read_csv(spark, f"{out}/predictions").toPandas().sort_values("s_no")
    assert written["s_no"].tolist() == table["s_no"].tolist() and written["split"].tolist() == table["split"].tolist()
    assert written["predicted_log_price"].to_numpy() == pytest.approx(predicted, rel=1e-7)
    names = ["Actual_Train_Price", "Predicted_Train_Price", "Actual_Test_Price", "Predicted_Test_Price"]
    pairs = read_csv(spark, f"{out}/prediction_pairs").toPandas().sort_values("position")
    assert pairs["position"].tolist() == list(range(max(train.sum(), (~train).sum())))
    for rows, actual, price in ((train, *names[:2]), (~train, *names[2:])):
        assert pairs[actual].dropna().tolist() == table["Price"][rows].tolist()
        assert pairs[price].dropna().to_numpy() == pytest.approx(np.exp(predicted[rows]), rel=1e-6)


def test_residual_diagnostics(spark, job):
    out, _, table, predicted, train = job
    e = (table["Price_log"].to_numpy() - predicted)[train]
    e = e - e.mean()
    found = spark.read.parquet(f"{out}/residual_diagnostics").first()
    skew, kurtosis = (e**3).mean() / (e**2).mean() ** 1.5, (e**4).mean() / (e**2).mean() ** 2
    assert (found["skew"], found["kurtosis"]) == pytest.approx((skew, kurtosis), rel=1e-6)
    assert found["jarque_bera"] == pytest.approx(len(e) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4), rel=1e-6)
    assert found["durbin_watson"] == pytest.approx((np.diff(e) ** 2).sum() / (e**2).sum(), rel=1e-6)
    kept = spark.read.parquet(f"{out}/coefficients").where("NOT dropped").orderBy("term_index").toPandas()["term_index"]
    x = table[[f"f{i}" for i in kept]].to_numpy()[train]
    assert found["condition_number"] == pytest.approx(np.linalg.cond(x), rel=1e-4)


def test_saved_terms_summary_and_quote(spark, job):
    out, report, table, predicted, train = job
    design, terms = load_model(spark, f"{out}/model")
    assert value(report, "coefficients", "Intercept", "estimate") == terms["const"]
    assert value(report, "fit", "Train", "n") == train.sum()
    y = table["Price_log"].to_numpy()
    assert value(report, "fit", "Train", "r2") == pytest.approx(1 - ((y - predicted)[train] ** 2).sum() / ((y[train] - y[train].mean()) ** 2).sum())
    quote, first = spark.read.parquet(f"{out}/what_if").first(), spark.read.parquet(f"{out}/clean").orderBy("s_no").first()
    numbers = first.asDict() | {"Kilometers_Driven": 50_000, "Kilometers_Driven_log": np.log(50_000)}
    named = {"Fuel_Type_Petrol", "Transmission_Manual", "Owner_Type_First", "Location_Mumbai", "Brand_Class_Low", "const"}
    expected = sum(b * (numbers[n] if n in numbers else n in named) for n, b in terms.items())
    assert (quote["s_no"], quote["predicted_log_price"]) == (first["s_no"], pytest.approx(expected))


def test_unseen_levels_count_as_none(spark):
    """A quote worked by hand: 1 + 2 * 3 for the number, and 10 for the city of Pune only."""
    design = rg.build_design({"city": ["Agra", "Pune"]}, ["x"])
    price = prediction_from(design, {"const": 1.0, "x": 2.0, "city_Pune": 10.0})
    rows = spark.createDataFrame([(3.0, "Pune"), (3.0, "Agra"), (3.0, "Surat"), (3.0, None), (3.0, "pune")], "x double, city string")
    assert [r[0] for r in rows.select(price).collect()] == [17.0, 7.0, 7.0, 7.0, 7.0]


def test_design_matrix_lists_every_feature(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {r["s_no"]: r for r in pm.model_table(ls.clean_table(spark, folder)).limit(20).collect()}
    cells = pm.design_matrix(spark, folder).where(F.col("s_no").isin(list(rows))).collect()
    assert len({(c["s_no"], c["feature"]) for c in cells}) == len(cells) == len(rows) * len({c["feature_index"] for c in cells})
    for c in cells:
        row = rows[c["s_no"]].asDict()
        dummy = any(c["feature"] == f"{column}_{row[column]}" for column in rg.MODEL_CATEGORIES)
        assert c["split"] == row["split"] and c["value"] == (1.0 if c["feature"] == "const" else row.get(c["feature"], float(dummy)))


def test_prices_outside_the_expected_range(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r["s_no"]: r for r in pm.mispriced_listings(spark, folder).collect()}
    rows = rg.model_rows(ls.clean_table(spark, folder)).withColumn("fold", rg.fold_label(F.col("s_no")))
    table = rg.design_wide(rows, rg.build_design(rg.category_levels(rows)), ["s_no", "fold", "Price", "Price_log"]).toPandas()
    expected = {}
    for fold in range(5):
        own = (table["fold"] == fold).to_numpy()
        x = table.filter(regex="^f[0-9]+$").to_numpy()
        x = x / np.maximum(1, np.abs(x).max(axis=0))
        inverse = np.linalg.pinv(x[~own], rcond=1e-10)
        beta, rank = inverse @ table["Price_log"][~own], np.linalg.matrix_rank(x[~own], tol=1e-8)
        s = np.sqrt(((table["Price_log"][~own] - x[~own] @ beta) ** 2).sum() / ((~own).sum() - rank))
        apart = np.abs(table["Price_log"] - x @ beta) / (s * np.sqrt(1 + ((x @ inverse) ** 2).sum(axis=1)))
        expected |= dict(zip(table["s_no"][own], apart[own]))
    # 1.961 is the 97.5 % point of Student's t for a few thousand rows; rows at the very edge may go either way.
    assert {k for k, v in expected.items() if v > 1.97} <= set(found) <= {k for k, v in expected.items() if v > 1.955}
    assert all((r["side"] == "under") == (r["Price"] < r["predicted_price"]) for r in found.values())
