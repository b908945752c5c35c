"""The price model's reports against NumPy on the rows and design that the library builds."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import clean as cl, factor
from tablefit.operators import regression as rg
from tablefit.plans import jobs, listings as ls, price_model as pm
from tablefit.sources.tables import read_csv
from tablefit.streaming.requests import load_model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return ls.clean_table(spark, folder).persist()


def least_squares(rows, design):
    """Coefficients on the features that no earlier ones determine, 0 for the rest."""
    x = rows[[f"f{i}" for i in range(design.k)]].to_numpy()
    lengths = np.linalg.norm(x - x.mean(axis=0), axis=0)
    lengths[0] = np.sqrt(len(x))
    kept = [0]
    for i in range(1, design.k):
        if lengths[i] > 0:
            scaled = x[:, [*kept, i]] / lengths[[*kept, i]]
            rest = scaled[:, -1] - scaled[:, :-1] @ np.linalg.lstsq(scaled[:, :-1], scaled[:, -1], rcond=None)[0]
            if np.linalg.norm(rest) > 1e-5:
                kept.append(i)
    beta = np.zeros(design.k)
    beta[kept] = np.linalg.lstsq(x[:, kept] / lengths[kept], rows["Price_log"].to_numpy(), rcond=None)[0] / lengths[kept]
    return beta


def test_each_fold_is_predicted_by_the_other_folds(spark, clean):
    rows = rg.model_rows(clean).withColumn("fold", rg.fold_label(F.col("s_no")))
    design = rg.build_design(rg.category_levels(rows))
    wide = rg.design_wide(rows, design, ["fold", "Price", "Price_log"]).toPandas()
    found = {r["fold"]: r for r in pm.cross_validate(clean).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4] and sum(r["rows"] for r in found.values()) == len(wide)
    for fold in found:
        beta = least_squares(wide[wide["fold"] != fold], design)
        own = wide[wide["fold"] == fold]
        error = own["Price"] - np.exp(own[[f"f{i}" for i in range(design.k)]].to_numpy() @ beta)
        assert found[fold]["RMSE"] == pytest.approx(np.sqrt((error**2).mean()), rel=1e-5)
        assert found[fold]["MAE"] == pytest.approx(error.abs().mean(), rel=1e-5)
        assert found[fold]["MAPE"] == pytest.approx(100 * (error.abs() / own["Price"]).mean(), rel=1e-5)


def test_unpriced_listings_get_the_models_price(spark, folder):
    found = {r["s_no"]: r for r in pm.price_unpriced_listings(spark, folder).collect()}
    unpriced = ls.imputed_listings(spark, folder).where("Price IS NULL").toPandas()
    needed = [c for c in cl.PARSED_COLUMNS if c not in ("Price", "New_Price")]
    assert set(found) == set(unpriced.dropna(subset=needed)["s_no"])
    assert all(r["predicted_price"] == pytest.approx(np.exp(r["predicted_log_price"])) for r in found.values() if r["predicted_log_price"])


def test_fit_is_kept_and_outputs_replace_earlier_ones(spark, folder, tmp_path):
    for _ in range(2):
        terms = jobs.price_model_fit_job(spark, folder, str(tmp_path))
        written = jobs.predictions_job(spark, folder, str(tmp_path / "predictions"))
    kept = {r["term"].replace("Intercept", "const"): r["estimate"] for r in terms.collect() if not r["dropped"]}
    design, saved = load_model(spark, str(tmp_path / "model"))
    assert saved == kept and set(saved) <= set(design.names)
    model = pm.train_price_model(spark, folder)
    again = read_csv(spark, str(tmp_path / "predictions"), written.schema)
    assert again.count() == again.select("s_no").distinct().count() == model.rows.count()
    expected = {r["s_no"]: r["predicted_price"] for r in pm.predictions(model).collect()}
    assert all(r["predicted_price"] == pytest.approx(expected[r["s_no"]], rel=1e-9) for r in again.collect())


def test_wide_designs_choose_features_quickly():
    # 2,000 features, every tenth a copy of the one before it
    x = np.random.default_rng(0).normal(size=(4000, 2000))
    x[:, 10::10] = x[:, 9:-1:10]
    table = np.column_stack([np.ones(len(x)), x])
    found = factor.Factor(len(x), table.min(axis=0), table.max(axis=0), np.linalg.qr(table, mode="r"), np.zeros(2001))
    kept, _ = factor.independent_columns(found, 2001)
    assert sorted(set(range(2001)) - set(kept)) == list(range(11, 2001, 10))


def test_rejected_feed_lines_are_set_aside(spark, data_root, tmp_path):
    from tablefit.plans.feed import listing_feed_rejects

    odd = os.path.join(data_root, "odd")
    jobs.read_listing_feed_job(spark, odd, str(tmp_path))
    aside = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert aside and sorted(map(repr, aside)) == sorted(map(repr, listing_feed_rejects(spark, odd).collect()))


def test_cleaned_histograms_cover_every_complete_listing(spark, folder):
    from tablefit.plans.reports import COMPLETE_NUMERIC, cleaned_histograms

    complete = ls.complete_listings(spark, folder).toPandas()
    bins = cleaned_histograms(spark, folder).toPandas()
    assert set(bins["column_name"]) == set(COMPLETE_NUMERIC)
    for name, part in bins.sort_values("bin").groupby("column_name"):
        values = complete[name].astype(float)
        values = np.trunc(values) if name == "Engine" else values
        width = (values.max() - values.min()) / len(part)
        places = np.minimum(len(part) - 1, np.floor((values - values.min()) / width)).astype(int)
        assert part["rows"].tolist() == np.bincount(places, minlength=len(part)).tolist(), name
        assert (part["density"] * width).sum() == pytest.approx(1)
