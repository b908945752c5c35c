"""The price model job: cleaned listings to a log-price regression, its reports and scoring.

``train_price_model`` runs the shared stages once (cleaning, split, levels,
fit); the query functions below build their reports from its result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.probability import t_quantile
from tablefit.operators import clean as cl
from tablefit.operators import regression as rg
from tablefit.operators.ordering import global_row_number, top_k
from tablefit.operators.wide import fit_iteratively
from tablefit.plans import listings as ls
from tablefit.session import cut_lineage
from tablefit.sources.tables import read_table

# The standard what-if quote: a listing re-described with these values.
STANDARD_QUOTE = {
    "Kilometers_Driven": 50000,
    "Fuel_Type": "Petrol",
    "Transmission": "Manual",
    "Owner_Type": "First",
    "Location": "Mumbai",
    "Brand_Class": "Low",
}


@dataclass
class PriceModel:
    rows: DataFrame
    design: rg.Design
    fit: rg.OlsFit

    @property
    def levels(self) -> dict[str, list[str]]:
        return self.design.levels


def model_table(clean: DataFrame) -> DataFrame:
    """Model rows of the cleaned table with their split label, materialized."""
    return cut_lineage(rg.assign_split(rg.model_rows(clean)))


def train(rows: DataFrame) -> PriceModel:
    levels = rg.category_levels(rows)
    design = rg.build_design(levels)
    fit = rg.fit_ols(rows.where(F.col("split") == "Train"), design)
    return PriceModel(rows, design, fit)


def train_price_model(spark: SparkSession, data_dir: str) -> PriceModel:
    return train(model_table(ls.clean_lazily(spark, data_dir)))


def predictions(model: PriceModel) -> DataFrame:
    """Log and price predictions for every model row of both splits."""
    pred = rg.prediction_expr(model.fit, model.design)
    return model.rows.select(
        "s_no", "split", F.col("Price").alias("actual_price"), pred.alias("predicted_log_price"),
        "Price_log", "Location", "Brand_Class",
    ).withColumn("predicted_price", F.exp("predicted_log_price"))


def metrics(pred: DataFrame) -> DataFrame:
    return pred.groupBy(F.col("split").alias("Data")).agg(*rg.error_metrics()).select(
        "Data", F.col("rows").cast("bigint").alias("rows"), "RMSE", "MAE", "MAPE"
    )


def prediction_pairs(pred: DataFrame) -> DataFrame:
    """Training and test rows side by side by their position in ascending s_no; ``pred`` is read several times."""
    sides = []
    for split in ("Train", "Test"):
        part = pred.where(F.col("split") == split).select("s_no", "actual_price", "predicted_price")
        numbered = global_row_number(part, ["s_no"], "position").select(
            (F.col("position") - 1).alias("position"),
            F.col("actual_price").alias(f"Actual_{split}_Price"),
            F.col("predicted_price").alias(f"Predicted_{split}_Price"),
        )
        sides.append(numbered)
    return sides[0].join(sides[1], "position", "full").select(
        "position", "Actual_Train_Price", "Predicted_Train_Price", "Actual_Test_Price", "Predicted_Test_Price"
    )


def score(model: PriceModel, rows: DataFrame) -> DataFrame:
    """Adds predicted log price and price under the fitted model (NULL if a feature is NULL)."""
    pred = rg.prediction_expr(model.fit, model.design)
    return rows.withColumn("predicted_log_price", pred).withColumn("predicted_price", F.exp("predicted_log_price"))


def what_if(model: PriceModel, rows: DataFrame, overrides: dict = STANDARD_QUOTE) -> DataFrame:
    """Quote rows re-described with ``overrides`` (derived log distance recomputed)."""
    changed = rg.override_columns(rows, {c: F.lit(v) for c, v in overrides.items()})
    return score(model, changed)


# Query functions ------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_table(ls.clean_lazily(spark, data_dir))
    return rows.select("s_no", "split")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_table(ls.clean_lazily(spark, data_dir))
    return rg.levels_table(rows)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_table(ls.clean_lazily(spark, data_dir))
    design = rg.build_design(rg.category_levels(rows))
    return rg.design_long(rows, design, ["s_no", "split"])


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics(predictions(train_price_model(spark, data_dir)))


def price_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.fit_summary(spark, train_price_model(spark, data_dir).fit)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = train_price_model(spark, data_dir)
    return diagnostics(predictions(model), model.fit)


def diagnostics(pred: DataFrame, fit: rg.OlsFit) -> DataFrame:
    """Residual diagnostics of a fit from its predicted rows."""
    residuals = pred.where(F.col("split") == "Train").select("s_no", (F.col("Price_log") - F.col("predicted_log_price")).alias("e"))
    return rg.residual_diagnostics(pred.sparkSession, cut_lineage(residuals), fit)  # read several times, so predicted once


def first_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` positions of the wide predictions file."""
    return prediction_pairs(cut_lineage(predictions(train_price_model(spark, data_dir)).select("s_no", "split", "actual_price", "predicted_price"))).where(F.col("position") < n)


def price_model_residuals_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split error per location and per brand class."""
    return errors_by_group(predictions(train_price_model(spark, data_dir)))


def errors_by_group(pred: DataFrame) -> DataFrame:
    """Error of the predicted test rows per location and per brand class."""
    test = pred.where(F.col("split") == "Test")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(g).alias("group_column"), F.col(g).alias("group_value")) for g in ["Location", "Brand_Class"]])
    ).alias("g")
    tagged = test.select(pairs, "Price_log", "predicted_log_price", "actual_price", "predicted_price").select(
        "g.*", "Price_log", "predicted_log_price", "actual_price", "predicted_price"
    )
    agg = tagged.groupBy("group_column", "group_value").agg(
        F.avg(F.col("Price_log") - F.col("predicted_log_price")).alias("mean_log_residual"),
        *rg.error_metrics(),
    )
    return agg.select("group_column", "group_value", F.col("rows").cast("bigint").alias("rows"), "mean_log_residual", "RMSE", "MAPE")


def what_if_first_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote for the cleaned listing with the smallest s_no under the standard overrides."""
    clean = cut_lineage(ls.clean_lazily(spark, data_dir))
    model = train(rg.assign_split(rg.model_rows(clean)))
    first = top_k(clean, [F.col("s_no")], 1).drop("rank")
    return what_if(model, first).select("s_no", "predicted_log_price", "predicted_price")


def price_model_iterative_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same regression solved iteratively on sparse rows, for categories with very many levels."""
    rows = model_table(ls.clean_lazily(spark, data_dir))
    terms = fit_iteratively(rows.where(F.col("split") == "Train"), rg.category_levels(rows))
    return spark.createDataFrame(terms, "term string, estimate double")


def price_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price of every listing that lacks nothing but a price; NULL where its kilometres are not positive."""
    imputed = ls.imputed_listings(spark, data_dir)
    tiers = read_table(spark, data_dir, "brand_tiers")
    model = train(model_table(cl.finish_clean(cl.complete_rows(imputed), tiers)))
    unpriced = cl.finish_clean(cl.unpriced_rows(imputed), tiers, carry=("Brand",))
    usable = F.col("Kilometers_Driven_log").isNotNull()
    return score(model, unpriced).select(
        "s_no", "Brand", *[F.when(usable, F.col(c)).alias(c) for c in ("predicted_log_price", "predicted_price")]
    )


def _folded(clean: DataFrame, folds: int) -> tuple[DataFrame, rg.Design, dict[int, rg.OlsFit]]:
    """Model rows with their fold, the design, and each fold's fit on the others."""
    rows = cut_lineage(rg.model_rows(clean).withColumn("fold", rg.fold_label(F.col("s_no"), folds)))
    design = rg.build_design(rg.category_levels(rows))
    return rows, design, rg.fits_without_fold(rows, design, "fold")


def cross_validate(clean: DataFrame, folds: int = 5) -> DataFrame:
    """Price error per fold, each fold predicted by a fit on the others; NULL when there is only one fold."""
    rows, design, fits = _folded(clean, folds)
    predicted = F.lit(None).cast("double")
    for fold, fit in fits.items():
        predicted = F.when(F.col("fold") == fold, rg.prediction_expr(fit, design)).otherwise(predicted)
    scored = rows.select("fold", F.col("Price").alias("actual_price"), F.exp(predicted).alias("predicted_price"))
    return scored.groupBy("fold").agg(*rg.error_metrics()).select("fold", "rows", "RMSE", "MAE", "MAPE")


def price_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of the price regression."""
    return cross_validate(ls.clean_lazily(spark, data_dir))


def price_model_min_norm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price regression with every feature kept: features that depend on each other share their effect."""
    fit = train_price_model(spark, data_dir).fit
    terms = zip(["Intercept", *fit.names[1:]], range(len(fit.names)), *(x.tolist() for x in rg.minimum_norm(fit)))
    return spark.createDataFrame(list(terms), "term string, term_index int, estimate double, std_error double")


def outside_expected_price(clean: DataFrame, confidence: float = 0.95, folds: int = 5) -> DataFrame:
    """Listings priced outside the range that a fit on the other folds expects for a single such car.

    ``clean`` is the model-ready table with a Brand column.
    """
    rows, design, fits = _folded(clean, folds)
    judged = []
    for fold, fit in fits.items():
        if fit.df_resid > 0:
            reach = t_quantile((1 + confidence) / 2, fit.df_resid) * fit.variance**0.5
            own = rows.where(F.col("fold") == fold).select(
                "s_no", "Brand", "Price", rg.prediction_expr(fit, design).alias("log_price"), (reach * rg.prediction_spread(fit, design)).alias("reach")
            )
            judged.append(own)
    if not judged:
        judged = [rows.select("s_no", "Brand", "Price", F.lit(0.0).alias("log_price"), F.lit(0.0).alias("reach")).limit(0)]
    priced = reduce(DataFrame.unionByName, judged).select(
        "s_no", "Brand", "Price", F.exp("log_price").alias("predicted_price"),
        F.exp(F.col("log_price") - F.col("reach")).alias("low_price"), F.exp(F.col("log_price") + F.col("reach")).alias("high_price"),
    )
    side = F.when(F.col("Price") < F.col("low_price"), "under").when(F.col("Price") > F.col("high_price"), "over")
    return priced.withColumn("side", side).where("side IS NOT NULL")


def mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bargains, overpriced cars and typing errors: prices outside the range that the model expects."""
    return outside_expected_price(ls.clean_lazily(spark, data_dir, carry=("Brand",)))
