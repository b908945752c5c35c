"""The one-variable line job: per-series fits, predictions, and a price-on-age line per brand class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.lines import fit_lines, predict_lines
from tablefit.plans import listings as ls
from tablefit.sources.tables import read_table


def simple_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: the five sums and the least-squares slope and intercept of y on x."""
    fits = fit_lines(read_table(spark, data_dir, "xy_points"), ["series"], "x", "y")
    return fits.select("series", "n", "sum_x", "sum_y", "sum_xy", "sum_x2", "slope", "intercept")


def predict_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted y for every point from its series' line."""
    points = read_table(spark, data_dir, "xy_points")
    fits = fit_lines(points, ["series"], "x", "y")
    return predict_lines(points, fits, ["series"], "x").select("point_id", "series", "x", "predicted_y")


def predict_line_at(spark: SparkSession, data_dir: str, at: float = 20.0) -> DataFrame:
    """Each series' line evaluated at one x (20 by default)."""
    fits = fit_lines(read_table(spark, data_dir, "xy_points"), ["series"], "x", "y")
    return fits.select("series", (F.col("slope") * F.lit(at) + F.col("intercept")).alias("predicted_y"))


def price_age_line_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of log price on car age within each brand class."""
    clean = ls.clean_table(spark, data_dir).where(F.col("Price_log").isNotNull())
    fits = fit_lines(clean, ["Brand_Class"], "Ageofcar", "Price_log")
    return fits.select("Brand_Class", "n", "slope", "intercept")
