"""Profiling and chart-statistics reports over the listing tables.

Each function takes a Spark session and the folder holding the Parquet tables
and returns the report as a DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions import text as tx
from tablefit.operators import clean as cl
from tablefit.operators import distributions as ds
from tablefit.operators import profile as pf
from tablefit.operators.columns import select_by_type
from tablefit.operators.ordering import global_row_number
from tablefit.operators.quantiles import group_quantiles
from tablefit.operators.spelling import nearest_spellings
from tablefit.plans import listings as ls
from tablefit.session import cut_lineage
from tablefit.sources.tables import LISTING_COLUMNS, read_listings, read_table

# Numeric columns of parsed listings, in report order.
PARSED_NUMERIC = ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "new_price_num", "Price", "Ageofcar"]
# Numeric columns of complete listings for density, pair and correlation reports.
COMPLETE_NUMERIC = ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "Price", "new_price_num", "Ageofcar"]
# Numeric columns of the cleaned table (the key excluded).
CLEAN_NUMERIC = ["Kilometers_Driven", "Engine", "Ageofcar", "Mileage", "Power", "Seats", "Price", "Kilometers_Driven_log", "Price_log"]
CATEGORY_COLUMNS = ["Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw listing column."""
    return pf.null_counts(read_listings(spark, data_dir), LISTING_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-missing values per raw listing column."""
    return pf.distinct_counts(read_table(spark, data_dir, "car_listings"), LISTING_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct values per raw listing column, for very large tables."""
    return pf.approx_distinct_counts(read_table(spark, data_dir, "car_listings"), LISTING_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, gaps, distinct values and range of each raw listing column."""
    return pf.column_profile(read_listings(spark, data_dir))


def repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers on several raw rows, and whether those rows agree everywhere."""
    return pf.repeated_keys(read_table(spark, data_dir, "car_listings"), "s_no")


def new_price_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-price texts that are not '<number> Lakh' (the cleaning job reads them as crore)."""
    raw = read_listings(spark, data_dir)
    return raw.where(F.col("New_Price").isNotNull() & ~F.col("New_Price").rlike(tx.LAKH_PATTERN)).select(
        "s_no", "New_Price"
    )


def sentinel_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """'0.0' placeholders in Power and Mileage once units are stripped."""
    stripped = cl.strip_units(read_listings(spark, data_dir))
    return stripped.agg(
        F.count_if(F.col("Power") == "0.0").cast("bigint").alias("power_zero"),
        F.count_if(F.col("Mileage") == "0.0").cast("bigint").alias("mileage_zero"),
    )


def missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for c in cl.PARSED_COLUMNS if c != "s_no"]
    out = pf.missing_per_row(ls.parsed_listings(spark, data_dir), cols)
    return out.select(F.col("n_missing").cast("int").alias("n_missing"), F.col("rows").cast("bigint").alias("rows"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [c for c in cl.PARSED_COLUMNS if c != "s_no"]
    out = pf.missing_patterns(ls.parsed_listings(spark, data_dir), cols)
    return out.select(F.col("n_missing").cast("int").alias("n_missing"), "column_name", "rows")


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.value_shares(ls.parsed_listings(spark, data_dir), CATEGORY_COLUMNS)


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_values(ls.parsed_listings(spark, data_dir), ["Brand", "Model"], 30)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.table_info(ls.clean_table(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe(ls.clean_table(spark, data_dir), CLEAN_NUMERIC)


def distinct_brand_values(spark: SparkSession, data_dir: str) -> DataFrame:
    brands = ls.parsed_listings(spark, data_dir).select(F.lit("Brand").alias("column_name"), F.col("Brand").alias("value"))
    classes = ls.clean_table(spark, data_dir).select(
        F.lit("Brand_Class").alias("column_name"), F.col("Brand_Class").alias("value")
    )
    return brands.unionByName(classes).where(F.col("value").isNotNull()).distinct()


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.sample_by_hash(ls.clean_table(spark, data_dir), "s_no", 20, seed=42)


def engine_stats_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine size statistics per (Model, Year), numbered by Model then Year."""
    rows = ls.parsed_listings(spark, data_dir).where(
        F.col("Model").isNotNull() & F.col("Year").isNotNull() & F.col("Engine").isNotNull()
    )
    med = group_quantiles(rows, ["Model", "Year"], ["Engine"], [0.5]).select(
        "Model", "Year", F.col("quantile").alias("median_engine")
    )
    agg = rows.groupBy("Model", "Year").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Engine").alias("mean_engine"), F.max("Engine").alias("max_engine")
    )
    stats = agg.join(med, ["Model", "Year"])
    ranked = global_row_number(stats, ["Model", "Year"], "sort_rank")
    return ranked.select("Model", "Year", "rows", "median_engine", "mean_engine", "max_engine", "sort_rank")


def new_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputed new price per brand, most expensive first."""
    rows = ls.imputed_listings(spark, data_dir).where(F.col("Brand").isNotNull() & F.col("new_price_num").isNotNull())
    stats = ls.price_stats_by(rows, "Brand", "new_price_num")
    ranked = global_row_number(stats, [F.col("median").desc(), F.col("Brand")], "price_rank")
    return ranked.select("Brand", "rows", F.col("median").alias("median_new_price"), "price_rank")


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.histograms(ls.parsed_listings(spark, data_dir), PARSED_NUMERIC)


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.complete_listings(spark, data_dir)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _complete(spark, data_dir).withColumn("Engine", F.col("Engine").cast("bigint"))
    return ds.kernel_density(rows, COMPLETE_NUMERIC)


def price_mean_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.group_mean_ci(_complete(spark, data_dir), ["Seats", "Location"])


def price_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.trend_by_group(_complete(spark, data_dir), "Year", ["Transmission", "Fuel_Type", "Owner_Type"])


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.box_stats(_complete(spark, data_dir), "Brand")


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.outlier_rows(_complete(spark, data_dir), "Brand", "s_no")


SCATTER_PANELS = [(x, None) for x in ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "new_price_num", "Ageofcar"]] + [
    ("Engine", "Transmission"), ("Power", "Transmission"), ("Mileage", "Transmission"), ("Mileage", "Fuel_Type"),
]
FACET_PANELS = [("Year", "Transmission", "Owner_Type"), ("Engine", "Fuel_Type", "Transmission")]


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ds.scatter_bins(_complete(spark, data_dir), "Price", SCATTER_PANELS)
    return out.select("x_column", "hue_column", "hue_value", "x_bin", "y_bin", "rows")


def facet_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ds.scatter_bins(_complete(spark, data_dir), "Price", [], FACET_PANELS)
    return out.select("x_column", "hue_column", "facet_column", "facet_value", "hue_value", "x_bin", "y_bin", "rows")


def pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.pair_bins(cut_lineage(ls.complete_lazily(spark, data_dir).select(*COMPLETE_NUMERIC)), COMPLETE_NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.correlation_matrix(_complete(spark, data_dir), COMPLETE_NUMERIC)


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles of price per brand; rank error about 1/accuracy of the brand's rows."""
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = _complete(spark, data_dir).groupBy("Brand").agg(F.percentile_approx("Price", probs, accuracy).alias("q"))
    return q.select(
        "Brand", F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("price"))).alias("z")
    ).select("Brand", F.col("z.p").alias("p"), F.col("z.price").alias("price"))


def cleaned_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of each numeric column after gap filling, over the complete listings."""
    complete = ls.complete_listings(spark, data_dir).withColumn("Engine", F.col("Engine").cast("bigint"))
    return ds.histograms(complete, select_by_type(complete, "numeric").columns)


def brand_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands without a tier that look like a known brand misspelt, with the brand they may stand for."""
    tiers = read_table(spark, data_dir, "brand_tiers")
    aliases = read_table(spark, data_dir, "brand_aliases")
    counts = ls.parsed_listings(spark, data_dir).groupBy("Brand").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(tiers.select(F.col("brand").alias("Brand")), "Brand", "left_anti")
    known = tiers.select(F.col("brand").alias("spelling"), F.col("brand").alias("meaning")).unionByName(
        aliases.select(F.col("token").alias("spelling"), F.col("brand").alias("meaning"))
    )
    near = nearest_spellings(unknown.select(F.col("Brand").alias("word")), known).withColumnRenamed("word", "Brand")
    return unknown.join(near, "Brand").select("Brand", "rows", F.col("meaning").alias("suggested_brand"), "distance")
