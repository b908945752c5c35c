"""The listing cleaning job and the reports built on its stages.

Every function here takes a Spark session and the folder holding the Parquet
tables, and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions import text as tx
from tablefit.operators import clean as cl
from tablefit.operators import impute as im
from tablefit.operators.quantiles import group_quantiles
from tablefit.session import cut_lineage
from tablefit.sources.tables import read_listings, read_table


def parsed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings (repeats collapsed) parsed into typed rows."""
    raw = read_listings(spark, data_dir)
    return cl.parse_listings(raw, read_table(spark, data_dir, "brand_aliases"))


def imputed_listings(spark: SparkSession, data_dir: str, *, exact: bool = True) -> DataFrame:
    return im.impute(parsed_listings(spark, data_dir), exact=exact)


def complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed listings with no gap outside New_Price."""
    return cl.complete_rows(imputed_listings(spark, data_dir))


def complete_lazily(spark: SparkSession, data_dir: str) -> DataFrame:
    """``complete_listings`` for a caller that reads them once."""
    return cl.complete_rows(im.impute_lazily(parsed_listings(spark, data_dir)))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready listing table (not written)."""
    return cl.finish_clean(complete_listings(spark, data_dir), read_table(spark, data_dir, "brand_tiers"))


def clean_lazily(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``clean_table`` for a caller that reads it once; ``carry`` as for ``finish_clean``."""
    return cl.finish_clean(complete_lazily(spark, data_dir), read_table(spark, data_dir, "brand_tiers"), carry)


def complete_from(raw: DataFrame, aliases: DataFrame, counts: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete imputed rows, to be read once, from any raw listing table (one row per s_no).

    ``counts`` is as for ``gap_fills``, and ``carry`` names extra columns passed through unchanged.
    """
    return cl.complete_rows(im.impute_lazily(cl.parse_listings(raw, aliases, carry), counts=counts))


def clean_from(raw: DataFrame, aliases: DataFrame, tiers: DataFrame, counts: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The model-ready table, to be read once, from any raw listing table (one row per s_no); options as for ``complete_from``."""
    return cl.finish_clean(complete_from(raw, aliases, counts, carry), tiers, carry)


def brand_stats_from(raw: DataFrame, aliases: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Brand price statistics from any raw listing table (one row per s_no)."""
    return _brand_stats(complete_from(raw, aliases, counts))


def price_stats_by(df: DataFrame, key: str, value: str = "Price") -> DataFrame:
    """Rows, exact median, mean and maximum of ``value`` per ``key``."""
    med = group_quantiles(df, [key], [value], [0.5]).select(key, F.col("quantile").alias("median"))
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean"), F.max(value).alias("max")
    )
    return agg.join(med, key, "left")


def brand_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and maximum asking price per brand over the cleaned listings."""
    return _brand_stats(complete_lazily(spark, data_dir))


def _brand_stats(complete: DataFrame) -> DataFrame:
    stats = price_stats_by(cut_lineage(complete.select("Brand", "Price")), "Brand")
    return stats.select(
        "Brand",
        "rows",
        F.col("median").alias("median_price"),
        F.col("mean").alias("mean_price"),
        F.col("max").alias("max_price"),
    )


def parse_listings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_listings(spark, data_dir)


def impute_listings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed_listings(spark, data_dir)


def approx_impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cascade with medians from mergeable sketches (rank error below half a percent of each group)."""
    return imputed_listings(spark, data_dir, exact=False)


def impute_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps left in each imputed column at the start and after each of its levels."""
    return im.fill_audit(parsed_listings(spark, data_dir))


def seats_unfilled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose seat count is still missing after the name and model levels."""
    passes = [[im.Level(("Name",), ("Seats",))], [im.Level(("Model",), ("Seats",))]]
    filled = im.impute(parsed_listings(spark, data_dir), passes)
    return filled.where(F.col("Seats").isNull()).select("s_no", "Name", "Model")


def filter_audit(spark: SparkSession, data_dir: str, imputed: DataFrame | None = None) -> DataFrame:
    """Row counts before and after the name, model and completeness filters.

    ``imputed`` may pass an already imputed table to avoid running the cascade again.
    """
    if imputed is None:
        imputed = imputed_listings(spark, data_dir)
    return filter_counts(read_listings(spark, data_dir), imputed)


def filter_counts(raw: DataFrame, imputed: DataFrame) -> DataFrame:
    """The filter audit of any raw listing table (one row per s_no) and its imputed rows."""
    tokens = tx.name_tokens(F.col("Name"))
    three = F.get(tokens, 2).isNotNull()
    first = raw.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("Name").isNotNull()).alias("named"),
        F.count_if(F.col("Name").isNotNull() & three).alias("modelled"),
    )
    last = imputed.agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(cl.complete_condition(cl.PARSED_COLUMNS)).alias("complete"),
    )
    name_model = first.select(
        F.explode(
            F.array(
                F.struct(F.lit("name").alias("step"), F.col("distinct_rows").alias("rows_before"), F.col("named").alias("rows_after")),
                F.struct(F.lit("model").alias("step"), F.col("named").alias("rows_before"), F.col("modelled").alias("rows_after")),
            )
        ).alias("s")
    ).select("s.*")
    complete = last.select(
        F.lit("complete").alias("step"), F.col("parsed").alias("rows_before"), F.col("complete").alias("rows_after")
    )
    return name_model.unionByName(complete)
