"""Row-level cleaning of raw listings: units, sentinels, prices, age, brand and model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions import text as tx
from tablefit.operators.lookups import recode_brand

PARSED_COLUMNS = [
    "s_no", "Name", "Brand", "Model", "Location", "Year", "Ageofcar", "Kilometers_Driven",
    "Fuel_Type", "Transmission", "Owner_Type", "Mileage", "Engine", "Power", "Seats",
    "New_Price", "new_price_num", "Price",
]

CLEAN_COLUMNS = [
    "s_no", "Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand_Class",
    "Kilometers_Driven", "Engine", "Ageofcar", "Mileage", "Power", "Seats", "Price",
    "Kilometers_Driven_log", "Price_log",
]

# Parsed columns that may stay missing in a complete row.
OPTIONAL_IN_COMPLETE = ("New_Price",)


def strip_units(df: DataFrame) -> DataFrame:
    """Remove unit characters from Mileage, Engine and Power (text stays text)."""
    return df.withColumns(
        {
            "Mileage": tx.strip_trailing(F.col("Mileage"), *tx.MILEAGE_UNIT_CHARS),
            "Engine": tx.strip_trailing(F.col("Engine"), *tx.ENGINE_UNIT_CHARS),
            "Power": tx.strip_trailing(F.col("Power"), *tx.POWER_UNIT_CHARS),
        }
    )


def parse_rows(raw: DataFrame, aliases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed listing rows from raw rows; no repeat removal (callers decide).

    ``carry`` names extra columns passed through unchanged, ahead of the rest.
    """
    tokens = tx.name_tokens(F.col("Name"))
    stripped = strip_units(raw)
    typed = stripped.select(
        *carry,
        "s_no",
        "Name",
        tx.token_at(tokens, 0).alias("raw_brand"),
        F.concat(tx.token_at(tokens, 1), tx.token_at(tokens, 2)).alias("Model"),
        "Location",
        "Year",
        tx.age_from_year(F.col("Year")).alias("Ageofcar"),
        "Kilometers_Driven",
        "Fuel_Type",
        "Transmission",
        "Owner_Type",
        tx.decimal_or_null(tx.null_if_equal(F.col("Mileage"), "0.0")).alias("Mileage"),
        tx.decimal_or_null(tx.null_if_equal(F.col("Engine"), "0.0")).alias("Engine"),
        tx.decimal_or_null(tx.null_if_contains(F.col("Power"), "null")).alias("Power"),
        F.when(F.col("Seats") != 0, F.col("Seats")).alias("Seats"),
        "New_Price",
        tx.parse_new_price(F.col("New_Price")).alias("new_price_num"),
        "Price",
    ).where(F.col("Name").isNotNull() & F.col("Model").isNotNull())
    return recode_brand(typed, aliases, "raw_brand", "Brand").select(*carry, *PARSED_COLUMNS)


def parse_listings(listings: DataFrame, aliases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed listings: one typed row per named listing with a model.

    ``listings`` is the raw table with repeats already collapsed; ``carry`` as for ``parse_rows``.
    """
    return parse_rows(listings, aliases, carry).select(*carry, *PARSED_COLUMNS)


def complete_condition(columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        if c not in OPTIONAL_IN_COMPLETE:
            cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(imputed: DataFrame) -> DataFrame:
    """Imputed rows with no gap outside ``New_Price``."""
    return imputed.where(complete_condition(PARSED_COLUMNS))


def unpriced_rows(imputed: DataFrame) -> DataFrame:
    """Imputed rows that only lack a price: no other gap outside ``New_Price``."""
    others = [c for c in PARSED_COLUMNS if c != "Price"]
    return imputed.where(F.col("Price").isNull() & complete_condition(others))


def finish_clean(complete: DataFrame, tiers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready rows: brand class, integer engine and log columns.

    ``carry`` names extra columns passed through unchanged, after the rest.
    """
    from tablefit.operators.lookups import brand_class

    classed = brand_class(complete, tiers, "Brand", "Brand_Class")
    return classed.select(
        "s_no", "Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand_Class",
        "Kilometers_Driven",
        F.col("Engine").cast("bigint").alias("Engine"),
        "Ageofcar", "Mileage", "Power", "Seats", "Price",
        tx.log_positive(F.col("Kilometers_Driven")).alias("Kilometers_Driven_log"),
        tx.log_positive(F.col("Price")).alias("Price_log"),
        *carry,
    )
