"""Small fixed lookups joined onto listings: brand aliases and brand tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups larger than this are joined with an ordinary shuffle join.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def recode_brand(df: DataFrame, aliases: DataFrame, src: str, dst: str) -> DataFrame:
    """``dst`` is the alias target of token ``src`` where one exists, else ``src`` itself."""
    lookup = broadcast_if_small(
        aliases.select(F.col("token").alias("_alias_token"), F.col("brand").alias("_alias_brand"))
    )
    joined = df.join(lookup, F.col(src) == F.col("_alias_token"), "left")
    return joined.withColumn(dst, F.coalesce(F.col("_alias_brand"), F.col(src))).drop(
        "_alias_token", "_alias_brand"
    )


def brand_class(df: DataFrame, tiers: DataFrame, src: str, dst: str) -> DataFrame:
    """``dst`` is the tier of brand ``src`` (exact match), or the brand itself when untiered."""
    lookup = broadcast_if_small(
        tiers.select(F.col("brand").alias("_tier_brand"), F.col("tier").alias("_tier"))
    )
    joined = df.join(lookup, F.col(src) == F.col("_tier_brand"), "left")
    return joined.withColumn(dst, F.coalesce(F.col("_tier"), F.col(src))).drop("_tier_brand", "_tier")
