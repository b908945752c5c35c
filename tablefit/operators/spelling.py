"""Nearest known spelling of a text, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _shortened(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    cut = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))),
    )
    return F.when(F.length(text) > 0, F.array_distinct(F.concat(F.array(text), cut))).otherwise(F.array(text))


def nearest_spellings(words: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``word`` the closest known spelling at most two edits away: (word, meaning, distance).

    ``known`` holds (spelling, meaning). Letter case is ignored; ties go to the
    first meaning in code point order; words without a close spelling give no
    row. Two texts within two edits share a text that lacks at most two
    characters of each, so candidates come from an equality join on those.
    """
    known = known.select(F.lower("spelling").alias("spelling"), "meaning").distinct()
    longest = known.agg(F.max(F.length("spelling"))).first()[0]
    if longest is None:
        longest = -MAX_EDITS - 1
    # A longer word cannot be two edits from any known spelling.
    short = words.select("word", F.lower("word").alias("lower")).where(F.length("lower") <= longest + MAX_EDITS).distinct()

    def keys(text: str) -> Column:
        return F.explode(F.array_distinct(F.flatten(F.transform(_shortened(F.col(text)), _shortened)))).alias("key")

    pairs = short.select("*", keys("lower")).join(known.select("*", keys("spelling")), "key")
    near = pairs.withColumn("distance", F.levenshtein("lower", "spelling")).where(F.col("distance") <= MAX_EDITS)
    best = near.groupBy("word").agg(F.min(F.struct("distance", "meaning")).alias("best"))
    return best.select("word", "best.meaning", "best.distance")
