"""Column expressions for unit-suffixed text, names and prices.

All are native Spark expressions: they run inside whole-stage code generation,
with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fractional part.
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# A new price given in lakh: a number, one space, then "Lakh" ending the text.
LAKH_PATTERN = r"^\d+(\.\d+)? Lakh\z"
# Character sets stripped from the right of the unit-suffixed columns, applied in order.
MILEAGE_UNIT_CHARS = (" kmpl", " km/g")
ENGINE_UNIT_CHARS = (" CC",)
POWER_UNIT_CHARS = (" bhp",)


def strip_trailing(col: Column, *charsets: str) -> Column:
    """Remove trailing characters drawn from each set in turn (a set, not a suffix)."""
    for chars in charsets:
        col = F.rtrim(col, F.lit(chars))
    return col


def decimal_or_null(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.cast("double"))


def null_if_equal(col: Column, sentinel: str) -> Column:
    return F.when(col != F.lit(sentinel), col)


def null_if_contains(col: Column, fragment: str) -> Column:
    return F.when(~col.contains(fragment), col)


def parse_new_price(col: Column, lakh_pattern: str = LAKH_PATTERN, other_factor: float = 100.0) -> Column:
    """New price in lakh from text such as ``8.5 Lakh`` or ``1.25 Cr``.

    The first space-separated token is the amount. Text that is not exactly
    ``<number> Lakh`` is read as crore (times ``other_factor``); a non-numeric
    amount or missing text gives NULL.
    """
    amount = decimal_or_null(F.split(col, " ").getItem(0))
    return F.when(col.rlike(lakh_pattern), amount).otherwise(amount * F.lit(other_factor))


def name_tokens(col: Column) -> Column:
    """Tokens of a name split on each single space; edge or double spaces give empty tokens."""
    return F.split(col, " ", -1)


def token_at(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based), or NULL past the end."""
    return F.get(tokens, i)


def age_from_year(year: Column, as_of: int = 2021) -> Column:
    return F.lit(as_of).cast("bigint") - year


def log_positive(col: Column) -> Column:
    """Natural log, NULL where the value is not positive."""
    return F.when(col > 0, F.log(col.cast("double")))


def seeded_hash_unit(key: Column, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<key>') as an unsigned integer in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def shortest_decimal(col: Column) -> Column:
    """A double as its shortest decimal text with at least one decimal, e.g. '5.0' or '5.25'."""
    return col.cast("string")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def date_start_micros(d: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY)
