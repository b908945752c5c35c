"""Parsing delivered listing CSV lines into typed listing rows, with a quarantine.

Each delivered line is one row ``(feed_file, line_no, arrived_at, line)``.
Line 1 of a delivery is its header; either the fourteen listing column names,
or the same after a leading empty field, which marks an extra leading index
field in every data line. A data line is checked and split with regular
expressions evaluated by Spark (no Python per row):

* a field is either quoted (``"..."`` with ``""`` for a quote, followed by a
  comma or the line end) or unquoted (no comma, not starting with a quote;
  a quote later in an unquoted field is an ordinary character);
* unquoted ``''``, ``NA``, ``NaN`` and ``null`` are missing values.

A line that cannot become a listing row gets the first reason that applies:
``blank``, ``bad_quote``, ``field_count``, ``missing_key``, ``bad_number``
(``bad_header`` when its delivery has no recognised header).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA

# The header line of a delivered listing file.
HEADER = ",".join(["S.No."] + LISTING_COLUMNS[1:])
# The same header after an empty leading field (files carrying a row index).
INDEXED_HEADER = "," + HEADER

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
# A whole line of well-formed fields.
LINE_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field, preceded by its comma; applied to the line with a comma in front.
FIELD_PATTERN = f',({_QUOTED}|[^,"][^,]*+|)'
MISSING_TOKENS = ("", "NA", "NaN", "null")
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

INTEGER_FIELDS = ("s_no", "Year", "Kilometers_Driven")
DECIMAL_FIELDS = ("Seats", "Price")
DELIVERY = ["feed_file", "arrived_at"]
LINE_KEY = ["feed_file", "line_no", "arrived_at"]


def without_trailing_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def headers(lines: DataFrame) -> DataFrame:
    """Per delivery: the leading field count to skip and the expected field count."""
    head = lines.where(F.col("line_no") == 1).select(*DELIVERY, without_trailing_cr(F.col("line")).alias("h"))
    return head.select(
        *DELIVERY,
        F.when(F.col("h") == HEADER, 0).when(F.col("h") == INDEXED_HEADER, 1).alias("skip"),
    ).where(F.col("skip").isNotNull()).dropDuplicates(DELIVERY)


def classify_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Every data line with its parsed fields and reject reason (NULL when accepted).

    ``lines`` must already hold each (feed_file, line_no, arrived_at) once.
    ``known_headers`` defaults to the headers found in ``lines``.
    """
    if known_headers is None:
        known_headers = headers(lines)
    data = lines.where(F.col("line_no") > 1).join(known_headers, DELIVERY, "left")
    text = without_trailing_cr(F.col("line"))
    stage = data.withColumn("text", text).withColumn(
        "raw_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1)
    )
    n_expected = F.lit(len(LISTING_COLUMNS)) + F.col("skip")
    values = F.transform(F.slice("raw_fields", F.col("skip") + 1, len(LISTING_COLUMNS)), _field_value)
    stage = stage.withColumn("values", values)
    v = {c: F.get(F.col("values"), i) for i, c in enumerate(LISTING_COLUMNS)}
    bad_number = F.lit(False)
    for c in INTEGER_FIELDS:
        bad_number = bad_number | (v[c].isNotNull() & (~v[c].rlike(INTEGER_PATTERN) | F.expr(f"try_cast(values[{LISTING_COLUMNS.index(c)}] AS BIGINT)").isNull()))
    for c in DECIMAL_FIELDS:
        bad_number = bad_number | (v[c].isNotNull() & ~v[c].rlike(DECIMAL_PATTERN))
    reason = (
        F.when(F.col("skip").isNull(), "bad_header")
        .when(F.col("text") == "", "blank")
        .when(~F.col("text").rlike(LINE_PATTERN), "bad_quote")
        .when(F.size("raw_fields") != n_expected, "field_count")
        .when(v["s_no"].isNull(), "missing_key")
        .when(bad_number, "bad_number")
    )
    typed = F.struct(*[v[f.name].cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])
    # Spark would repeat the parsing inside every filter on the reason, once per mention of a field; no filter passes an explode.
    outcome = F.struct("reason", F.when(F.col("reason").isNull(), typed).alias("row"))
    parsed = stage.withColumn("reason", reason).select(*LINE_KEY, "line", F.explode(F.array(outcome)).alias("outcome"))
    return parsed.select(*LINE_KEY, "line", "outcome.reason", "outcome.row")


def _field_value(f: Column) -> Column:
    """Unquote a quoted field; an unquoted missing-value token becomes NULL."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(f.startswith('"'), inner).when(~f.isin(*MISSING_TOKENS), f)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (feed_file, line_no, arrived_at) once; such rows are copies of one another."""
    return lines.dropDuplicates(LINE_KEY)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed listing rows of accepted lines, keeping file, position and arrival."""
    return classified.where(F.col("reason").isNull()).select(*LINE_KEY, "row.*")


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason", "line")
