"""Reading the listing tables under declared schemas, and CSV input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fourteen columns of a raw listing, in file order.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("s_no", T.LongType(), False),
        T.StructField("Name", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Kilometers_Driven", T.LongType()),
        T.StructField("Fuel_Type", T.StringType()),
        T.StructField("Transmission", T.StringType()),
        T.StructField("Owner_Type", T.StringType()),
        T.StructField("Mileage", T.StringType()),
        T.StructField("Engine", T.StringType()),
        T.StructField("Power", T.StringType()),
        T.StructField("Seats", T.DoubleType()),
        T.StructField("New_Price", T.StringType()),
        T.StructField("Price", T.DoubleType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("s_no", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("Kilometers_Driven", T.LongType()),
        T.StructField("Fuel_Type", T.StringType()),
        T.StructField("Transmission", T.StringType()),
        T.StructField("Owner_Type", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Brand_Class", T.StringType()),
    ]
)

XY_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType(), False),
        T.StructField("series", T.StringType(), False),
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
    ]
)

ALIAS_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType(), False), T.StructField("brand", T.StringType(), False)]
)
TIER_SCHEMA = T.StructType(
    [T.StructField("brand", T.StringType(), False), T.StructField("tier", T.StringType(), False)]
)

SCHEMAS = {
    "car_listings": LISTING_SCHEMA,
    "listing_feed": FEED_SCHEMA,
    "price_requests": REQUEST_SCHEMA,
    "xy_points": XY_SCHEMA,
    "brand_aliases": ALIAS_SCHEMA,
    "brand_tiers": TIER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with exact repeats collapsed.

    Rows sharing a serial number are copies, so distinct rows leave one per
    ``s_no``. Whole rows are told apart by hashing; ``dropDuplicates`` on the key
    would sort the table twice, before and after the shuffle.
    """
    return read_table(spark, data_dir, "car_listings").distinct()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV file or folder; cells that are empty, ``NA``, ``NaN`` or ``null`` are missing, quoted or not.

    Columns get the types of ``schema``, by name; text that does not fit is
    missing. Without a schema, a column whose every value is a number becomes
    bigint or double, which takes one more pass. Quoted cells may hold line
    breaks, so one task reads each file. If no cell holds any, set
    ``line_breaks`` to false: then many tasks share a large file.
    """
    raw = spark.read.option("header", True).option("multiLine", line_breaks).option("escape", '"').csv(path)
    cells = {c: F.col(f"`{c}`") for c in raw.columns}
    texts = raw.select(*[F.when(~v.isin("", "NA", "NaN", "null"), v).alias(c) for c, v in cells.items()])
    if schema is not None:
        return texts.select(*[cells[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
    kinds = ("bigint", "double")
    misfits = texts.agg(
        *[F.count_if(v.isNotNull() & v.try_cast(k).isNull()).alias(f"{k} {c}") for c, v in cells.items() for k in kinds],
        *[F.count(v).alias(f"filled {c}") for c, v in cells.items()],
    ).first()
    typed = []
    for c, v in cells.items():
        kind = next((k for k in kinds if misfits[f"filled {c}"] and not misfits[f"{k} {c}"]), "string")
        typed.append(v.cast(kind).alias(c))
    return texts.select(*typed)


def read_listings_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Raw listings from their headed CSV form, where the serial number is named ``S.No.``; repeats collapsed.

    An unnamed leading index column and any other extra column are ignored.
    ``line_breaks`` is that of ``read_csv``.
    """
    key = "S.No."
    named = T.StructType([T.StructField(key, T.LongType()), *LISTING_SCHEMA.fields[1:]])
    listings = read_csv(spark, path, named, line_breaks).withColumnRenamed(key, "s_no")
    return listings.where(F.col("s_no").isNotNull()).dropDuplicates(["s_no"])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing any earlier output at ``path``."""
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**options).csv(path)
