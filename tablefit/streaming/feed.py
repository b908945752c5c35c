"""Streaming jobs over the delivered listing feed.

* ``upsert_listing_feed_job`` merges delivered files, as they arrive, into the
  listing table by serial number (latest arrival wins). A micro-batch writes
  only its own accepted lines; the table is the last snapshot plus the lines
  accepted since, of which the version with the greatest (arrival, file, line)
  counts. Now and then, at the end, and after each batch whose merged table is
  asked for, both are folded into a new snapshot, which counts only once it is
  complete. So no live file is ever overwritten, and a batch that runs again
  after a stop gives the same table.
* ``listing_history_job`` numbers all versions that each listing has had.
* ``parse_feed_listings_job`` applies the row-level listing parsing to each
  accepted line.
* ``feed_daily_counts_job`` records each batch's deliveries and line outcomes
  and counts them per arrival day.

Rejected lines go to a quarantine folder, one sub-folder per micro-batch. Lines
that arrive before their delivery's header wait in a pending folder and are
taken up again with every later batch; what still waits at the end of a run
joins the quarantine until its header comes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.text import utc_date
from tablefit.operators import clean as cl
from tablefit.operators.ordering import global_row_number
from tablefit.operators.profile import distinct_from_sketches, distinct_sketches
from tablefit.session import remove_folder, temporary_table
from tablefit.sources import feed as fd
from tablefit.sources.tables import FEED_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA, read_listings, read_table
from tablefit.streaming.common import (
    batch_path,
    file_stream,
    path_exists,
    read_batches,
    run_to_completion,
    write_batch,
)

VERSION = ["arrived_at", "feed_file", "line_no"]
TABLE_SCHEMA = T.StructType(
    [
        *LISTING_SCHEMA.fields,
        T.StructField("arrived_at", T.TimestampType()), T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
# The snapshot that holds the listings from before the first delivery.
START = -1
HEADER_SCHEMA = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("arrived_at", T.TimestampType()), T.StructField("skip", T.IntegerType())]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()), T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


@contextmanager
def _classified_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work: str) -> Iterator[DataFrame]:
    """One micro-batch's lines and those that waited for a header, classified once; lines still without one wait on."""
    waited = read_batches(spark, batch_path(f"{work}/pending", batch_id - 1), FEED_SCHEMA)
    lines = fd.distinct_lines(batch.unionByName(waited))
    write_batch(fd.headers(lines), f"{work}/headers", batch_id)
    known = read_batches(spark, f"{work}/headers", HEADER_SCHEMA).dropDuplicates(fd.DELIVERY)
    with temporary_table(fd.classify_lines(lines, known)) as classified:
        write_batch(classified.where("reason = 'bad_header'").select(*FEED_SCHEMA.names), f"{work}/pending", batch_id)
        write_batch(spark.range(batch_id, batch_id + 1).toDF("batch_id"), f"{work}/progress", batch_id)
        settled = classified.where("reason IS NULL OR reason <> 'bad_header'")
        write_batch(fd.rejected_rows(settled), f"{work}/quarantine", batch_id)
        yield settled


def last_batch(spark: SparkSession, work: str) -> int | None:
    """The last micro-batch whose lines were classified; None before the first."""
    return read_batches(spark, f"{work}/progress", BATCH_SCHEMA).agg(F.max("batch_id")).first()[0]


def lines_without_header(spark: SparkSession, work: str) -> DataFrame:
    """The feed lines that still wait for their delivery's header after the last batch."""
    done = last_batch(spark, work)
    if done is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return read_batches(spark, batch_path(f"{work}/pending", done), FEED_SCHEMA)


def _several_batches(spark: SparkSession, work: str) -> bool:
    """Whether a line may have come again in a later batch; a single batch holds each line once."""
    return read_batches(spark, f"{work}/progress", BATCH_SCHEMA).count() > 1


def _lines_once(lines: DataFrame, work: str) -> DataFrame:
    """``lines`` of all batches without those that came again in a later one."""
    return lines.dropDuplicates(fd.LINE_KEY) if _several_batches(lines.sparkSession, work) else lines


def _quarantine_waiting(spark: SparkSession, work: str) -> None:
    """Put lines that still have no header at the end of a run into the quarantine.

    The next run replaces them, so they leave it when their header has come.
    """
    waiting = lines_without_header(spark, work).withColumn("reason", F.lit("bad_header"))
    write_batch(waiting.select(*REJECT_SCHEMA.names), f"{work}/quarantine", START)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per s_no: the version with the greatest (arrived_at, feed_file, line_no); NULLs are oldest."""
    cols = [*LISTING_COLUMNS[1:], *VERSION]
    best = versions.groupBy("s_no").agg(F.max_by(F.struct(*cols), F.struct(*VERSION)).alias("best"))
    return best.select("s_no", *[F.col(f"best.{c}").alias(c) for c in cols])


def newer_versions(table: DataFrame, lines: DataFrame) -> DataFrame:
    """``table`` with the rows of ``lines`` that are newer or have a new s_no; both hold one row per s_no.

    ``is_new`` marks the rows that come from ``lines``, and ``replaced`` is the listing that such a row took the place of, if any.
    """
    cols = [*LISTING_COLUMNS[1:], *VERSION]
    old, new = (df.select("s_no", F.struct(*cols).alias(name)) for df, name in ((table, "old"), (lines, "new")))
    old_version, new_version = (F.struct(*[F.col(f"{name}.{c}") for c in VERSION]) for name in ("old", "new"))
    is_new = F.col("old").isNull() | (new_version > old_version)
    best = F.when(is_new, F.col("new")).otherwise(F.col("old"))
    replaced = F.when(is_new & F.col("old").isNotNull(), F.struct("s_no", *[F.col(f"old.{c}") for c in LISTING_COLUMNS[1:]]))
    merged = old.join(new, "s_no", "full").select("s_no", best.alias("best"), is_new.alias("is_new"), replaced.alias("replaced"))
    return merged.select("s_no", *[F.col(f"best.{c}").alias(c) for c in cols], "is_new", "replaced")


def _last_snapshot(spark: SparkSession, work: str) -> int | None:
    """The last batch that a complete snapshot holds; None before the first snapshot."""
    return read_batches(spark, f"{work}/complete", BATCH_SCHEMA).agg(F.max("batch_id")).first()[0]


def _snapshot(spark: SparkSession, work: str, batch_id: int) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(batch_path(f"{work}/snapshots", batch_id))


def _write_snapshot(versions: DataFrame, work: str, batch_id: int, on_merged: Callable[[DataFrame, int], None] | None = None) -> None:
    """Write the table as of ``batch_id``, hand its listings to ``on_merged``, then mark it as complete."""
    spark = versions.sparkSession
    write_batch(versions, f"{work}/snapshots", batch_id)
    if on_merged is not None:
        on_merged(_snapshot(spark, work, batch_id).select(*LISTING_COLUMNS), batch_id)
    write_batch(spark.range(batch_id, batch_id + 1).toDF("batch_id"), f"{work}/complete", batch_id)


def _merged_versions(spark: SparkSession, work: str) -> DataFrame:
    """The last snapshot merged with the lines accepted since, and what they replaced."""
    last = _last_snapshot(spark, work)
    lines = read_batches(spark, f"{work}/accepted", TABLE_SCHEMA, after=last)
    return newer_versions(_snapshot(spark, work, last), latest_versions(lines))


def current_versions(spark: SparkSession, work: str) -> DataFrame:
    """The merged listing table with the arrival, file and line that set each row (NULL: no delivery did)."""
    done, last = last_batch(spark, work), _last_snapshot(spark, work)
    if done is None or done <= last:
        return _snapshot(spark, work, last)
    return _merged_versions(spark, work).select(*TABLE_SCHEMA.names)


def merged_counts(spark: SparkSession, work: str, batch_id: int, count: Callable[[DataFrame], DataFrame], update: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Counts over the merged table as of ``batch_id``, kept under ``work/counts`` from batch to batch.

    Called while a batch is merged. ``count(listings)`` counts a whole table, which
    happens once; after that ``update(counts, gone, come)`` takes the listings that
    were replaced since the last snapshot and their new versions, as the merge left them.
    """
    def counted(batch: int) -> str:
        return batch_path(f"{work}/counts", batch)

    last = _last_snapshot(spark, work)
    if not path_exists(spark, f"{counted(last)}/_SUCCESS"):
        count(_snapshot(spark, work, last).select(*LISTING_COLUMNS)).write.mode("overwrite").parquet(counted(last))
    if batch_id <= last:  # no lines came, or a stop came after the batch was folded
        return spark.read.parquet(counted(last))
    merged = spark.read.parquet(batch_path(f"{work}/snapshots", batch_id))
    gone, come = merged.where("replaced IS NOT NULL").select("replaced.*"), merged.where("is_new").select(*LISTING_COLUMNS)
    update(spark.read.parquet(counted(last)), gone, come).write.mode("overwrite").parquet(counted(batch_id))
    return spark.read.parquet(counted(batch_id))


def upsert_listing_feed_job(
    spark: SparkSession,
    data_dir: str,
    work: str,
    *,
    snapshot_every: int = 16,
    on_merged: Callable[[DataFrame, int], None] | None = None,
    max_files: int | None = None,
    feed: str = "listing_feed",
) -> DataFrame:
    """Merge the streamed table ``feed`` into the listing table kept under ``work``; returns the table.

    Running it again over the same ``work`` takes up the stream where it stopped.
    ``on_merged(listings, batch_id)`` is called after every merged batch. The table
    it gets is written first and becomes the next snapshot, so it is merged only once.
    """
    if _last_snapshot(spark, work) is None:
        start = read_listings(spark, data_dir).select(
            *LISTING_COLUMNS, *[F.lit(None).cast(TABLE_SCHEMA[c].dataType).alias(c) for c in VERSION]
        )
        _write_snapshot(start, work, START)
    made: list[int] = []

    def fold(batch_id: int, on_merged: Callable[[DataFrame, int], None] | None = None) -> None:
        versions = current_versions(spark, work) if on_merged is None else _merged_versions(spark, work)
        _write_snapshot(versions, work, batch_id, on_merged)
        for old in made:
            remove_folder(spark, batch_path(f"{work}/snapshots", old))
        made[:] = [batch_id]

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _classified_batch(spark, batch, batch_id, work) as classified:
            write_batch(fd.accepted_rows(classified).select(*TABLE_SCHEMA.names), f"{work}/accepted", batch_id)
        since = batch_id - _last_snapshot(spark, work)
        if on_merged is not None and not since:  # a stop came after the batch was folded
            on_merged(_snapshot(spark, work, batch_id).select(*LISTING_COLUMNS), batch_id)
        elif on_merged is not None or since >= snapshot_every:
            fold(batch_id, on_merged)

    stream = file_stream(spark, data_dir, feed, FEED_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/upsert", "upsert_listing_feed")
    _quarantine_waiting(spark, work)
    done = last_batch(spark, work)
    if done is not None and done > _last_snapshot(spark, work):
        fold(done)
    return _snapshot(spark, work, _last_snapshot(spark, work)).select(*LISTING_COLUMNS)


def listing_history_job(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Every version of each listing, numbered from 1 in order of arrival, as a table at ``work/history``.

    Only delivered lines are put in order, as the row of the listing table comes
    before them all. That order is a global one, so a listing with very many
    versions is still spread over tasks.
    """
    upsert_listing_feed_job(spark, data_dir, work, max_files=max_files)
    start = _snapshot(spark, work, START)
    lines = read_batches(spark, f"{work}/accepted", TABLE_SCHEMA)
    if _several_batches(spark, work):
        lines = lines.distinct()
    numbered = global_row_number(lines, ["s_no", *VERSION], "position")
    spans = numbered.groupBy("s_no").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    listed = start.select("s_no", F.lit(1).alias("before"))
    delivered = numbered.join(spans.join(listed, "s_no", "left"), "s_no").select(
        *lines.columns,
        (F.col("position") - F.col("first") + 1 + F.coalesce("before", F.lit(0))).alias("version"),
        (F.col("position") == F.col("last")).alias("is_current"),
    )
    first = start.join(spans, "s_no", "left").select(*start.columns, F.lit(1).cast("bigint").alias("version"), F.col("last").isNull().alias("is_current"))
    history = first.unionByName(delivered).select("s_no", "version", "is_current", *fd.LINE_KEY, *LISTING_COLUMNS[1:])
    history.write.mode("overwrite").parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def parse_feed_listings_job(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Parse each accepted feed line into a typed listing row as lines stream in."""
    aliases = read_table(spark, data_dir, "brand_aliases").dropDuplicates(["token"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _classified_batch(spark, batch, batch_id, work) as classified:
            parsed = cl.parse_rows(fd.accepted_rows(classified), aliases, carry=tuple(fd.LINE_KEY))
            write_batch(parsed, f"{work}/parsed", batch_id)

    stream = file_stream(spark, data_dir, "listing_feed", FEED_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/parse", "parse_feed_listings")
    _quarantine_waiting(spark, work)
    if not path_exists(spark, f"{work}/parsed"):
        return spark.createDataFrame([], _parsed_schema(spark, aliases))
    return _lines_once(spark.read.parquet(f"{work}/parsed").drop("batch"), work)


def _parsed_schema(spark: SparkSession, aliases: DataFrame) -> T.StructType:
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return cl.parse_rows(fd.accepted_rows(fd.classify_lines(empty)), aliases, carry=tuple(fd.LINE_KEY)).schema


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()), T.StructField("accepted", T.BooleanType()),
        T.StructField("s_no", T.LongType()),
    ]
)
DELIVERY_SCHEMA = T.StructType([T.StructField("feed_file", T.StringType()), T.StructField("arrived_at", T.TimestampType())])


SKETCH_SCHEMA = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("sketch", T.BinaryType())])


def feed_distinct_counts_job(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """The approximate number of distinct values per column over all accepted feed lines.

    Every batch leaves one small sketch per column under ``work/sketches``; the
    counts come from these, so a new delivery needs no look at older lines.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _classified_batch(spark, batch, batch_id, work) as classified:
            write_batch(distinct_sketches(fd.accepted_rows(classified), LISTING_COLUMNS), f"{work}/sketches", batch_id)

    stream = file_stream(spark, data_dir, "listing_feed", FEED_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/distinct", "feed_distinct_counts")
    _quarantine_waiting(spark, work)
    return distinct_from_sketches(read_batches(spark, f"{work}/sketches", SKETCH_SCHEMA), LISTING_COLUMNS)


def feed_daily_counts_job(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Per UTC arrival date: deliveries, accepted and rejected lines and distinct listings."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*fd.DELIVERY).distinct(), f"{work}/deliveries", batch_id)
        with _classified_batch(spark, batch, batch_id, work) as classified:
            outcome = classified.select(*fd.LINE_KEY, F.col("reason").isNull().alias("accepted"), F.col("row.s_no").alias("s_no"))
            write_batch(outcome, f"{work}/outcomes", batch_id)

    stream = file_stream(spark, data_dir, "listing_feed", FEED_SCHEMA, max_files)
    run_to_completion(stream, handle, f"{work}/checkpoint/daily", "feed_daily_counts")
    _quarantine_waiting(spark, work)
    waiting = lines_without_header(spark, work).select(*fd.LINE_KEY, F.lit(False).alias("accepted"), F.lit(None).cast("bigint").alias("s_no"))
    outcomes = _lines_once(read_batches(spark, f"{work}/outcomes", OUTCOME_SCHEMA).unionByName(waiting), work)
    lines = outcomes.groupBy(utc_date(F.col("arrived_at")).alias("arrival_date")).agg(
        F.count_if("accepted").cast("bigint").alias("accepted_lines"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected_lines"),
        F.count_distinct(F.when(F.col("accepted"), F.col("s_no"))).cast("bigint").alias("listings"),
    )
    deliveries = (
        read_batches(spark, f"{work}/deliveries", DELIVERY_SCHEMA)
        .distinct()
        .groupBy(utc_date(F.col("arrived_at")).alias("arrival_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    )
    zero = F.lit(0).cast("bigint")
    return deliveries.join(lines, "arrival_date", "left").select(
        "arrival_date",
        "deliveries",
        F.coalesce("accepted_lines", zero).alias("accepted_lines"),
        F.coalesce("rejected_lines", zero).alias("rejected_lines"),
        F.coalesce("listings", zero).alias("listings"),
    )
