import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablefit.functions.text import utc_date
from tablefit.operators.profile import distinct_counts
from tablefit.plans import feed, jobs, listings
from tablefit.sources import feed as fd
from tablefit.sources.tables import ALIAS_SCHEMA, FEED_SCHEMA, LISTING_COLUMNS, read_table
from tablefit.streaming.feed import feed_daily_counts_job, feed_distinct_counts_job, parse_feed_listings_job, upsert_listing_feed_job


def test_streamed_parse_equals_batch_parse(spark, data_root):
    d = os.path.join(data_root, "odd")
    streamed = parse_feed_listings_job(spark, d, tempfile.mkdtemp(prefix="parse-"))
    from tablefit.operators.clean import parse_rows

    batch = parse_rows(jobs.read_listing_feed(spark, d), read_table(spark, d, "brand_aliases"), carry=tuple(fd.LINE_KEY))
    assert streamed.columns == batch.columns
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("deliveries", [1, 2])
def test_lines_are_put_in_order_only_if_they_can_come_again(spark, tmp_path, deliveries):
    at = datetime.datetime(2020, 3, 1, 12)
    lines = [fd.HEADER, "1,Maruti Swift VXI,Pune,2015,1000,Petrol,Manual,First,18.5 kmpl,1197 CC,88.7 bhp,5,,4.5", "2,too short"]  # made up for the test
    rows = spark.createDataFrame([("a.csv", i + 1, at, line) for i, line in enumerate(lines)], FEED_SCHEMA).coalesce(1)
    for _ in range(deliveries):
        rows.write.mode("append").parquet(f"{tmp_path}/listing_feed.parquet")
    spark.createDataFrame([("Mini", "Mini Cooper")] * 2, ALIAS_SCHEMA).write.parquet(f"{tmp_path}/brand_aliases.parquet")
    parsed = parse_feed_listings_job(spark, str(tmp_path), f"{tmp_path}/parse", max_files=1)
    assert [(r["line_no"], r["s_no"]) for r in parsed.collect()] == [(2, 1)]
    assert ("Aggregate" in parsed._jdf.queryExecution().optimizedPlan().toString()) == (deliveries > 1)
    daily = feed_daily_counts_job(spark, str(tmp_path), f"{tmp_path}/daily", max_files=1)
    assert [tuple(r)[1:] for r in daily.collect()] == [(1, 1, 1, 1)]
    shuffled_by_line = daily._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [feed_file")
    assert (shuffled_by_line > 1) == (deliveries > 1)  # the deliveries are always told apart by file


def test_daily_counts_equal_batch_counts(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r["arrival_date"]: tuple(r) for r in feed_daily_counts_job(spark, d, tempfile.mkdtemp(prefix="daily-")).collect()}
    acc = jobs.read_listing_feed(spark, d).withColumn("day", utc_date(F.col("arrived_at")))
    rej = feed.listing_feed_rejects(spark, d).withColumn("day", utc_date(F.col("arrived_at")))
    deliveries = read_table(spark, d, "listing_feed").select("feed_file", "arrived_at").distinct().withColumn("day", utc_date(F.col("arrived_at")))
    want = {}
    for r in deliveries.groupBy("day").count().collect():
        want[r["day"]] = [r["day"], r["count"], 0, 0, 0]
    for r in acc.groupBy("day").agg(F.count("*").alias("n"), F.count_distinct("s_no").alias("l")).collect():
        want[r["day"]][2], want[r["day"]][4] = r["n"], r["l"]
    for r in rej.groupBy("day").count().collect():
        want[r["day"]][3] = r["count"]
    assert got == {k: tuple(v) for k, v in want.items()}


def test_refreshed_stats_equal_batch_over_merged_table(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="refresh-")
    aliases = read_table(spark, d, "brand_aliases")
    seen = []

    def rebuild(table, batch_id):
        listings.brand_stats_from(table, aliases).write.mode("overwrite").parquet(f"{work}/stats")
        seen.append(batch_id)

    merged = upsert_listing_feed_job(spark, d, work, on_merged=rebuild)
    assert seen
    got = sorted(map(tuple, spark.read.parquet(f"{work}/stats").collect()))
    want = sorted(map(tuple, listings.brand_stats_from(merged, aliases).collect()))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_counts_from_kept_sketches(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    found = {r["column_name"]: r["approx_distinct"] for r in feed_distinct_counts_job(spark, folder, str(tmp_path)).collect()}
    lines = fd.accepted_rows(feed.classified_feed(spark, folder)).select(*LISTING_COLUMNS)
    for r in distinct_counts(lines, LISTING_COLUMNS).collect():
        exact = r["distinct_values"]
        assert abs(found[r["column_name"]] - exact) <= (2 if exact < 40 else 0.05 * exact), r["column_name"]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).drop("batch").collect()
    assert quarantine and sorted(map(repr, quarantine)) == sorted(map(repr, feed.listing_feed_rejects(spark, folder).collect()))
