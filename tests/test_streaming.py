import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablefit.operators.clean import parse_listings
from tablefit.operators.impute import value_counts
from tablefit.operators.regression import model_rows
from tablefit.plans.jobs import feed_drift_job, refreshed_table_job
from tablefit.plans.listings import clean_from
from tablefit.sources import feed as fd
from tablefit.sources.tables import LISTING_COLUMNS, read_listings, read_table
from tablefit.streaming import feed as sf
from tablefit.streaming.feed import listing_history_job, upsert_listing_feed_job
from tablefit.streaming.requests import load_model, own_buckets, prediction_from, request_counts_hourly_job, write_bucketed


def expected_upsert(spark, d):
    base = read_listings(spark, d).select(*LISTING_COLUMNS, F.lit(None).cast("timestamp").alias("a"), F.lit(None).cast("string").alias("f"), F.lit(None).cast("bigint").alias("l"))
    acc = fd.accepted_rows(fd.classify_lines(fd.distinct_lines(read_table(spark, d, "listing_feed"))))
    lines = acc.select(*LISTING_COLUMNS, F.col("arrived_at").alias("a"), F.col("feed_file").alias("f"), F.col("line_no").alias("l"))
    rows = {}
    for r in base.unionByName(lines).collect():
        k = r["s_no"]
        order = (r["a"] is not None, r["a"], r["f"], r["l"])
        if k not in rows or order > rows[k][0]:
            rows[k] = (order, tuple(r[c] for c in LISTING_COLUMNS))
    return sorted(v[1] for v in rows.values())


def test_upsert_matches_latest_version_and_survives_restart(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="upsert-")
    first = sorted(tuple(r) for r in upsert_listing_feed_job(spark, d, work).collect())
    assert first == expected_upsert(spark, d)
    # a restart over the same folder finds nothing new and leaves the table unchanged
    again = sorted(tuple(r) for r in upsert_listing_feed_job(spark, d, work).collect())
    assert again == first


def test_merge_stopped_halfway_is_taken_up_again(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, d, "listing_feed")
    days = [r[0] for r in feed.select(F.to_date("arrived_at")).distinct().orderBy(F.to_date("arrived_at")).collect()]
    middle = days[len(days) // 2]
    for part in (F.to_date("arrived_at") < middle, F.to_date("arrived_at") >= middle):
        feed.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "listing_feed.parquet"))
    read_table(spark, d, "car_listings").write.parquet(str(tmp_path / "car_listings.parquet"))
    work = str(tmp_path / "work")

    def stop(listings, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped after the lines were written")

    with pytest.raises(Exception, match="stopped after the lines were written"):
        upsert_listing_feed_job(spark, str(tmp_path), work, snapshot_every=1, on_merged=stop, max_files=1)
    merged = upsert_listing_feed_job(spark, str(tmp_path), work, snapshot_every=1, max_files=1)
    assert sorted(tuple(r) for r in merged.collect()) == expected_upsert(spark, d)
    # only the starting table and the last snapshots of the two runs are left
    assert len(list((tmp_path / "work" / "snapshots").iterdir())) <= 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_numbers_every_version_by_arrival(spark, data_root, scale, tmp_path):
    d = os.path.join(data_root, scale)
    history = listing_history_job(spark, d, str(tmp_path / "work")).collect()
    found = {}
    for r in sorted(history, key=lambda r: (r["s_no"], r["version"])):
        found.setdefault(r["s_no"], []).append(r)
    lines = fd.accepted_rows(fd.classify_lines(fd.distinct_lines(read_table(spark, d, "listing_feed")))).collect()
    want = {r["s_no"]: [(None, None, None)] for r in read_listings(spark, d).collect()}
    for r in sorted(lines, key=lambda r: (r["arrived_at"], r["feed_file"], r["line_no"])):
        want.setdefault(r["s_no"], []).append((r["arrived_at"], r["feed_file"], r["line_no"]))
    assert {k: [(r["arrived_at"], r["feed_file"], r["line_no"]) for r in v] for k, v in found.items()} == want
    for versions in found.values():
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["is_current"] for r in versions] == [False] * (len(versions) - 1) + [True]
    current = sorted(tuple(r[c] for c in LISTING_COLUMNS) for r in history if r["is_current"])
    assert list(map(repr, current)) == list(map(repr, expected_upsert(spark, d)))


def test_history_orders_only_delivered_lines(spark, data_root, tmp_path, monkeypatch):
    d, ordered = os.path.join(data_root, "sf0.001"), []
    number = sf.global_row_number
    monkeypatch.setattr(sf, "global_row_number", lambda df, *a, **k: ordered.append(df) or number(df, *a, **k))
    listing_history_job(spark, d, str(tmp_path / "work"))
    assert [df.where("arrived_at IS NULL").count() for df in ordered] == [0]


def test_history_counts_a_line_once_that_comes_in_two_batches(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    read_table(spark, d, "car_listings").write.parquet(str(tmp_path / "car_listings.parquet"))
    for _ in range(2):
        read_table(spark, d, "listing_feed").coalesce(1).write.mode("append").parquet(str(tmp_path / "listing_feed.parquet"))
    once = listing_history_job(spark, d, str(tmp_path / "once"))
    twice = listing_history_job(spark, str(tmp_path), str(tmp_path / "twice"), max_files=1)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_months_of_drift_cover_the_delivered_listings(spark, data_root, tmp_path):
    d, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    found = {r["month"]: r for r in feed_drift_job(spark, d, out).collect()}
    current = sf.current_versions(spark, out)
    assert "Join" not in current._jdf.queryExecution().executedPlan().toString()  # the whole feed is in the snapshot
    clean = clean_from(current.select(*LISTING_COLUMNS), read_table(spark, d, "brand_aliases"), read_table(spark, d, "brand_tiers"))
    month = F.trunc(F.to_date("arrived_at"), "month").alias("month")
    scored = model_rows(clean).join(current.where("arrived_at IS NOT NULL").select("s_no", month), "s_no")
    scored = scored.select("month", (F.col("Price_log") - prediction_from(*load_model(spark, f"{out}/model"))).alias("e"))
    expected = {r["month"]: r for r in scored.groupBy("month").agg(F.count("*").alias("rows"), F.avg("e").alias("e")).collect()}
    assert {m: r["rows"] for m, r in found.items()} == {m: r["rows"] for m, r in expected.items()}
    assert {m: r["mean_log_residual"] for m, r in found.items()} == pytest.approx({m: r["e"] for m, r in expected.items()})


def made_up_listings(spark, *found):
    """Listings made up for a test: a number, a name, and the delivery that set them."""
    every = spark.createDataFrame(found, "s_no bigint, Name string, arrived_at string, feed_file string, line_no bigint")
    return every.select(*(F.col(f.name).cast(f.dataType) if f.name in every.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in sf.TABLE_SCHEMA))


def test_merge_compares_listings_with_the_newest_lines_only(spark):
    table = made_up_listings(spark, (1, "listed", None, None, None), (2, "newer", "2020-03-01", "b", 2), (3, "listed", None, None, None), (5, "older", "2020-02-01", "a", 9))
    lines = made_up_listings(spark, (1, "new", "2020-02-01", "a", 2), (2, "late", "2020-02-01", "a", 3), (4, "first", "2020-02-01", "a", 4), (5, "next", "2020-02-01", "b", 2))
    merged = sf.newer_versions(table, lines)
    assert {r["s_no"]: r["Name"] for r in merged.collect()} == {1: "new", 2: "newer", 3: "listed", 4: "first", 5: "next"}
    assert "Aggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_merge_tells_which_listings_were_replaced(spark):
    table = made_up_listings(spark, (1, "listed", None, None, None), (2, "newer", "2020-03-01", "b", 2), (3, None, None, None, None), (5, None, None, None, None))
    lines = made_up_listings(spark, (1, "new", "2020-02-01", "a", 2), (2, "late", "2020-02-01", "a", 3), (4, "first", "2020-02-01", "a", 4), (5, None, "2020-02-01", "b", 2))
    merged = {r["s_no"]: (r["is_new"], r["replaced"] and (r["replaced"]["s_no"], r["replaced"]["Name"])) for r in sf.newer_versions(table, lines).collect()}
    assert merged == {1: (True, (1, "listed")), 2: (False, None), 3: (False, None), 4: (True, None), 5: (True, (5, None))}


def test_refreshed_table_merges_a_batch_once(spark, data_root, tmp_path, monkeypatch):
    d, merged = os.path.join(data_root, "sf0.001"), []
    merge = sf.newer_versions
    monkeypatch.setattr(sf, "newer_versions", lambda *a: merged.append(1) or merge(*a))
    refreshed_table_job(spark, d, str(tmp_path / "work"), lambda listings, counts: listings)
    assert len(merged) == 1


def test_hourly_counts_count_each_request_once(spark, data_root):
    d = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="hourly-")
    out = request_counts_hourly_job(spark, d, work).collect()
    req = read_table(spark, d, "price_requests")
    assert sum(r["on_time"] + r["late"] for r in out) == req.select("request_id").distinct().count()
    late = req.dropDuplicates(["request_id"]).where(
        F.unix_micros("received_at") - F.unix_micros("requested_at") > 24 * 3600 * 1_000_000
    ).count()
    assert sum(r["late"] for r in out) == late
    rerun = request_counts_hourly_job(spark, d, work).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, out))


def test_refreshed_table_follows_every_batch_from_its_counts(spark, data_root, tmp_path):
    """The feed comes in three parts, and the job stops once after a batch was merged."""
    d = os.path.join(data_root, "sf0.001")
    for name in ("car_listings", "brand_aliases", "brand_tiers"):
        read_table(spark, d, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    feed = read_table(spark, d, "listing_feed").withColumn("part", F.month("arrived_at") % 3)
    for part in range(3):
        feed.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(tmp_path / "listing_feed.parquet"))
    aliases, tiers = (read_table(spark, d, name) for name in ("brand_aliases", "brand_tiers"))
    work, built = str(tmp_path / "work"), []

    def build(listings, counts):
        direct = value_counts(parse_listings(listings, aliases))
        assert counts.exceptAll(direct).count() == direct.exceptAll(counts).count() == 0
        built.append(1)
        if len(built) == 2:
            raise RuntimeError("stopped while the table was rebuilt")
        return clean_from(listings, aliases, tiers, counts)

    with pytest.raises(Exception, match="stopped while the table was rebuilt"):
        refreshed_table_job(spark, str(tmp_path), work, build, max_files=1, snapshot_every=1)
    found = refreshed_table_job(spark, str(tmp_path), work, build, max_files=1, snapshot_every=1)
    expected = clean_from(spark.createDataFrame(expected_upsert(spark, d), read_listings(spark, d).select(*LISTING_COLUMNS).schema), aliases, tiers)
    assert len(built) == 4
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_requests_read_only_their_own_buckets(spark, tmp_path):
    write_bucketed(spark.range(5000).withColumnRenamed("id", "s_no"), str(tmp_path / "listings"))
    requests = spark.createDataFrame([(7,), (4000,), (-1,)], "s_no long")
    found = own_buckets(spark.read.parquet(str(tmp_path / "listings")), requests)
    files = {r[0] for r in found.select(F.input_file_name()).distinct().collect()}
    assert len(files) <= 3 and found.join(requests, "s_no").count() == 2
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString() or "PartitionFilters: [bucket" in found._jdf.queryExecution().toString()
