"""Nearest listings and listing versions against direct searches."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tablefit.operators.neighbours import nearest_listings
from tablefit.plans import evidence
from tablefit.plans.evidence import request_versions_job
from tablefit.sources.tables import read_table
from tablefit.streaming.feed import listing_history_job


def test_nearest_listings_with_many_ties(spark):
    random.seed(4)
    candidates = [(k, random.choice("ab"), random.randrange(2010, 2016), random.choice([0, 10, 20, 30]) * 1000) for k in range(300)]
    candidates += [(1000 + k, "b", 1990 + k, 5) for k in range(4)] + [(2000, "rare", 2000, 1)]
    targets = [(5000 + k, random.choice("ab"), random.randrange(2005, 2020), random.choice([0, 5, 10, 15, 99]) * 1000) for k in range(80)]
    targets += [(6000, "rare", 2019, 7), (6001, "unknown", 2012, 7)]
    schema = "key long, kind string, year long, km long"
    found = nearest_listings(spark.createDataFrame(targets, schema), spark.createDataFrame(candidates, schema), ["kind"], "year", "km", "key")
    near = {}
    for r in sorted(found.collect(), key=lambda r: (r["key"], r["position"])):
        near.setdefault((r["key"], r["kind"], r["year"], r["km"]), []).append(r["near"]["key"])
    expected = {t: sorted((abs(c[2] - t[2]), abs(c[3] - t[3]), c[0]) for c in candidates if c[1] == t[1])[:5] for t in targets}
    assert near == {t: [c[2] for c in best] for t, best in expected.items() if best}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_requests_refer_to_the_version_of_their_time(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    found = {r["request_id"]: r for r in request_versions_job(spark, folder, str(tmp_path / "a")).collect()}
    versions = {}
    for r in listing_history_job(spark, folder, str(tmp_path / "b")).orderBy("s_no", "version").collect():
        versions.setdefault(r["s_no"], []).append(r)
    requests = read_table(spark, folder, "price_requests").dropDuplicates(["request_id"]).collect()
    assert len(found) == len(requests)
    for r in requests:
        every = versions.get(r["s_no"], [])
        then = [v for v in every if v["arrived_at"] is None or v["arrived_at"] <= r["requested_at"]]
        then, now = (v[-1] if v else None for v in (then, every))
        row = found[r["request_id"]]
        assert (row["version_then"], row["price_then"]) == (then and then["version"], then and then["Price"])
        assert (row["version_now"], row["price_now"]) == (now and now["version"], now and now["Price"])
        both = row["price_then"] is not None and row["price_now"] is not None
        assert row["price_change"] == (row["price_now"] - row["price_then"] if both else None)


def test_only_versions_of_requested_listings_are_put_in_order(spark, data_root, tmp_path, monkeypatch):
    for name in ("car_listings", "listing_feed"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    listed = [r[0] for r in read_table(spark, str(tmp_path), "car_listings").select("s_no").distinct().orderBy("s_no").limit(2).collect()]
    # made-up requests: one that came twice, one without a listing and one for a listing that doesn't exist
    asked = spark.createDataFrame([(1, listed[0]), (1, listed[0]), (2, listed[0]), (3, listed[1]), (4, None), (5, -7)], "request_id bigint, s_no bigint")
    asked = asked.withColumns({c: F.lit("2030-01-01").cast("timestamp") for c in ("requested_at", "received_at")})
    asked.write.parquet(str(tmp_path / "price_requests.parquet"))
    ordered, find = [], evidence.version_at
    monkeypatch.setattr(evidence, "version_at", lambda events, versions, *a: ordered.append(versions) or find(events, versions, *a))
    found = {r["request_id"]: r for r in request_versions_job(spark, str(tmp_path), str(tmp_path / "work")).collect()}
    assert {r["s_no"] for r in ordered[0].collect()} == set(listed)
    assert {k: r["s_no"] for k, r in found.items()} == {1: listed[0], 2: listed[0], 3: listed[1], 4: None, 5: -7}
    assert all(found[k]["version_then"] == found[k]["version_now"] for k in found)
    assert [found[k]["version_now"] is None for k in sorted(found)] == [False, False, False, True, True]
