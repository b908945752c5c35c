from pyspark.sql import functions as F
import os
import re
from datetime import datetime

import pytest

from tablefit.sources import feed as fd
from tablefit.sources.tables import FEED_SCHEMA, LISTING_COLUMNS

HEADER = ",".join(["S.No."] + LISTING_COLUMNS[1:])
INT_FIELDS = {"s_no", "Year", "Kilometers_Driven"}
DEC_FIELDS = {"Seats", "Price"}


def split_line(text):
    """Plain-Python reading of one line: the fields, or None when a quote is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append(("q", "".join(buf)))
            j += 1
            if j == n:
                return fields
            if text[j] != ",":
                return None
            i = j + 1
        else:
            j = text.find(",", i)
            if j < 0:
                fields.append(("u", text[i:]))
                return fields
            fields.append(("u", text[i:j]))
            i = j + 1


def brute_parse(lines):
    headers = {}
    for f, no, at, line in lines:
        if no == 1:
            h = line[:-1] if line.endswith("\r") else line
            if h == HEADER:
                headers[(f, at)] = 0
            elif h == "," + HEADER:
                headers[(f, at)] = 1
    accepted, rejected = {}, {}
    for f, no, at, line in lines:
        if no == 1:
            continue
        key = (f, no, at)
        skip = headers.get((f, at))
        text = line[:-1] if line.endswith("\r") else line
        if skip is None:
            rejected[key] = "bad_header"
            continue
        if text == "":
            rejected[key] = "blank"
            continue
        fields = split_line(text)
        if fields is None:
            rejected[key] = "bad_quote"
            continue
        if len(fields) != 14 + skip:
            rejected[key] = "field_count"
            continue
        vals = [v if kind == "q" else (None if v in ("", "NA", "NaN", "null") else v) for kind, v in fields[skip:]]
        rec = dict(zip(LISTING_COLUMNS, vals))
        if rec["s_no"] is None:
            rejected[key] = "missing_key"
            continue
        bad = any(rec[c] is not None and not re.fullmatch(r"[+-]?[0-9]+", rec[c]) for c in INT_FIELDS) or any(
            rec[c] is not None and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rec[c]) for c in DEC_FIELDS
        )
        if bad:
            rejected[key] = "bad_number"
            continue
        accepted[key] = rec
    return accepted, rejected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_matches_plain_parser(spark, data_root, scale):
    raw = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(data_root, scale, "listing_feed.parquet"))
    lines = fd.distinct_lines(raw)
    classified = fd.classify_lines(lines)
    acc = {(r["feed_file"], r["line_no"], r["arrived_at"]): r for r in fd.accepted_rows(classified).collect()}
    rej = {(r["feed_file"], r["line_no"], r["arrived_at"]): r["reason"] for r in fd.rejected_rows(classified).collect()}
    want_acc, want_rej = brute_parse([tuple(r) for r in lines.collect()])
    assert rej == want_rej
    assert set(acc) == set(want_acc)
    for k, rec in want_acc.items():
        got = acc[k]
        for c in LISTING_COLUMNS:
            want = rec[c]
            if want is not None and c in INT_FIELDS:
                want = int(want)
            elif want is not None and c in DEC_FIELDS:
                want = float(want)
            assert got[c] == want, (k, c)


def test_hand_made_lines(spark):
    # Lines made up for the test: quoting, index field, blank and broken lines.
    at = datetime(2020, 5, 1, 10, 0, 0)
    f1, f2 = "used_listings_2020-05-01_0000001.csv", "used_listings_2020-05-01_0000002.csv"
    good = '7,"Honda ""City"", ZX",Pune,2015,40000,Petrol,Manual,First,18.5 kmpl,1197 CC,88.7 bhp,5,NA,4.5'
    rows = [
        (f1, 1, at, HEADER + "\r"),
        (f1, 2, at, good + "\r"),
        (f1, 3, at, ""),
        (f1, 4, at, '8,"Open quote,Pune,2015,1,Petrol,Manual,First,a,b,c,5,,1'),
        (f1, 5, at, "9,Short,Pune"),
        (f1, 6, at, ",Nameless,Pune,2015,1,Petrol,Manual,First,a,b,c,5,,1"),
        (f1, 7, at, '10,Name,Pune,2O15,1,Petrol,Manual,First,a,b,c,5,,"4,5"'),
        (f1, 8, at, '11,Ab"c Def Ghi,Pune,2015,1,Petrol,Manual,First,a,b,c,5,,1'),
        (f2, 1, at, "," + HEADER),
        (f2, 2, at, "0," + good),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    c = fd.classify_lines(df)
    rej = {r["line_no"]: r["reason"] for r in fd.rejected_rows(c).where("feed_file = '%s'" % f1).collect()}
    assert rej == {3: "blank", 4: "bad_quote", 5: "field_count", 6: "missing_key", 7: "bad_number"}
    acc = {(r["feed_file"], r["line_no"]): r for r in fd.accepted_rows(c).collect()}
    assert acc[(f1, 2)]["Name"] == 'Honda "City", ZX' and acc[(f1, 2)]["New_Price"] is None
    assert acc[(f1, 2)]["Price"] == 4.5 and acc[(f1, 2)]["Seats"] == 5.0
    assert acc[(f2, 2)]["s_no"] == 7 and acc[(f2, 2)]["Name"] == 'Honda "City", ZX'
    assert acc[(f1, 8)]["Name"] == 'Ab"c Def Ghi'


def test_reject_summary_accounts_for_every_reject(spark, data_root):
    from tablefit.plans import feed as feed_plans

    d = os.path.join(data_root, "odd")
    summary = feed_plans.feed_reject_summary(spark, d).collect()
    rejects = feed_plans.listing_feed_rejects(spark, d)
    assert sum(r["lines"] for r in summary) == rejects.count()
    assert all(r["first_line_no"] <= r["last_line_no"] for r in summary)


def test_lines_wait_for_a_header_in_a_later_file(spark, tmp_path):
    """Made-up delivery whose data line arrives one micro-batch before its header, beside an empty listing table."""
    import datetime as dt

    from tablefit.sources.tables import FEED_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
    from tablefit.streaming.feed import feed_daily_counts_job, upsert_listing_feed_job

    at = dt.datetime(2020, 3, 1, 12)
    header = "S.No.," + ",".join(LISTING_COLUMNS[1:])
    line = "77,Maruti Alto K10,Pune,2015,1000,Petrol,Manual,First,20 kmpl,998 CC,67 bhp,5,,3.5"
    feed = tmp_path / "listing_feed.parquet"
    late = "used_listings_2020-03-01_1.csv"
    for rows in ([(late, 2, at, line), ("headless.csv", 2, at, line)], [(late, 1, at, header)]):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(feed))
    spark.createDataFrame([("other.csv", 1, at, "x")], FEED_SCHEMA).write.parquet(str(tmp_path / "listing_feed_archive.parquet"))
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(str(tmp_path / "car_listings.parquet"))
    table = upsert_listing_feed_job(spark, str(tmp_path), str(tmp_path / "upsert"), max_files=1)
    assert [r["s_no"] for r in table.collect()] == [77]
    days = feed_daily_counts_job(spark, str(tmp_path), str(tmp_path / "daily"), max_files=1).collect()
    assert [(r["deliveries"], r["accepted_lines"], r["rejected_lines"], r["listings"]) for r in days] == [(2, 1, 1, 1)]


def test_file_names_without_a_date_have_none(spark):
    from tablefit.plans.feed import file_date

    names = [("used_listings_2020-02-30_1.csv",), ("headless.csv",), ("used_listings_2020-02-28_1.csv",)]
    assert [str(r[0]) for r in spark.createDataFrame(names, ["f"]).select(file_date(F.col("f"))).collect()] == ["None", "None", "2020-02-28"]


def test_filtered_lines_are_parsed_once(spark):
    """Filters on the outcome must not repeat the splitting of a line, which is most of the work."""
    rows = [("a.csv", 1, datetime(2020, 1, 1), HEADER), ("a.csv", 2, datetime(2020, 1, 1), "7,x" + "," * 12)]  # made up for the test
    classified = fd.classify_lines(spark.createDataFrame(rows, FEED_SCHEMA))
    for part, count in ((fd.accepted_rows(classified), 1), (fd.rejected_rows(classified), 0)):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
        assert part.count() == count
