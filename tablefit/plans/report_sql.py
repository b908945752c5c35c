"""Independent SQL statements (DuckDB dialect) for the profiling, chart, line, split and feed reports.

Used by the tests to check each report against an independent statement of
its result over the raw tables (registered as views under their names).
"""

from tablefit.plans.listing_sql import IMPUTED_CTES, PARSED_CTES

_RAW = ["s_no", "Name", "Location", "Year", "Kilometers_Driven", "Fuel_Type", "Transmission", "Owner_Type",
        "Mileage", "Engine", "Power", "Seats", "New_Price", "Price"]
_PARSED = ["Name", "Brand", "Model", "Location", "Year", "Ageofcar", "Kilometers_Driven", "Fuel_Type",
           "Transmission", "Owner_Type", "Mileage", "Engine", "Power", "Seats", "New_Price", "new_price_num", "Price"]
_CLEAN_TYPES = [("s_no", "bigint"), ("Location", "string"), ("Fuel_Type", "string"), ("Transmission", "string"),
                ("Owner_Type", "string"), ("Brand_Class", "string"), ("Kilometers_Driven", "bigint"), ("Engine", "bigint"),
                ("Ageofcar", "bigint"), ("Mileage", "double"), ("Power", "double"), ("Seats", "double"), ("Price", "double"),
                ("Kilometers_Driven_log", "double"), ("Price_log", "double")]
_CLEAN_NUMERIC = ["Kilometers_Driven", "Engine", "Ageofcar", "Mileage", "Power", "Seats", "Price", "Kilometers_Driven_log", "Price_log"]
_COMPLETE_NUMERIC = ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "Price", "new_price_num", "Ageofcar"]
_N_MISSING = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _PARSED)


def _union(parts):
    return "\nUNION ALL\n".join(parts)


FILTER_AUDIT_SQL = "WITH " + IMPUTED_CTES + r""",
counts AS (SELECT (SELECT count(*) FROM raw) AS d, (SELECT count(*) FROM raw WHERE Name IS NOT NULL) AS named,
                  (SELECT count(*) FROM parsed) AS modelled, (SELECT count(*) FROM complete) AS comp)
SELECT 'name' AS step, d AS rows_before, named AS rows_after FROM counts
UNION ALL SELECT 'model', named, modelled FROM counts
UNION ALL SELECT 'complete', modelled, comp FROM counts"""

SEATS_UNFILLED_ROWS_SQL = "WITH " + PARSED_CTES + r""",
s1 AS (SELECT *, coalesce(Seats, CASE WHEN Name IS NOT NULL THEN median(Seats) OVER (PARTITION BY Name) END) AS seats1 FROM parsed),
s2 AS (SELECT *, coalesce(seats1, CASE WHEN Model IS NOT NULL THEN median(seats1) OVER (PARTITION BY Model) END) AS seats2 FROM s1)
SELECT s_no, Name, Model FROM s2 WHERE seats2 IS NULL"""

REPEATED_LISTINGS_SQL = r"""
WITH c AS (SELECT s_no, count(*) AS copies FROM car_listings GROUP BY s_no HAVING count(*) > 1),
v AS (SELECT s_no, count(*) AS versions FROM (SELECT DISTINCT * FROM car_listings) GROUP BY s_no)
SELECT c.s_no, c.copies, v.versions = 1 AS identical FROM c JOIN v USING (s_no)"""

NEW_PRICE_FORMAT_VIOLATIONS_SQL = r"""
SELECT DISTINCT s_no, New_Price FROM car_listings
WHERE New_Price IS NOT NULL AND NOT regexp_full_match(New_Price, '\d+(\.\d+)? Lakh')"""

SENTINEL_ZERO_COUNTS_SQL = r"""
SELECT count(*) FILTER (WHERE rtrim(Power, ' bhp') = '0.0') AS power_zero,
       count(*) FILTER (WHERE rtrim(rtrim(Mileage, ' kmpl'), ' km/g') = '0.0') AS mileage_zero
FROM (SELECT DISTINCT * FROM car_listings)"""

VALUE_SHARES_SQL = "WITH " + PARSED_CTES + """,
vals AS (""" + _union(
    [f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM parsed WHERE {c} IS NOT NULL"
     for c in ["Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand"]]
) + """),
counted AS (SELECT column_name, value, count(*) AS rows FROM vals GROUP BY ALL)
SELECT column_name, value, rows, round(100.0 * rows / (SELECT count(*) FROM parsed), 1) AS pct,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM counted"""

NULL_COUNTS_SQL = "WITH raw AS (SELECT DISTINCT * FROM car_listings)\n" + _union(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw" for c in _RAW]
)

MISSING_PER_ROW_SQL = "WITH " + PARSED_CTES + f"""
SELECT CAST({_N_MISSING} AS INTEGER) AS n_missing, count(*) AS rows FROM parsed GROUP BY 1"""

MISSING_PATTERNS_SQL = "WITH " + PARSED_CTES + f""",
m AS (SELECT *, CAST({_N_MISSING} AS INTEGER) AS n_missing FROM parsed)
SELECT * FROM (""" + _union(
    [f"SELECT n_missing, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS rows FROM m WHERE n_missing > 0 GROUP BY n_missing"
     for c in _PARSED]
) + ") WHERE rows > 0"

TABLE_INFO_SQL = "WITH " + IMPUTED_CTES + "\n" + _union(
    [f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS total_rows FROM cleaned"
     for c, t in _CLEAN_TYPES]
)

DISTINCT_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM car_listings" for c in _RAW]
)

DESCRIBE_NUMERIC_SQL = "WITH " + IMPUTED_CTES + "\n" + _union(
    [
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
        f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
        f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM cleaned"
        for c in _CLEAN_NUMERIC
    ]
)

DISTINCT_BRAND_VALUES_SQL = "WITH " + IMPUTED_CTES + r"""
SELECT DISTINCT 'Brand' AS column_name, Brand AS value FROM parsed WHERE Brand IS NOT NULL
UNION
SELECT DISTINCT 'Brand_Class', Brand_Class FROM cleaned WHERE Brand_Class IS NOT NULL"""

TOP_GROUPS_SQL = "WITH " + PARSED_CTES + r""",
counted AS (
  SELECT 'Brand' AS column_name, Brand AS value, count(*) AS rows FROM parsed WHERE Brand IS NOT NULL GROUP BY Brand
  UNION ALL
  SELECT 'Model', Model, count(*) FROM parsed WHERE Model IS NOT NULL GROUP BY Model
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank FROM counted)
SELECT column_name, rank, value, rows FROM ranked WHERE rank <= 30"""

SAMPLE_ROWS_SQL = "WITH " + IMPUTED_CTES + r""",
h AS (SELECT *, ('0x' || substr(md5('42:' || CAST(s_no AS VARCHAR)), 1, 8))::UBIGINT AS hv FROM cleaned),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY hv, s_no) AS INTEGER) AS sample_rank FROM h)
SELECT sample_rank, s_no, Location, Fuel_Type, Transmission, Owner_Type, Brand_Class, Kilometers_Driven, Engine,
       Ageofcar, Mileage, Power, Seats, Price, Kilometers_Driven_log, Price_log
FROM r WHERE sample_rank <= 20"""

ENGINE_STATS_BY_MODEL_YEAR_SQL = "WITH " + PARSED_CTES + r""",
g AS (SELECT Model, Year, count(*) AS rows, median(Engine) AS median_engine, avg(Engine) AS mean_engine, max(Engine) AS max_engine
      FROM parsed WHERE Model IS NOT NULL AND Year IS NOT NULL AND Engine IS NOT NULL GROUP BY Model, Year)
SELECT *, row_number() OVER (ORDER BY Model, Year) AS sort_rank FROM g"""

NEW_PRICE_BY_BRAND_SQL = "WITH " + IMPUTED_CTES + r""",
g AS (SELECT Brand, count(*) AS rows, median(new_price_num) AS median_new_price FROM imputed
      WHERE Brand IS NOT NULL AND new_price_num IS NOT NULL GROUP BY Brand)
SELECT *, row_number() OVER (ORDER BY median_new_price DESC, Brand) AS price_rank FROM g"""

_CI = """count(*) AS rows, avg(Price) AS mean_price,
       CASE WHEN count(*) > 1 THEN avg(Price) - 1.96 * stddev_samp(Price) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) > 1 THEN avg(Price) + 1.96 * stddev_samp(Price) / sqrt(count(*)) END AS ci_high"""

PRICE_MEAN_CI_SQL = "WITH " + IMPUTED_CTES + f"""
SELECT 'Seats' AS group_column, CAST(Seats AS VARCHAR) AS group_value, {_CI} FROM complete GROUP BY Seats
UNION ALL
SELECT 'Location', Location, {_CI} FROM complete GROUP BY Location"""

PRICE_TREND_BY_YEAR_SQL = "WITH " + IMPUTED_CTES + "\n" + _union(
    [f"SELECT '{s}' AS series_column, {s} AS series_value, Year, {_CI} FROM complete GROUP BY {s}, Year"
     for s in ["Transmission", "Fuel_Type", "Owner_Type"]]
)

_FENCES = r""",
q AS (SELECT Brand, count(*) AS rows, quantile_cont(Price, 0.25) AS q1, quantile_cont(Price, 0.5) AS median,
             quantile_cont(Price, 0.75) AS q3 FROM complete GROUP BY Brand),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

PRICE_BOX_STATS_SQL = "WITH " + IMPUTED_CTES + _FENCES + r"""
SELECT f.Brand, f.rows, f.q1, f.median, f.q3,
       min(c.Price) FILTER (WHERE c.Price >= f.lo) AS lower_whisker,
       max(c.Price) FILTER (WHERE c.Price <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE c.Price < f.lo OR c.Price > f.hi) AS outliers
FROM f JOIN complete c USING (Brand)
GROUP BY f.Brand, f.rows, f.q1, f.median, f.q3"""

PRICE_OUTLIER_ROWS_SQL = "WITH " + IMPUTED_CTES + _FENCES + r"""
SELECT c.s_no, c.Brand, c.Price, CASE WHEN c.Price < f.lo THEN 'low' ELSE 'high' END AS side
FROM complete c JOIN f USING (Brand) WHERE c.Price < f.lo OR c.Price > f.hi"""


def _corr(a, b):
    core = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'} END")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {core} AS r FROM complete"


CORRELATION_MATRIX_SQL = "WITH " + IMPUTED_CTES + "\n" + _union(
    [_corr(a, b) for a in _COMPLETE_NUMERIC for b in _COMPLETE_NUMERIC]
)

_LINE = r"""
WITH p AS (SELECT series, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, x IS NOT NULL AND y IS NOT NULL AS ok FROM xy_points),
s AS (SELECT series, count(*) FILTER (WHERE ok) AS n,
             coalesce(sum(x) FILTER (WHERE ok), 0) AS sum_x, coalesce(sum(y) FILTER (WHERE ok), 0) AS sum_y,
             coalesce(sum(x * y) FILTER (WHERE ok), 0) AS sum_xy, coalesce(sum(x * x) FILTER (WHERE ok), 0) AS sum_x2
      FROM p GROUP BY series),
fit AS (SELECT *, CASE WHEN n * sum_x2 - sum_x * sum_x <> 0
                       THEN (n * sum_xy - sum_x * sum_y) / (n * sum_x2 - sum_x * sum_x) END AS slope FROM s),
line AS (SELECT *, (sum_y - slope * sum_x) / n AS intercept FROM fit)"""

SIMPLE_LINE_FIT_SQL = _LINE + "\nSELECT series, n, sum_x, sum_y, sum_xy, sum_x2, slope, intercept FROM line"

PREDICT_LINE_SQL = _LINE + r"""
SELECT p.point_id, p.series, p.x, l.slope * CAST(p.x AS DOUBLE) + l.intercept AS predicted_y
FROM xy_points p LEFT JOIN line l USING (series)"""

PREDICT_LINE_AT_SQL = _LINE + "\nSELECT series, slope * 20 + intercept AS predicted_y FROM line"

PRICE_AGE_LINE_BY_CLASS_SQL = "WITH " + IMPUTED_CTES + r""",
p AS (SELECT Brand_Class, CAST(Ageofcar AS DOUBLE) AS x, Price_log AS y FROM cleaned WHERE Price_log IS NOT NULL),
s AS (SELECT Brand_Class, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx FROM p GROUP BY Brand_Class),
fit AS (SELECT *, CASE WHEN n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope FROM s)
SELECT Brand_Class, n, slope, (sy - slope * sx) / n AS intercept FROM fit"""

_MODEL_ROWS = r""",
model AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(s_no AS VARCHAR)), 1, 8))::UBIGINT < 0.3 * 4294967296
                         THEN 'Test' ELSE 'Train' END AS split
          FROM cleaned WHERE Price_log IS NOT NULL AND Kilometers_Driven_log IS NOT NULL)"""

TRAIN_TEST_SPLIT_SQL = "WITH " + IMPUTED_CTES + _MODEL_ROWS + "\nSELECT s_no, split FROM model"

CATEGORY_LEVELS_SQL = "WITH " + IMPUTED_CTES + _MODEL_ROWS + r""",
lv AS (""" + _union(
    [f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM model" for c in ["Location", "Fuel_Type", "Transmission", "Owner_Type", "Brand_Class"]]
) + r"""),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS level_index FROM lv)
SELECT column_name, level, level_index, level_index = 0 AS is_baseline FROM r"""

FEED_LATE_FILES_SQL = r"""
WITH d AS (SELECT DISTINCT feed_file, arrived_at FROM listing_feed),
f AS (SELECT *, CAST(regexp_extract(feed_file, 'used_listings_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date FROM d),
h AS (SELECT *, (epoch_us(arrived_at) - epoch_us(CAST(file_date AS TIMESTAMP))) / 3.6e9 AS delay_hours FROM f)
SELECT feed_file, arrived_at, file_date, delay_hours FROM h WHERE delay_hours > 48"""

FEED_REDELIVERIES_SQL = r"""
WITH l AS (SELECT DISTINCT feed_file, arrived_at, line_no, line FROM listing_feed),
per AS (SELECT feed_file, arrived_at, count(*) AS size FROM l GROUP BY ALL),
u AS (SELECT feed_file, count(*) AS union_size FROM (SELECT DISTINCT feed_file, line_no, line FROM l) GROUP BY ALL),
f AS (SELECT feed_file, count(*) AS deliveries, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
             min(size) AS mn, max(size) AS mx FROM per GROUP BY ALL HAVING count(*) > 1)
SELECT f.feed_file, f.deliveries, f.first_arrival, f.last_arrival, f.mn = u.union_size AND f.mx = u.union_size AS same_lines
FROM f JOIN u USING (feed_file)"""

REQUEST_COUNTS_HOURLY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, requested_at, received_at FROM price_requests)
SELECT make_timestamp(epoch_us(requested_at) // 3600000000 * 3600000000) AS hour,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) <= 86400000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 86400000000) AS late
FROM r GROUP BY 1"""


def _gaps(stage, columns):
    return [f"SELECT '{c}' AS column_name, CAST({lvl} AS INTEGER) AS level, count(*) FILTER (WHERE {c} IS NULL) AS gaps FROM {stage}"
            for c, lvl in columns]


# Each column's levels fall in these cascade stages (see IMPUTED_CTES).
IMPUTE_FILL_AUDIT_SQL = "WITH " + IMPUTED_CTES + "\n" + _union(
    _gaps("parsed", [(c, 0) for c in ["Engine", "Power", "Mileage", "Seats", "new_price_num"]])
    + _gaps("pass1", [("Engine", 1), ("Power", 1), ("Mileage", 1), ("new_price_num", 1)])
    + _gaps("pass2", [("Engine", 2), ("Power", 2), ("Mileage", 2), ("Seats", 1), ("new_price_num", 2)])
    + _gaps("pass3", [("Engine", 3), ("Power", 3), ("Mileage", 3), ("Seats", 2), ("new_price_num", 3)])
    + _gaps("imputed", [("Seats", 3), ("new_price_num", 4)])
)

_HIST_COLUMNS = ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "new_price_num", "Price", "Ageofcar"]

NUMERIC_HISTOGRAMS_SQL = "WITH " + PARSED_CTES + ",\nvals AS (" + _union(
    [f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM parsed WHERE {c} IS NOT NULL" for c in _HIST_COLUMNS]
) + r"""),
st AS (SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
              quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM vals GROUP BY column_name),
b AS (SELECT *, CASE WHEN hi = lo THEN 1
                     WHEN 2.0 * iqr * pow(n, -1.0 / 3.0) > 0 THEN least(50, CAST(ceil((hi - lo) / (2.0 * iqr * pow(n, -1.0 / 3.0))) AS BIGINT))
                     ELSE least(50, CAST(floor(sqrt(n)) AS BIGINT)) END AS bins FROM st),
w AS (SELECT *, (hi - lo) / bins AS width FROM b),
tagged AS (SELECT v.column_name, CASE WHEN w.width = 0 THEN 0 ELSE least(w.bins - 1, CAST(floor((v.value - w.lo) / w.width) AS BIGINT)) END AS bin
           FROM vals v JOIN w USING (column_name)),
counts AS (SELECT column_name, bin, count(*) AS rows FROM tagged GROUP BY ALL),
grid AS (SELECT w.*, g.bin FROM w, LATERAL (SELECT unnest(generate_series(0, w.bins - 1)) AS bin) g)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.width AS bin_lo, g.lo + g.bin * g.width + g.width AS bin_hi,
       coalesce(c.rows, 0) AS rows, CASE WHEN g.width <> 0 THEN coalesce(c.rows, 0) / (g.n * g.width) END AS density
FROM grid g LEFT JOIN counts c USING (column_name, bin)"""

_AXES = ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "new_price_num", "Ageofcar", "Price"]


def _bin(c):
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT max({c}) FROM complete) = (SELECT min({c}) FROM complete) THEN 0 "
            f"ELSE least(49, CAST(floor(50.0 * (CAST({c} AS DOUBLE) - (SELECT min({c}) FROM complete)) / "
            f"((SELECT max({c}) FROM complete) - (SELECT min({c}) FROM complete))) AS INTEGER)) END")


_BINNED = ",\nbinned AS (SELECT *, " + ", ".join(f"{_bin(c)} AS bin_{c}" for c in _AXES) + " FROM complete)"

_SCATTER_PANELS = [(x, None) for x in ["Year", "Kilometers_Driven", "Mileage", "Engine", "Power", "Seats", "new_price_num", "Ageofcar"]] + [
    ("Engine", "Transmission"), ("Power", "Transmission"), ("Mileage", "Transmission"), ("Mileage", "Fuel_Type")]

SCATTER_BINS_SQL = "WITH " + IMPUTED_CTES + _BINNED + "\n" + _union(
    [
        f"SELECT '{x}' AS x_column, {repr(h) if h else 'CAST(NULL AS VARCHAR)'} AS hue_column, "
        f"{h if h else 'CAST(NULL AS VARCHAR)'} AS hue_value, bin_{x} AS x_bin, bin_Price AS y_bin, count(*) AS rows "
        f"FROM binned GROUP BY ALL"
        for x, h in _SCATTER_PANELS
    ]
)

FACET_BINS_SQL = "WITH " + IMPUTED_CTES + _BINNED + "\n" + _union(
    [
        f"SELECT '{x}' AS x_column, '{h}' AS hue_column, '{f}' AS facet_column, {f} AS facet_value, {h} AS hue_value, "
        f"bin_{x} AS x_bin, bin_Price AS y_bin, count(*) AS rows FROM binned GROUP BY ALL"
        for x, h, f in [("Year", "Transmission", "Owner_Type"), ("Engine", "Fuel_Type", "Transmission")]
    ]
)

PAIR_BINS_SQL = "WITH " + IMPUTED_CTES + _BINNED + "\n" + _union(
    [
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, bin_{a} AS bin_a, bin_{b} AS bin_b, count(*) AS rows FROM binned GROUP BY ALL"
        for i, a in enumerate(_COMPLETE_NUMERIC)
        for b in _COMPLETE_NUMERIC[: i + 1]
    ]
)

_RAW_TYPES = ["bigint", "string", "string", "bigint", "bigint", "string", "string", "string", "string", "string",
              "string", "double", "string", "double"]

COLUMN_PROFILE_SQL = "WITH raw AS (SELECT DISTINCT * FROM car_listings)\n" + _union(
    [
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM raw"
        for c, t in zip(_RAW, _RAW_TYPES)
    ]
)
