import os

import pytest

from oracle import assert_same
from tablefit.plans import feed, jobs, lines, listings, price_model, report_sql, reports

CASES = [
    (listings.filter_audit, report_sql.FILTER_AUDIT_SQL),
    (listings.seats_unfilled_rows, report_sql.SEATS_UNFILLED_ROWS_SQL),
    (reports.repeated_listings, report_sql.REPEATED_LISTINGS_SQL),
    (reports.new_price_format_violations, report_sql.NEW_PRICE_FORMAT_VIOLATIONS_SQL),
    (reports.sentinel_zero_counts, report_sql.SENTINEL_ZERO_COUNTS_SQL),
    (reports.value_shares, report_sql.VALUE_SHARES_SQL),
    (reports.null_counts, report_sql.NULL_COUNTS_SQL),
    (reports.missing_per_row, report_sql.MISSING_PER_ROW_SQL),
    (reports.missing_patterns, report_sql.MISSING_PATTERNS_SQL),
    (reports.table_info, report_sql.TABLE_INFO_SQL),
    (reports.distinct_counts, report_sql.DISTINCT_COUNTS_SQL),
    (reports.describe_numeric, report_sql.DESCRIBE_NUMERIC_SQL),
    (reports.distinct_brand_values, report_sql.DISTINCT_BRAND_VALUES_SQL),
    (reports.top_groups, report_sql.TOP_GROUPS_SQL),
    (reports.sample_rows, report_sql.SAMPLE_ROWS_SQL),
    (reports.engine_stats_by_model_year, report_sql.ENGINE_STATS_BY_MODEL_YEAR_SQL),
    (reports.new_price_by_brand, report_sql.NEW_PRICE_BY_BRAND_SQL),
    (reports.price_mean_ci, report_sql.PRICE_MEAN_CI_SQL),
    (reports.price_trend_by_year, report_sql.PRICE_TREND_BY_YEAR_SQL),
    (reports.price_box_stats, report_sql.PRICE_BOX_STATS_SQL),
    (reports.price_outlier_rows, report_sql.PRICE_OUTLIER_ROWS_SQL),
    (reports.correlation_matrix, report_sql.CORRELATION_MATRIX_SQL),
    (lines.simple_line_fit, report_sql.SIMPLE_LINE_FIT_SQL),
    (lines.predict_line, report_sql.PREDICT_LINE_SQL),
    (lines.predict_line_at, report_sql.PREDICT_LINE_AT_SQL),
    (lines.price_age_line_by_class, report_sql.PRICE_AGE_LINE_BY_CLASS_SQL),
    (price_model.train_test_split, report_sql.TRAIN_TEST_SPLIT_SQL),
    (price_model.category_levels, report_sql.CATEGORY_LEVELS_SQL),
    (feed.feed_late_files, report_sql.FEED_LATE_FILES_SQL),
    (feed.feed_redeliveries, report_sql.FEED_REDELIVERIES_SQL),
    (jobs.request_counts_hourly, report_sql.REQUEST_COUNTS_HOURLY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, os.environ.get("ORACLE_SCALE", "odd"))
    assert_same(query(spark, d), d, sql)


MORE = [
    (listings.impute_fill_audit, report_sql.IMPUTE_FILL_AUDIT_SQL),
    (reports.numeric_histograms, report_sql.NUMERIC_HISTOGRAMS_SQL),
    (reports.scatter_bins, report_sql.SCATTER_BINS_SQL),
    (reports.facet_bins, report_sql.FACET_BINS_SQL),
    (reports.pair_bins, report_sql.PAIR_BINS_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_binned_reports_match_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, os.environ.get("ORACLE_SCALE", "odd"))
    assert_same(query(spark, d), d, sql)


def test_column_profile_matches_sql(spark, data_root):
    d = os.path.join(data_root, os.environ.get("ORACLE_SCALE", "odd"))
    assert_same(reports.column_profile(spark, d), d, report_sql.COLUMN_PROFILE_SQL)
