import os

import pytest

from oracle import assert_same
from tablefit.plans import evidence, listing_sql, listings


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (listings.parse_listings_query, listing_sql.PARSED_LISTINGS_SQL),
        (listings.impute_listings_query, listing_sql.IMPUTED_LISTINGS_SQL),
        (listings.clean_table, listing_sql.CLEAN_LISTINGS_SQL),
        (listings.brand_price_stats, listing_sql.BRAND_PRICE_STATS_SQL),
        (evidence.comparable_listings, listing_sql.COMPARABLE_LISTINGS_SQL),
    ],
)
def test_listing_queries_match_sql(spark, data_root, scale, query, sql):
    d = os.path.join(data_root, scale)
    assert_same(query(spark, d), d, sql)
