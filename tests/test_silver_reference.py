"""Silver first loads, incremental loads and cursor reports against reference SQL."""

import pytest

from strata.plans import silver_queries as Q
from strata.plans import silver_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (Q.silver_customers_initial, S.initial_sql("crm_cust_info")),
    (Q.silver_products_initial, S.initial_sql("crm_prd_info")),
    (Q.silver_sales_initial, S.initial_sql("crm_sales_details")),
    (Q.silver_demographics_initial, S.initial_sql("erp_cust_az12")),
    (Q.silver_locations_initial, S.initial_sql("erp_loc_a101")),
    (Q.silver_categories_initial, S.initial_sql("erp_px_cat_g1v2")),
    (Q.silver_customers_incremental, S.SILVER_CUSTOMERS_INCREMENTAL_SQL),
    (Q.silver_products_incremental, S.SILVER_PRODUCTS_INCREMENTAL_SQL),
    (Q.silver_sales_incremental, S.SILVER_SALES_INCREMENTAL_SQL),
    (Q.silver_demographics_incremental, S.SILVER_DEMOGRAPHICS_INCREMENTAL_SQL),
    (Q.silver_locations_incremental, S.SILVER_LOCATIONS_INCREMENTAL_SQL),
    (Q.silver_categories_incremental, S.SILVER_CATEGORIES_INCREMENTAL_SQL),
    (Q.load_silver_all, S.LOAD_SILVER_ALL_SQL),
    (Q.rows_since_watermark, S.ROWS_SINCE_WATERMARK_SQL),
    (Q.watermark_status, S.WATERMARK_STATUS_SQL),
    (Q.layer_counts, S.LAYER_COUNTS_SQL),
    (Q.latest_customer_per_key, S.LATEST_CUSTOMER_PER_KEY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), duckdb_over(sf_mid), sql)


def test_delta_scope_versions(spark, sf_mid):
    assert_same(Q.product_versions_delta_scope(spark, sf_mid), duckdb_over(sf_mid),
                S.PRODUCT_VERSIONS_DELTA_SCOPE_SQL)


def test_delta_scope_versions_on_odd_rows(spark, odd_dir):
    assert_same(Q.product_versions_delta_scope(spark, odd_dir), duckdb_over(odd_dir),
                S.PRODUCT_VERSIONS_DELTA_SCOPE_SQL)


def test_version_overlaps(spark, sf_mid):
    assert_same(Q.product_version_overlaps(spark, sf_mid), duckdb_over(sf_mid), S.PRODUCT_VERSION_OVERLAPS_SQL)
