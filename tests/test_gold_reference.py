"""Gold tables, KPIs, reports and quality checks against reference SQL."""

import pytest

from strata.plans import gold_queries as G
from strata.plans import gold_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (G.dim_customers, S.DIM_CUSTOMERS_SQL),
    (G.dim_products, S.DIM_PRODUCTS_SQL),
    (G.fact_sales, S.FACT_SALES_SQL),
    (G.sales_by_country_category, S.SALES_BY_COUNTRY_CATEGORY_SQL),
    (G.total_sales, S.TOTAL_SALES_SQL),
    (G.total_units_sold, S.TOTAL_UNITS_SOLD_SQL),
    (G.average_price, S.AVERAGE_PRICE_SQL),
    (G.weighted_average_price, S.WEIGHTED_AVERAGE_PRICE_SQL),
    (G.sales_kpis, S.SALES_KPIS_SQL),
    (G.report_sales_monthly, S.REPORT_SALES_MONTHLY_SQL),
    (G.report_customer_sales, S.REPORT_CUSTOMER_SALES_SQL),
    (G.report_product_performance, S.REPORT_PRODUCT_PERFORMANCE_SQL),
    (G.sales_by_segment, S.SALES_BY_SEGMENT_SQL),
    (G.sales_by_hierarchy, S.SALES_BY_HIERARCHY_SQL),
    (G.sales_by_maintenance, S.SALES_BY_MAINTENANCE_SQL),
    (G.fulfilment_times, S.FULFILMENT_TIMES_SQL),
    (G.top_products_by_sales, S.TOP_PRODUCTS_BY_SALES_SQL),
    (G.quality_duplicate_keys, S.QUALITY_DUPLICATE_KEYS_SQL),
    (G.quality_missing_values, S.QUALITY_MISSING_VALUES_SQL),
    (G.quality_unexpected_values, S.QUALITY_UNEXPECTED_VALUES_SQL),
    (G.quality_invalid_dates, S.QUALITY_INVALID_DATES_SQL),
    (G.quality_orphan_sales, S.QUALITY_ORPHAN_SALES_SQL),
    (G.quality_invalid_measures, S.QUALITY_INVALID_MEASURES_SQL),
    (G.quality_report, S.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), duckdb_over(sf_small), sql)
