"""Profiling and reconciliation queries against reference SQL."""

import pytest

from strata.plans import profile_queries as P
from strata.plans import profile_sql as S
from tests.oracle import assert_same, duckdb_over

CASES = [
    (P.gender_source_conflicts, S.GENDER_SOURCE_CONFLICTS_SQL),
    (P.products_without_category, S.PRODUCTS_WITHOUT_CATEGORY_SQL),
    (P.customers_coverage, S.CUSTOMERS_COVERAGE_SQL),
    (P.bronze_repeated_rows, S.BRONZE_REPEATED_ROWS_SQL),
    (P.resent_order_lines, S.RESENT_ORDER_LINES_SQL),
    (P.late_sales_lines, S.LATE_SALES_LINES_SQL),
    (P.sales_at_order_date_version, S.SALES_AT_ORDER_DATE_VERSION_SQL),
    (P.code_standardization_profile, S.CODE_STANDARDIZATION_PROFILE_SQL),
    (P.sales_repair_audit, S.SALES_REPAIR_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), duckdb_over(sf_mid), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), duckdb_over(odd_dir), sql)
