"""Approximate metrics against exact answers computed by the reference SQL of
the fact table."""

import math

from strata.plans import gold_queries as G
from strata.plans import gold_sql as S
from tests.oracle import duckdb_over


def test_distinct_customers_per_month_within_five_percent(spark, sf_mid):
    exact = dict(duckdb_over(sf_mid).execute(S.over_gold("""
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key)
        FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1""")).fetchall())
    lines = dict(duckdb_over(sf_mid).execute(S.over_gold("""
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(*)
        FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1""")).fetchall())
    got = G.approx_customers_per_month(spark, sf_mid).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        assert r["order_lines"] == lines[r["month"]]
        assert abs(r["approx_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]


def test_order_value_quantiles_within_one_percent_of_rank(spark, sf_mid):
    values = sorted(v for (v,) in duckdb_over(sf_mid).execute(S.over_gold("""
        SELECT sum(sales_amount) FROM fact_sales GROUP BY order_number HAVING count(sales_amount) > 0""")).fetchall())
    (row,) = G.approx_order_value_quantiles(spark, sf_mid).collect()
    assert row["orders"] == len(values)
    n = len(values)
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        low = values[max(0, math.floor((q - 0.01) * n) - 1)]
        high = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
        assert low <= got <= high
