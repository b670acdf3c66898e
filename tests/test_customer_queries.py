"""Customer analyses and silver replays against plain Python versions over the given tables."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.plans import customer_queries as Q
from strata.plans import silver
from strata.plans.warehouse_queries import fact_sales_incremental, reset_silver, silver_state_as_of
from strata.sources.tables import TableSet


def test_history_has_a_version_per_change(spark, odd_dir):
    bronze = TableSet(spark, odd_dir)["crm_cust_info"]
    times = sorted(r[0] for r in bronze.select("ingestion_timestamp").distinct().collect())
    expected, last = [], {}
    for at in times:
        for r in silver.customers_initial(bronze.where(F.col("ingestion_timestamp") == F.lit(at))).collect():
            if r["cst_id"] is not None and last.get(r["cst_id"]) != tuple(r[1:6]):
                last[r["cst_id"]] = tuple(r[1:6])
                expected.append((r["cst_id"], *r[1:6], at))
    found = Q.customer_history(spark, odd_dir).collect()
    assert Counter((r["cst_id"], *r[2:7], r["valid_from"]) for r in found) == Counter(expected)
    for r in found:
        later = [x["valid_from"] for x in found if x["cst_id"] == r["cst_id"] and x["version"] == r["version"] + 1]
        assert [r["valid_to"]] == (later or [None])


def test_scores_count_strictly_worse_customers(spark, odd_dir):
    rows = Q.customer_rfm(spark, odd_dir).collect()
    for score, value in (("recency_score", lambda r: -r["recency_days"]), ("frequency_score", lambda r: r["orders"]),
                         ("sales_score", lambda r: r["total_sales"])):
        worse, seen = {}, 0
        for v, n in sorted(Counter(map(value, rows)).items()):
            worse[v], seen = seen, seen + n
        assert all(r[score] == 1 + 5 * worse[value(r)] // len(rows) for r in rows)


def test_cohorts_add_up(spark, odd_dir):
    rows = Q.customer_retention(spark, odd_dir).collect()
    size = {r["cohort_month"]: r["customers"] for r in rows if r["months_since"] == 0}
    assert sum(size.values()) == Q.customer_rfm(spark, odd_dir).count()
    assert all(r["retention"] == pytest.approx(r["customers"] / size[r["cohort_month"]]) for r in rows)


def test_baskets_equal_counting_pairs(spark, sf_small):
    orders = defaultdict(set)
    for r in TableSet(spark, sf_small)["crm_sales_details"].select("sls_ord_num", "sls_prd_key").collect():
        if None not in r:
            orders[r[0]].add(r[1])
    single = Counter(p for held in orders.values() for p in held)
    pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    found = {(r["product_a"], r["product_b"]): r for r in Q.products_bought_together(spark, sf_small).collect()}
    assert {k: r["orders_together"] for k, r in found.items()} == dict(pairs)
    for (a, b), r in found.items():
        assert r["lift"] == pytest.approx(pairs[a, b] * len(orders) / (single[a] * single[b]))


@pytest.mark.parametrize("table", list(silver.UPSERT_SPECS))
def test_replay_equals_one_run_after_the_other(spark, odd_dir, table):
    bronze = TableSet(spark, odd_dir)[table]
    keys = silver.UPSERT_SPECS[table].keys
    updated = silver.UPSERT_SPECS[table].update_cols + (("prd_end_dt",) if table == "crm_prd_info" else ())
    low = lambda row: tuple((v is not None, v) for v in row)
    rank = lambda r: low([r["file_source"], *([r["prd_cost"]] if table == "crm_prd_info" else []),
                          *[r[c] for c in silver.SILVER_COLUMNS[table] if c in r]])
    by_load = defaultdict(list)
    for r in silver.cleaned_loads(table, bronze).collect():
        by_load[r["ingestion_timestamp"]].append(r.asDict())
    stored, places, counts = [], defaultdict(list), []
    for at, rows in sorted(by_load.items()):
        best, new, touched = {}, [], 0
        for r in rows:
            key = tuple(r[k] for k in keys)
            if None in key or key not in places:
                new.append((key, r))
            elif key not in best or rank(r) > rank(best[key]):
                best[key] = r
        for key, r in best.items():
            for old in places[key]:
                old.update({c: r[c] for c in updated})
                touched += 1
        for key, r in new:
            stored.append(r)
            if None not in key:
                places[key].append(r)
        counts.append((at, len(new), touched, len(stored)))
    cols = [c for c in silver.SILVER_COLUMNS[table] if c != "dwh_create_date"]
    found = silver.replayed_state(table, bronze).select(cols).collect()
    assert Counter(map(tuple, found)) == Counter(tuple(r[c] for c in cols) for r in stored)
    assert sorted(map(tuple, silver.replay_counts(table, bronze).collect())) == counts


def test_replayed_order_lines_are_shuffled_once(spark, sf_small):
    bronze = TableSet(spark, sf_small)["crm_sales_details"]
    plan = silver.replayed_state("crm_sales_details", bronze)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_state_before_the_first_load_is_empty(spark, sf_small):
    assert silver_state_as_of(spark, sf_small, as_of="2000-01-01 00:00:00").isEmpty()


def test_reset_reports_every_table(spark, sf_small):
    rows = reset_silver(spark, sf_small).collect()
    assert len(rows) == 6
    assert all(r["rows_after"] == r["rows_before"] - r["removed_rows"] + r["added_rows"] for r in rows)


def test_reset_groups_rows_only_where_equal_ones_meet(spark, sf_small):
    plan = reset_silver(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 6


def test_touched_lines_are_those_of_the_new_loads(spark, sf_small):
    t = TableSet(spark, sf_small)
    cursor = t["etl_watermark"].where("table_name = 'silver.crm_sales_details'").first()["last_loaded_timestamp"]
    new = {r[0] for r in t["crm_sales_details"].where(F.col("ingestion_timestamp") > F.lit(cursor)).select("sls_ord_num").collect()}
    assert {r["order_number"] for r in fact_sales_incremental(spark, sf_small).collect()} == new
