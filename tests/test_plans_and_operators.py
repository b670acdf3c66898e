"""Plan shape and operator properties: no Python in the hot path, pruned scans,
per-key limits before the shuffle, dense keys under a hot key, and the two
upsert strategies agreeing."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.operators.relational import dense_key, greatest_per_key, latest_per_key, upsert
from strata.plans import gold_queries, silver
from strata.sources.tables import TableSet


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [gold_queries.sales_by_country_category, gold_queries.sales_kpis,
                                   gold_queries.quality_report])
def test_no_python_udfs(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    sales = TableSet(spark, sf_small)["crm_sales_details"]
    df = sales.where(F.col("ingestion_timestamp") > F.lit("2026-05-01").cast("timestamp_ntz")).select("sls_sales")
    text = plan_text(df)
    assert "ReadSchema: struct<sls_sales:int,ingestion_timestamp:timestamp_ntz>" in text
    assert "PushedFilters: [IsNotNull(ingestion_timestamp), GreaterThan(ingestion_timestamp" in text


def test_latest_per_key_limits_groups_before_the_shuffle(spark):
    rows = [(k % 3, i) for i, k in enumerate(range(300))]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    picked = latest_per_key(df, ["k"], [F.col("v").desc()])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(picked)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("WindowGroupLimit") >= 2  # partial before the exchange, final after it
    assert sorted(tuple(r) for r in picked.collect()) == [(0, 297), (1, 298), (2, 299)]


def test_greatest_per_key_prefers_later_values_and_treats_null_as_lowest(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None), (1, 2, "b"), (None, 5, "x"), (None, 6, None)],
                               "k int, t int, v string")
    got = sorted(greatest_per_key(df, ["k"], ["t"]).collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [tuple(r) for r in got] == [(1, 2, "b"), (None, 6, None)]


def test_dense_key_is_one_to_n_in_order_under_a_hot_key(spark):
    # A third of the rows share one key value, and some rows repeat whole.
    rows = [(7, i % 5) for i in range(600)] + [(k, 0) for k in range(1200)] + [(3, 1)] * 50 + [(None, 2)] * 10
    df = spark.createDataFrame(rows, "k int, payload int")
    # Keep every range partition so the spread of the hot key is visible on tiny data.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = dense_key(df, ["k"], "n")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = numbered.df.collect()
    assert numbered.rows == len(rows)
    assert sorted(r["n"] for r in got) == list(range(1, len(rows) + 1))
    ordered = [r["k"] for r in sorted(got, key=lambda r: r["n"])]
    non_null = [k for k in ordered if k is not None]
    assert non_null == sorted(non_null) and ordered[-10:] == [None] * 10
    sizes = numbered.df.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 0.5 * len(rows)


def test_upsert_strategies_agree(spark):
    cols = "k int, a string, frozen string, stamp string"
    target = spark.createDataFrame([(1, "a1", "f1", "old"), (2, "a2", "f2", "old"), (2, "a2", "f2", "old"),
                                    (None, "an", "fn", "old")], cols)
    delta = spark.createDataFrame([(2, "new", "g2", "x"), (3, "a3", "f3", "x"), (None, "d", "dn", "x")], cols)
    results = []
    for limit in (10, 0):
        out = upsert(target, delta, ["k"], ["a"], "stamp", F.lit("now"), max_broadcast_rows=limit)
        results.append(sorted((tuple(r) for r in out.collect()), key=repr))
    assert results[0] == results[1]
    assert results[0] == sorted([(1, "a1", "f1", "old"), (2, "new", "f2", "now"), (2, "new", "f2", "now"),
                                 (None, "an", "fn", "old"), (3, "a3", "f3", "now"), (None, "d", "dn", "now")],
                                key=repr)


def test_first_load_equals_incremental_from_empty(spark, sf_small):
    bronze = TableSet(spark, sf_small)["erp_loc_a101"]
    first = silver.locations_initial(bronze).select("cid").distinct().count()
    incremental = silver.incremental("erp_loc_a101", bronze, None).count()
    assert incremental == first


def test_many_keys_are_dealt_to_more_tasks_than_the_session_has(spark):
    keys = spark.range(6).select((F.col("id") % 5).alias("id"))
    plan = lambda n: Q.duplicate_keys([(keys, {"ids": ["id"]})], n)._jdf.queryExecution().executedPlan().toString()
    assert ", 50), REPARTITION_BY_NUM" in plan(50_000_000) and "REPARTITION" not in plan(6)
    assert [tuple(r) for r in Q.duplicate_keys([(keys, {"ids": ["id"]})], 50_000_000).collect()] == [("ids", "0", 2)]
