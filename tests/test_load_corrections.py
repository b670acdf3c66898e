"""Loads that share a time, stop between layers or hold very long fields."""

import datetime as dt

import pytest

from strata.plans import loads, warehouse_queries
from strata.plans.silver_queries import silver_customers_initial
from strata.plans.warehouse import open_warehouse
from strata.session import scratch_path
from strata.sources import landing
from strata.sources.feeds import FEEDS_BY_TABLE


@pytest.mark.parametrize("field", ['"' + "x" * 100_000 + '"', '"' + 'a""b' * 25_000 + '"'])
def test_very_long_quoted_fields_are_rejected_by_length(spark, field):
    feed = FEEDS_BY_TABLE["erp_px_cat_g1v2"]
    lines = spark.createDataFrame([("f.csv", 2, f"AA_BB,{field},Sub,Yes"), ("f.csv", 3, 'AA_BB,"a, ""b""",Sub,Yes')],
                                  "file_name string, line_number long, line string")
    assert [r["reason"] for r in landing.parse_lines(lines, feed).orderBy("line_number").collect()] == ["length", None]


def test_second_load_with_an_equal_time_gets_its_own(spark, sf_small):
    wh = open_warehouse(spark, scratch_path(spark, "equal-times"), sf_small)
    feeds = (FEEDS_BY_TABLE["erp_cust_az12"], FEEDS_BY_TABLE["erp_loc_a101"])
    for feed in feeds:
        loads.load_bronze(wh, feeds=(feed,))
    stamps = {r[0] for r in wh.appended_ledger().select("ingestion_timestamp").distinct().collect()}
    assert len(stamps) == len(feeds)


def test_run_stopped_after_silver_still_refreshes_gold(spark, sf_small):
    clean = open_warehouse(spark, scratch_path(spark, "clean"), sf_small)
    expected = loads.run_warehouse(clean).count()
    wh = open_warehouse(spark, scratch_path(spark, "stopped"), sf_small)
    old = loads.refresh_gold(wh, loads.silver_tables(wh)).table(spark, "fact_sales").count()
    loads.load_bronze(wh)
    loads.load_silver(wh)
    assert loads.run_warehouse(wh).count() == expected != old
    snapshot = wh.latest_gold()
    loads.run_warehouse(wh)
    assert wh.latest_gold() == snapshot


def test_bad_lines_of_a_file_sent_again_are_kept_too(spark, sf_small):
    wh = open_warehouse(spark, scratch_path(spark, "sent-again"), sf_small)
    landed = spark.createDataFrame(
        [("/in/LOC_A101_x.csv", "ERP", "LOC_A101_x.csv", 9, dt.datetime(2027, 1, 1))],
        "file_path string, source_system string, file_name string, size_bytes long, modified_at timestamp_ntz")

    def send(*texts):
        lines = spark.createDataFrame([("LOC_A101_x.csv", n, x) for n, x in enumerate(("cid,cntry", *texts), 1)],
                                      "file_name string, line_number long, line string")
        loads.load_bronze(wh, landed=landed, read_lines=lambda paths: lines)
        return sorted(r["line"] for r in wh.quarantine().collect())

    assert send("a,b,c") == ["a,b,c"]
    assert send("a,b,c") == ["a,b,c"]
    assert send("a,b,c,d", "e") == ["a,b,c", "a,b,c,d", "e"]


def test_reset_silver_table_equals_a_first_load(spark, sf_small):
    rebuilt = warehouse_queries.reset_silver_customers(spark, sf_small)
    first = silver_customers_initial(spark, sf_small)
    assert rebuilt.exceptAll(first).isEmpty() and first.exceptAll(rebuilt).isEmpty()
