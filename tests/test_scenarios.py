"""Multi-load scenarios on small tables built here: cursors, upsert rules,
version windows, surrogate keys, orphans and recovery after a crash."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, gold_queries, loads, silver
from strata.plans.warehouse import open_warehouse
from strata.sources import feeds as FD
from strata.sources.tables import CONTROL_SCHEMAS

LOAD1 = dt.datetime(2026, 1, 5, 1, 30)
LOAD2 = dt.datetime(2026, 5, 1, 17, 30)
RUN = silver.LoadOptions()


def seed_folder(spark, tables):
    """Write the given tables (rows per name) as Parquet; missing tables are empty."""
    folder = tempfile.mkdtemp(prefix="strata-seed-", dir="/tmp")
    schemas = {**{f.table: f.bronze_schema for f in FD.FEEDS}, **CONTROL_SCHEMAS}
    for name, schema in schemas.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def warehouse(spark, folder):
    return open_warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-", dir="/tmp"), folder)


def watermarks(**cursors):
    return [(f"silver.{t}", ts, ts) for t, ts in cursors.items()]


def cust(cid, key, first, created, at, status="S", gender="F", file="cust_info_1.csv"):
    return (cid, key, first, "Last", status, gender, created, at, file)


def test_row_at_the_watermark_is_left_out(spark):
    folder = seed_folder(spark, {
        "crm_cust_info": [cust(1, "CU1", "Ana", dt.date(2024, 1, 1), LOAD1),
                          cust(2, "CU2", "Bo", dt.date(2024, 1, 1), LOAD2)],
        "etl_watermark": watermarks(crm_cust_info=LOAD1),
    })
    result = loads.load_silver_table(warehouse(spark, folder), "crm_cust_info")
    assert result.delta_rows == 1
    assert result.last_loaded_timestamp == LOAD2.isoformat(sep=" ")


def test_undated_duplicate_wins(spark):
    rows = [cust(1, "CU1", "Jan", dt.date(2024, 1, 1), LOAD1), cust(1, "CU1", "Feb", dt.date(2024, 2, 1), LOAD1),
            cust(1, "CU1", "Undated", None, LOAD1)]
    out = silver.customers_initial(spark.createDataFrame(rows, FD.CUSTOMERS.bronze_schema)).collect()
    assert [r["cst_firstname"] for r in out] == ["Undated"]


def test_null_ids_are_inserted_by_every_load(spark):
    folder = seed_folder(spark, {
        "crm_cust_info": [cust(None, "CUx", "A", dt.date(2024, 1, 1), LOAD1),
                          cust(None, "CUy", "B", dt.date(2024, 1, 1), LOAD2)],
        "etl_watermark": watermarks(crm_cust_info=LOAD1),
    })
    wh = warehouse(spark, folder)
    loads.load_silver_table(wh, "crm_cust_info")
    state = loads.current_silver(wh, "crm_cust_info", RUN)
    assert state.where(F.col("cst_id").isNull()).count() == 2


def sale(order, qty, order_dt, due_dt, at, price=10):
    return (order, "P1", 7, order_dt, 20240105, due_dt, qty * price, qty, price, at, "sales_details_1.csv")


def test_resent_line_keeps_first_dates(spark):
    folder = seed_folder(spark, {
        "crm_sales_details": [sale("SO1", 2, 20240101, 20240110, LOAD1), sale("SO1", 3, 20240102, 20240111, LOAD2)],
        "etl_watermark": watermarks(crm_sales_details=LOAD1),
    })
    wh = warehouse(spark, folder)
    loads.load_silver_table(wh, "crm_sales_details")
    (row,) = loads.current_silver(wh, "crm_sales_details", RUN).collect()
    assert row["sls_quantity"] == 3 and row["sls_sales"] == 30
    assert row["sls_order_dt"] == dt.date(2024, 1, 1) and row["sls_due_dt"] == dt.date(2024, 1, 10)


def test_null_overwrites_a_value(spark):
    folder = seed_folder(spark, {
        "erp_cust_az12": [("NASCU1", dt.date(1980, 5, 1), "F", LOAD1, "CUST_AZ12_1.csv"),
                          ("CU1", None, "F", LOAD2, "CUST_AZ12_2.csv")],
        "etl_watermark": watermarks(erp_cust_az12=LOAD1),
    })
    wh = warehouse(spark, folder)
    loads.load_silver_table(wh, "erp_cust_az12")
    (row,) = loads.current_silver(wh, "erp_cust_az12", RUN).collect()
    assert row["cid"] == "CU1" and row["bdate"] is None


def test_repeated_key_in_one_delta_keeps_the_latest_row(spark):
    folder = seed_folder(spark, {
        "erp_loc_a101": [("CU-1", "DE", LOAD2, "LOC_A101_a.csv"), ("CU-1", "US", LOAD2, "LOC_A101_b.csv")],
    })
    wh = warehouse(spark, folder)
    loads.load_silver_table(wh, "erp_loc_a101")
    rows = loads.current_silver(wh, "erp_loc_a101", RUN).collect()
    assert [(r["cid"], r["cntry"]) for r in rows] == [("CU1", "United States")]


def prd(pid, start_year, at, cost=10, key="CA-TN-TN-0000001-L"):
    start = dt.datetime(start_year, 7, 1, tzinfo=dt.timezone.utc)
    return (pid, key, "Tent", cost, "R ", start, dt.datetime(2007, 12, 28, tzinfo=dt.timezone.utc), at,
            f"prd_info_{at:%m}.csv")


def test_versions_in_one_load_close_each_other(spark):
    bronze = spark.createDataFrame([prd(1, 2011, LOAD1), prd(2, 2012, LOAD1)], FD.PRODUCTS.bronze_schema)
    ends = {r["prd_id"]: r["prd_end_dt"] for r in silver.products_initial(bronze).collect()}
    assert ends == {1: dt.date(2012, 6, 30), 2: None}


def test_versions_across_loads_history_and_delta_scope(spark):
    folder = seed_folder(spark, {
        "crm_prd_info": [prd(1, 2011, LOAD1), prd(2, 2012, LOAD2)],
        "etl_watermark": watermarks(crm_prd_info=LOAD1),
    })
    wh = warehouse(spark, folder)
    loads.load_silver_table(wh, "crm_prd_info")
    history = {r["prd_id"]: r["prd_end_dt"] for r in loads.current_silver(wh, "crm_prd_info", RUN).collect()}
    assert history == {1: dt.date(2012, 6, 30), 2: None}
    from strata.plans.silver_queries import product_versions_delta_scope
    delta_scope = {r["prd_id"]: r["prd_end_dt"] for r in product_versions_delta_scope(spark, folder).collect()}
    assert delta_scope == {1: None, 2: None}


def test_customer_keys_shift_when_a_smaller_id_arrives(spark):
    def keys(ids):
        rows = [cust(i, f"CU{i}", "N", dt.date(2024, 1, 1), LOAD1) for i in ids]
        customers = silver.customers_initial(spark.createDataFrame(rows, FD.CUSTOMERS.bronze_schema))
        empty_d = silver.demographics_initial(spark.createDataFrame([], FD.DEMOGRAPHICS.bronze_schema))
        empty_l = silver.locations_initial(spark.createDataFrame([], FD.LOCATIONS.bronze_schema))
        dim = gold.dim_customers(customers, empty_d, empty_l).df
        return {r["customer_id"]: r["customer_key"] for r in dim.collect()}
    assert keys([10, 30]) == {10: 1, 30: 2}
    assert keys([10, 30, 20]) == {10: 1, 20: 2, 30: 3}


def test_orphan_sale_counts_in_totals_but_not_in_the_star(spark):
    folder = seed_folder(spark, {
        "crm_cust_info": [cust(7, "CU7", "Ana", dt.date(2024, 1, 1), LOAD1)],
        "crm_prd_info": [prd(1, 2011, LOAD1, key="CA-TN-P1")],
        "crm_sales_details": [sale("SO1", 2, 20240101, 20240110, LOAD1),
                              ("SO2", "ZZ-9", 7, 20240101, 20240105, 20240110, 50, 5, 10, LOAD1, "s.csv")],
        "erp_px_cat_g1v2": [("CA_TN", "Camping", "Tents", "Yes", LOAD1, "PX_CAT_G1V2_1.csv")],
    })
    fact = gold_queries.fact_sales(spark, folder).collect()
    assert sorted((r["order_number"], r["product_key"] is None) for r in fact) == [("SO1", False), ("SO2", True)]
    assert gold_queries.total_sales(spark, folder).first()[0] == 70
    (flag,) = gold_queries.sales_by_country_category(spark, folder).collect()
    assert flag["total_sales"] == 20


def landing_rows(files):
    """Listing and lines of made-up landing files: {name: (system, [lines])}."""
    listed, lines = [], []
    for name, (system, text) in files.items():
        listed.append((f"/landing/{name}", system, name, 100, dt.datetime(2026, 12, 1)))
        lines += [(name, i + 1, line) for i, line in enumerate(text)]
    return listed, lines


def test_crash_before_ledger_then_retry_equals_clean_run(spark):
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date"
    listed, lines = landing_rows({
        "cust_info_1.csv": ("CRM", [header, "1,CU1,Ana,Vale,S,F,2024-01-01", "2,CU2,Bo,Vale,M,M,2024-02-01"]),
        "cust_info_2.csv": ("CRM", [header, "3,CU3,Cy,Vale,S,F,2024-13-01"]),
        "cust_info_3.csv": ("CRM", [header]),
    })
    folder = seed_folder(spark, {"landed_files": listed, "feed_lines": lines})
    clean, crashed = warehouse(spark, folder), warehouse(spark, folder)
    loads.load_bronze(clean)
    with pytest.raises(loads.InjectedFailure):
        loads.load_bronze(crashed, fail_before_ledger="crm_cust_info")
    assert crashed.bronze("crm_cust_info").count() == 0
    loads.load_bronze(crashed)
    for wh in (clean, crashed):
        assert sorted(r["cst_id"] for r in wh.bronze("crm_cust_info").collect()) == [1, 2]
        ledger = {r["file_name"]: r["rows_loaded"] for r in wh.appended_ledger().collect()}
        assert ledger == {"cust_info_1.csv": 2, "cust_info_3.csv": 0}
        assert [r["reason"] for r in wh.quarantine().collect()] == ["type"]
    assert loads.load_bronze(crashed).log_ids == []


def test_views_follow_the_newest_snapshots(spark):
    from strata.plans.warehouse import register_views
    folder = seed_folder(spark, {
        "crm_cust_info": [cust(1, "CU1", "Ana", dt.date(2024, 1, 1), LOAD1)],
        "etl_watermark": watermarks(crm_cust_info=LOAD1),
    })
    wh = warehouse(spark, folder)
    names = register_views(wh)
    assert "silver_crm_cust_info" in names and "dim_customers" not in names
    assert spark.sql("SELECT count(*) FROM silver_crm_cust_info").first()[0] == 1
    loads.refresh_gold(wh, loads.silver_tables(wh))
    assert "dim_customers" in register_views(wh)
    assert spark.sql("SELECT count(*) FROM dim_customers").first()[0] == 1
