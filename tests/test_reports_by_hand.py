"""Reports and quality checks on a few rows whose results were worked out by hand, with one fault planted for each check."""

import datetime as dt

import pytest

from strata.plans import gold_queries as G
from tests.oracle import spark_rows
from tests.test_scenarios import seed_folder

AT = (dt.datetime(2026, 1, 5, 1, 30), "first.csv")
START = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    repeated = ("SO2", "HELMET", 2, 20240203, 20240201, 20240210, 12, 1, 12, *AT)  # shipped before it was ordered
    return seed_folder(spark, {
        "crm_cust_info": [(1, "AW1", "Ann", "Lee", "M", "F", dt.date(2020, 1, 1), *AT),
                          (2, "AW2", "Bob", "Ray", "S", "M", dt.date(2021, 1, 1), *AT)],
        "erp_cust_az12": [("NASAW1", dt.date(1890, 5, 5), "Female", *AT), ("AW2", dt.date(2022, 2, 2), "Male", *AT)],
        "erp_loc_a101": [("AW-1", "DE", *AT), ("AW-2", "US", *AT)],
        "crm_prd_info": [(10, "AC-HE-HELMET", "Helmet", 5, "S", START, None, *AT),
                         (11, "BI-RO-ROADY", "Road bike", None, "R", START + dt.timedelta(1), None, *AT),
                         (12, "XX-YY-LAMP", "Lamp", 3, "M", START + dt.timedelta(2), None, *AT)],  # its category does not exist
        "erp_px_cat_g1v2": [("AC_HE", "Accessories", " Helmets", "Yes", *AT), ("BI_RO", "Bikes", "Road", "no", *AT)],
        "crm_sales_details": [
            ("SO1", "HELMET", 1, 20240105, 20240107, 20240110, 24, 2, 12, *AT),
            ("SO1", "ROADY", 1, 20240105, 20240112, 20240110, 100, 1, 100, *AT),  # late
            repeated, repeated,
            ("SO3", "HELMET", 9, 20240210, 20240212, 20240220, 12, 1, 12, *AT),  # unknown customer
            ("SO3", "GONE", 9, 0, 20240212, 20240220, 5, 1, 5, *AT),  # and unknown product, without an order date
            ("SO4", "ROADY", 2, 20240301, 20240303, 20240229, 0, 0, 7, *AT),  # nothing sold, due before it was ordered
        ],
    })


EXPECTED = {
    G.report_sales_monthly: [
        ("2024-01-01", 124, 3, 1, 1, 2), ("2024-02-01", 36, 3, 2, 1, 3), ("2024-03-01", 0, 0, 1, 1, 1), (None, 5, 1, 1, 0, 1)],
    G.report_customer_sales: [
        (1, "AW1", 1, 124, 3, "2024-01-05", "2024-01-05"), (2, "AW2", 2, 24, 2, "2024-02-03", "2024-03-01")],
    G.report_product_performance: [
        ("HELMET", "Helmet", "Accessories", " Helmets", 5, 4, 5, 60, 35), ("ROADY", "Road bike", "Bikes", "Road", 0, 2, 1, 100, 100)],
    G.sales_by_segment: [("Germany", "Female", "Married", 124, 3, 1), ("United States", "Male", "Single", 24, 2, 1)],
    G.sales_by_hierarchy: [
        (0, "Accessories", " Helmets", "Other Sales", 48, 4), (0, "Bikes", "Road", "Road", 100, 1),
        (1, "Accessories", " Helmets", None, 48, 4), (1, "Bikes", "Road", None, 100, 1),
        (2, "Accessories", None, None, 48, 4), (2, "Bikes", None, None, 100, 1), (3, None, None, None, 148, 5)],
    G.sales_by_maintenance: [("Yes", 48, 4, 3), ("no", 100, 1, 2)],
    G.fulfilment_times: [("2024-01-01", 2, 4.5, 0.5, 0), ("2024-02-01", 3, -0.666667, 0.0, 2), ("2024-03-01", 1, 2.0, 1.0, 0)],
    G.quality_duplicate_keys: [("fact_sales.grain", "SO2|1", 2), ("sales.order_line", "SO2|HELMET", 2)],
    G.quality_missing_values: [
        ("dim_customers", "customer_id", 0, 2), ("dim_customers", "customer_number", 0, 2), ("dim_products", "category", 1, 3),
        ("dim_products", "category_id", 0, 3), ("dim_products", "product_id", 0, 3), ("dim_products", "product_number", 0, 3),
        ("fact_sales", "customer_key", 2, 7), ("fact_sales", "order_number", 0, 7), ("fact_sales", "product_key", 1, 7)],
    G.quality_unexpected_values: [
        ("dim_products", "maintenance_required", "no", 1), ("dim_products", "maintenance_required", None, 1),
        ("dim_products", "subcategory", " Helmets", 1)],
    G.quality_invalid_dates: [
        ("birthdate_after_create", 1), ("birthdate_before_1900", 1), ("birthdate_null", 0), ("due_before_order", 1), ("due_date_null", 0),
        ("order_date_null", 1), ("ship_before_order", 2), ("shipping_date_null", 0)],
    G.quality_orphan_sales: [("SO3", 1, None, "2024-02-10", 12, "customer"), ("SO3", None, None, None, 5, "both")],
    G.quality_invalid_measures: [("SO4", 2, 0, 7, 0, "quantity")],
    G.quality_report: [
        ("duplicate_keys", 2, False), ("invalid_dates", 6, False), ("invalid_measures", 1, False), ("missing_values", 4, False),
        ("orphan_sales", 2, False), ("unexpected_values", 3, False)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_result_worked_out_by_hand(spark, shop, query):
    assert spark_rows(query(spark, shop)) == sorted(EXPECTED[query], key=repr)
