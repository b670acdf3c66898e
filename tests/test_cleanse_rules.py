"""Every branch and NULL case of the column rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, rule, values, ddl="v string"):
    rows = one_column(spark, values, ddl).select(F.col("v"), rule(F.col("v")).alias("out")).collect()
    return {r["v"]: r["out"] for r in rows}


def test_trim_keeps_tabs(spark):
    out = apply(spark, C.trim_spaces, [" Ana ", None, "Bo\t "])
    assert out == {" Ana ": "Ana", None: None, "Bo\t ": "Bo\t"}


def test_marital_status(spark):
    out = apply(spark, C.marital_status, [" s ", "M", "Married", "", None])
    assert out == {" s ": "Single", "M": "Married", "Married": "n/a", "": "n/a", None: "n/a"}


def test_crm_gender_only_decodes_letters(spark):
    out = apply(spark, C.crm_gender, ["f", " M", "Female", None])
    assert out == {"f": "Female", " M": "Male", "Female": "n/a", None: "n/a"}


def test_erp_gender_also_decodes_words(spark):
    out = apply(spark, C.erp_gender, ["F", " female ", "MALE", "X", None])
    assert out == {"F": "Female", " female ": "Female", "MALE": "Male", "X": "n/a", None: "n/a"}


def test_product_line(spark):
    out = apply(spark, C.product_line, ["M ", "r", "S", "T", "X", None])
    assert out == {"M ": "Mountain", "r": "Road", "S": "Other Sales", "T": "Touring", "X": "n/a", None: "n/a"}


def test_country_is_case_sensitive(spark):
    out = apply(spark, C.country, [" DE ", "US", "USA", "de", " Peru ", "  ", None, "Österreich "])
    assert out == {" DE ": "Germany", "US": "United States", "USA": "United States", "de": "de",
                   " Peru ": "Peru", "  ": "n/a", None: "n/a", "Österreich ": "Österreich"}


def test_key_split(spark):
    cat = apply(spark, C.category_id, ["AA-BB-X-1", "AA", None])
    num = apply(spark, C.product_number, ["AA-BB-X-1", "AA", None])
    assert cat == {"AA-BB-X-1": "AA_BB", "AA": "AA", None: None}
    assert num == {"AA-BB-X-1": "X-1", "AA": "", None: None}


def test_default_cost(spark):
    assert apply(spark, C.default_zero, [None, -5], "v int") == {None: 0, -5: -5}


def test_integer_dates(spark):
    out = apply(spark, C.int_to_date, [20240229, 0, 5489, 202402290, None, 20230231], "v int")
    assert out == {20240229: dt.date(2024, 2, 29), 0: None, 5489: None, 202402290: None, None: None,
                   20230231: None}


@pytest.mark.parametrize("sales,qty,price,expected", [
    (20, 2, 10, 20), (None, 2, 10, 20), (0, 2, 10, 20), (99, 2, -10, 20), (99, 2, None, 99),
    (-1, 2, None, None), (99, 2, 0, 0), (20, -2, 10, -20),
])
def test_repair_sales(spark, sales, qty, price, expected):
    df = spark.createDataFrame([(sales, qty, price)], "s int, q int, p int")
    assert df.select(C.repair_sales("s", "q", "p")).first()[0] == expected


def test_strip_prefix_once_and_case_sensitive(spark):
    out = apply(spark, lambda c: C.strip_prefix(c, "NAS"), ["NASCU1", "nasCU1", "NASNAS1", None])
    assert out == {"NASCU1": "CU1", "nasCU1": "nasCU1", "NASNAS1": "NAS1", None: None}


def test_future_birth_dates(spark):
    def rule(c):
        return C.null_if_after(c, C.date_literal("2025-01-01"))

    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1850, 1, 1)]
    out = apply(spark, rule, days, "v date")
    assert out == {dt.date(2025, 1, 2): None, dt.date(2025, 1, 1): dt.date(2025, 1, 1),
                   dt.date(1850, 1, 1): dt.date(1850, 1, 1)}


def test_strip_hyphens(spark):
    assert apply(spark, lambda c: C.strip_chars(c, "-"), ["CU-0-1"]) == {"CU-0-1": "CU01"}


def test_prefer_crm_gender(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")],
                               "crm string, erp string")
    got = [r[0] for r in df.select(C.prefer("crm", "erp")).collect()]
    assert got == ["Male", "Female", "n/a", "Male"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
