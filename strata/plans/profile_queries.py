"""Profiling and reconciliation queries over bronze and the first silver load:
code standardization, sales repairs, source coverage, repetition and late or
re-sent order lines, and the as-of product version of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.quality import first_reason, union_all
from strata.operators.relational import join_checked
from strata.plans import silver
from strata.plans.gold_queries import initial_silver
from strata.sources import feeds as FD
from strata.sources.tables import TableSet


def gender_source_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """CRM against ERP gender per joined customer, with the dimension's resolution."""
    s = initial_silver(TableSet(spark, sf_dir))
    ca = s.demographics.select(F.col("cid"), F.col("gen").alias("erp_gender"))
    joined = s.customers.join(ca, s.customers["cst_key"] == ca["cid"], "left")
    decoded = ("Female", "Male")
    return (joined.groupBy(F.col("cst_gndr").alias("crm_gender"), "erp_gender")
                  .agg(F.count(F.lit(1)).alias("pairs"))
                  .select("crm_gender", "erp_gender", C.prefer("crm_gender", "erp_gender").alias("resolved"),
                          "pairs",
                          F.coalesce(F.col("crm_gender").isin(*decoded) & F.col("erp_gender").isin(*decoded)
                                     & (F.col("crm_gender") != F.col("erp_gender")), F.lit(False)).alias("conflict")))


def products_without_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derived category ids missing from the lookup, with product and sales volume."""
    s = initial_silver(TableSet(spark, sf_dir))
    ids = s.categories.select(F.col("id").alias("cat_id")).distinct()
    orphans = s.products.join(ids, "cat_id", "left_anti")  # a NULL cat_id never matches, so it stays
    per_id = orphans.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_rows"))
    current_keys = (orphans.where(F.col("prd_end_dt").isNull())
                           .select("cat_id", F.col("prd_key").alias("_pk")).distinct())
    lines = (s.sales.select(F.col("sls_prd_key").alias("_pk"))
                    .join(current_keys, "_pk")
                    .groupBy("cat_id").agg(F.count(F.lit(1)).alias("sales_lines")))
    return per_id.join(lines, per_id["cat_id"].eqNullSafe(lines["cat_id"]), "left").select(
        per_id["cat_id"], "product_rows", "current_rows",
        F.coalesce("sales_lines", F.lit(0)).cast("long").alias("sales_lines"))


def customers_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How CRM customer keys and ERP keys match, both ways, in one row."""
    s = initial_silver(TableSet(spark, sf_dir))
    crm = s.customers.where(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("k")).distinct() \
                     .withColumn("in_crm", F.lit(True))
    dem = s.demographics.where(F.col("cid").isNotNull()).select(F.col("cid").alias("k")).distinct() \
                        .withColumn("in_dem", F.lit(True))
    loc = s.locations.where(F.col("cid").isNotNull()).select(F.col("cid").alias("k")).distinct() \
                     .withColumn("in_loc", F.lit(True))
    keys = crm.join(dem, "k", "full").join(loc, "k", "full")
    c, d, lo = (F.coalesce(F.col(n), F.lit(False)) for n in ("in_crm", "in_dem", "in_loc"))
    return keys.agg(
        F.count_if(c).alias("crm_customers"),
        F.count_if(c & d).alias("with_demographics"),
        F.count_if(c & lo).alias("with_location"),
        F.count_if(c & d & lo).alias("with_both"),
        F.count_if(d & ~c).alias("erp_only_demographics"),
        F.count_if(lo & ~c).alias("erp_only_locations"))


def bronze_repeated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per bronze table: rows, distinct data rows, exact repeats, and data rows
    that arrived in more than one file."""
    t = TableSet(spark, sf_dir)
    frames = []
    for f in FD.FEEDS:
        df = t[f.table]
        data = f.column_names
        whole = df.groupBy(*data, *FD.LINEAGE_COLUMNS).count()
        per_data = whole.groupBy(*data).agg(
            F.sum("count").alias("rows"), F.count(F.lit(1)).alias("whole_rows"),
            F.count_distinct("file_source").alias("files"))
        frames.append(per_data.agg(
            F.sum("rows").cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_data_rows"),
            (F.sum("rows") - F.sum("whole_rows")).cast("long").alias("exact_repeats"),
            F.count_if(F.col("files") >= 2).alias("multi_file_rows"))
            .select(F.lit(f.table).alias("table_name"),
                    F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                    "distinct_data_rows",
                    F.coalesce("exact_repeats", F.lit(0)).cast("long").alias("exact_repeats"),
                    "multi_file_rows"))
    return union_all(frames)


def resent_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines that arrived in two or more loads."""
    sales = TableSet(spark, sf_dir)["crm_sales_details"]
    keyed = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    rest = [c for c in FD.SALES.column_names if c not in ("sls_ord_num", "sls_prd_key")]
    versions = keyed.groupBy("sls_ord_num", "sls_prd_key", *rest).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"))
    loads_per_key = keyed.groupBy("sls_ord_num", "sls_prd_key").agg(
        F.count_distinct("ingestion_timestamp").alias("loads"),
        F.count_distinct("sls_quantity").alias("_quantities"))
    per_key = versions.groupBy("sls_ord_num", "sls_prd_key").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"))
    return (per_key.join(loads_per_key, ["sls_ord_num", "sls_prd_key"])
                   .where(F.col("loads") >= 2)
                   .select("sls_ord_num", "sls_prd_key", "loads", "row_count", "versions", "first_loaded",
                           "last_loaded", (F.col("_quantities") >= 2).alias("quantity_changed")))


def late_sales_lines(spark: SparkSession, sf_dir: str, lag_days: int = 30) -> DataFrame:
    """Per loaded sales file: lines that arrived long after their order date."""
    sales = TableSet(spark, sf_dir)["crm_sales_details"]
    order_date = C.int_to_date("sls_order_dt")
    lag = F.datediff(F.to_date(F.col("ingestion_timestamp")), order_date)
    return sales.groupBy("file_source").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(order_date.isNull()).alias("undated_lines"),
        F.count_if(lag > lag_days).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"))


def sales_at_order_date_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order line with the product version valid on its order date.

    The version table is small next to the sales and is broadcast after its
    size is checked, so the hot best-selling product never lands in one task.
    """
    t = TableSet(spark, sf_dir)
    sales = silver.sales_initial(t["crm_sales_details"])
    versions = silver.products_initial(t["crm_prd_info"]).select(
        F.col("prd_key").alias("_pk"), "prd_id", "prd_cost", F.col("prd_start_dt").alias("_start"),
        F.col("prd_end_dt").alias("_end"))
    cond = ((sales["sls_prd_key"] == versions["_pk"]) & (versions["_start"] <= sales["sls_order_dt"])
            & (versions["_end"].isNull() | (versions["_end"] >= sales["sls_order_dt"])))
    joined = join_checked(sales, versions, cond, "left", versions.count())
    margin = F.col("sls_sales").cast("long") - F.col("prd_cost").cast("long") * F.col("sls_quantity")
    return joined.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales",
                         "prd_id", "prd_cost", margin.alias("version_margin"))


CODED_COLUMNS = [
    ("crm_cust_info", "cst_material_status", C.marital_status),
    ("crm_cust_info", "cst_gndr", C.crm_gender),
    ("crm_prd_info", "prd_line", C.product_line),
    ("erp_cust_az12", "gen", C.erp_gender),
    ("erp_loc_a101", "cntry", C.country),
]


def code_standardization_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw code value of the coded columns, its standard value and row count."""
    t = TableSet(spark, sf_dir)
    return union_all([
        t[table].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(f"{table}.{col}").alias("source_column"), "raw_value",
                        rule("raw_value").alias("standard_value"), "row_count")
        for table, col, rule in CODED_COLUMNS])


def sales_repair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines by the reason their amount was repaired, with sums before and after."""
    sales = TableSet(spark, sf_dir)["crm_sales_details"]
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    expected = q * F.abs(p)
    reason = F.coalesce(first_reason([
        ("null_sales", s.isNull()),
        ("non_positive", s <= 0),
        ("mismatch", expected.isNotNull() & (expected != s)),
    ]), F.lit("kept"))
    repaired = C.repair_sales(s, q, p)
    return sales.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(s).cast("long").alias("raw_sales"),
        F.sum(repaired).cast("long").alias("repaired_sales"),
        F.count_if(repaired.isNull()).alias("null_after"))
