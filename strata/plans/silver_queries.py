"""Silver load jobs, cursor reports and bronze-to-silver reconciliation.

Loading jobs run against a fresh warehouse seeded with ``sf_dir`` and return
the snapshot they stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions import cleanse as C
from strata.operators.quality import union_all
from strata.operators.relational import latest_per_key, next_start_minus_one
from strata.plans import loads, silver
from strata.plans.bronze_queries import fresh_warehouse
from strata.sources import feeds as FD
from strata.sources.tables import TableSet


# ------------------------------------------------------------ first loads

def _initial(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    wh = fresh_warehouse(spark, sf_dir)
    return loads.load_silver_initial(wh, table)


def silver_customers_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "crm_cust_info")


def silver_products_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "crm_prd_info")


def silver_sales_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "crm_sales_details")


def silver_demographics_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "erp_cust_az12")


def silver_locations_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "erp_loc_a101")


def silver_categories_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _initial(spark, sf_dir, "erp_px_cat_g1v2")


# ------------------------------------------------------ incremental loads

def _incremental(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_silver_table(wh, table)
    return loads.current_silver(wh, table, silver.LoadOptions())


def silver_customers_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "crm_cust_info")


def silver_products_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "crm_prd_info")


def silver_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "crm_sales_details")


def silver_demographics_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "erp_cust_az12")


def silver_locations_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "erp_loc_a101")


def silver_categories_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _incremental(spark, sf_dir, "erp_px_cat_g1v2")


def load_silver_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One incremental run over all six tables; the cursor of each afterwards."""
    wh = fresh_warehouse(spark, sf_dir)
    return loads.silver_status(wh, loads.load_silver(wh))


# ---------------------------------------------------------------- reports

def _watermarks(t: TableSet) -> DataFrame:
    names = t.spark.createDataFrame([(f.silver_table_name, f.table) for f in FD.FEEDS],
                                    "table_name string, bronze_table string")
    return names.join(t["etl_watermark"].select("table_name", "last_loaded_timestamp"), "table_name", "left") \
                .withColumn("watermark", F.coalesce("last_loaded_timestamp", C.timestamp_ntz(silver.NEVER_LOADED)))


def rows_since_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per silver table, the size of the bronze delta past its cursor."""
    t = TableSet(spark, sf_dir)
    marks = {r["table_name"]: r["watermark"] for r in _watermarks(t).collect()}
    frames = []
    for f in FD.FEEDS:
        wm = marks[f.silver_table_name]
        delta = t[f.table].where(F.col("ingestion_timestamp") > F.lit(wm).cast("timestamp_ntz"))
        frames.append(delta.agg(
            F.count(F.lit(1)).alias("delta_rows"),
            F.count_distinct("file_source").alias("delta_files"),
            F.max("ingestion_timestamp").alias("newest"))
            .select(F.lit(f.silver_table_name).alias("table_name"),
                    F.lit(wm).cast("timestamp_ntz").alias("watermark"), "delta_rows", "delta_files", "newest"))
    return union_all(frames)


def watermark_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cursor next to the newest bronze load it could consume."""
    t = TableSet(spark, sf_dir)
    newest = union_all([
        t[f.table].agg(F.max("ingestion_timestamp").alias("bronze_newest"))
                  .select(F.lit(f.silver_table_name).alias("table_name"), "bronze_newest")
        for f in FD.FEEDS])
    marks = t["etl_watermark"].select("table_name", "last_loaded_timestamp", "updated_at")
    joined = marks.join(newest, "table_name", "left")
    return joined.withColumn(
        "up_to_date",
        F.when(F.col("bronze_newest").isNotNull(), F.col("last_loaded_timestamp") >= F.col("bronze_newest")))


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per feed in bronze and in the first silver load."""
    t = TableSet(spark, sf_dir)
    bronze = union_all([t[f.table].agg(F.count(F.lit(1)).alias("bronze_rows"))
                        .select(F.lit(f.table).alias("table_name"), "bronze_rows") for f in FD.FEEDS])
    first = union_all([silver.INITIAL_LOADS[f.table](t[f.table]).agg(F.count(F.lit(1)).alias("silver_rows"))
                       .select(F.lit(f.table).alias("table_name"), "silver_rows") for f in FD.FEEDS])
    return bronze.join(first, "table_name", "left")


def latest_customer_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest raw CRM customer row per customer id, lineage included."""
    bronze = TableSet(spark, sf_dir)["crm_cust_info"]
    order = [F.col("cst_create_date").desc_nulls_first(), F.col("ingestion_timestamp").desc(),
             F.col("file_source").desc()] + [
        F.col(c).asc_nulls_first() for c in
        ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr")]
    return latest_per_key(bronze, ["cst_id"], order)


class DuplicateKeyInDelta(RuntimeError):
    """A delta holds several rows for a key that already exists in the target."""


def product_versions_delta_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver products as one silver run per bronze load leaves them, with end
    dates derived within each load only.

    Computed in closed form instead of replaying the loads: a product id's
    rows of its first load are inserted, and its latest later load (one row
    per load, else the run fails) overwrites name, cost, line and end date.
    Rows with a NULL id never match and are all inserted.
    """
    rows = silver.decode_products(TableSet(spark, sf_dir)["crm_prd_info"])
    end = next_start_minus_one(
        C.utc_date("_raw_start"), ["ingestion_timestamp", "_raw_key"],
        [F.col("_raw_start").asc_nulls_last(), F.col("prd_id").asc_nulls_last(),
         F.col("file_source").asc_nulls_last()])
    rows = rows.withColumn("prd_end_dt", end).drop("_raw_key", "_raw_start")
    out = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    keyed = rows.where(F.col("prd_id").isNotNull())
    first = keyed.groupBy("prd_id").agg(F.min("ingestion_timestamp").alias("_first"))
    tagged = keyed.join(first, "prd_id")
    later = tagged.where(F.col("ingestion_timestamp") > F.col("_first"))
    repeated = later.groupBy("prd_id", "ingestion_timestamp").count().where(F.col("count") > 1)
    if repeated.limit(1).count():
        raise DuplicateKeyInDelta("a later load repeats an existing prd_id")
    updates = later.groupBy("prd_id").agg(
        F.max(F.struct("ingestion_timestamp", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")).alias("_u"))
    inserted = tagged.where(F.col("ingestion_timestamp") == F.col("_first")).join(updates, "prd_id", "left")
    hit = F.col("_u").isNotNull()
    merged = inserted.select(
        "prd_id", "cat_id", "prd_key",
        *[F.when(hit, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) for c in ("prd_nm", "prd_cost", "prd_line")],
        "prd_start_dt",
        F.when(hit, F.col("_u.prd_end_dt")).otherwise(F.col("prd_end_dt")).alias("prd_end_dt"))
    return merged.unionByName(rows.where(F.col("prd_id").isNull()).select(*out))


def _version_issues(versions: DataFrame, scope: str) -> DataFrame:
    group = ["cat_id", "prd_key"]
    order = [F.col("prd_start_dt").asc_nulls_last(), F.col("prd_id").asc_nulls_last()]
    w = Window.partitionBy(*group).orderBy(*order)
    nxt = (versions.withColumn("next_prd_id", F.lead("prd_id").over(w))
                   .withColumn("next_start_dt", F.lead("prd_start_dt").over(w))
                   .where(F.col("next_start_dt").isNotNull()))
    issue = (F.when(F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("next_start_dt")), F.lit("overlap"))
              .when(F.col("prd_end_dt") < F.date_sub("next_start_dt", 1), F.lit("gap")))
    return (nxt.withColumn("issue", issue).where(F.col("issue").isNotNull())
               .select(F.lit(scope).alias("scope"), *group, "prd_id", "next_prd_id", "prd_start_dt", "prd_end_dt",
                       "next_start_dt", "issue"))


def product_version_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consecutive product versions whose date ranges overlap or leave a gap,
    in the silver history after one incremental run and in the per-load
    replay, so the effect of closing versions across loads is visible."""
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_silver_table(wh, "crm_prd_info")
    history = loads.current_silver(wh, "crm_prd_info", silver.LoadOptions())
    replay = product_versions_delta_scope(spark, sf_dir)
    return _version_issues(history, "history").unionByName(_version_issues(replay, "delta"))
