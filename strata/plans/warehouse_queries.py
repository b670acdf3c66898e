"""End-to-end warehouse jobs: gold refresh, the full run, recovery after a
failure and a replay of every bronze load as its own silver run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import union_all
from strata.plans import gold, loads, silver
from strata.plans.bronze_queries import fresh_warehouse
from strata.plans.gold_queries import initial_model, initial_silver
from strata.sources import feeds as FD


def refresh_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dimensions and the fact of the first silver load as one
    snapshot, published only when the fact grain is unique."""
    wh = fresh_warehouse(spark, sf_dir)
    return loads.refresh_gold(wh, initial_silver(wh.seed)).counts


def run_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze load, incremental silver run and gold refresh; the stored fact."""
    wh = fresh_warehouse(spark, sf_dir)
    return loads.run_warehouse(wh)


def reset_silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver customers rebuilt from all bronze rows after an incremental load, with the cursor moved along."""
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_silver(wh, tables=(FD.CUSTOMERS.table,))
    return loads.reset_silver_table(wh, FD.CUSTOMERS.table)


def _fingerprint(df: DataFrame) -> int:
    """Order-insensitive hash of every row: the sum of per-row 64-bit hashes."""
    return df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0] or 0


def restart_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a bronze, a silver and a gold run midway, retry each, and compare
    every table with an uninterrupted run in a separate warehouse.

    Output: one row per stored table with its row count after the clean run
    and after the interrupted-and-retried run, and whether the contents match.
    """
    clean = fresh_warehouse(spark, sf_dir)
    clean_fact = loads.run_warehouse(clean)

    resumed = fresh_warehouse(spark, sf_dir)
    for attempt in (lambda: loads.load_bronze(resumed, fail_before_ledger="crm_sales_details"),
                    lambda: loads.load_bronze(resumed)):
        try:
            attempt()
        except loads.InjectedFailure:
            pass
    try:
        loads.load_silver(resumed, fail_table="erp_cust_az12")
    except loads.InjectedFailure:
        pass
    loads.load_silver(resumed)
    try:
        loads.refresh_gold(resumed, loads.silver_tables(resumed), fail_before_publish=True)
    except loads.InjectedFailure:
        pass
    resumed_fact = loads.refresh_gold(resumed, loads.silver_tables(resumed)).table(spark, "fact_sales")

    opts = silver.LoadOptions()
    frames = {}
    for name, wh, fact in (("clean", clean, clean_fact), ("resumed", resumed, resumed_fact)):
        tables = {f"bronze.{f.table}": wh.bronze(f.table) for f in FD.FEEDS}
        tables.update({f"silver.{f.table}": loads.current_silver(wh, f.table, opts).drop("dwh_create_date")
                       for f in FD.FEEDS})
        tables["gold.fact_sales"] = fact
        frames[name] = tables
    rows = []
    for table in frames["clean"]:
        a, b = frames["clean"][table], frames["resumed"][table]
        rows.append((table, a.count(), b.count(), _fingerprint(a) == _fingerprint(b)))
    return spark.createDataFrame(rows, "table_name string, clean_rows long, resumed_rows long, same boolean")


def silver_replay_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild every silver table as one silver run per bronze load would
    have, and report the rows that each load inserted and updated."""
    wh = fresh_warehouse(spark, sf_dir)
    reports = []
    for f in FD.FEEDS:
        loads.replay_silver(wh, f.table)
        reports.append(silver.replay_counts(f.table, wh.bronze(f.table)).select(F.lit(f.silver_table_name).alias("table_name"), "*"))
    return union_all(reports)


def silver_backdated_loads(spark: SparkSession, sf_dir: str, run_time: str = "2026-01-01 00:00:00") -> DataFrame:
    """Load files from an archive under an early time stamp and bring them into silver.

    The stamp lies before most cursors, so a run that looked for newer rows
    would never find them.  Per silver table: rows stamped at or before the
    old cursor, other new rows, rows stored afterwards, and the new cursor.
    """
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_bronze(wh, run_time)
    return loads.backdated_status(wh, loads.load_silver(wh))


def silver_state_as_of(spark: SparkSession, sf_dir: str, table_name: str = "silver.crm_sales_details",
                       as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """A silver table as it stood after its last load at or before a time.

    Silver is stored as of that time and again after all loads; the earlier
    state is read back through its cursor.
    """
    wh = fresh_warehouse(spark, sf_dir)
    table = table_name.removeprefix("silver.")
    for up_to in (as_of, None):
        loads.replay_silver(wh, table, up_to)
    return wh.silver_as_of(table, as_of)


def reset_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all silver tables from bronze and report which rows changed."""
    return loads.reset_silver(fresh_warehouse(spark, sf_dir))


def fact_sales_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the sales fact after a silver run; the fact rows of the order lines that the run touched."""
    return loads.refresh_touched_sales(fresh_warehouse(spark, sf_dir))


def _keys_by_id(model, entity: str) -> DataFrame:
    dim, id_col, key_col = ((model.dim_customers.df, "customer_id", "customer_key") if entity == "customer"
                            else (model.dim_products.df, "product_id", "product_key"))
    return (dim.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("business_id"))
               .agg(F.min(key_col).alias("key")))


def surrogate_key_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surrogate keys per customer and product id in the gold model of the
    first silver load against the model after an end-to-end run over the new
    files: keys are renumbered on every rebuild, so stored facts and later
    dimensions disagree for every id marked 'moved'."""
    before = initial_model(spark, sf_dir)
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_bronze(wh)
    loads.load_silver(wh)
    after = gold.build_model(loads.silver_tables(wh))
    frames = []
    for entity in ("customer", "product"):
        b = _keys_by_id(before, entity).withColumnRenamed("key", "key_before")
        a = _keys_by_id(after, entity).withColumnRenamed("key", "key_after")
        joined = b.join(a, "business_id", "full")
        change = (F.when(F.col("key_before").isNull(), F.lit("new"))
                   .when(F.col("key_after").isNull(), F.lit("gone"))
                   .when(F.col("key_before") == F.col("key_after"), F.lit("same"))
                   .otherwise(F.lit("moved")))
        frames.append(joined.select(F.lit(entity).alias("entity"), "business_id", "key_before", "key_after",
                                    change.alias("change")))
    return frames[0].unionByName(frames[1])
