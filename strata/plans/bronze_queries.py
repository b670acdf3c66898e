"""Bronze ingestion jobs and ledger reports.

Jobs that load data run against a fresh warehouse in the session's shared
checkpoint folder, seeded with the bronze and control tables of ``sf_dir``;
they return what they stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import union_all
from strata.plans import loads
from strata.plans.warehouse import Warehouse, open_warehouse
from strata.session import scratch_path
from strata.sources import feeds as FD
from strata.sources import landing
from strata.sources.tables import TableSet


def fresh_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    return open_warehouse(spark, scratch_path(spark, "warehouse"), sf_dir)


def new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed files of a feed that have no successful ledger row yet."""
    t = TableSet(spark, sf_dir)
    return landing.candidate_files(t["landed_files"], t["file_processing_log"])


def file_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per candidate file: data lines, bad lines and the rows a load would store."""
    t = TableSet(spark, sf_dir)
    files = landing.candidate_files(t["landed_files"], t["file_processing_log"]).select("file_name", "table_name")
    return landing.file_stats(landing.parse_files(t["feed_lines"], files, files.count(), FD.FEEDS), files)


def rejected_feed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bronze load and return its quarantine: every bad line with the
    first rule it breaks."""
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_bronze(wh)
    return wh.quarantine()


def load_bronze_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all new files of the six feeds; return the ledger rows written."""
    wh = fresh_warehouse(spark, sf_dir)
    run = loads.load_bronze(wh)
    return loads.ledger_rows_of(wh, run)


def rerun_bronze_noop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load twice in a row; return the ledger rows of the second run (none)."""
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_bronze(wh)
    before = {f.table: wh.bronze(f.table).count() for f in FD.FEEDS}
    second = loads.load_bronze(wh)
    after = {f.table: wh.bronze(f.table).count() for f in FD.FEEDS}
    if before != after:
        raise AssertionError(f"the second bronze run changed bronze: {before} -> {after}")
    return loads.ledger_rows_of(wh, second)


def ingest_feed(spark: SparkSession, sf_dir: str, feed: FD.Feed) -> DataFrame:
    """Load the new files of one feed; return the bronze rows appended."""
    wh = fresh_warehouse(spark, sf_dir)
    run = loads.load_bronze(wh, feeds=(feed,))
    stored = run.batches.get(feed.table)
    return wh.bronze_batches(feed.table, stored) if stored else spark.createDataFrame([], feed.bronze_schema)


def ingest_cust_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.CUSTOMERS)


def ingest_prd_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.PRODUCTS)


def ingest_sales_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.SALES)


def ingest_cust_az12(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.DEMOGRAPHICS)


def ingest_loc_a101(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.LOCATIONS)


def ingest_px_cat_g1v2(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_feed(spark, sf_dir, FD.CATEGORIES)


def bronze_batch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per loaded file in bronze reconciled against the ledger."""
    t = TableSet(spark, sf_dir)
    per_file = union_all([
        t[f.table].groupBy("file_source").agg(F.count(F.lit(1)).alias("bronze_rows"),
                                              F.max("ingestion_timestamp").alias("ingestion_timestamp"))
                  .select(F.lit(f.bronze_table_name).alias("table_name"),
                          F.col("file_source").alias("file_name"), "ingestion_timestamp", "bronze_rows")
        for f in FD.FEEDS])
    ledger = (t["file_processing_log"].where(F.col("status") == landing.SUCCESS)
              .groupBy("table_name", "file_name")
              .agg(F.max("rows_loaded").alias("ledger_rows"))
              .withColumn("in_ledger", F.lit(True)))
    joined = per_file.join(ledger, ["table_name", "file_name"], "full")
    return joined.select(
        "table_name", "file_name", "ingestion_timestamp",
        F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
        F.col("ledger_rows").cast("long").alias("ledger_rows"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        (F.coalesce("bronze_rows", F.lit(0)) == F.col("ledger_rows")).alias("matches"))


def load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The file ledger, newest first, with each load's duration in seconds."""
    ledger = TableSet(spark, sf_dir)["file_processing_log"]
    # Wall-clock difference of the two NTZ stamps, whatever the session time zone.
    duration = F.timestamp_diff("MICROSECOND", "started_at", "completed_at") / F.lit(1_000_000.0)
    return (ledger.withColumn("duration_seconds", duration.cast("double"))
                  .orderBy(F.col("started_at").desc_nulls_last(), F.col("log_id").desc_nulls_last()))


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bronze load and summarize its quarantine: per bronze table and
    first failing rule, the rejected files and bad lines."""
    wh = fresh_warehouse(spark, sf_dir)
    loads.load_bronze(wh)
    return wh.quarantine().groupBy("table_name", "reason").agg(
        F.count_distinct("file_name").alias("rejected_files"),
        F.count(F.lit(1)).alias("bad_lines"))
