"""Bronze, silver and gold runs against a ``Warehouse``.

* ``load_bronze``: parse every new landed file of every feed in one pass and
  store its rows in a folder of its own, reject files with any bad line, then
  append the ledger rows that commit the folders of the others.
* ``load_silver``: per table, upsert the rows of the bronze batches that
  silver has not consumed yet into the parts that hold their keys, then append
  the cursor row that names the parts and the batches.  An empty delta writes
  nothing.
* ``refresh_gold``: build the star schema once from the current silver
  tables, store it as one snapshot and publish it only if the fact grain is
  unique.

A failure raises after leaving every committed table as it was, so a retry
ends exactly like an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import gold, silver
from strata.plans.warehouse import Warehouse, new_tag
from strata.operators.quality import union_all
from strata.operators.relational import Numbered, dealt
from strata.sources import files, landing
from strata.sources.feeds import FEEDS, Feed

log = logging.getLogger(__name__)

LOAD_RESULT_COLUMNS = ["log_id", "source_system", "table_name", "file_name", "status", "rows_loaded"]


class InjectedFailure(RuntimeError):
    """Raised on purpose to stop a run at a chosen step."""


@dataclass
class BronzeRun:
    tag: str
    log_ids: list[int] = field(default_factory=list)
    rejected: list[tuple[str, str]] = field(default_factory=list)
    batches: dict[str, list[str]] = field(default_factory=dict)  # folders of the accepted files by table


def _ts(value: str) -> dt.datetime:
    return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")


def load_bronze(wh: Warehouse, run_time: str = silver.DEFAULT_RUN_TIME, feeds: tuple[Feed, ...] = FEEDS,
                fail_before_ledger: str | None = None, landed: DataFrame | None = None,
                read_lines: Callable[[list[str]], DataFrame] | None = None) -> BronzeRun:
    """Load every new landed file of ``feeds`` once.

    The lines of all files are read and parsed once and stored by file; good
    and bad lines are counted from there.  The bad lines of rejected files go
    to the quarantine (again only if their text in a file sent anew differs),
    and a single ledger append commits all accepted files, empty ones
    included.  ``landed`` restricts the run to some listing rows (by default
    the seed listing), and ``read_lines`` reads the lines of the given file
    paths (by default from the seed line table); pass
    ``sources.files.list_landing`` and ``sources.files.read_lines`` to load a
    folder of real files.  ``fail_before_ledger`` names a bronze table
    for which the run stops, before any ledger row, to exercise recovery.  ``run_time`` may lie before earlier loads, as for files from an
    archive; only if a load has that very time is the run stamped a second or
    more later.
    """
    run = BronzeRun(new_tag())
    spark = wh.spark
    taken = {r[0] for r in wh.appended_ledger().select("ingestion_timestamp").distinct().collect()}  # one per load
    while _ts(run_time) in taken:
        run_time = (_ts(run_time) + dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    landed = wh.seed["landed_files"] if landed is None else landed
    listing = landing.candidate_files(landed, wh.ledger(), feeds).collect()  # one row per new file
    if not listing:
        return run
    lines = wh.seed["feed_lines"] if read_lines is None else read_lines([r["file_path"] for r in listing])
    files_df = spark.createDataFrame([(i, r["file_name"], r["table_name"]) for i, r in enumerate(listing)],
                                     "file int, file_name string, table_name string")
    started = time.time()
    parsed = landing.parse_files(lines, files_df, len(listing), feeds).drop("table_name").withColumnRenamed("file_name", "file_source")
    target = wh.write_batch(parsed.withColumn("ingestion_timestamp", C.timestamp_ntz(run_time)), run.tag)
    stored = spark.read.schema("file int, file_source string, line_number long, line string, reason string").parquet(target)
    counts = {r["file"]: r for r in stored.groupBy("file").agg(F.count("*").alias("lines"), F.count("reason").alias("bad")).collect()}
    if fail_before_ledger in {f.table for f in feeds}:
        raise InjectedFailure(f"stopped before the ledger rows of {fail_before_ledger}")

    completed = _ts(run_time) + dt.timedelta(seconds=time.time() - started)
    next_id = wh.next_log_id()
    ledger_rows = []
    order = {f.bronze_table_name: i for i, f in enumerate(feeds)}
    for i, r in sorted(enumerate(listing), key=lambda x: (order[x[1]["table_name"]], x[1]["file_name"])):
        table, rows = r["table_name"], counts[i]["lines"] if i in counts else 0
        if i in counts and counts[i]["bad"]:
            run.rejected.append((table, r["file_name"]))
            log.warning("rejected %s of %s", r["file_name"], table)
            continue
        folder = f"{target}/file={i}" if rows else None
        if folder:
            run.batches.setdefault(table.removeprefix("bronze."), []).append(folder)
        run.log_ids.append(next_id + len(ledger_rows))
        ledger_rows.append((run.log_ids[-1], r["source_system"], table, r["file_name"], landing.SUCCESS, _ts(run_time), completed, rows, None, folder))
    if run.rejected:
        known = wh.quarantine().select("file_name", "line_number", "line")
        bad = (stored.where("reason is not null").join(F.broadcast(files_df), "file")
               .select("file_name", "line_number", "table_name", "reason", "line"))
        fresh = bad.join(known, ["file_name", "line_number", "line"], "left_anti")
        if not fresh.isEmpty():
            wh.write_quarantine(fresh, run.tag)
    if ledger_rows:
        wh.record_files(ledger_rows, run_time)
    return run


def load_folder(wh: Warehouse, landing_dir: str, run_time: str = silver.DEFAULT_RUN_TIME) -> DataFrame:
    """Load the new files of a landing folder, one subfolder per source system, and report every feed file in it.

    ``outcome`` is ``skipped`` for files loaded before, ``rejected`` for
    files with a bad line, else ``loaded``.
    """
    spark = wh.spark
    landed = files.list_landing(spark, landing_dir)
    listed = landing.candidate_files(landed, wh.ledger().limit(0))
    run = load_bronze(wh, run_time, landed=landed, read_lines=lambda paths: files.read_lines(spark, paths))
    rejected = spark.createDataFrame(run.rejected, "table_name string, file_name string").withColumn("rejected", F.lit(True))
    names = ["table_name", "file_name"]
    joined = listed.join(ledger_rows_of(wh, run).select(*names, "rows_loaded"), names, "left").join(rejected, names, "left")
    outcome = (F.when(F.col("rejected"), F.lit("rejected")).when(F.col("rows_loaded").isNotNull(), F.lit("loaded"))
               .otherwise(F.lit("skipped")))
    return joined.select("source_system", *names, outcome.alias("outcome"), "rows_loaded")


def ledger_rows_of(wh: Warehouse, run: BronzeRun) -> DataFrame:
    appended = wh.appended_ledger()
    # one run numbers its rows without gaps
    mine = F.col("log_id").between(run.log_ids[0], run.log_ids[-1]) if run.log_ids else F.lit(False)
    return appended.where(mine).select(*LOAD_RESULT_COLUMNS)


# ------------------------------------------------------------------ silver

def current_silver(wh: Warehouse, table: str, opts: silver.LoadOptions) -> DataFrame:
    """The stored table, or the state that the seed rows up to the cursor imply."""
    watermark, parts = wh.watermark_of(table)
    if parts is not None:
        return wh.silver_snapshot(parts, table)
    wm = C.timestamp_ntz(watermark or silver.NEVER_LOADED)
    return silver.INITIAL_LOADS[table](silver.rows_up_to(wh.seed_bronze(table), wm), opts)


@dataclass
class SilverResult:
    """What a run did to a table.  ``backdated_rows`` of the delta were stamped at or before the old cursor."""

    table_name: str
    last_loaded_timestamp: str | None
    delta_rows: int
    backdated_rows: int = 0


def load_silver_table(wh: Warehouse, table: str, opts: silver.LoadOptions = silver.LoadOptions(),
                      fail_before_watermark: bool = False) -> SilverResult:
    """Upsert every bronze row that silver has not consumed, whatever its time, into the parts that hold its key."""
    watermark, stored = wh.watermark_of(table)
    wm = watermark or silver.NEVER_LOADED
    delta, batches = wh.pending(table)
    if delta is None:
        return SilverResult(f"silver.{table}", wm, 0)
    late = F.count_if(F.col("ingestion_timestamp") <= C.timestamp_ntz(wm))
    summary = delta.agg(F.count(F.lit(1)).alias("n"), F.max("ingestion_timestamp").alias("newest"), late.alias("late")).first()
    if summary["n"] == 0:
        return SilverResult(f"silver.{table}", wm, 0)
    touched = None
    if stored is None:
        target = current_silver(wh, table, opts)
    else:
        touched = wh.touched_parts(table, silver.reduced_delta(table, delta, opts))
        target = wh.silver_snapshot([stored[i] for i in touched], table)
    # The bronze row count bounds the reduced delta, which is all the merge
    # strategy needs to know.
    result = silver.upsert_delta(table, target, delta, opts, delta_rows=summary["n"])
    newest = max(summary["newest"].isoformat(sep=" "), wm)
    if fail_before_watermark:
        wh.write_silver(table, result, new_tag(), shuffled=True)
        raise InjectedFailure(f"stopped before the watermark of {table}")
    # the target's rows lie in tasks of even size, by its files or by the shuffle of a large merge
    wh.commit_silver(table, result, newest, opts.run_time, new_tag(), batches, touched, shuffled=True)
    return SilverResult(f"silver.{table}", newest, summary["n"], summary["late"])


def load_silver_initial(wh: Warehouse, table: str, opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """First silver load: every bronze row as one delta into an empty table."""
    bronze = wh.bronze(table)
    newest = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    result = silver.INITIAL_LOADS[table](bronze, opts)
    return wh.commit_silver(table, result, newest.isoformat(sep=" ") if newest else silver.NEVER_LOADED,
                            opts.run_time, new_tag(), wh.all_batches(table))


def reset_silver_table(wh: Warehouse, table: str, opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Rebuild one silver table from all its bronze rows, as if it had never been loaded.

    The cursor moves to the new snapshot and to the newest bronze load, so the
    next run goes on from there; earlier snapshots stay on disk.
    """
    return load_silver_initial(wh, table, opts)


def reset_silver(wh: Warehouse, tables: Sequence[str] = tuple(f.table for f in FEEDS),
                 opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Rebuild silver tables from all of bronze and report what changed.

    A table and its cursor change together, once the rebuilt table is stored;
    a rebuild that fails leaves both as they were.  Rows are compared with
    their repeats and without the load stamp.
    """
    reports = []
    for table in tables:
        before = current_silver(wh, table, opts)
        after = reset_silver_table(wh, table, opts)
        cols = [c for c in after.columns if c != "dwh_create_date"]
        both = before.select(*cols, F.lit(-1).alias("_side")).unionByName(after.select(*cols, F.lit(1).alias("_side")))
        # dealt before they are grouped: hardly any two rows of a file are equal, so a task that reads one would group it in vain, all in memory
        both = dealt(both.repartition(*cols), 2 * wh.bronze(table).count(), cols)
        rows = both.groupBy(*cols).agg(F.count_if(F.col("_side") < 0).alias("before"), F.count_if(F.col("_side") > 0).alias("after"))
        total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
        reports.append(rows.agg(total(F.col("before")).alias("rows_before"), total(F.col("after")).alias("rows_after"),
                                total(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed_rows"),
                                total(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added_rows"))
                       .select(F.lit(f"silver.{table}").alias("table_name"), "*",
                               C.timestamp_ntz(wh.watermark_of(table)[0]).alias("last_loaded_timestamp")))
    return union_all(reports)


def replay_silver(wh: Warehouse, table: str, up_to: str | None = None,
                  opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Store the silver table that one run per bronze load, up to a time, leaves; its cursor is the last of these loads."""
    bronze, batches = wh.bronze(table), wh.all_batches(table)
    if up_to is not None:
        bronze, batches = silver.rows_up_to(bronze, C.timestamp_ntz(up_to)), wh.batch_paths(table, up_to)
    newest = bronze.agg(F.max("ingestion_timestamp")).first()[0]
    rows = silver.replayed_state(table, bronze, opts)
    return wh.commit_silver(table, rows, newest.isoformat(sep=" ") if newest else silver.NEVER_LOADED, opts.run_time, new_tag(), batches,
                            shuffled=True)


def load_silver(wh: Warehouse, opts: silver.LoadOptions = silver.LoadOptions(),
                tables: tuple[str, ...] = tuple(f.table for f in FEEDS),
                fail_table: str | None = None) -> list[SilverResult]:
    results = []
    for table in tables:
        results.append(load_silver_table(wh, table, opts, fail_before_watermark=(table == fail_table)))
    return results


def backdated_status(wh: Warehouse, results: list[SilverResult], opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Per table of a silver run: delta rows before and after the old cursor, rows stored now, and the new cursor."""
    rows = [(r.table_name, r.backdated_rows, r.delta_rows - r.backdated_rows,
             current_silver(wh, r.table_name.removeprefix("silver."), opts).count(), r.last_loaded_timestamp) for r in results]
    df = wh.spark.createDataFrame(rows, "table_name string, backdated_rows long, newer_rows long, stored_rows long, last_loaded_timestamp string")
    return df.withColumn("last_loaded_timestamp", F.col("last_loaded_timestamp").cast("timestamp_ntz"))


def silver_status(wh: Warehouse, results: list[SilverResult]) -> DataFrame:
    rows = [(r.table_name, r.last_loaded_timestamp, r.delta_rows) for r in results]
    df = wh.spark.createDataFrame(rows, "table_name string, last_loaded_timestamp string, delta_rows long")
    return df.select("table_name", F.col("last_loaded_timestamp").cast("timestamp_ntz"), "delta_rows")


def silver_tables(wh: Warehouse, opts: silver.LoadOptions = silver.LoadOptions()) -> gold.SilverTables:
    def get(table: str) -> DataFrame:
        return current_silver(wh, table, opts)
    return gold.SilverTables(customers=get("crm_cust_info"), products=get("crm_prd_info"),
                             sales=get("crm_sales_details"), demographics=get("erp_cust_az12"),
                             locations=get("erp_loc_a101"), categories=get("erp_px_cat_g1v2"))


# -------------------------------------------------------------------- gold

def fact_grain_is_unique(fact: DataFrame) -> bool:
    dup = (fact.where(F.col("product_key").isNotNull())
               .groupBy("order_number", "product_key").count().where(F.col("count") > 1))
    return dup.limit(1).count() == 0


@dataclass
class GoldRefresh:
    snapshot: str
    published: bool
    counts: DataFrame

    def table(self, spark, name: str) -> DataFrame:
        return spark.read.schema(gold.GOLD_DDL[name]).parquet(f"{self.snapshot}/{name}")


def refresh_gold(wh: Warehouse, tables: gold.SilverTables, at: str = silver.DEFAULT_RUN_TIME,
                 fail_before_publish: bool = False) -> GoldRefresh:
    """Store the three gold tables as one snapshot; publish only a unique fact grain.

    Readers keep the previous published snapshot when the check fails.
    """
    silver_seq = wh.silver_seq()
    model = gold.build_model(tables)
    snapshot = wh.write_gold(model.tables(), new_tag())
    stored = {name: wh.read_gold(snapshot, name) for name in ("dim_customers", "dim_products", "fact_sales")}
    published = fact_grain_is_unique(stored["fact_sales"])
    if fail_before_publish:
        raise InjectedFailure("stopped before publishing the gold snapshot")
    wh.publish_gold(snapshot, published, at, silver_seq)
    counts = [(name, df.count(), published) for name, df in stored.items()]
    return GoldRefresh(snapshot, published,
                       wh.spark.createDataFrame(counts, "table_name string, row_count long, published boolean"))


def refresh_touched_sales(wh: Warehouse, opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Run silver, refresh gold, and return the fact rows of the order lines that the run touched.

    The whole fact is stored, since new dimension rows can change lines that
    the run did not touch.  Touched lines are known by the run's stamp, so
    the sales table is first stored with the stamp of its own last load.
    """
    table = "crm_sales_details"
    watermark, parts = wh.watermark_of(table)
    if parts is None:
        loaded = watermark or silver.NEVER_LOADED
        earlier = silver.LoadOptions(run_time=loaded, as_of=opts.as_of)
        wh.commit_silver(table, current_silver(wh, table, earlier), loaded, loaded, new_tag(), [], shuffled=True)
    load_silver(wh, opts)
    refreshed = refresh_gold(wh, silver_tables(wh, opts), opts.run_time)
    rows = {r["table_name"]: r["row_count"] for r in refreshed.counts.collect()}
    products, customers = (Numbered(refreshed.table(wh.spark, name), rows[name]) for name in ("dim_products", "dim_customers"))
    touched = current_silver(wh, table, opts).where(F.col("dwh_create_date") == opts.stamp)
    return gold.fact_sales(touched, products, customers)


def run_warehouse(wh: Warehouse, opts: silver.LoadOptions = silver.LoadOptions()) -> DataFrame:
    """Bronze, then silver, then gold; gold only after all six silver tables succeed.

    When the newest gold snapshot was built from the current silver tables,
    nothing is rebuilt and the stored fact is returned, so a rerun with
    nothing new leaves every table as it was.  A run that stopped between
    silver and gold is made up for by the next one.
    """
    load_bronze(wh, opts.run_time)
    load_silver(wh, opts)
    if wh.gold_is_current():
        return wh.read_gold(wh.latest_gold(), "fact_sales")
    return refresh_gold(wh, silver_tables(wh, opts), opts.run_time).table(wh.spark, "fact_sales")

