"""Warehouse storage: bronze batches, silver snapshots, gold snapshots and the
control tables that commit them.

Layout below ``root``::

    bronze/load-<tag>/file=N/        the rows of each file that one bronze run read
    silver/<table>/run-<tag>/part=N/ the parts of a silver table that one run wrote
    gold/run-<tag>/<table>/          one directory per gold snapshot
    quarantine/load-<tag>/           rejected lines of a bronze run
    control/file_processing_log/     ledger rows appended by bronze loads
    control/etl_watermark/           cursor rows appended by silver loads
    control/gold_snapshots/          publish rows appended by gold refreshes

Every load writes its data into a new directory first and then appends the
control rows that name it, as one small file.  Readers only follow control
rows, so a crash between the two steps leaves an unreferenced directory that
no reader sees, and the retry simply writes a new one.  Nothing is ever
overwritten or deleted.

A silver table is divided into parts by a hash of its key.  Its cursor row
lists the folder of every part, so a run writes only the parts that hold keys
of its delta and goes on using the others where they are.  The row also lists
the bronze batches that the run consumed; a run reads the batches that no
earlier one lists, whatever time they are stamped with.  The seed tables (the bronze tables and control
tables that existed before this warehouse) are read in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import cleanse as C
from strata.operators.relational import latest_per_key
from strata.plans.gold import GOLD_DDL
from strata.plans.silver import NEVER_LOADED, SILVER_DDL, UPSERT_SPECS, rows_after
from strata.sources.feeds import FEEDS_BY_TABLE
from strata.sources.tables import TableSet

LEDGER_COLUMNS = ["log_id", "source_system", "table_name", "file_name", "status", "started_at",
                  "completed_at", "rows_loaded", "error_message"]
LEDGER_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("source_system", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()), T.StructField("batch_path", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])
WATERMARK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("last_loaded_timestamp", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("parts", T.ArrayType(T.StringType())),
    T.StructField("batches", T.ArrayType(T.StringType())), T.StructField("seq", T.LongType()),
])
COMPRESSION = "zstd"  # of stored tables: they are written once and read often, and take less space than with Spark's default
SILVER_PARTS = 16  # parts of a silver table, unless the warehouse is opened with another number
GOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("snapshot_path", T.StringType()),
    T.StructField("published", T.BooleanType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("silver_seq", T.LongType()),
])


def part_of(table: str, parts: int) -> Column:
    """The part of a silver table that a row belongs to, by its key."""
    return F.pmod(F.xxhash64(*UPSERT_SPECS[table].keys), F.lit(parts)).cast("int")


def new_tag() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """A warehouse root plus the seed tables it started from.

    The control tables are small (one row per file, load or snapshot), so
    their current state is collected once and kept until this object appends
    to them again.
    """

    spark: SparkSession
    root: str
    seed: TableSet
    silver_parts: int = SILVER_PARTS
    _control: dict = field(default_factory=dict, repr=False)

    # ------------------------------------------------------------ helpers
    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path("control", name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(self.path("control", name))
        self._control.clear()

    def _batches_by_table(self) -> dict[str, list[tuple]]:
        """(folder, load time) of the committed batches of every bronze table."""
        if "batches" not in self._control:
            rows = (self.appended_ledger().where(F.col("batch_path").isNotNull())
                    .select("table_name", "batch_path", "ingestion_timestamp").distinct().collect())
            found: dict[str, list[tuple]] = {}
            for r in rows:
                found.setdefault(r["table_name"], []).append((r["batch_path"], r["ingestion_timestamp"]))
            self._control["batches"] = {k: sorted(v) for k, v in found.items()}
        return self._control["batches"]

    def _runs(self) -> dict[str, list]:
        """Cursor rows appended here for every silver table, oldest first."""
        if "runs" not in self._control:
            found: dict[str, list] = {}
            for r in sorted(self.appended_watermarks().collect(), key=lambda r: r["seq"]):
                found.setdefault(r["table_name"], []).append(r)
            self._control["runs"] = found
        return self._control["runs"]

    # ------------------------------------------------------------- ledger
    def appended_ledger(self) -> DataFrame:
        return self._read_appended("file_processing_log", LEDGER_SCHEMA)

    def ledger(self) -> DataFrame:
        """Every ledger row: the seed ledger plus rows appended here."""
        seed = self.seed["file_processing_log"].select(*LEDGER_COLUMNS)
        return seed.unionByName(self.appended_ledger().select(*LEDGER_COLUMNS))

    def next_log_id(self) -> int:
        top = self.ledger().agg(F.max("log_id")).first()[0]
        return (top or 0) + 1

    def record_files(self, rows: list[tuple], ingestion_timestamp: str) -> None:
        """Append numbered ledger rows, each naming the batch that holds its file."""
        df = self.spark.createDataFrame(rows, "log_id long, source_system string, table_name string, "
                                              "file_name string, status string, started_at timestamp_ntz, "
                                              "completed_at timestamp_ntz, rows_loaded long, "
                                              "error_message string, batch_path string")
        df = df.withColumn("ingestion_timestamp", C.timestamp_ntz(ingestion_timestamp))
        self._append("file_processing_log", df.select(*LEDGER_SCHEMA.fieldNames()))

    # ------------------------------------------------------------- bronze
    def batch_paths(self, table: str, up_to: str | None = None) -> list[str]:
        """Folders of the committed batches of a table, those loaded after ``up_to`` left out."""
        last = dt.datetime.max if up_to is None else dt.datetime.fromisoformat(up_to)
        return [path for path, at in self._batches_by_table().get(f"bronze.{table}", []) if at <= last]

    def bronze_batches(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(FEEDS_BY_TABLE[table].bronze_schema).parquet(*paths)

    def seed_bronze(self, table: str) -> DataFrame:
        """The bronze rows that were there before this warehouse."""
        return self.seed[table].select(*FEEDS_BY_TABLE[table].bronze_schema.fieldNames())

    def bronze(self, table: str) -> DataFrame:
        """The seed bronze table plus every committed batch."""
        paths = self.batch_paths(table)
        rows = self.seed_bronze(table)
        return rows.unionByName(self.bronze_batches(table, paths)) if paths else rows

    def all_batches(self, table: str) -> list[str]:
        """What a run that reads all of bronze consumes: the seed table and every batch."""
        return [self.seed.path(table), *self.batch_paths(table)]

    def pending(self, table: str) -> tuple[DataFrame | None, list[str]]:
        """The bronze rows that silver has not consumed, and the batches they lie in.

        No other batch is opened.  Of the seed table, silver has consumed the
        rows up to the cursor it came with.
        """
        used = self.consumed(table)
        new = [path for path in self.batch_paths(table) if path not in used]
        rows = self.bronze_batches(table, new) if new else None
        if self.seed.path(table) not in used:
            after = C.timestamp_ntz(self.watermark_of(table)[0] or NEVER_LOADED)
            late = rows_after(self.seed_bronze(table), after)
            rows, new = late if rows is None else late.unionByName(rows), [self.seed.path(table), *new]
        return rows, new

    def write_batch(self, rows: DataFrame, tag: str) -> str:
        """Store parsed rows by the number of their ``file``; bronze reads the folders that the ledger names."""
        target = self.path("bronze", f"load-{tag}")
        rows.write.mode("errorifexists").partitionBy("file").parquet(target, compression=COMPRESSION)
        return target

    def write_quarantine(self, rows: DataFrame, tag: str) -> str:
        target = self.path("quarantine", f"load-{tag}")
        rows.write.mode("errorifexists").parquet(target)
        return target

    def quarantine(self) -> DataFrame:
        schema = "file_name string, line_number long, table_name string, reason string, line string"
        try:
            return self.spark.read.schema(schema).parquet(self.path("quarantine", "*"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------- silver
    def appended_watermarks(self) -> DataFrame:
        return self._read_appended("etl_watermark", WATERMARK_SCHEMA)

    def watermarks(self) -> DataFrame:
        """The current cursor per silver table; rows appended here win over the seed."""
        seed = self.seed["etl_watermark"].select("table_name", "last_loaded_timestamp", "updated_at", F.lit(0).cast("long").alias("seq"))
        every = seed.unionByName(self.appended_watermarks().select(*seed.columns))
        return latest_per_key(every, ["table_name"], [F.col("seq").desc()])

    def watermark_of(self, table: str) -> tuple[str | None, list[str] | None]:
        """The cursor of a silver table and the folders of its parts, if it is stored here."""
        run = self.newest_run(table)
        if run is not None:
            return run["last_loaded_timestamp"].isoformat(sep=" "), run["parts"]
        if "seed" not in self._control:
            self._control["seed"] = {r["table_name"]: r["last_loaded_timestamp"] for r in self.seed["etl_watermark"].collect()}
        found = self._control["seed"].get(f"silver.{table}")
        return (found.isoformat(sep=" ") if found is not None else None), None

    def newest_run(self, table: str):
        """The cursor row of the last run that stored a silver table here."""
        return self._runs().get(f"silver.{table}", [None])[-1]

    def consumed(self, table: str) -> set[str]:
        """The bronze batches that the stored silver table holds."""
        return {path for run in self._runs().get(f"silver.{table}", []) for path in run["batches"]}

    def next_seq(self, frame: DataFrame) -> int:
        top = frame.agg(F.max("seq")).first()[0]
        return (top or 0) + 1

    def part_count(self, table: str) -> int:
        """How many parts a silver table has; products stay in one, because their versions end where others begin."""
        run = self.newest_run(table)
        return len(run["parts"]) if run is not None else 1 if table == "crm_prd_info" else self.silver_parts

    def touched_parts(self, table: str, delta: DataFrame) -> list[int]:
        """The parts that hold the keys of some silver rows."""
        return sorted(r[0] for r in delta.select(part_of(table, self.part_count(table))).distinct().collect())

    def write_silver(self, table: str, rows: DataFrame, tag: str, shuffled: bool = False) -> dict[int, str]:
        """Store rows by part; the folder of each part that has any.

        Rows that were just ``shuffled`` as a whole, or read from large files,
        lie in tasks of even size and are written from there, each task to its
        own file of every part.
        """
        target = self.path("silver", table, f"run-{tag}")
        dealt = rows.withColumn("part", part_of(table, self.part_count(table)))
        if not shuffled:  # adaptive execution splits large parts over tasks and joins small ones
            dealt = dealt.hint("rebalance", "part")
        dealt.write.mode("errorifexists").partitionBy("part").parquet(target, compression=COMPRESSION)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(target)
        names = [f.getPath().getName() for f in folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)]
        return {int(name.removeprefix("part=")): f"{target}/{name}" for name in names if name.startswith("part=")}

    def commit_silver(self, table: str, rows: DataFrame, last_loaded: str, updated_at: str, tag: str,
                      batches: list[str], only_parts: list[int] | None = None, shuffled: bool = False) -> DataFrame:
        """Write a silver table, or ``only_parts`` of it, then advance its cursor; the stored table.

        ``batches`` are the bronze batches that the rows newly hold;
        ``shuffled`` is that of ``write_silver``.
        """
        written = self.write_silver(table, rows, tag, shuffled)
        before = self.newest_run(table)
        kept = before["parts"] if only_parts is not None else [None] * self.part_count(table)
        parts = [written.get(i) if only_parts is None or i in only_parts else path for i, path in enumerate(kept)]
        seq = self.silver_seq() + 1
        mark = self.spark.createDataFrame(
            [(f"silver.{table}", last_loaded, updated_at, parts, batches, seq)],
            "table_name string, last_loaded_timestamp string, updated_at string, parts array<string>, batches array<string>, seq long")
        self._append("etl_watermark", mark.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("last_loaded_timestamp", "updated_at")}))
        return self.silver_snapshot(parts, table)

    def silver_snapshot(self, parts: list[str | None], table: str) -> DataFrame:
        """A silver table from the folders of its parts; a part without rows has none."""
        stored = [path for path in parts if path]
        if not stored:
            return self.spark.createDataFrame([], SILVER_DDL[table])
        return self.spark.read.schema(SILVER_DDL[table]).parquet(*stored)

    def silver_as_of(self, table: str, as_of: str) -> DataFrame:
        """The stored state of a table after its last load at or before a time; no rows if there was none."""
        runs = [r for r in self._runs().get(f"silver.{table}", []) if r["last_loaded_timestamp"] <= dt.datetime.fromisoformat(as_of)]
        return self.silver_snapshot(max(runs, key=lambda r: (r["last_loaded_timestamp"], r["seq"]))["parts"] if runs else [], table)

    # --------------------------------------------------------------- gold
    def gold_snapshots(self) -> DataFrame:
        return self._read_appended("gold_snapshots", GOLD_SCHEMA)

    def write_gold(self, tables: dict[str, DataFrame], tag: str) -> str:
        target = self.path("gold", f"run-{tag}")
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{target}/{name}", compression=COMPRESSION)
        return target

    def silver_seq(self) -> int:
        """Number of the newest silver commit; 0 if this warehouse has none."""
        return max((runs[-1]["seq"] for runs in self._runs().values()), default=0)

    def gold_is_current(self) -> bool:
        """Whether the newest gold snapshot was built from the newest silver commit."""
        row = self.gold_snapshots().orderBy(F.col("seq").desc()).select("silver_seq").first()
        return row is not None and row[0] == self.silver_seq()

    def publish_gold(self, snapshot_path: str, published: bool, at: str, silver_seq: int) -> None:
        seq = self.next_seq(self.gold_snapshots())
        row = self.spark.createDataFrame([(seq, snapshot_path, published, at, silver_seq)],
                                         "seq long, snapshot_path string, published boolean, at string, silver_seq long")
        self._append("gold_snapshots", row.select("seq", "snapshot_path", "published",
                                                  F.col("at").cast("timestamp_ntz").alias("published_at"), "silver_seq"))

    def latest_gold(self) -> str | None:
        """The newest stored gold snapshot, published or not."""
        row = self.gold_snapshots().orderBy(F.col("seq").desc()).select("snapshot_path").first()
        return row[0] if row else None

    def current_gold(self) -> str | None:
        row = (self.gold_snapshots().where(F.col("published"))
               .orderBy(F.col("seq").desc()).select("snapshot_path").first())
        return row[0] if row else None

    def gold_table(self, name: str) -> DataFrame:
        current = self.current_gold()
        if current is None:
            raise LookupError("no gold snapshot has been published")
        return self.read_gold(current, name)

    def read_gold(self, snapshot: str, name: str) -> DataFrame:
        return self.spark.read.schema(GOLD_DDL[name]).parquet(f"{snapshot}/{name}")


def open_warehouse(spark: SparkSession, root: str, seed_dir: str, silver_parts: int = SILVER_PARTS) -> Warehouse:
    """A warehouse below ``root``.  Take so many ``silver_parts`` that one holds a few gigabytes of the largest table."""
    return Warehouse(spark, root, TableSet(spark, seed_dir), silver_parts)

def register_views(wh: Warehouse, opts=None) -> list[str]:
    """Publish every table of the warehouse as a temporary view.

    Bronze views are named after their tables (``crm_cust_info``), silver
    views get a ``silver_`` prefix, gold views keep their names
    (``dim_customers``, ``dim_products``, ``fact_sales``) and read the
    newest published snapshot; the ledger and the cursors are
    ``file_processing_log`` and ``etl_watermark``.  Views are lazy, so a
    query over them is planned against the current files.
    """
    from strata.plans import loads, silver

    opts = opts or silver.LoadOptions()
    names = []
    for table in FEEDS_BY_TABLE:
        wh.bronze(table).createOrReplaceTempView(table)
        loads.current_silver(wh, table, opts).createOrReplaceTempView(f"silver_{table}")
        names += [table, f"silver_{table}"]
    wh.ledger().createOrReplaceTempView("file_processing_log")
    wh.watermarks().drop("seq").createOrReplaceTempView("etl_watermark")
    names += ["file_processing_log", "etl_watermark"]
    if wh.current_gold() is not None:
        for name in GOLD_DDL:
            wh.gold_table(name).createOrReplaceTempView(name)
            names.append(name)
    return names
