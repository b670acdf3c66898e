"""Streaming silver: apply every bronze load as an upsert as soon as it lands.

The stream reads the ledger rows that commit bronze runs.  They name the
folders of a load's files, which are read together, however many there are,
upserted into the current snapshot with the table's incremental rule and
committed with a cursor row that lists the batch.  A listed batch is not
applied again, so a replayed micro-batch after a restart writes nothing.  The stream starts
from an empty table and ignores cursors it did not write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import silver
from strata.plans.warehouse import LEDGER_SCHEMA, Warehouse, new_tag


def committed_loads(wh: Warehouse, runs_per_batch: int = 1) -> DataFrame:
    """A stream over the ledger rows that commit bronze runs, one file per run."""
    return (wh.spark.readStream.schema(LEDGER_SCHEMA)
                    .option("maxFilesPerTrigger", runs_per_batch)
                    .parquet(wh.path("control", "file_processing_log")))


def apply_loads(wh: Warehouse, table: str, ledger_rows: DataFrame, epoch_id: int,
                opts: silver.LoadOptions = silver.LoadOptions()) -> int:
    """Upsert each load that the ledger rows name, oldest first; returns loads applied."""
    named = (ledger_rows.where((F.col("table_name") == f"bronze.{table}") & F.col("batch_path").isNotNull())
             .groupBy("ingestion_timestamp").agg(F.collect_set("batch_path").alias("paths")).orderBy("ingestion_timestamp").collect())
    applied = 0
    for at, paths in named:  # one row per load, with the folders of its files
        new = sorted(set(paths) - wh.consumed(table))
        if not new:
            continue
        state = silver.upsert_delta(table, current(wh, table), wh.bronze_batches(table, new), opts)
        cursor = max(at.isoformat(sep=" "), wh.watermark_of(table)[0] if wh.newest_run(table) else "")
        wh.commit_silver(table, state, cursor, opts.run_time, f"stream-{epoch_id}-{new_tag()}", new)
        applied += 1
    return applied


def stream_silver(wh: Warehouse, table: str, stream: DataFrame, checkpoint: str,
                  opts: silver.LoadOptions = silver.LoadOptions(), available_now: bool = True) -> StreamingQuery:
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_loads(wh, table, batch, epoch_id, opts)

    writer = (stream.writeStream.foreachBatch(on_batch)
                    .option("checkpointLocation", checkpoint)
                    .queryName(f"silver_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(wh: Warehouse, table: str) -> DataFrame:
    """The table that the stream stored last (empty before the first load)."""
    run = wh.newest_run(table)
    return wh.silver_snapshot(run["parts"] if run is not None else [], table)
