"""Streaming bronze ingestion: load feed files as they land in their folder.

Spark's file stream follows the landing folder itself, oldest files first, and
hands each micro-batch the listing of its new files; their content is read by
the bronze load.  The stream's checkpoint records which files it has handed
over; the ledger makes a replayed micro-batch harmless, because a file with a
ledger row is never a candidate again, and a batch that failed before its
ledger rows simply loads again into a new directory.  The stream passes over
empty files; ``loads.load_folder`` records them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans import loads
from strata.plans.warehouse import Warehouse
from strata.sources import files
from strata.sources.feeds import Feed


def arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """A stream over the CSV files in the source systems' folders: path, system, name, size and time of each."""
    # the columns of Spark's binary files; only those that are used are read, so no content
    columns = "path string, modificationTime timestamp, length long, content binary"
    listed = (spark.readStream.format("binaryFile").schema(columns).option("maxFilesPerTrigger", files_per_batch)
                   .load(f"{landing_dir.rstrip('/')}/*/*.csv"))
    folders = F.split("path", "/")
    return listed.select(F.col("path").alias("file_path"), F.upper(F.element_at(folders, -2)).alias("source_system"),
                         F.element_at(folders, -1).alias("file_name"), F.col("length").alias("size_bytes"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def stream_feed(wh: Warehouse, arriving: DataFrame, feeds: tuple[Feed, ...], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Start the stream that loads arriving files of ``feeds`` into bronze.

    Every micro-batch is stamped with its own start time, shared by all rows
    of the files it loads.
    """
    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        loads.load_bronze(wh, stamp.strftime("%Y-%m-%d %H:%M:%S"), feeds=feeds, landed=batch,
                          read_lines=lambda paths: files.read_lines(wh.spark, paths))

    writer = (arriving.writeStream.foreachBatch(load_batch)
                     .option("checkpointLocation", checkpoint)
                     .queryName(f"ingest_{'_'.join(f.table for f in feeds)}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
