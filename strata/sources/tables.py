"""Named Parquet tables in one folder, read lazily with pruning and pushdown."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.feeds import FEEDS

CONTROL_SCHEMAS = {
    "landed_files": T.StructType([
        T.StructField("file_path", T.StringType()), T.StructField("source_system", T.StringType()),
        T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType())]),
    "feed_lines": T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType())]),
    "file_processing_log": T.StructType([
        T.StructField("log_id", T.LongType()), T.StructField("source_system", T.StringType()),
        T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()), T.StructField("rows_loaded", T.LongType()),
        T.StructField("error_message", T.StringType())]),
    "etl_watermark": T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("last_loaded_timestamp", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType())]),
}
# Declared schemas of the warehouse's own tables; reading with them skips the
# footer-sampling job that schema inference would start for every scan.
KNOWN_SCHEMAS = {**{f.table: f.bronze_schema for f in FEEDS}, **CONTROL_SCHEMAS}


class TableSet:
    """Tables stored as ``<folder>/<name>.parquet``.

    Reads are lazy, so Catalyst prunes columns and pushes filters into each
    Parquet scan.  Scans are cached per name so that one plan reuses the same
    relation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in KNOWN_SCHEMAS:
                reader = reader.schema(KNOWN_SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    __getitem__ = table
