"""Landing folder: find new feed files and parse their lines into typed rows.

The landing folder is described by a listing (``landed_files``) and by the
raw text of its files, one row per physical line (``feed_lines``).  Parsing is
a projection with built-in CSV and cast expressions, so every line is handled
JVM-side in the task that reads it; only per-file counts (one row per file)
ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.relational import join_checked
from strata.sources.feeds import FEEDS, MAX_STRING_LENGTH, Feed

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
QUOTED_FIELD = '"[^"]*"'  # of a line whose doubled quotes are gone
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SUCCESS = "SUCCESS"


def feed_table(spark: SparkSession, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """The feed configuration as a small DataFrame (one row per feed)."""
    return spark.createDataFrame(
        [(f.source_system, f.prefix, f.bronze_table_name) for f in feeds],
        "feed_system string, feed_prefix string, table_name string")


def candidate_files(landed: DataFrame, ledger: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Landed files that match a feed and have no successful ledger row.

    A match is the feed's system plus a literal, case-sensitive name prefix
    and a ``.csv`` ending; ``_`` is an ordinary character.  Ledger rows with
    another status do not count as loaded.
    """
    spark = landed.sparkSession
    config = F.broadcast(feed_table(spark, feeds))  # one row per configured feed
    matched = landed.join(
        config,
        (landed["source_system"] == config["feed_system"])
        & landed["file_name"].startswith(config["feed_prefix"])
        & landed["file_name"].endswith(".csv"),
        "inner")
    loaded = (ledger.where(F.col("status") == SUCCESS)
                    .select("source_system", "table_name", "file_name").distinct())
    return (matched.select("file_path", "source_system", "file_name", "table_name")
                   .join(loaded, ["source_system", "table_name", "file_name"], "left_anti")
                   .select("file_path", "source_system", "file_name", "table_name"))


def _typed(raw: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return raw
    if spark_type == "date":
        return F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if spark_type == "timestamp":
        return C.utc_midnight(F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd")))
    return raw.try_cast(spark_type)


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _data_lines(lines: DataFrame, width: int) -> DataFrame:
    """Lines behind the header that are not empty, with their number of fields and the fields by position.

    A trailing carriage return is not data.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = lines.where(F.col("line_number") > 1).withColumn("_text", text).where(F.col("_text") != "")
    n_fields = F.size(F.split(F.regexp_replace(F.replace(F.col("_text"), F.lit('""'), F.lit("")), QUOTED_FIELD, "x"), ",", -1))
    schema = ", ".join(f"`{i}` string" for i in range(width))
    return data.withColumn("_n_fields", n_fields).withColumn("_f", F.from_csv(F.col("_text"), schema, CSV_OPTIONS))


def _typed_fields(feed: Feed) -> tuple[dict[str, Column], Column]:
    """The typed columns of a feed, and the first rule that a line breaks ('field_count', 'type', 'length') or NULL."""
    raw = {name: F.col(f"_f.`{i}`") for i, name in enumerate(feed.column_names)}
    typed = {name: _typed(raw[name], t) for name, t in feed.columns}
    type_bad = _any([raw[n].isNotNull() & typed[n].isNull() for n, t in feed.columns if t != "string"])
    length_bad = _any([F.length(raw[n]) > MAX_STRING_LENGTH for n, t in feed.columns if t == "string"])
    return typed, (F.when(F.col("_n_fields") != feed.width, F.lit("field_count"))
                   .when(type_bad, F.lit("type"))
                   .when(length_bad, F.lit("length")))


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the data lines of one feed's files.

    Line 1 is the header and fields bind by position.  Each line gets
    ``reason``, the first rule it breaks, and the typed columns of the feed.
    """
    typed, reason = _typed_fields(feed)
    return _data_lines(lines, feed.width).select("file_name", "line_number", "line", reason.alias("reason"),
                                                 *[c.alias(name) for name, c in typed.items()])


def parse_files(lines: DataFrame, files: DataFrame, n_files: int, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the files of several feeds in one pass over their lines.

    ``files`` has ``file_name`` and ``table_name``; its other columns are
    kept.  A row has the columns of all feeds, those of other feeds NULL.
    """
    data = _data_lines(join_checked(lines, files, "file_name", "inner", n_files), max(f.width for f in feeds))
    of_feed = {f: _typed_fields(f) for f in feeds}

    def by_table(column: Callable[[Feed], Column | None]) -> Column:
        found = [(f, column(f)) for f in feeds]
        return reduce(lambda rest, x: F.when(F.col("table_name") == x[0].bronze_table_name, x[1]).otherwise(rest),
                      [x for x in found if x[1] is not None], F.lit(None))

    names = dict.fromkeys(name for f in feeds for name in f.column_names)
    reason = by_table(lambda f: of_feed[f][1])
    return data.select(*files.columns, "line_number", "line", reason.alias("reason"),
                       *[by_table(lambda f: of_feed[f][0].get(name)).alias(name) for name in names])


def file_stats(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per candidate file: data lines, bad lines and the rows a load stores.

    Files without any line (zero bytes) or with only a header count 0.
    """
    keys = ["table_name", "file_name"]
    counts = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"))
    stats = files.select(*keys).join(counts, keys, "left").select(
        *keys, F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
    return stats.withColumn("rows_loaded",
                            F.when(F.col("bad_lines") == 0, F.col("data_lines")).otherwise(F.lit(0)).cast("long"))
