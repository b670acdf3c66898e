"""Data-quality checks.  Each returns the offending rows or per-value counts,
computed with aggregations and anti joins only."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import dealt


def duplicate_keys(tables: Sequence[tuple[DataFrame, dict[str, Sequence[str]]]], n_keys: int = 0) -> DataFrame:
    """Key values that occur more than once; rows with a NULL key column are skipped.

    Takes tables with their keys (check name to columns).  Each table is read
    once, whatever its number of keys, and one grouping serves all checks.
    ``n_keys`` says about how many keys there are in all, so that large
    tables are dealt to enough tasks.
    """
    def labelled(df: DataFrame, checks: dict[str, Sequence[str]]) -> DataFrame:
        keys = [F.struct(F.lit(name).alias("check_name"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"))
                for name, columns in checks.items()]
        return df.select(F.inline(F.array(*keys)))

    present = union_all([labelled(df, checks) for df, checks in tables]).where(~F.exists("key", lambda part: part.isNull()))
    return (dealt(present, n_keys, ["check_name", "key"]).groupBy("check_name", "key").count().where(F.col("count") > 1)
            .select("check_name", F.array_join("key", "|").alias("key_value"), F.col("count").alias("occurrences")))


def is_missing(c: Column, is_string: bool) -> Column:
    return (c.isNull() | (F.trim(c) == F.lit(""))) if is_string else c.isNull()


def missing_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL (or blank, for strings) count and table size."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(is_missing(F.col(c), types[c] == "string")).alias(f"_m{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, missing)", "_total").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("missing").cast("long").alias("missing"),
        F.col("_total").alias("total_rows"))


def unexpected_codes(df: DataFrame, table_name: str, column: str, allowed: Iterable[str]) -> DataFrame:
    """Values outside ``allowed``, NULL included, with their row counts."""
    bad = df.where(F.col(column).isNull() | ~F.col(column).isin(list(allowed)))
    return _value_counts(bad, table_name, column)


def padded_text(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-NULL values with leading or trailing spaces, with their row counts."""
    bad = df.where(F.col(column).isNotNull() & (F.col(column) != F.trim(F.col(column))))
    return _value_counts(bad, table_name, column)


def _value_counts(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return df.groupBy(F.col(column).cast("string").alias("value")).count().select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value",
        F.col("count").alias("row_count"))


def count_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per named boolean condition with the number of rows meeting it."""
    counts = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    pairs = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, row_count)").select(
        "check_name", F.col("row_count").cast("long").alias("row_count"))


def first_reason(reasons: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first condition that holds, NULL when none does."""
    expr = None
    for name, cond in reasons:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
