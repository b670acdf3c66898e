"""Generic relational operators: per-key selection, version windows, dense
surrogate keys, size-checked joins and the upsert used by every silver load.

They take column names, so the sales warehouse is one configuration of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import checkpoint_dir

# A side is broadcast only when its row count, measured at run time, is at or
# below this bound; past it the join shuffles both sides and adaptive
# execution handles skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Rows that one task groups at most, where their number is known beforehand.
ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, rows: int, columns: Sequence[str]) -> DataFrame:
    """Deal about so many ``rows`` by ``columns`` to enough tasks that grouping them takes little memory in each.

    Small tables stay as they are: the session's shuffle partitions do for them.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``DISTINCT ON``).

    NULL keys form one group.  The ``row_number() = 1`` filter lets Spark plan
    a partial window-group limit before the shuffle, so a hot key ships at
    most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest on ``order`` then on every
    other column in table order, NULL lowest.

    Implemented as ``max(struct(...))``, an aggregate with a map-side partial
    step, so hot keys collapse before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest])
              .select(*df.columns))


def next_start_minus_one(start: Column, partition: Sequence[str], order: Sequence[Column]) -> Column:
    """End date of a version: the next version's start minus one day, NULL for the last."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.date_sub(F.lead(start).over(w), 1)


@dataclass
class Numbered:
    """A DataFrame numbered 1..rows, materialized in the checkpoint folder."""

    df: DataFrame
    rows: int


def dense_key(df: DataFrame, order: Sequence[str], name: str, seed: int = 17) -> Numbered:
    """Number all rows 1..n by ``order`` ascending, NULL last, without a
    single-partition window.

    Rows are range-partitioned on the order columns, then on every remaining
    column and a random salt, so one hot key value is split over many tasks.
    The sorted partitions are checkpointed, which fixes both the boundaries
    and the row order; per-partition counts (one row per partition) give each
    partition's offset, and ``monotonically_increasing_id`` gives the position
    inside it.  Ties left after all columns (whole-row duplicates) are
    numbered in any order.
    """
    checkpoint_dir(df.sparkSession)
    rest = [c for c in df.columns if c not in order]
    sort_spec = [F.col(c).asc_nulls_last() for c in list(order) + rest] + [F.col("_salt").asc()]
    ranged = (df.withColumn("_salt", F.rand(seed))
                .repartitionByRange(*sort_spec)
                .sortWithinPartitions(*sort_spec)
                .checkpoint(eager=True))
    counts = {r["p"]: r["count"] for r in
              ranged.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    if not counts:
        return Numbered(ranged.select(F.lit(None).cast("long").alias(name), *df.columns), 0)
    pids = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in pids)][:-1]
    offset = F.create_map(*[x for p, s in zip(pids, starts) for x in (F.lit(p), F.lit(s))])
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)
    key = (offset[pid] + position + F.lit(1)).cast("long")
    return Numbered(ranged.select(key.alias(name), *df.columns), sum(counts.values()))


def join_checked(left: DataFrame, right: DataFrame, on, how: str,
                 right_rows: int | None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``right`` only when its measured row count is small."""
    if right_rows is not None and right_rows <= max_rows:
        right = F.broadcast(right)
    return left.join(right, on, how)


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           stamp_col: str, stamp: Column, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
           delta_rows: int | None = None) -> DataFrame:
    """Merge ``delta`` into ``target`` on ``keys`` (NULL never matches).

    Target rows with a matching delta row take its ``update_cols`` and a new
    ``stamp``; the other columns keep their first value.  Delta rows without
    a match are inserted whole with the new stamp.  Target rows without a
    match stay as they are.  Nothing is deleted.  ``delta`` must hold at most
    one row per non-NULL key.

    The plan is a left join of the target to the delta plus an anti join of
    the delta against the target keys that matched, never a full outer join:
    adaptive execution can split a hot target key (or the NULL keys) only on
    the preserved side of an outer join.  A delta whose row count (or the
    given upper bound ``delta_rows``) is small is broadcast, so the target is scanned but never shuffled; a large one
    shuffles both sides on the keys.
    """
    cols = target.columns
    delta = delta.select(*cols)
    if delta_rows == 0:
        return target
    # The reduced delta feeds three joins; materialize it once in the
    # checkpoint folder instead of recomputing it from bronze each time.
    checkpoint_dir(delta.sparkSession)
    delta = delta.checkpoint(eager=True)
    if delta_rows is None:
        delta_rows = delta.count()
        if delta_rows == 0:
            return target
    small = delta_rows <= max_broadcast_rows

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    d = delta.select(*[F.col(c).alias(f"_d_{c}") for c in cols]).withColumn("_in_d", F.lit(True))
    cond = [target[k] == d[f"_d_{k}"] for k in keys]
    joined = target.join(side(d), cond, "left")
    hit = F.coalesce(F.col("_in_d"), F.lit(False))
    updated = joined.select(*[
        F.when(hit, stamp).otherwise(F.col(c)).alias(c) if c == stamp_col else
        F.when(hit, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else
        F.col(c)
        for c in cols
    ])
    # Matched keys are at most one per delta row, so they are as small as the delta.
    matched = target.select(*keys).join(side(delta.select(*keys)), list(keys), "left_semi").distinct()
    inserts = delta.join(side(matched), list(keys), "left_anti")
    return updated.unionByName(inserts.withColumn(stamp_col, stamp).select(*cols))
