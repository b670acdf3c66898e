"""Connected components of a link table, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import discard, staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones.  Each
    step keeps connectivity and shortens paths, so the number of passes grows
    with the logarithm of the longest chain.  Minima are pre-aggregated before
    the shuffle and joined back, so a node with very many links is a skewed
    join that adaptive execution can split, never one group.  Links with a
    null end and self-links add nothing; an empty table gives an empty result.
    """
    edges = _downward(links.select(F.col(left).alias("u"), F.col(right).alias("v")))
    edges, state = _measure(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = _downward(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        before = edges
        edges, after = _measure(_downward(rest.unionByName(lowest.withColumnRenamed("m", "v"))))
        discard(before)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _downward(edges: DataFrame) -> DataFrame:
    high: Column = F.greatest("u", "v")
    return (edges.where("u is not null and v is not null and u != v")
            .select(high.alias("u"), F.least("u", "v").alias("v")).distinct())


def _measure(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored edges with their number and an order-free checksum."""
    kept = staged(edges, "links")
    row = kept.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return kept, tuple(row)
