"""Mixing sources to target weights without sorting the corpus.

Every document gets a fixed random place from a hash.  A source contributes
the documents below a threshold, so a larger budget always takes all that a
smaller one took.  The threshold is found from a histogram of words by ranges
of places: only the range in which the budget runs out is looked into again,
at a finer scale, until a single document is left in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import discard, staged
from strata.operators.relational import join_checked

WORD = r"[^\x20\x09-\x0D]+"
STEP_BITS, STEPS = 12, 5  # each look divides a range into 4,096; a place has 60 bits
COPY_BITS = 24  # the lowest bits of a place, which tell copies of one row apart
CUTS = 3  # a document that overshoots is passed over, and those behind it that fit fill the rest


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place): words and random place of every document."""
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - STEP_BITS * STEPS + COPY_BITS)
    copy = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << COPY_BITS) - 1))
    return docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                       (F.shiftleft(drawn, COPY_BITS) + copy).alias("place"))


def source_targets(sizes: DataFrame, weight: Column, share: float, repeats: int) -> DataFrame:
    """Divide ``share`` of all words among the sources by weight.

    No source gives more than ``repeats`` times its words; what it cannot give
    goes to the others by weight.  With the sources in order of how soon they
    run out, the level (words per weight) that fits if all earlier ones have
    run out rises up to the right one and falls behind it.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # the windows hold one row per source
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    most = F.col("source_size") * F.lit(repeats)
    earlier = Window.orderBy(most / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(most).over(earlier), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.max("level").over(everyone))).drop("level"))


def budget_ends(rows: DataFrame, budgets: DataFrame, n_sources: int, nearest: bool) -> DataFrame:
    """(rank, end, rest): the place where each source's budget runs out, and what is left of it there.

    ``rows`` are (rank, size, place), ``budgets`` (rank, budget).  The document
    that overshoots lies behind the end, unless it comes ``nearest``.  A source
    whose rows do not use up the budget is left out.
    """
    left = budgets.select("rank", "budget", F.lit(0).cast("long").alias("range"))
    order = Window.partitionBy("rank").orderBy("range")
    for step in range(1, STEPS + 1):
        shift = STEP_BITS * (STEPS - step)
        inside = join_checked(rows, left, "rank", "inner", n_sources).where(F.shiftright("place", shift + STEP_BITS) == F.col("range"))
        ranges = inside.groupBy("rank", "budget", F.shiftright("place", shift).alias("range")).agg(
            F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("n"))
        reached = ranges.withColumn("before", F.sum("words").over(order) - F.col("words"))
        found = staged(reached.where("before <= budget and budget < before + words")
                       .select("rank", (F.col("budget") - F.col("before")).alias("budget"), "range", "words", "n"), "mix-ranges")
        if step > 1:
            discard(left)
        left = found
        if not left.where("n > 1").limit(1).count():
            break
    over = F.col("budget") * 2 >= F.col("words") if nearest else F.lit(False)
    return left.select("rank", F.shiftleft(F.col("range") + over.cast("long"), shift).alias("end"), F.when(over, 0.0).otherwise(F.col("budget")).alias("rest"))


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.0, repeats: int = 2) -> DataFrame:
    """How many words of every document a mix takes.

    The mix holds ``share`` times the words of ``docs``.  ``weight`` is any
    expression over ``source``, ``source_size`` (its words) and ``rank`` (its
    place by name from 0, null last).  Returns doc_id, source, size,
    source_size, target (words the mix wants of the source) and taken: the
    document's words times its copies, ``repeats`` at most.  Each source meets
    its target but for less than a document.  Null texts have no words and a
    null source is a source.  Copies of a row are told apart, so they can be
    taken in part.  An empty table gives an empty result.
    """
    sized = staged(measured(docs), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weight, share, repeats).withColumnRenamed("source", "name")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    part = F.col("target") - whole * F.col("source_size")
    # if more than half of a source gets another copy, the documents that do not are picked, from the other end
    spare = 2 * part > F.col("source_size")
    sources = staged(sources.withColumns({"copies": whole + spare.cast("long"), "more": F.when(spare, -1).otherwise(1),
                                          "rest": F.when(spare, F.col("source_size") - part).otherwise(part)}), "sources")
    n_sources = sources.count()
    rows = join_checked(sized, sources, sized["source"].eqNullSafe(sources["name"]), "inner", n_sources)
    rows = rows.withColumn("place", F.when(F.col("more") < 0, F.lit((1 << STEP_BITS * STEPS) - 1) - F.col("place")).otherwise(F.col("place")))
    budgets = sources.select("rank", F.lit(0).cast("long").alias("start"), "rest")
    taken = None
    for cut in range(CUTS):
        last = cut == CUTS - 1
        open_budgets = budgets.where("rest > 0")
        most = F.col("rest") * (2 if last else 1) if cut else F.lit(float("inf"))
        behind = join_checked(rows.select("rank", "size", "place"), open_budgets, "rank", "inner", n_sources).where((F.col("place") >= F.col("start")) & (F.col("size") <= most))
        ends = budget_ends(behind.select("rank", "size", "place"), open_budgets.select("rank", F.col("rest").alias("budget")), n_sources, last)
        ends = open_budgets.withColumn("most", most).withColumnRenamed("rest", "budget").join(ends, "rank", "left")
        # rows that run out before the budget does are left to the last cut, which takes them all
        part = staged(ends.select("rank", "start", F.coalesce("end", F.lit(1 << STEP_BITS * STEPS) if last else "start").alias("end"),
                                  "most", F.coalesce("rest", F.lit(0.0) if last else "budget").alias("rest")), "mix-cuts")
        taken = part if taken is None else taken.unionByName(part)
        budgets = part.select("rank", F.col("end").alias("start"), "rest")
    cuts = taken.groupBy("rank").agg(F.collect_list(F.struct("start", "end", "most")).alias("cuts"))
    chosen = F.exists("cuts", lambda c: (F.col("place") >= c["start"]) & (F.col("place") < c["end"]) & (F.col("size") <= c["most"]))
    found = join_checked(rows, cuts, "rank", "left", n_sources)
    copies = F.col("copies") + F.when(chosen, F.col("more")).otherwise(0)
    return found.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))
