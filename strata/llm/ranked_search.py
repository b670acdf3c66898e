"""Ranked search for many items at once by scanning the documents.

There is no index of the documents.  All terms of all items form one
Aho-Corasick automaton, which is sent to every task.  Each term is guarded by
a blank on either side, and documents are blanked between their terms, so the
automaton only finds whole terms.  One pass over a text counts all of them;
each term leads on to the items that hold it.

The first scan of the corpus counts the documents of every term, the second
one scores.  Each task keeps the best documents of every item only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.batches import utf8
from strata.llm.phrase_index import LOWERED

GROUP_BYTES = 2 << 20  # item text that one automaton covers; more items take further scans
HELD = 200_000  # candidates that a task holds before it drops all but the best
NO_ID = np.iinfo(np.int64).max  # stands for a missing document id, which comes last among equal scores


class ItemTerms:
    """The terms of a group of items, and which items hold them."""

    def __init__(self, texts: list[str]):
        numbers: dict[bytes, int] = {}
        held = [[numbers.setdefault(t, len(numbers)) for t in text.encode().translate(LOWERED).split()] for text in texts]
        self.terms = list(numbers)
        self.items = np.array([i for i, found in enumerate(held) if found], np.int32)
        self.held = np.array([t for found in held for t in found], np.int64)
        self.starts = np.cumsum([0, *(len(found) for found in held if found)])[:-1]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def counts(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """All terms of a text with repeats, the item terms in it, and how often each occurs."""
        blanked = text.translate(LOWERED)
        n = len(blanked.split())
        found = Counter(map(itemgetter(1), self.automaton.iter(f" {blanked.decode('latin-1')} "))) if n else {}
        return n, np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))

    def scores(self, of_terms: np.ndarray) -> np.ndarray:
        """The summed term scores of each item, repeats included."""
        return np.add.reduceat(of_terms[self.held], self.starts)


class BestDocuments:
    """The ``top`` highest-scoring documents of every item, equal scores by document id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        at = np.flatnonzero(scores >= self.least)
        if len(at):
            self.held.append(np.stack([at, scores[at], np.full(len(at), doc_id)]))
            self.size += len(at)
            if self.size > HELD:
                self.best()

    def best(self) -> np.ndarray:
        """Rows of item, score and document id; all others are dropped."""
        rows = np.concatenate([np.empty((3, 0), np.int64), *self.held], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        full = rows[:, place == self.top - 1]
        self.least[full[0]] = full[1]
        rows = rows[:, place < self.top]
        self.held, self.size = [rows], rows.shape[1]
        return rows


def corpus_counts(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents that have a term at all, all their terms with repeats, and the documents of every item term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = terms.value
        found = np.zeros(len(own.terms) + 2, np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                n, held, _ = own.counts(text)
                found[held] += 1
                found[-2:] += (n > 0, n)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    counts = np.zeros(len(terms.value.terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def best_documents(docs: DataFrame, terms, top: int) -> DataFrame:
    """(item, score, doc_id): the best documents of every item within each task."""
    with_terms, all_terms, holding = corpus_counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, of_terms = terms.value, np.zeros(len(weights), np.int64)
        best = BestDocuments(len(own.items), top)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                n, held, tf = own.counts(text)
                if len(held):
                    longer = 25 + 75 * n * with_terms // all_terms
                    of_terms[held] = weights[held] * (1_000_000_000 * tf // (1000 * tf + 8 * longer))
                    best.add(NO_ID if doc_id is None else doc_id, own.scores(of_terms))
                    of_terms[held] = 0
        items, scores, ids = best.best()
        yield pa.RecordBatch.from_arrays([pa.array(own.items[items]), pa.array(scores), pa.array(ids, mask=ids == NO_ID)],
                                         ["item", "score", "doc_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "item int, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest score above 0 for every item.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in
    lower case.  Rare terms weigh more, and further occurrences in a document
    add less and less, the less so the longer it is.  Equal scores are ranked
    by document id, a missing id last.  Rows that repeat a document id are
    documents of their own; equal item rows count once, and an item id with
    several texts is ranked for each.  Null and empty texts, of documents or
    items, are never found and find nothing; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // GROUP_BYTES)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = spark.createDataFrame([], items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                                   F.lit(0).cast("long").alias("score")).schema)
    for part in range(parts):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        terms = ItemTerms([r["text"] for r in group])
        if not terms.terms:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(group)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = (best_documents(docs, spark.sparkContext.broadcast(terms), top)
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        found = found.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
