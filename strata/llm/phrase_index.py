"""Positional inverted index over a corpus, and phrase search in it.

The index is cut by documents: each row covers some documents and holds, for
every word in them, the sorted list of its positions.  A search is sent to all
rows.  For a phrase it starts from the word with the fewest positions in that
row, moves each list back by the word's place in the phrase and intersects
list by list, so most phrases end after one or two short lists, and a word
that fills the corpus is only looked at where a rare one has left candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import utf8
from strata.llm.staging import staged

WINDOW = 13
SHARD_WORDS = 500_000  # a row of the index holds about so many words, or one longer document
QUERY_BYTES = 16 << 20  # phrases are sent to the index in groups of at most so many bytes

# digits, lower-case letters and everything beyond ASCII belong to words; A-Z are lowered; the rest separates
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

# Lists of numbers are stored as the bytes of their arrays, and the terms, which have no spaces, joined by spaces: Spark
# then moves a few large values instead of millions of list elements.
SHARD = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                   ("terms", pa.binary()), ("term_ends", pa.binary()), ("positions", pa.binary())])
SHARD_DDL = "shard long, doc_ids array<long>, doc_ends array<long>, terms binary, term_ends binary, positions binary"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWERED).split()


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def by_term(terms: np.ndarray) -> np.ndarray:
    """Positions in the order of their term numbers; numpy sorts 16-bit numbers in linear time."""
    order = np.argsort(terms.astype(np.uint16), kind="stable")
    if len(terms) and terms.max() >= 1 << 16:
        order = order[np.argsort((terms >> 16).astype(np.uint16)[order], kind="stable")]
    return order.astype(np.int32)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all words of all documents; null texts have no words."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        numbers, parts, ids, ends, total = _Numbers(), [], [], [], 0

        def flush() -> pa.RecordBatch:
            flat = np.concatenate(parts)
            positions = by_term(flat)
            term_ends = np.cumsum(np.bincount(flat, minlength=len(numbers)))
            row = [shard, ids, ends, b" ".join(numbers), term_ends.tobytes(), positions.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, SHARD)], schema=SHARD)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                words = words_of(text)
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                total += len(words)
                ids.append(doc_id)
                ends.append(total)
                if total >= SHARD_WORDS:
                    yield flush()
                    numbers, parts, ids, ends, total = _Numbers(), [], [], [], 0
                    shard += 1
        if ids:
            yield flush()

    return staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SHARD_DDL), "phrase-index")


def phrases(text: bytes, length: int) -> list[list[bytes]]:
    """All runs of ``length`` words; a shorter text that has words is one phrase."""
    words = words_of(text)
    return [words[i:i + length] for i in range(max(1, len(words) - length + 1))] if words else []


def occurrences(phrase: list[int], lists: list[np.ndarray], doc_ends: np.ndarray, slack: int = 0) -> np.ndarray:
    """Start positions of a phrase.

    With ``slack`` 0 its words must follow each other.  Otherwise every word
    has to stand within ``slack`` positions of its place, counted from the
    rarest word.  A phrase never runs over the end of a document.
    """
    order = sorted(range(len(phrase)), key=lambda k: len(lists[phrase[k]]))
    starts = lists[phrase[order[0]]] - order[0]
    for k in order[1:]:
        if not len(starts):
            return starts
        places = lists[phrase[k]]
        at = np.searchsorted(places, starts + k - slack)
        within = at < len(places)
        starts, at = starts[within], at[within]
        starts = starts[places[at] <= starts + k + slack]
    last = starts + len(phrase) - 1
    fits = (starts >= 0) & (last < doc_ends[-1])
    starts, last = starts[fits], last[fits]
    return starts[np.searchsorted(doc_ends, starts, "right") == np.searchsorted(doc_ends, last, "right")]


def search(index: DataFrame, items: list[tuple[str | None, bytes]], length: int, slack: int = 0) -> DataFrame:
    """(shard, doc, item_id, hits): the words, counted in the shard, that lie in an item's phrases."""
    terms, wanted = _Numbers(), {}
    for item_id, text in items:
        for phrase in phrases(text, length):
            wanted.setdefault(tuple(terms[w] for w in phrase), set()).add(item_id)
    query = index.sparkSession.sparkContext.broadcast((pa.array(list(terms), pa.binary()), list(wanted.items())))
    schema = pa.schema([("shard", pa.int64()), ("doc", pa.int32()), ("item_id", pa.string()), ("hits", pa.list_(pa.int32()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, windows = query.value
        for batch in batches:
            for r in range(len(batch)):
                terms, term_ends, places = (batch[c][r].as_py() for c in ("terms", "term_ends", "positions"))
                doc_ends, positions = batch["doc_ends"][r].values.to_numpy(), np.frombuffer(places, np.int32)
                ends = np.concatenate([[0], np.frombuffer(term_ends, np.int64)])
                known = pc.index_in(vocabulary, value_set=pa.array(terms.split(), pa.binary())).to_pylist()
                lists = [None if k is None else positions[ends[k]:ends[k + 1]] for k in known]
                found: dict[tuple, list[np.ndarray]] = {}
                for phrase, names in windows:
                    if any(lists[w] is None for w in phrase):
                        continue
                    starts = occurrences(phrase, lists, doc_ends, slack)
                    for doc in np.unique(np.searchsorted(doc_ends, starts, "right")) if len(starts) else ():
                        low = doc_ends[doc - 1] if doc else 0
                        inside = starts[(starts >= low) & (starts < doc_ends[doc])]
                        for name in names:
                            found.setdefault((int(doc), name), []).append((inside[:, None] + np.arange(len(phrase))).ravel())
                rows = [(doc, name, np.unique(np.concatenate(x)).astype(np.int32)) for (doc, name), x in found.items()]
                if rows:
                    docs, names, hits = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array([batch["shard"][r].as_py()] * len(rows), pa.int64()), pa.array(docs, pa.int32()),
                                                      pa.array(names, pa.string()), pa.array(list(hits), pa.list_(pa.int32()))], schema=schema)

    return index.select("shard", "doc_ends", "terms", "term_ends", "positions").mapInArrow(
        find, "shard long, doc int, item_id string, hits array<int>")


def _groups(spark: SparkSession, items: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in groups that fit a broadcast, whatever their number."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // QUERY_BYTES)
    for part in range(parts):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield [(r["item_id"], r["text"].encode()) for r in group.toLocalIterator()]


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, slack: int = 0) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns doc_id, n_words, n_hit (words inside an occurrence of ``length``
    consecutive item words), n_items and item_ids (items that occur, sorted as
    strings) and contaminated (at least a twentieth of the words are hit).
    Null and empty texts have no words and are clean, as are all documents
    if the benchmark is empty.  Each row of a repeated document id is judged
    by its own text.  Items without an id are hit but not counted.
    """
    index = build_index(docs)
    spans = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "doc_ends")).alias("doc", "d"), "doc_ends")
    counts = spans.select("shard", "doc", F.col("d.doc_ids").alias("doc_id"),
                          (F.col("d.doc_ends") - F.when(F.col("doc") > 0, F.get("doc_ends", F.col("doc") - 1)).otherwise(0)).alias("n_words"))
    found = None
    for group in _groups(docs.sparkSession, benchmark):
        part = search(index, group, length, slack)
        found = part if found is None else found.unionByName(part)
    if found is None:
        merged = counts.withColumns({"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>")})
    else:
        hits = found.groupBy("shard", "doc").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        merged = counts.join(hits, ["shard", "doc"], "left").withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})
    return merged.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
