"""Near-duplicate documents by b-bit MinHash over word shingles.

1. Every text becomes the set of its distinct word shingles and a MinHash
   signature.  Texts with equal sets form a class that one document stands for.
2. Signatures are cut into bands.  Documents that agree on a band meet in a
   bucket; every document joins the families of its buckets' smallest ids, so
   any two documents of a bucket share a family.
3. Inside a family the low two bits of the minima, packed into words, estimate
   the similarity by counting equal fields, corrected for chance collisions.
   What may reach the threshold, and every pair with a small set, is confirmed
   on the full sets.
4. The confirmed links are closed into connected components.

With 32 bands of 6 minima a pair at a similarity of 0.8 is missed with a
probability of 6e-5, at 0.85 with 3e-7.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import packed, utf8
from strata.llm.components import connected_components
from strata.llm.staging import staged

BANDS, ROWS = 32, 6
MINIMA = BANDS * ROWS
BITS = 2
FIELDS = np.uint64(0x5555555555555555)  # the low bit of each 2-bit field
MARGIN = 0.15  # four standard errors of the estimate at 0.8
FEW_SHINGLES = 50  # in smaller sets chance collisions depend on each other, so the estimate is not used
BLOCK_SHINGLES = 4_000_000  # most shingles that one family task holds, but for a single larger document
REMEMBERED_WORDS = 1_000_000
FILTER_BITS = 1 << 24  # of the filter that keeps most documents without a partner out of the shuffle; 2 MB

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
OFFSETS = _draw.integers(0, 2**32, MINIMA, dtype=np.uint32)
MIX = _draw.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word sequences of ``size`` words, A-Z in lower case.

    A shorter text is one sequence; a text without words has none.
    """
    words = text.lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(size, len(h))
    if not n:
        return h
    mixed = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ h[k:len(h) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(found: np.ndarray) -> np.ndarray:
    short = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        part = short[at:at + 2048]
        np.minimum(low, (part[None, :] * FACTORS[:, None] + OFFSETS[:, None]).min(1), out=low)
    return low


def packed_bits(low: np.ndarray) -> bytes:
    fields = (low & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
    return np.bitwise_or.reduce(fields << (np.arange(32, dtype=np.uint64) * np.uint64(2)), 1).tobytes()


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal fields, less what chance makes equal."""
    differ = one ^ many
    equal = 1 - np.bitwise_count((differ | differ >> np.uint64(1)) & FIELDS).sum(1) / MINIMA
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bits, bands) of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bits", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def rows():
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                    found = shingles(text, size, hashes)
                    if not len(found):
                        yield doc_id, 0, None, None, None
                        continue
                    low = minima(found)
                    bands = (low.reshape(BANDS, ROWS).astype(np.uint64) * MIX).sum(1) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
                    yield (doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                           packed_bits(low), bands.view(np.int64))
        yield from packed(rows(), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bits binary, bands array<long>")


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit for each hash slot that a document of ``ids`` falls in; its size is fixed."""
    place = _slot("doc_id") + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in maps.collect():
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles as bytes) of the wanted documents and of few others that share their slots."""
    flags = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            slots = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((flags.value[slots >> 3] >> (slots & 7) & 1).astype(bool)))
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                sets = pa.array([shingles(t, size, hashes).tobytes() for t in utf8(part["text"])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], sets], ["doc_id", "shingles"])

    known = docs.where("doc_id is not null").select("doc_id", "text", _slot("doc_id").alias("slot"))
    return known.mapInArrow(convert, "doc_id long, shingles binary")


def confirmed_links(ids: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """(document, smallest document of its group) for the groups among these documents.

    Documents already known to be in one group are not compared again, so a
    group of many copies costs about one pass over its sets.
    """
    order = np.argsort(ids, kind="stable")
    ids, bits, sets = ids[order], bits[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    flat = flat.astype(np.int32)
    marked = np.zeros(len(values), bool)
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        fits = (sizes[others] >= similarity * sizes[i]) & (sizes[i] >= similarity * sizes[others])
        others = others[fits]
        few = np.minimum(sizes[i], sizes[others]) < FEW_SHINGLES
        others = others[few | (estimate(bits[i], bits[others]) >= similarity - MARGIN)] if len(others) else others
        if not len(others):
            continue
        own = flat[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        for j in others:
            if group[j] == group[i]:
                continue
            common = int(np.count_nonzero(marked[flat[ends[j] - sizes[j]:ends[j]]]))
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
        marked[own] = False
    return [(int(ids[k]), int(ids[g])) for k, g in enumerate(group) if g != k]


def linked(representatives: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (doc_id, other) that connect all similar representatives."""
    rows = representatives.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    leaders = rows.groupBy("band").agg(F.min("doc_id").alias("family"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = staged(rows.join(leaders, "band").select("family", "doc_id", "n_shingles").distinct(), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / (BLOCK_SHINGLES // 2)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    # a family beyond one task's size is dealt into blocks, and each pair of blocks is one task
    dealt = (families.join(blocks.drop("n"), "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", F.struct("family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("task")))
    wanted = dealt.groupBy("doc_id").agg(F.collect_list("task").alias("tasks"))
    wanted = staged(wanted, "family-members")
    members = shingle_sets(docs, wanted, size).join(wanted, "doc_id").join(representatives.select("doc_id", "bits"), "doc_id")

    def link(table: pa.Table) -> pa.Table:
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(table), -1)
        found = confirmed_links(table["doc_id"].to_numpy(), bits, [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], similarity)
        return pa.table({"doc_id": pa.array([x for x, _ in found], pa.int64()), "other": pa.array([y for _, y in found], pa.int64())})

    spread = members.select("doc_id", "shingles", "bits", F.explode("tasks").alias("task"))
    return spread.groupBy("task.family", "task.a", "task.b").applyInArrow(link, "doc_id long, other long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the smallest document id reachable over links of at
    least ``similarity`` (Jaccard); ``kept`` marks that document.  Null and
    empty texts have no shingles and stand alone.  Rows that repeat a document
    id are one node; each row is returned.  Columns other than ``doc_id`` and
    ``text`` are not read.  An empty table gives an empty result.
    """
    signed = staged(signatures(docs, size), "signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = staged(signed.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")
    firsts = members.where("doc_id = class_id and n_shingles > 0").select("doc_id").distinct()
    representatives = signed.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = connected_components(linked(representatives, docs.withColumn("doc_id", F.col("doc_id").cast("long")), size, similarity), "doc_id", "other")
    found = members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
