"""Byte-level BPE of texts of any length.

Long texts are cut into overlapping chunks that are split into pre-tokens in
parallel.  Splitting only looks ahead, so once two neighbouring chunks have a
boundary at the same place they agree from there on: at the first such place
in their overlap the chunks are stitched.  The pieces between the stitches are
encoded in parallel and joined.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import packed
from strata.llm.staging import staged

# the split pattern that belongs to the public 50k byte-level vocabularies
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK, OVERLAP = 32_768, 512  # characters


class Vocabulary:
    """Ranks of byte sequences, read once per Python worker from a file that every task has."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks=self.ranks)
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.digits = {rank: str(rank) for rank in self.token}

    def encode(self, text: str | None) -> np.ndarray:
        return self.encoding.encode_to_numpy(text or "", disallowed_special=()).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@cache
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as file:
        return Vocabulary(file.read())


def share_file(docs: DataFrame, path: str) -> str:
    """Send a file to all executors; its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def boundaries(text: str, low: int, high: int) -> list[int]:
    """Starts of the pre-tokens of ``text`` between two places, but for those behind white space.

    How white space is split depends on what follows it, so no piece may end in it.
    """
    starts = (m.start() for m in regex.finditer(PATTERN, text))
    return [at for at in starts if low <= at < high and not text[max(at - 1, 0):at].isspace()]


def _encoded(pieces: DataFrame, name: str) -> DataFrame:
    """Replace ``text`` by its ``ids``."""
    keys = [c for c in pieces.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [vocabulary.encode(t) for t in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int32()))
                yield pa.RecordBatch.from_arrays([*[part[c] for c in keys], ids], [*keys, "ids"])

    return pieces.select(*keys, "text").mapInArrow(encode, pieces.select(*keys, F.array(F.lit(0)).alias("ids")).schema)


def _pieces(long_docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, piece, text): long texts cut where the pre-tokens of neighbouring chunks meet.

    If two chunks never agree within their overlap, as inside one endless
    word, the text stays whole.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - overlap - 1, F.lit(0)), F.lit(chunk))
    chunks = long_docs.select("row", F.posexplode(starts).alias("piece", "start"), "text")
    # the look-ahead of the pattern needs one character beyond the overlap
    chunks = chunks.select("row", "piece", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap + 1)).alias("text")).repartition("row", "piece")
    schema = "row long, piece int, text string, head array<int>, tail array<int>"
    arrow = pa.schema([("row", pa.int64()), ("piece", pa.int32()), ("text", pa.string()),
                       ("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for row, piece, text in zip(*(batch[c].to_pylist() for c in ("row", "piece", "text"))):
                    marks = boundaries(text, 0, chunk + overlap)
                    yield row, piece, text, [m for m in marks if m < overlap], [m - chunk for m in marks if m >= chunk]
        yield from packed(rows(), arrow, lambda r: 4 * len(r[2]))

    order = Window.partitionBy("row").orderBy("piece")
    meet = lambda tail, head: F.array_min(F.array_intersect(tail, head))
    stitched = chunks.mapInArrow(split, schema).select(
        "row", "piece", "text",
        F.when(F.col("piece") == 0, 0).otherwise(meet(F.lag("tail").over(order), F.col("head"))).alias("begin"),
        F.lead("head").over(order).isNull().alias("last"), meet(F.col("tail"), F.lead("head").over(order)).alias("end"))
    failed = stitched.where("begin is null").select("row").distinct()
    cut = F.when(F.col("last"), F.expr("substring(text, begin + 1)")).otherwise(
        F.expr(f"substring(text, begin + 1, {chunk} + end - begin)"))
    fine = stitched.join(failed, "row", "left_anti").select("row", "piece", cut.alias("text"))
    whole = long_docs.join(failed, "row", "left_semi").select("row", F.lit(0).alias("piece"), "text")
    return fine.unionByName(whole)


def encode(docs: DataFrame, ranks_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """All columns of ``docs`` but ``text``, and its token ``ids``.

    Null and empty texts have no ids.  Each row is encoded by itself, repeated
    or not.
    """
    name = share_file(docs, ranks_path)
    keys = [c for c in docs.columns if c != "text"]
    long_text = F.coalesce(F.length("text") > chunk + overlap, F.lit(False))
    short = _encoded(docs.where(~long_text).select(*keys, "text"), name)
    long_docs = staged(docs.where(long_text).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = _encoded(_pieces(long_docs.select("row", "text"), chunk, overlap), name)
    joined = parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    joined = joined.select("row", F.flatten(F.col("parts.ids")).alias("ids"))
    return short.unionByName(long_docs.drop("text").join(joined, "row").select(*keys, "ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` by the ``bytes`` they stand for."""
    name = share_file(encoded, ranks_path)
    keys = [c for c in encoded.columns if c != "ids"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                out = pa.array([vocabulary.decode(ids) for ids in _lists(part["ids"])], pa.binary())
                yield pa.RecordBatch.from_arrays([*[part[c] for c in keys], out], [*keys, "bytes"])

    return encoded.select(*keys, "ids").mapInArrow(join, encoded.select(*keys, F.lit(b"").alias("bytes")).schema)


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The rows of a list column; nulls are empty."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    for low, high in zip(ends, ends[1:]):
        yield values[low:high].tolist()


def digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode and reduce ``ids`` to ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the decimal ids joined by spaces, the second of the
    decoded bytes.
    """
    name = share_file(encoded, ranks_path)
    keys = [c for c in encoded.columns if c != "ids"]
    names = [*keys, "n_tokens", "ids_sha256", "decoded_sha256"]
    schema = encoded.select(*keys, F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [(len(ids), hashlib.sha256(" ".join(map(vocabulary.digits.__getitem__, ids)).encode()).hexdigest(),
                         hashlib.sha256(vocabulary.decode(ids)).hexdigest()) for ids in _lists(part["ids"])]
                yield pa.RecordBatch.from_arrays([*[part[c] for c in keys], *map(pa.array, zip(*rows))], names)

    return encoded.select(*keys, "ids").mapInArrow(digest, schema)
