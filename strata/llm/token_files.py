"""A corpus as files of token ids in document order."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.batches import packed
from strata.llm.byte_bpe import PATTERN, share_file
from strata.llm.staging import staged
from strata.llm.token_codec import decode, encode, per_document
from strata.llm.web_archive import open_path

FILE_IDS = 8_000_000  # a file is closed once it has so many ids
REMEMBERED = 300_000  # pre-tokens whose ids a Python worker keeps


class PieceTokenizer:
    """Encodes each distinct pre-token once with the tokenizer and looks up the rest.

    Byte-level BPE never merges across pre-tokens, and a pre-token by itself
    is split no further, so the ids are those of the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers, which take a fraction of the space of a list

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        for at in range(0, len(new), 4096):
            part = new[at:at + 4096]
            self.known.update(zip(part, (np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, p)), np.uint32) for p in pieces]


@cache
def worker_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a Python worker; with one for each task, the memory of a worker grows from task to task."""
    return PieceTokenizer(path)


def write_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode all documents, each closed by ``end_id``, in ascending order of ``doc_id``.

    Returns the manifest: path, number of ids, and the ids before the file.
    Null texts count as empty.  Rows with equal ids follow each other in the
    order of their texts.  Tasks write files of their own and only files in
    the manifest count, so lost or repeated tasks do no harm.
    """
    name = share_file(docs, tokenizer_path)
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(SparkFiles.get(name))
        part, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], np.uint32)
        docs, counts, parts, total = [], [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.ids"
            table = zlib.compress(np.array([x is not None for x in docs], np.uint8).tobytes()
                                  + np.array([x or 0 for x in docs], "<i8").tobytes() + np.array(counts, "<u8").tobytes())
            ids = np.concatenate(parts)
            parts.clear()  # encoding needs the space
            with open_path(path, "wb") as out:
                out.write(struct.pack("<QQ", len(docs), len(table)) + table + encode(ids))
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                               "path": [path], "n_ids": pa.array([total], pa.int64())})

        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), tokenizer.encode(rows["text"].to_pylist())):
                    docs.append(doc_id)
                    counts.append(len(ids) + 1)
                    parts += ids, end
                    total += len(ids) + 1
                    if total >= FILE_IDS:
                        yield close()
                        number += 1
                        docs, counts, parts, total = [], [], [], 0
        if docs:
            yield close()

    files = staged(ordered.mapInArrow(write, "part int, number int, path string, n_ids long"), "token-manifest")
    before, offsets = 0, []
    for row in files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["n"]
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    return (files.join(files.sparkSession.createDataFrame(offsets, "part int, before long"), "part")
            .select("path", "n_ids", (F.col("before") + earlier).alias("start")))


def _read(path: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, their numbers of token ids, and all token ids of a file."""
    with open_path(path, "rb") as file:
        n, size = struct.unpack("<QQ", file.read(16))
        table, data = zlib.decompress(file.read(size)), file.read()
    there = np.frombuffer(table, np.uint8, n)
    docs = [d if known else None for d, known in zip(np.frombuffer(table, "<i8", n, n).tolist(), there)]
    return docs, np.frombuffer(table, "<u8", n, 9 * n).astype(np.int64), decode(data)


def read_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document, from the files.

    ``start`` counts the ids of all documents before it.  Without ``with_ids``
    the ids are read and checked but not returned.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema([*fields, ("ids", pa.list_(pa.int32()))] if with_ids else fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                    docs, counts, ids = _read(path)
                    for doc_id, own in zip(docs, per_document(ids, counts)):
                        row = doc_id, start, len(own), zlib.crc32(own)
                        yield (*row, own.astype(np.int32)) if with_ids else row
                        start += len(own)
        yield from packed(rows(), schema, lambda r: 4 * r[2] if with_ids else 0)

    ddl = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return manifest.select("path", "start").repartition(max(1, manifest.count())).mapInArrow(read, ddl)
