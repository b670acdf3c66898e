"""Arrow batches in and out of Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_OUT, BYTES_OUT = 4096, 8 << 20


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; nulls become empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def packed(rows: Iterable[tuple], schema: pa.Schema, weight=lambda row: 0) -> Iterator[pa.RecordBatch]:
    """Collect row tuples into batches of bounded length and weight (bytes)."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += weight(row)
        if len(held) >= ROWS_OUT or size >= BYTES_OUT:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
