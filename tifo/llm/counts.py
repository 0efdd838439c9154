"""Corpus-wide counts in tables of fixed size.

Every task adds up its own table over all its rows and sends it in slices; the
slices are added up one batch at a time. However many documents there are, a
task holds one table and the driver receives one, so the table can be broadcast
whatever the corpus's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tifo.llm.blocks import Block, blocks

SLICE = 1 << 14


def count_table(df: DataFrame, size: int, cells: Callable[[pa.RecordBatch, Block], np.ndarray], column: str = "text") -> np.ndarray:
    """How often each of `size` cells occurs; cells gives the cell numbers of a block of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            for low, block in blocks(batch.column(column)):
                found = cells(batch.slice(low, block.size), block)
                if len(found) * 8 > size:
                    table += np.bincount(found, minlength=size)
                else:
                    np.add.at(table, found, 1)
        yield from _rows({k: table[k * SLICE : (k + 1) * SLICE] for k in range(-(-size // SLICE))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(part.as_buffer(), np.int64)
                total[k] = total[k] + values if k in total else values.copy()
        yield from _rows(total)

    out = np.zeros(size, np.int64)
    parts = df.mapInArrow(count, "slice int, counts binary").repartition("slice").mapInArrow(add, "slice int, counts binary")
    for k, part in parts.toLocalIterator() if size > 1 << 24 else parts.collect():
        out[k * SLICE : (k + 1) * SLICE] = np.frombuffer(part, np.int64)
    return out


def _rows(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    full = {k: v for k, v in slices.items() if v.any()}
    yield pa.record_batch({"slice": pa.array(full, pa.int32()), "counts": pa.array([v.tobytes() for v in full.values()], pa.binary())})
