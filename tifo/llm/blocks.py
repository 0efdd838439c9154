"""Whole-text scans inside Spark tasks: words, lines and windows as NumPy arrays.

Spark partitions the rows; a task sees each Arrow batch as blocks of whole
texts in UTF-8, about BLOCK_BYTES long (a longer text is a block of its own, and a block has
BLOCK_TEXTS texts at most),
so the arrays of a scan stay small however large a batch is. Words are runs of
bytes other than space and tab to carriage return.

Hashes are 64-bit polynomial hashes of the bytes: a prefix sum per block gives
the hash of any slice in constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
BLOCK_TEXTS = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)  # one random number per byte value


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of 64-bit hashes, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some whole texts: their bytes end to end, and where each begins (one more entry for the end)."""

    data: np.ndarray
    first: np.ndarray

    @property
    def size(self) -> int:
        return len(self.first) - 1

    def lower(self) -> Block:
        """The block with A-Z in lower case."""
        return Block(_LOWER[self.data], self.first)

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _powers(1 << max(18, int(len(self.data)).bit_length()))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * up[: len(self.data)], out=out[1:])
        return out

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each slice of bytes; equal bytes give equal hashes in every block."""
        _, down = _powers(1 << max(18, int(len(self.data)).bit_length()))
        return mix((self._sums[end] - self._sums[start]) * down[np.minimum(start, len(down) - 1)] + (end - start).astype(np.uint64))

    def split(self, separators: np.ndarray) -> Pieces:
        """Runs of bytes that are no separators; separators has a flag for each byte value."""
        inside = ~separators[self.data]
        before = np.zeros(len(inside) + 1, bool)  # whether a piece goes on from one byte to the next
        before[1:-1] = inside[1:] & inside[:-1]
        before[self.first] = False
        start, end = np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~before[1:]) + 1
        return Pieces(self, start, end, np.searchsorted(start, self.first))

    @property
    def words(self) -> Pieces:
        return self.split(SPACE)

    @property
    def lines(self) -> Pieces:
        """What lies between line feeds; a text has one line more than line feeds."""
        feeds = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate((self.first[:-1], feeds + 1)), kind="stable")
        per_text = np.searchsorted(feeds, self.first)
        first = per_text + np.arange(self.size + 1)
        end = np.empty(len(start), np.int64)
        end[:-1] = start[1:] - 1
        end[first[1:] - 1] = self.first[1:]
        return Pieces(self, start, end, first)


@dataclass
class Pieces:
    """Slices of a block in order; first tells where each text's slices begin.

    Pieces hold their block, so a block keeps none of its pieces: arrays are
    freed as soon as a scan is done with them.
    """

    block: Block
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def hash(self) -> np.ndarray:
        return self.block.slices(self.start, self.end)

    @cached_property
    def text(self) -> np.ndarray:
        """The number of the text that each piece is in."""
        return np.repeat(np.arange(self.block.size), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n pieces inside one text, and the piece that each begins with."""
        at = np.flatnonzero(np.arange(len(self.hash)) + n <= self.first[1:][self.text])
        return mix(window_sum(self.hash, n)[at]), at


def window_sum(hashes: np.ndarray, n: int) -> np.ndarray:
    """An order-dependent sum of each hash and the n - 1 after it (undefined where fewer follow)."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(n, len(out))):
        out[: len(out) - k] += hashes[k:] * np.uint64(pow(_BASE, k + 1, 2**64))
    return out


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """Cuts a column of texts into blocks of whole texts, each with the number of its first row; null texts are empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = min(max(low + 1, int(np.searchsorted(first, first[low] + limit, "right")) - 1), low + BLOCK_TEXTS)
        yield low, Block(data[first[low] : first[high]], first[low : high + 1] - first[low])
        low = high


def text_udf(scan: Callable[[Block], dict[str, Any]], schema: str) -> Callable[[Column], Column]:
    """A column function that scans whole texts; scan gives an array for each field of the schema, one value per text.

    Only the text goes to Python; the other columns stay in the JVM.
    """

    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.StructArray.from_arrays([pa.array(v).cast(f.type) for v, f in zip(scan(b).values(), kind, strict=True)], fields=list(kind)) for _, b in blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(run, schema)


def explode_blocks(df: DataFrame, scan: Callable[[pa.RecordBatch, Block], dict[str, Any]], schema: str, column: str = "text") -> DataFrame:
    """Rows made from each block of texts, any number of them; scan gives an array for each column of the schema."""

    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in blocks(batch.column(column)):
                out = scan(batch.slice(low, block.size), block)
                yield pa.record_batch([pa.array(v).cast(f.type) for v, f in zip(out.values(), kind, strict=True)], names=[f.name for f in kind])

    return df.mapInArrow(run, schema)


def list_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list per text from values end to end."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
