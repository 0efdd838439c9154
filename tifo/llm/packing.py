"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only how many pieces there are of each length matters for the packing, so the
pieces are counted by length in Spark, and that small histogram is packed on
the driver, many equal sequences at a time. First Martello and Toth's dominance
rules fix sets of up to three pieces that are at least as good as any other
choice for the longest piece; best fit packs what is left. The resulting
layouts (at most a few thousand) are handed back to the pieces by their rank
among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tifo.llm.blocks import blocks
from tifo.session import ensure_checkpoint_dir
from tifo.sources.tables import read_table

#: Word hashes whose tokens a worker remembers.
REMEMBERED = 1 << 20
#: Rows that are ranked in one task, about.
RANKED = 1 << 18
END = 0


class WordTokens:
    """Token ids by word. White space never joins into a token of this vocabulary, so each word is encoded once and then looked up."""

    def __init__(self, path: str) -> None:
        # Spark runs a task per core; threads of the tokenizer's own would only add memory to each worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.rows = np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        rows = np.arange(len(self.first) - 1, len(self.first) - 1 + len(keys))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)))
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in found for i in x), np.uint32)))
        keys = np.concatenate((self.keys, keys))
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows = keys[order], np.concatenate((self.rows, rows))[order]

    def encode(self, block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, END after each, and where each text's begin."""
        words = block.words
        keys, at, back = np.unique(words.hash, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED:
                self.forget()
                new[:] = True
            data = block.data.tobytes()
            self.learn(keys[new], [data[words.start[k] : words.end[k]].decode() for k in at[new]])
            place = np.searchsorted(self.keys, keys)
        row = self.rows[place][back] if len(keys) else np.zeros(0, np.int64)
        size = self.first[row + 1] - self.first[row]
        total = np.concatenate(([0], np.cumsum(size)))
        inner = self.ids[np.repeat(self.first[row] - total[:-1], size) + np.arange(total[-1])] if len(row) else np.zeros(0, np.uint32)
        return np.insert(inner, total[words.first[1:]], END), total[words.first] + np.arange(block.size + 1)


@lru_cache(maxsize=2)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def pieces(text: Column, tokenizer: str, length: int) -> Column:
    """A text's tokens and an end mark, cut every `length` tokens: array of (piece, start, length, ids_crc32)."""
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]

    def run(texts: pa.Array) -> pa.Array:
        out, encoder = [], _tokens(tokenizer)
        for _, block in blocks(texts):
            ids, first = encoder.encode(block)
            size = np.diff(first)
            count = -(-size // length)
            ends = np.concatenate(([0], np.cumsum(count)))
            piece = np.arange(ends[-1]) - np.repeat(ends[:-1], count)
            start = piece * length
            long = np.minimum(np.repeat(size, count) - start, length)
            low = np.repeat(first[:-1], count) + start
            data = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(low, low + long, strict=True)]
            rows = pa.StructArray.from_arrays([pa.array(v).cast(t) for v, (_, t) in zip((piece, start, long, np.array(crc, np.int64)), fields, strict=True)], [n for n, _ in fields])
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct(fields)))

    return F.arrow_udf(run, "array<struct<piece int, start long, length long, ids_crc32 long>>")(text)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Layouts (lengths in a sequence, longest first) and how many sequences have each, for pieces counted by length."""
    left = dict(counts)
    lengths = sorted(k for k, n in counts.items() if n)
    layouts: Counter[tuple[int, ...]] = Counter()

    def take(layout: tuple[int, ...]) -> None:
        """Fixes a layout as many times as its pieces last."""
        need = Counter(layout)
        times = min(left[k] // n for k, n in need.items())
        layouts[layout] += times
        for k, n in need.items():
            left[k] -= n * times
            if not left[k]:
                lengths.pop(bisect_left(lengths, k))

    fixed = True
    while fixed:
        fixed = False
        for item in sorted(lengths, reverse=True):
            while left[item] and (layout := _dominating(item, lengths, left, capacity)):
                take(layout)
                fixed = True
    for layout, times in _best_fit([(k, left[k]) for k in reversed(lengths)], capacity):
        layouts[layout] += times
    return list(layouts.items())


def _dominating(item: int, lengths: list[int], left: dict[int, int], capacity: int) -> tuple[int, ...] | None:
    """A set with this piece that is as good as any other set with it (Martello and Toth's reduction), if one of up to three pieces shows."""
    room = capacity - item

    def others(k: int) -> int:
        return left[k] - (k == item)

    def smallest(above: int, n: int) -> list[int]:
        """The n smallest other pieces longer than `above`, or all if there are fewer."""
        found: list[int] = []
        at = bisect_right(lengths, above)
        while at < len(lengths) and len(found) < n:
            found += [lengths[at]] * min(others(lengths[at]), n - len(found))
            at += 1
        return found

    small = smallest(0, 3)
    if not small or small[0] > room:
        return (item,)
    at = bisect_right(lengths, room) - 1
    mate = lengths[at] if others(lengths[at]) else lengths[at - 1]
    pair = tuple(sorted((item, mate), reverse=True))
    # One mate fills the sequence, or no two mates fit: the largest mate replaces any other choice.
    if mate == room or sum(small[:2]) > room or len(small) < 2:
        return pair
    if len(small) < 3 or sum(small) > room:
        best = _best_pair(lengths, others, room)
        if mate >= sum(best):
            return pair
        # Largest mate and the largest that fits beside it, if no two mates are both longer than the latter.
        if best[0] == mate and (sum(above := smallest(best[1], 2)) > room or len(above) < 2):
            return tuple(sorted((item, *best), reverse=True))
    return None


def _best_pair(lengths: list[int], others, room: int) -> tuple[int, int]:
    """The two pieces that fill the room best, the larger first."""
    best, low, high = (0, 0), 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[high], lengths[low]
        if a + b > room or not others(a):
            high -= 1
            continue
        if others(b) >= 1 + (a == b) and a + b > sum(best):
            best = (a, b)
        low += 1
    return best


def _best_fit(items: list[tuple[int, int]], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, on groups of equal sequences; items come in order of falling length."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(layout: tuple[int, ...], times: int, room: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((layout, times))

    for length, count in items:
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if count >= each:
                    put((length,) * each, count // each, capacity - each * length)
                if count % each:
                    put((length,) * (count % each), 1, capacity - count % each * length)
                break
            room = rooms[at]
            layout, times = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            each = min(room // length, count)
            used = min(times, count // each)
            if times > used:
                put(layout, times - used, room)
            put(layout + (length,) * each, used, room - each * length)
            count -= used * each
    return [group for groups in open_.values() for group in groups]


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces with a `length` of 1 to capacity; they are gapless from 0.

    `cut` is read several times and must be stable (a table or a checkpoint).
    Every row is packed, repeated ones too. Columns named sequence_id or offset
    are replaced.
    """
    cut = cut.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    sequences, given = 0, Counter()
    for layout, times in sorted(pack_lengths(counts, capacity), reverse=True):
        offset = 0
        for length, n in Counter(layout).items():
            # Ranks given[length] .. + n * times of this length; n of them lie side by side in each sequence.
            slots.setdefault(length, []).append((given[length], sequences, n, offset))
            given[length] += n * times
            offset += n * length
        sequences += times
    kind = "array<struct<first long, sequence long, each int, offset long>>"
    table = cut.sparkSession.createDataFrame([(k, v) for k, v in slots.items()], f"length long, slots {kind}")

    # Ranks among equal lengths: within parts of bounded size, plus the sizes of the parts before.
    parts = 1 + sum(counts.values()) // RANKED
    spread = cut.withColumn("_part", F.pmod(F.xxhash64(*cut.columns), F.lit(parts * 16)))
    sizes = spread.groupBy("length", "_part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    order = [c for c in cut.columns if c != "length"]
    ranked = spread.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1)
    ranked = ranked.join(sizes, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before")).join(F.broadcast(table), "length")
    slot = F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("_rank")), -1)
    placed = ranked.withColumn("_slot", slot).withColumn("_rank", F.col("_rank") - F.col("_slot.first"))
    return placed.select(
        *cut.columns,
        (F.col("_slot.sequence") + F.floor(F.col("_rank") / F.col("_slot.each"))).cast("long").alias("sequence_id"),
        (F.col("_slot.offset") + F.col("_rank") % F.col("_slot.each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Tokenises, cuts and packs documents (doc_id, text); null and empty texts are an end mark alone."""
    ensure_checkpoint_dir(documents.sparkSession)
    cut = documents.select("doc_id", F.explode(pieces(F.col("text"), tokenizer, length)).alias("p")).select("doc_id", "p.*")
    return pack(cut.checkpoint(), length)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the vocabulary in TOKENIZER_DIR that folds case."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
