"""Removes passages of LENGTH bytes or more that an earlier document has.

Every window of LENGTH bytes is known by its anchor, the lowest hash among the
SEED-byte strings in it, so equal windows have equal anchors, and neighbouring
windows mostly share one. Anchors that only one text has can't belong to a
repeat; only stretches around the others are compared. A task first settles the
stretches that an earlier document of its own has, so a passage that very many
documents share is sent on about once a task; the rest is grouped by anchor and
compared window by window. Nothing is compared across documents' ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.llm.blocks import Block, blocks
from tifo.sources.tables import read_table

LENGTH, SEED = 50, 20
#: Bits of the filter for shared anchors; its size is the same for any corpus.
#: Anchors are told apart by KEY_BITS bits; two that agree by chance are only compared in vain.
FILTER_BITS, KEY_BITS = 27, 34
#: The filter is made in slices, each by one task from the anchors that fall into it.
SLICE_BITS = 17
#: Anchors, and stretches, that a task holds before it sends them on.
HELD_ANCHORS, HELD_STRETCHES = 1 << 21, 1 << 18
#: Bits of an anchor that group stretches; their windows are compared by hashes of their own.
GROUP_BITS = 40


def _anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows with one anchor: the anchor, its text, first and last window."""
    size = len(block.data)
    if size < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(size - SEED + 1)
    low = block.slices(at, at + SEED)
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:])
    rest = LENGTH - SEED + 1 - 16
    low = np.minimum(low[: len(low) - rest], low[rest:])[: size - LENGTH + 1]
    text = np.repeat(np.arange(block.size), np.diff(block.first))[: len(low)]
    inside = np.arange(len(low)) + LENGTH <= block.first[1:][text]
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    ends = np.concatenate((first[1:], [len(low)]))
    last = np.minimum(ends - 1, block.first[1:][text[first]] - LENGTH)
    return low[first].view(np.int64), text[first], first, last


def _send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors' keys by slice of the filter, packed; once for each text, twice at most."""
    inner = KEY_BITS - FILTER_BITS + SLICE_BITS

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.unique(np.concatenate(held)) >> np.uint64(64 - KEY_BITS) if held else np.zeros(0, np.uint64)
        keys = keys[np.concatenate((np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]))]
        part = (keys >> np.uint64(inner)).astype(np.int32)
        edge = np.flatnonzero(np.concatenate((part[:1] >= 0, part[1:] != part[:-1])))
        values = (keys & np.uint64((1 << inner) - 1)).astype(np.uint32)
        return pa.record_batch([pa.array(part[edge]), pa.array([v.tobytes() for v in np.split(values, edge[1:])] if len(edge) else [], pa.binary())], ["slice", "keys"])

    held, size, texts = [], 0, 0
    for batch in batches:
        for _, block in blocks(batch.column("text")):
            anchor, text, _, _ = _anchors(block)
            number = (text + texts).astype(np.uint64) & np.uint64((1 << (64 - KEY_BITS)) - 1)
            held.append(anchor.view(np.uint64) << np.uint64(64 - KEY_BITS) | number)
            texts, size = texts + block.size, size + len(anchor)
            if size >= HELD_ANCHORS:
                yield packed(held)
                held, size = [], 0
    yield packed(held)


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A slice's bits for the keys that come twice; the rows of a slice follow one another."""
    extra = np.uint32(KEY_BITS - FILTER_BITS)
    seen = np.zeros(1 << (KEY_BITS - FILTER_BITS + SLICE_BITS), bool)
    part, bits = None, np.zeros(1 << SLICE_BITS, bool)

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["slice", "bits"])

    for batch in batches:
        for k, keys in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if k != part:
                if part is not None:
                    yield done()
                part = k
                seen[:] = bits[:] = False
            keys = np.frombuffer(keys.as_buffer(), np.uint32)
            bits[keys[seen[keys]] >> extra] = True
            bits[keys[1:][keys[1:] == keys[:-1]] >> extra] = True
            seen[keys] = True
    if part is not None:
        yield done()


def _shared_anchors(documents: DataFrame) -> np.ndarray:
    """The packed filter of anchors that two texts or more have."""
    sent = documents.select("text").mapInArrow(_send_anchors, "slice int, keys binary")
    found = sent.repartition("slice").sortWithinPartitions("slice").mapInArrow(_find_shared, "slice int, bits binary")
    size = (1 << SLICE_BITS) // 8
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for k, bits in found.collect():
        out[k * size : (k + 1) * size] = np.frombuffer(bits, np.uint8)
    return out


def _settle(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches to compare, and without bytes the ranges made of stretches that a smaller id among these rows has too."""
    rows = pa.Table.from_batches(held).combine_chunks()
    doc, text, start, end, content = (rows[c].to_numpy() for c in ("doc_id", "text_id", "start", "end", "content"))
    order = np.lexsort((doc, content))
    new = np.concatenate((order[:1] >= 0, content[order][1:] != content[order][:-1]))
    least = np.empty(len(doc), np.int64)
    least[order] = doc[order][new][np.cumsum(new) - 1]
    settled = doc > least
    others = rows.filter(pa.array(~settled)).drop_columns("content")
    # Their bytes tell where they end.
    yield from others.set_column(others.column_names.index("end"), "end", pa.nulls(len(others), pa.int64())).to_batches()
    k = np.flatnonzero(settled)
    k = k[np.lexsort((start[k], text[k], doc[k]))]
    doc, text, start, end = doc[k], text[k], start[k], end[k]
    new = np.concatenate((k[:1] >= 0, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])))
    last = np.concatenate((new[1:], k[:1] >= 0))
    # They need no company, so they are dealt out by their place.
    yield pa.record_batch([pa.array(doc[new] * 31 + start[new]), pa.array(doc[new]), pa.array(text[new]), pa.array(start[new]), pa.array(end[last]), pa.nulls(int(new.sum()), pa.binary())], ["anchor", "doc_id", "text_id", "start", "end", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that an earlier document has, from stretches in order of anchor and document."""
    held, held_anchor = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), None
    for batch in batches:
        settled = batch.column("bytes").is_null()
        yield batch.filter(settled).select(["doc_id", "text_id", "start", "end"])
        batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        anchor, doc, start = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
        _, offsets, data = batch.column("bytes").cast(pa.large_binary()).buffers()
        first = np.frombuffer(offsets, np.int64)[: len(anchor) + 1]
        block = Block(np.frombuffer(data, np.uint8)[first[0] : first[-1]], first - first[0])
        count = np.diff(block.first) - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = block.first[row] + inner
        window = block.slices(at, at + LENGTH)
        if held_anchor != anchor[0]:
            held = (held[0][:0], held[1][:0])
        both, docs = np.concatenate((held[0], window)), np.concatenate((held[1], doc[row]))
        order = np.lexsort((docs, both))
        new = np.concatenate(([True], both[order][1:] != both[order][:-1]))
        least = np.empty(len(both), np.int64)
        least[order] = docs[order][new][np.cumsum(new) - 1]
        repeated = (least < docs)[len(held[0]) :]
        tail = np.concatenate((np.full(len(held[0]), held_anchor == anchor[-1]), anchor[row] == anchor[-1]))[order] & new
        held, held_anchor = (both[order][tail], docs[order][tail]), anchor[-1]
        begin = repeated & np.concatenate(([True], ~repeated[:-1] | (row[1:] != row[:-1])))
        end = repeated & np.concatenate((~repeated[1:] | (row[1:] != row[:-1]), [True]))
        rows = row[begin]
        yield pa.record_batch([pa.array(doc[rows]), batch.column("text_id").take(pa.array(rows)), pa.array(start[rows] + inner[begin]), pa.array(start[rows] + inner[end] + LENGTH)], ["doc_id", "text_id", "start", "end"])


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, text_id, start, end), which may overlap, of `documents` (doc_id, text_id, text) that occur in documents with smaller ids."""

    packed = _shared_anchors(documents)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for low, block in blocks(batch.column("text")):
                anchor, text, first, last = _anchors(block)
                cell = (anchor & ((1 << KEY_BITS) - 1)) >> (KEY_BITS - FILTER_BITS)
                k = np.flatnonzero(packed[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
                text, first, end = text[k], first[k], last[k] + LENGTH
                data, own, begin = block.data.tobytes(), pa.array(text + low), block.first[text]
                each = [pa.array(anchor[k] & ((1 << GROUP_BITS) - 1)), batch.column("doc_id").take(own), batch.column("text_id").take(own), pa.array(first - begin), pa.array(end - begin)]
                each += [pa.array([data[a:b] for a, b in zip(first, end, strict=True)], pa.binary()), pa.array(block.slices(first, end))]
                held.append(pa.record_batch(each, ["anchor", "doc_id", "text_id", "start", "end", "bytes", "content"]))
                size += len(k)
                if size >= HELD_STRETCHES:
                    yield from _settle(held)
                    held, size = [], 0
        if held:
            yield from _settle(held)

    rows = documents.select(F.col("doc_id").cast("long"), "text_id", "text")
    around = rows.mapInArrow(stretches, "anchor long, doc_id long, text_id int, start long, end long, bytes binary")
    return around.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(_compare, "doc_id long, text_id int, start long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Adds n_bytes, n_removed, n_spans and kept (the bytes left) to every row of `documents` (doc_id, text); text is dropped.

    Null texts are empty. Rows without an id lose nothing and take nothing from
    others; rows of one id don't count as repeats of one another.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept")]
    rows = documents.select("doc_id", "text", F.hash("text").alias("text_id"), *([F.struct(*others).alias("own")] if others else []))
    ranges = repeated_ranges(rows.where("doc_id is not null")).groupBy("doc_id", "text_id").agg(F.array_distinct(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, ranges, strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            parts, spans, done = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in found.as_py() or ()):
                if start > done or not spans:
                    parts.append(data[done:start])
                    spans += 1
                done = max(done, end)
            kept = b"".join([*parts, data[done:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    done = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "ranges")
    joined = rows.join(ranges, ["doc_id", "text_id"], "left").withColumn("_cut", done)
    return joined.select("doc_id", *(["own.*"] if others else []), "_cut.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each document, and a digest of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
