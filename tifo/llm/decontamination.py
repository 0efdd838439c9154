"""Finds benchmark items in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units and names (capitalised words
inside a sentence), of however many words, become typed placeholders. Windows
of WINDOW words are joined by hash, those of templates and those of the words as
written. Windows that lie on one diagonal (same distance between the places in
document and item) are one occurrence; it counts as a leak if it covers enough
of the item and each value of the item's placeholders is replaced by one and the
same value throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.llm.blocks import PUNCTUATION, Block, explode_blocks, list_column, mix, window_sum
from tifo.sources.tables import read_table

#: Words in a window; items with fewer are one window, those with fewer than LEAST_WORDS are left out unless asked for.
WINDOW = 8
LEAST_WORDS = 4
#: Share of an item's windows that an occurrence must have.
MIN_COVERAGE = 0.5
#: Cells of the filter that spares documents' other windows the join. Its size is the same for any benchmark.
FILTER_CELLS = 1 << 22
#: What counts as a unit after a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "lb", "pounds", "ml", "l", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees", "mph", "kmh")

_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))
#: What may stand between the words of one number (3.5, 1,200), and of one name.
_IN_NUMBERS, _IN_NAMES = list(b".,"), list(b" -'\n")
_MARKS = np.isin(np.arange(256), list(b".!?:;\n\"([*#"))


def _unit_hashes() -> np.ndarray:
    text = " ".join(UNITS).encode()
    return Block(np.frombuffer(text, np.uint8), np.array([0, len(text)])).words.hash


class Template(NamedTuple):
    """Pieces of texts in order: hash in the template, hash as written (without case), whether it fills a placeholder; and where each text's pieces begin."""

    hash: np.ndarray
    written: np.ndarray
    slot: np.ndarray
    first: np.ndarray


def templates(block: Block) -> tuple[Template, Template]:
    """The words of texts as written, and as templates where a number or name of several words is one piece."""
    words = block.split(PUNCTUATION)
    written = block.lower().slices(words.start, words.end)
    plain = Template(written, written, np.zeros(len(written), bool), words.first)
    if not len(written):
        return plain, plain
    first = block.data[words.start]
    number = (first >= 48) & (first < 58)
    marks = np.concatenate(([0], np.cumsum(_MARKS[block.data])))
    previous = np.concatenate(([0], words.end[:-1]))
    begins = np.zeros(len(written), bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    inside = (marks[words.start] == marks[previous]) & ~begins  # no sentence ends between the word before and this one
    # Words wholly in capitals are emphasis, not names.
    second = block.data[np.minimum(words.start + 1, len(block.data) - 1)]
    capital = (first >= 65) & (first < 91) & ((second < 65) | (second > 90)) & (words.end - words.start > 1)
    name = inside & capital
    unit = np.isin(written, _unit_hashes()) & np.concatenate(([False], number[:-1]))

    between = np.where((words.start - previous == 1) & ~begins, block.data[previous], 0)
    follows = name & np.isin(between, _IN_NAMES)
    follows[1:] &= capital[:-1]
    name[:-1] |= follows[1:]  # also the first word of a sentence, if the name goes on
    follows[1:] |= number[1:] & number[:-1] & np.isin(between[1:], _IN_NUMBERS)
    start = np.flatnonzero(~follows)
    place = np.arange(len(written)) - np.repeat(start, np.diff(np.append(start, len(written))))
    value = np.add.reduceat(written * (2 * place + 1).astype(np.uint64), start)
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))[start]
    return plain, Template(np.where(kind > 0, kind, value), value, kind > 0, np.searchsorted(start, words.first))


class Windows(NamedTuple):
    """Text number, place, hash, length and form (template or as written) of each window, and the values in its placeholders."""

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    size: np.ndarray
    loose: np.ndarray
    values: Callable[[np.ndarray], pa.Array]


def _windows(block: Block, spans: Iterable[int], whole: bool) -> list[Windows]:
    """All windows as written, then those of templates that have enough plain words; whole: spans under WINDOW take whole texts only."""
    found = []
    for loose, form in enumerate(templates(block)):
        text = np.repeat(np.arange(block.size), np.diff(form.first))
        slots = np.concatenate(([0], np.cumsum(form.slot)))
        parts = [(text[:0], text[:0].astype(np.uint64), text[:0])]
        for span in spans:
            at = np.flatnonzero(np.arange(len(text)) + span <= form.first[1:][text]) if len(text) else text
            if whole and span < WINDOW:
                at = at[np.diff(form.first)[text[at]] == span]
            # Windows of little but placeholders fit anything.
            at = at[2 * (slots[at + span] - slots[at]) <= span]
            parts.append((at, mix(window_sum(form.hash, span)[at] + np.uint64(2 * span + loose)), np.full(len(at), span)))
        at, hashes, size = (np.concatenate(x) for x in zip(*parts, strict=True))
        values = partial(_values, at, size, form.slot, form.written)
        found.append(Windows(text[at], at - form.first[text[at]], hashes, size, np.full(len(at), bool(loose)), values))
    return found


def _values(at: np.ndarray, span: np.ndarray, slot: np.ndarray, written: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """Per chosen window, the hashes of what fills its placeholders."""
    at, span = at[chosen], span[chosen]
    if not slot.any() or not len(at):
        return list_column(np.zeros(0, np.int64), np.zeros(len(at) + 1, np.int64))
    inside = np.arange(WINDOW)[None, :] < span[:, None]
    place = np.minimum(at[:, None] + np.arange(WINDOW), len(slot) - 1)
    filled = slot[place] & inside
    return list_column(written[place][filled].view(np.int64), np.concatenate(([0], np.cumsum(filled.sum(axis=1)))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows (key, item_id, coverage, same_values): items of `benchmark` (item_id, text) found in `documents` (key, text).

    coverage is the share of the item's windows found in one occurrence (of its
    template or of its words as written, whichever is more), same_values tells
    whether its placeholders are filled as in the item. Null and empty texts
    match nothing; items of fewer than WINDOW words must occur as a whole, and
    those of fewer than `least_words` (1: none) are left out. Repeated rows give
    one result per pair. Rows with a null key are left out.
    """

    def item_windows(rows: pa.RecordBatch, block: Block) -> dict:
        forms = _windows(block, range(least_words, WINDOW + 1), True)
        text, place, hashes, size, loose = (np.concatenate(x) for x in list(zip(*forms, strict=True))[:5])
        windows = np.concatenate([np.bincount(f.text, minlength=block.size)[f.text] for f in forms])
        own = pa.concat_arrays([f.values(np.arange(len(f.text))) for f in forms])
        return {"item_id": rows.column("item_id").take(pa.array(text)), "hash": hashes.view(np.int64), "at": place, "loose": loose, "windows": windows, "size": size, "own": own}

    items = explode_blocks(benchmark.select("item_id", "text").where("item_id is not null"), item_windows, "item_id long, hash long, at int, loose boolean, windows int, size int, own array<long>").distinct()
    spans = [r.size for r in items.select("size").distinct().collect()]
    cells = items.select(F.pmod("hash", F.lit(FILTER_CELLS)).alias("cell")).distinct().toPandas()["cell"].to_numpy()
    known = np.zeros(FILTER_CELLS, bool)
    known[cells.astype(np.int64)] = True
    packed = np.packbits(known)

    def likely_windows(rows: pa.RecordBatch, block: Block) -> dict:
        text, place, hashes, found = [], [], [], []
        for form in _windows(block, spans, False):
            cell = form.hash.view(np.int64) & (FILTER_CELLS - 1)
            likely = np.flatnonzero(packed[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
            text.append(form.text[likely])
            place.append(form.place[likely])
            hashes.append(form.hash[likely].view(np.int64))
            found.append(form.values(likely))
        return {key: rows.column(key).take(pa.array(np.concatenate(text))), "hash": np.concatenate(hashes), "place": np.concatenate(place), "found": pa.concat_arrays(found)}

    kind = documents.schema[key].dataType.simpleString()
    windows = explode_blocks(documents.select(key, "text").where(F.col(key).isNotNull()), likely_windows, f"`{key}` {kind}, hash long, place int, found array<long>")
    both = windows.join(items.drop("size"), "hash").withColumn("pairs", F.arrays_zip("own", "found"))
    occurrence = both.groupBy(key, "item_id", "loose", (F.col("place") - F.col("at")).alias("shift")).agg(
        (F.count_distinct("at") / F.max("windows")).alias("coverage"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    )
    one_each = F.size(F.array_distinct(F.transform("pairs", lambda p: p["own"]))) == F.size("pairs")
    leaks = occurrence.where((F.col("coverage") >= MIN_COVERAGE) & one_each).withColumn("same", F.forall("pairs", lambda p: p["own"] == p["found"]))
    # Part of a changed item stands as written, too: the fuller occurrence tells.
    return leaks.groupBy(key, "item_id").agg(F.max("coverage").alias("coverage"), F.max_by("same", F.struct("coverage", "same")).alias("same_values"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document has, by document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
