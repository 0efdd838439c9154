"""Near duplicates: an exact Jaccard join over sets of word shingles.

1. Texts with equal shingle sets form one class; only classes are compared.
2. Two sets of similarity MIN_PERCENT or more share one of the first quarter of
   their shingles in any common order. The order is by hash, with shingles that
   very many texts have last, so common passages rarely bring texts together.
3. Classes that share a shingle are searched with signature trees: nodes hold
   the combined token bitmap and the range of sizes of the sets below. Two
   trees' nodes are visited together, and left as soon as the overlap they could
   have at most is too small.
4. Sets that bitmaps can't tell apart make families. The sets themselves of each
   family are brought together once, searched likewise and compared.

Searches give no more pairs than it takes to connect what belongs together, so
their number grows with the texts, however many copies a group has. Every link
that counts is verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tifo.llm.blocks import Block, explode_blocks, mix, sums, window_sum
from tifo.llm.counts import count_table
from tifo.operators.graph import components
from tifo.session import ensure_checkpoint_dir
from tifo.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Cells of the table that tells very common shingles; the same for any corpus.
COMMON_CELLS = 1 << 18
#: Sets that one tree holds at most; larger groups are compared part by part.
TREE_SETS = 2048
LEAF_SETS = 16
#: Where whole sets are at hand, bitmaps are so many times wider, so that they tell more sets apart.
WIDER = 8
_SHINGLE = np.uint64(2**48 - 1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and 48-bit hash of every shingle; a text of fewer than SHINGLE_WORDS words is one shingle."""
    words = block.lower().words
    hashes, at = words.windows(SHINGLE_WORDS)
    text = words.text[at]
    n = np.diff(words.first)
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == size)
        if len(short):
            hashes = np.concatenate((hashes, mix(window_sum(words.hash, size)[words.first[short]] + np.uint64(size))))
            text = np.concatenate((text, short))
    return text.astype(np.uint64), hashes >> np.uint64(16)


def shingle_sets(block: Block, order: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All texts' different shingles in order, and where each text's begin; order may turn the hashes into other 48-bit numbers first."""
    text, hashes = _shingles(block)
    both = np.sort(text << np.uint64(48) | (order(hashes) if order else hashes))
    both = both[np.concatenate(([True], both[1:] != both[:-1]))] if len(both) else both
    return both & _SHINGLE, np.searchsorted(both >> np.uint64(48), np.arange(block.size + 1))


def _classes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return mix(sums(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)).view(np.int64), first).view(np.uint64) + np.diff(first).astype(np.uint64)).view(np.int64)


def members(documents: DataFrame, key: str) -> DataFrame:
    """Per row of documents: key, n_shingles and class."""

    def scan(rows: pa.RecordBatch, block: Block) -> dict:
        hashes, first = shingle_sets(block)
        return {key: rows.column(key), "n_shingles": np.diff(first), "class": _classes(hashes, first)}

    kind = documents.schema[key].dataType.simpleString()
    return explode_blocks(documents.select(key, "text"), scan, f"`{key}` {kind}, n_shingles long, class long")


def _first_shingles(documents: DataFrame) -> DataFrame:
    """Rows (token, class) of the shingles that two similar sets can't both miss."""

    def cells(_, block: Block) -> np.ndarray:
        return (_shingles(block)[1] & np.uint64(COMMON_CELLS - 1)).astype(np.int64)

    seen = count_table(documents, COMMON_CELLS, cells)
    usual = seen.mean()
    common = np.where(seen > usual + 8 * np.sqrt(usual) + 8, np.log2(np.maximum(seen, 1)) + 1, 0).astype(np.uint64) << np.uint64(42)

    def rare_first(hashes: np.ndarray) -> np.ndarray:
        return common[(hashes & np.uint64(COMMON_CELLS - 1)).astype(np.int64)] | hashes >> np.uint64(6)

    seen_here: set[int] = set()  # each task fills its own, so that copies send their shingles once a task

    def scan(_, block: Block) -> dict:
        classes = _classes(*shingle_sets(block))
        tokens, first = shingle_sets(block, rare_first)
        new = np.array([c not in seen_here and not seen_here.add(c) for c in classes.tolist()], bool)
        n = np.diff(first)
        text = np.repeat(np.arange(block.size), n)
        need = n - (MIN_PERCENT * n + 99) // 100 + 1
        kept = (np.arange(len(text)) - first[text] < need[text]) & new[text]
        return {"token": tokens[kept].view(np.int64), "class": classes[text[kept]]}

    return explode_blocks(documents.select("text"), scan, "token long, class long")


def _sets(documents: DataFrame, wanted: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(class, n, data) of the wanted classes; form turns a set's hashes into data."""
    cells = 1 << 24
    chosen = np.zeros(cells, bool)  # spares other texts the way to the JVM; its size is fixed
    chosen[_cells(wanted, cells)] = True
    packed = np.packbits(chosen)
    seen_here: set[int] = set()

    def scan(_, block: Block) -> dict:
        hashes, first = shingle_sets(block)
        classes = _classes(hashes, first)
        cell = classes & (cells - 1)
        likely = np.flatnonzero(packed[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
        likely = [k for k in likely if classes[k] not in seen_here and not seen_here.add(classes[k])]
        return {"class": classes[likely], "n": np.diff(first)[likely], "data": [form(hashes[first[k] : first[k + 1]].astype(np.uint32)) for k in likely]}

    found = explode_blocks(documents.select("text"), scan, "class long, n int, data binary")
    return found.join(wanted, "class", "left_semi").groupBy("class").agg(F.first("n").alias("n"), F.first("data").alias("data")).checkpoint()


def _whole(shingles: np.ndarray) -> bytes:
    return np.sort(shingles).tobytes()


def _cells(wanted: DataFrame, cells: int) -> np.ndarray:
    """The different cells (class modulo a fixed number) of the wanted classes."""
    return wanted.select(F.pmod("class", F.lit(cells)).cast("int").alias("cell")).distinct().toPandas()["cell"].to_numpy()


def _similar(p: np.ndarray, q: np.ndarray) -> bool:
    both = len(np.intersect1d(p, q, assume_unique=True))
    return 100 * both >= MIN_PERCENT * (len(p) + len(q) - both)


def _width(step: np.ndarray | int) -> np.ndarray:
    """Bits of the signatures in a size step: as many as shingles or more, a power of two."""
    return 1 << np.ceil(np.log2((4 / 3) ** (np.asarray(step) + 1) + 64)).astype(np.int64)


def _signature(shingles: np.ndarray) -> bytes:
    """The token bitmap of a set, wide enough for the size step after its own."""
    return _bitmap(shingles, int(_width(int(np.log(len(shingles)) / np.log(4 / 3)) + 1))).tobytes()


def _bitmap(shingles: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros(width, bool)
    bits[shingles & np.uint32(width - 1)] = True
    return np.packbits(bits).view(np.uint64)


class SignatureTree:
    """Sets in order of size under nodes that combine LEAF_SETS, then twice as many each: bitmap, sizes, groups."""

    def __init__(self, bits: np.ndarray, n: np.ndarray, group: np.ndarray) -> None:
        self.bits, self.n, self.group = bits, n, group.copy()
        self.slack = n - np.bitwise_count(bits).sum(axis=1)  # shingles whose bit another one has too
        self.levels = []
        edge = np.arange(0, len(n), LEAF_SETS)
        level = [np.bitwise_or.reduceat(bits, edge), np.minimum.reduceat(n, edge), np.maximum.reduceat(n, edge), np.maximum.reduceat(self.slack, edge), np.minimum.reduceat(group, edge), np.maximum.reduceat(group, edge)]
        self.levels.append(level)
        while len(level[0]) > 1:
            edge = np.arange(0, len(level[0]), 2)
            level = [f.reduceat(x, edge) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum), level, strict=True)]
            self.levels.append(level)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of sets in different groups that may be similar enough."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, low, high, slack, least, most = self.levels[depth]
            keep = (a <= b) & (b < len(low)) & (a < len(low))
            a, b = a[keep], b[keep]
            most_overlap = np.minimum(np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(slack[a], slack[b]), np.minimum(high[a], high[b]))
            keep = 100 * most_overlap >= MIN_PERCENT * np.maximum(low[a], low[b])
            keep &= ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b]))
            a, b = a[keep], b[keep]
            if depth:
                a, b = (np.concatenate([2 * x + k for k in ks]) for x, ks in ((a, (0, 0, 1, 1)), (b, (0, 1, 0, 1))))
        inside = np.arange(LEAF_SETS)
        for p, q in zip(a, b, strict=True):
            i, j = (x.ravel() for x in np.meshgrid(p * LEAF_SETS + inside, q * LEAF_SETS + inside))
            keep = (i < j) & (j < len(self.n))
            i, j = i[keep], j[keep]
            keep = self.group[i] != self.group[j]
            i, j = i[keep], j[keep]
            overlap = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1) + np.minimum(self.slack[i], self.slack[j])
            keep = (100 + MIN_PERCENT) * np.minimum(overlap, np.minimum(self.n[i], self.n[j])) >= MIN_PERCENT * (self.n[i] + self.n[j])
            yield i[keep], j[keep]

    def joins(self, similar: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
        """As few of these pairs as connect the same sets; each makes its groups one, which spares the search what they have in common."""
        for pairs in self.pairs():
            for i, j in zip(*(x.tolist() for x in pairs), strict=True):
                if self.group[i] != self.group[j] and similar(i, j):
                    self.group[self.group == self.group[j]] = self.group[i]
                    yield i, j


def _tree_pairs(blocks: DataFrame, whole: bool) -> DataFrame:
    """Pairs that connect the sets in the signature trees of the blocks (block, step, part, class, n, data).

    If data are whole sets, the pairs are similar; if signatures, they may be.
    """

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def search(rows: pa.Table) -> pa.RecordBatch:
        """The pairs of some whole blocks."""
        keys = np.stack([rows[c].to_numpy() for c in ("block", "step", "part")])
        edge = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [rows.num_rows]))
        n, ids, data = rows["n"].to_numpy().astype(np.int64), rows["class"].to_numpy(), rows["data"]
        found = [np.zeros((2, 0), np.int64)]
        for low, high in zip(edge, edge[1:]):
            width = int(_width(keys[1, low]))
            sets = [np.frombuffer(x.as_buffer(), np.uint32 if whole else np.uint64) for x in data[low:high]]
            if whole:
                bits = [_bitmap(x, WIDER * width) for x in sets]
            else:
                bits = [np.bitwise_or.reduce(x.reshape(-1, width // 64), axis=0) for x in sets]
            joins = list(SignatureTree(np.stack(bits), n[low:high], np.arange(high - low)).joins(lambda i, j: not whole or _similar(sets[i], sets[j])))
            found.append(ids[low + np.array(joins, np.int64).reshape(-1, 2).T])
        pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.record_batch(list(pairs), schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Searches whole blocks; the last one of a batch waits for the next batch."""
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = [rows[c][-1] for c in ("block", "step", "part")] if rows.num_rows else []
            same = np.all([rows[c].to_numpy() == v.as_py() for c, v in zip(("block", "step", "part"), last)], axis=0) if last else np.ones(0, bool)
            cut = int(np.argmax(same)) if len(same) else 0
            if cut:
                yield search(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None and held.num_rows:
            yield search(held)

    key = ["block", "step", "part"]
    return blocks.repartition(*key).sortWithinPartitions(*key, "n").mapInArrow(run, "a long, b long").distinct()


def similar_classes(documents: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes of `documents` (text) as all pairs of similar sets would."""
    ensure_checkpoint_dir(documents.sparkSession)
    same = Window.partitionBy("token")
    rows = _first_shingles(documents).withColumns({"first": F.min("class").over(same), "last": F.max("class").over(same)})
    shared = rows.where("first < last").select("token", "class").distinct().checkpoint()
    signed = _sets(documents, shared.select("class").distinct(), _signature)

    # Tokens that the same classes share make one block.
    told = shared.withColumn("block", F.sum(F.shiftright(F.xxhash64("class"), 20)).over(same)).select("block", "class").distinct()
    alike = _tree_pairs(_blocks(told, signed), whole=False).checkpoint()
    families = components(alike).select(F.col("component").alias("block"), F.col("node").alias("class")).checkpoint()
    return _tree_pairs(_blocks(families, _sets(documents, families.select("class"), _whole)), whole=True)


def _blocks(told: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks (block, class) cut by size into what one tree holds, with the data of `sets`; any two similar sets of a block meet in a tree."""
    # Similar sets are in the same size step or in neighbouring ones; each set goes to its own and the next.
    step = F.floor(F.log("n") / F.log(F.lit(4 / 3))).cast("int")
    stepped = told.join(sets.select("class", "n"), "class").withColumn("step", F.explode(F.array(step, step + 1)))
    sizes = stepped.groupBy("block", "step").agg(F.count("*").alias("size")).where("size > 1").withColumn("parts", F.ceil(F.col("size") * 2 / TREE_SETS).cast("int"))
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    parted = stepped.join(sizes.drop("size"), ["block", "step"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = parted.withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
    return blocks.join(sets.select("class", "data"), "class").select("block", "step", "part", "class", "n", "data")


def near_duplicates(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows (key, n_shingles, component_id) for every row of `documents` (key, text).

    component_id is the smallest key reachable over links of similarity
    MIN_PERCENT or more. Texts without words (null, empty, blank) link with
    nothing and keep their own key; null keys link, but give no id.
    """
    name, key = key, "id"
    documents = documents.select(F.col(f"`{name}`").alias(key), "text")
    found = members(documents, key)
    linked = components(similar_classes(documents)).select(F.col("node").alias("class"), "component")
    classes = found.where("n_shingles > 0").groupBy("class").agg(F.min(key).alias("least")).join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = classes.join(least, "component").select("class", "component_id")
    out = found.withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class"))).join(ids, "class", "left")
    return out.select(F.col(key).alias(name), "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
