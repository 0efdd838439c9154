"""Quality rules: counts of words, symbols and repetitions, and perplexity bands by language.

The language model is a modified Kneser-Ney model of ORDER bytes. Spark counts
its n-grams into tables that grow with the corpus, and joins them by n-gram to
those of each group of documents, so no task holds the whole model. It learns
from documents labelled as good, if there are any. A document is rejected if its
perplexity lies above or below the band of its language, which is set by good
documents that the model has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tifo.llm.blocks import Block, blocks, sums
from tifo.session import ensure_checkpoint_dir
from tifo.sources.tables import read_table

WINDOW = 5
#: Bytes in an n-gram.
ORDER = 5
#: Bytes of text whose n-grams are looked up together.
GROUP_BYTES = 1 << 23
#: Share of a language's good documents beyond either end of its band, and how many it takes to tell.
OUTSIDE, LEAST_GOOD = 0.002, 50
#: Without labels: a band's half width in median distances from the median. A text of n characters is given NOISE / sqrt(n) more.
BAND, NOISE = 8.0, 1.0
SYMBOLS = b"#*$%&|<>"
_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
MEASURES = StructType([*(StructField(c, LongType()) for c in _COUNTS), StructField("loss", DoubleType()), StructField("n_bytes", LongType())])


def _plain_bytes() -> np.ndarray:
    """Byte values with all digits as one and all white space as one."""
    out = np.arange(256)
    out[48:58], out[[9, 10, 11, 12, 13]] = 48, 32
    return out


_PLAIN = _plain_bytes()


def _codes(block: Block) -> np.ndarray:
    """The n-gram that ends at each byte, as a number; texts begin after white space."""
    c = _PLAIN[block.data]
    into = np.arange(len(c)) - np.repeat(block.first[:-1], np.diff(block.first))
    out = c.copy()
    for k in range(1, min(ORDER, len(c) + 1)):
        out[k:] |= np.where(into[k:] >= k, c[:-k], 32) << 8 * k
        out[:k] |= 32 << 8 * k
    for k in range(len(c) + 1, ORDER):
        out |= 32 << 8 * k
    return out


def kneser_ney(grams: DataFrame) -> DataFrame:
    """The log-probability (loss: its negative) of the last byte of every n-gram of `grams` (gram, n); n may be 0."""
    levels = [grams]
    for k in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each byte that was seen before it.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        levels.append(levels[-1].groupBy(shorter.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for level in reversed(levels):
        n = [max(x, 1) for x in level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()]
        y = n[0] / (n[0] + 2 * n[1])
        one, two, more = (float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.95 * k)) for k in (1, 2, 3))
        off = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = Window.partitionBy(F.shiftright("gram", 8))
        parts = level.select("gram", (F.col("n") - off).alias("_own"), F.sum("n").over(context).alias("_all"), F.sum(off).over(context).alias("_off"))
        if lower is None:
            parts = parts.withColumn("_p", F.lit(1 / 256))
        else:
            size = 8 * (len(levels) - 1 - levels.index(level))
            parts = parts.withColumn("_short", F.col("gram").bitwiseAND(F.lit((1 << size) - 1))).join(lower.select(F.col("gram").alias("_short"), F.col("p").alias("_p")), "_short")
        share = F.when(F.col("_all") > 0, (F.col("_own") + F.col("_off") * F.col("_p")) / F.col("_all")).otherwise(F.col("_p"))
        lower = parts.select("gram", share.alias("p"))
    return lower.select("gram", (-F.log("p")).cast("float").alias("loss"))


def _repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which pieces occur in their text more than once, and whether another one like it comes before."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    out = np.zeros((2, len(hashes)), bool)
    out[0, order[1:][same]] = out[0, order[:-1][same]] = out[1, order[1:][same]] = True
    return out


def measure(block: Block) -> dict[str, np.ndarray]:
    """All counts of each text."""
    words, lines = block.words, block.lines
    points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    dup_lines = np.zeros(len(full), bool)
    dup_lines[full] = _repeated(lines.hash[full], lines.text[full])[1]
    hashes, at = words.windows(WINDOW)
    at = at[_repeated(hashes, words.text[at])[0]]
    covered = np.zeros(len(words.start) + WINDOW + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return {
        "n_words": np.diff(words.first),
        "word_chars": sums(points[words.end] - points[words.start], words.first),
        "n_symbols": sums(np.isin(block.data, list(SYMBOLS)), block.first),
        "n_dup_lines": sums(dup_lines, lines.first),
        "n_repeat_words": sums(np.cumsum(covered)[: len(words.start)] > 0, words.first),
        "n_bytes": np.diff(block.first),
    }


def measure_all(documents: DataFrame, learn: DataFrame | None) -> DataFrame:
    """Adds all counts and loss, the mean log-loss of a text's bytes, to `documents` (doc_id, text, others); text is dropped.

    The model learns from the documents named in `learn` (doc_id), or from all.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("doc_id"), F.lit(size // GROUP_BYTES + 1)).cast("int").alias("_group")
    grouped = documents.select("*", group).groupBy("_group")
    learn = documents.select("doc_id").limit(0) if learn is None else learn
    everything = learn.isEmpty()

    def count(key: tuple, rows: pa.Table, chosen: pa.Table) -> pa.Table:
        # A side without rows has no columns either.
        learns = np.full(len(rows), everything)
        if len(rows) and len(chosen):
            learns |= pc.is_in(rows.column("doc_id"), chosen.column("doc_id").combine_chunks()).to_numpy()
        found = []
        for low, block in blocks(rows.column("text").combine_chunks(), 1 << 20) if len(rows) else ():
            codes = _codes(block)
            grams = np.unique(codes)
            learnt = codes[np.repeat(learns[low : low + block.size], np.diff(block.first))]
            found.append((grams, np.bincount(np.searchsorted(grams, learnt), minlength=len(grams))))
        grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(g for g, _ in found)]))
        total = np.zeros(len(grams), np.int64)
        for g, n in found:
            total[np.searchsorted(grams, g)] += n
        return pa.table({"_group": pa.array(np.full(len(grams), key[0].as_py()), pa.int32()), "gram": grams, "n": total})

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        gram, loss = (known.column(c).to_numpy() if len(known) else np.zeros(0) for c in ("gram", "loss"))
        order = np.argsort(gram)
        gram, loss = gram[order], loss[order].astype(float)
        parts = []
        for _, block in blocks(rows.column("text").combine_chunks()):
            total = sums(loss[np.searchsorted(gram, _codes(block))] if len(gram) else np.zeros(0), block.first)
            parts.append(measure(block) | {"loss": total / np.maximum(np.diff(block.first), 1)})
        out = rows.drop_columns(["text", "_group"])
        for f in MEASURES:
            out = out.append_column(f.name, pa.array(np.concatenate([p[f.name] for p in parts] or [np.zeros(0)])).cast(to_arrow_type(f.dataType)))
        return out

    counted = grouped.cogroup(learn.select("doc_id", group).groupBy("_group")).applyInArrow(count, "_group int, gram long, n long")
    model = kneser_ney(counted.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    known = counted.select("_group", "gram").join(model, "gram")
    schema = StructType([f for f in documents.schema if f.name != "text"] + MEASURES.fields)
    return grouped.cogroup(known.groupBy("_group")).applyInArrow(score, schema)


def judge_quality(documents: DataFrame, good: DataFrame | None = None) -> DataFrame:
    """Adds the counts, base_failed, loss (log-perplexity) and kept to every row of `documents` (doc_id, text, lang); text is dropped.

    `good` (doc_id) names documents known to be good: the model learns from half
    of them, and the other half sets the bands. Without any, all documents do
    both. Null texts count as empty and fail. Rows without lang are a language of
    their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "lang", "text", "base_failed", "kept", *MEASURES.names)]
    documents = documents.select("doc_id", "lang", "text", *([F.struct(*others).alias("own")] if others else []))
    known = good is not None and not good.isEmpty()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measure_all(documents, good.where(half) if known else None)
    rows = measured.withColumn("base_failed", failed).withColumn("_lang", F.coalesce("lang", F.lit(""))).checkpoint()
    sets = rows.where("not base_failed")
    if known:
        sets = sets.join(good.where(~half).hint("merge"), "doc_id", "left_semi")
    room = NOISE / F.sqrt(F.greatest("n_bytes", F.lit(1)))
    if known:
        # Languages with too few good documents take the band of all.
        ends = F.percentile_approx("loss", F.array(F.lit(OUTSIDE), F.lit(1 - OUTSIDE)), 10000)
        low, high = sets.agg(ends).first()[0] or (float("-inf"), float("inf"))
        bands = sets.groupBy("_lang").agg(ends.alias("_ends"), F.count("*").alias("_n")).where(F.col("_n") >= LEAST_GOOD).select("_lang", F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high"))
    else:
        usual = sets.groupBy("_lang").agg(F.percentile_approx("loss", 0.5, 10000).alias("_middle"))
        spread = F.percentile_approx(F.abs(F.col("loss") - F.col("_middle")), 0.5, 10000)
        bands = sets.join(usual, "_lang").groupBy("_lang", "_middle").agg(spread.alias("_spread"))
        bands = bands.select("_lang", (F.col("_middle") - BAND * F.col("_spread")).alias("_low"), (F.col("_middle") + BAND * F.col("_spread")).alias("_high"))
        low, high = float("-inf"), float("inf")
    inside = F.col("loss").between(F.coalesce("_low", F.lit(low)) - room, F.coalesce("_high", F.lit(high)) + room)
    bands = F.broadcast(bands) if bands.count() < 10_000 else bands
    judged = rows.join(bands, "_lang", "left").withColumn("kept", ~F.col("base_failed") & inside)
    return judged.select("doc_id", "lang", *(["own.*"] if others else []), *(c for c in MEASURES.names if c != "n_bytes"), "base_failed", "kept")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), good).drop("lang")
