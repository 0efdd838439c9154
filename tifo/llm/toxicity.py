"""Toxicity scores from class-conditional Kneser-Ney models.

One model is trained on toxic documents, one on ordinary ones. Expressions
(single words and word pairs) are counted as Kneser-Ney counts them, by the
number of different contexts that they occur in; a context is a whole text, so
a text that repeats itself, or is copied, counts once. Each class's counts are discounted and
the mass won goes to backoff counts that both classes share, so an expression
that is rare everywhere says little about either class.

A document is compared under both models by its log-likelihood ratio per word,
over the whole text and over its most telling expression; a logistic curve over
the two, fitted on the training documents, gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.llm.blocks import PUNCTUATION, Block, Pieces, explode_blocks, sums, text_udf
from tifo.sources.tables import read_table

#: Training documents of each class at most; more would not change common expressions' ratios.
TRAINING_DOCUMENTS = 2000
#: What an expression's shared backoff count is at least, in contexts.
LEAST_BACKOFF = 20.0
#: Contexts that an expression needs, over both classes, to be kept in the model.
LEAST_CONTEXTS = 4


@dataclass
class ToxicityModel:
    """Expressions' hashes in order, the log-likelihood ratio of each, and the logistic curve's weights."""

    expressions: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def features(self, block: Block) -> np.ndarray:
        """Per text: 1, the highest ratio of an expression, and the mean ratio of marked words."""
        words, order = _terms(block)
        ratio = np.zeros(len(words.hash))
        for grams in order:
            if len(self.expressions):
                at = np.minimum(np.searchsorted(self.expressions, grams), len(self.expressions) - 1)
                ratio = np.where(self.expressions[at] == grams, self.ratios[at], ratio)
        n = np.diff(words.first)
        best = np.zeros(block.size)
        if len(ratio):
            best[n > 0] = np.maximum.reduceat(ratio, words.first[:-1][n > 0])
        return np.stack([np.ones(block.size), best, sums(ratio, words.first) / np.maximum(n, 1)], axis=1)

    def scores(self, block: Block) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(block) @ self.weights, -30, 30)))


def _terms(block: Block) -> tuple[Pieces, list[np.ndarray]]:
    """The words of each text without punctuation and case; for each the hash of it alone and with the word before."""
    words = block.lower().split(PUNCTUATION)
    before = np.concatenate(([np.uint64(0)], words.hash[:-1])) if len(words.hash) else words.hash
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    pairs = words.hash * np.uint64(3) + (before ^ (before >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
    return words, [words.hash, pairs]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney: what is taken off counts of one, two, and three or more."""
    n = np.maximum(np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5], 1).astype(float)
    y = n[0] / (n[0] + 2 * n[1])
    off = np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 1, 2, 3])
    return np.minimum(off[np.minimum(counts, 3).astype(int)], counts)


def fit_toxicity(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fits the models on `documents` (doc_id, text) that `labels` (doc_id, toxic) marks with 0 or 1.

    Of each class, the training_documents whose ids hash lowest are used, so the
    model's size has a bound. Labels without id or mark are left out; of several
    labels of a document, the highest counts. Without documents of both classes
    every score is the share of toxic labels.
    """
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents) for k in (0, 1)]
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("toxic", "text")

    def contexts(rows, block: Block) -> dict:
        words, (single, pair) = _terms(block)
        before = np.concatenate(([np.uint64(0)], single[:-1])) if len(single) else single
        each = np.stack([rows.column("toxic").to_numpy().astype(np.uint64), block.slices(block.first[:-1], block.first[1:])])
        both = np.concatenate((np.tile(each[:, words.text], 2), np.concatenate((single, pair))[None], np.tile(before, 2)[None]))
        return {"toxic": both[0].astype(np.int32), "source": both[1].view(np.int64), "gram": both[2].view(np.int64), "before": both[3].view(np.int64)}

    seen = explode_blocks(marked, contexts, "toxic int, source long, gram long, before long")
    per_class = seen.groupBy("gram", "toxic").agg(F.least(F.count_distinct("source"), F.count_distinct("before")).alias("n"))
    counted = per_class.groupBy("gram").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    # Most expressions have few contexts: they are told by how many there are of each kind.
    kept = F.col("n0") + F.col("n1") >= LEAST_CONTEXTS
    table = counted.groupBy(F.when(kept, F.col("gram")).otherwise(0).alias("gram"), "n0", "n1").agg(F.count("*").alias("times")).toPandas()
    times = table["times"].to_numpy()
    logs = []
    both = table["n0"].to_numpy() + table["n1"].to_numpy()
    shared = both + LEAST_BACKOFF
    shared = shared / max((shared * times).sum(), 1)
    for name in ("n0", "n1"):
        counts = table[name].to_numpy()
        total = max((counts * times).sum(), 1)
        off = _discounts(np.repeat(counts, np.minimum(times, 1 << 20)))[np.cumsum(np.minimum(times, 1 << 20)) - 1] if len(counts) else counts
        logs.append(np.log((counts - off + max((off * times).sum(), 1) * shared) / total))
    ratio = logs[1] - logs[0] if len(table) else np.zeros(0)
    own = (table["gram"] != 0).to_numpy()
    grams = table["gram"].to_numpy()[own].view(np.uint64)
    order = np.argsort(grams)
    model = ToxicityModel(grams[order], ratio[own][order].astype(np.float64), np.zeros(3))

    features = text_udf(lambda b: dict(zip("abc", model.features(b).T, strict=True)), "a double, b double, c double")
    rows = marked.select("toxic", features(F.col("text")).alias("x")).select("toxic", "x.*").toPandas()
    model.weights = _logistic(rows[["a", "b", "c"]].to_numpy(), rows["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge."""
    w = np.zeros(x.shape[1])
    if len(set(y)) < 2:
        w[0] = 4.0 * (np.mean(y) - 0.5) if len(y) else -2.0
        return w
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text, 0 to 1; null and empty texts get the score of a text without any marked expression."""
    return text_udf(lambda b: {"score": model.scores(b)}, "score double")(text)["score"]


def held_out() -> Column:
    """True for the fifth of the ids that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document; a fifth of the labels is held out of training, to measure against."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
