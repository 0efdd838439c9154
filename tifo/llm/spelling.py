"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The letters of each word and a terminator ($) form a ring, which is written down
from every letter on (permuterm rotations). Rotate a word so that an edited
letter comes last, and what stands before it is the same for all words that
differ in that letter; a word without the letter is just that, whole. So all
rotations are sorted by what precedes their last letter, together with all
whole ones, and each group of equals holds words near each other: at most one
per letter of the alphabet, and one whole. No words are compared in pairs.
"""

from __future__ import annotations

from math import log2, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tifo.session import ensure_checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(texts: DataFrame, column: str = "text", letters: int = 7) -> DataFrame:
    """How often each word of at least `letters` letters occurs: word, n.

    Words are whole runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. Null texts have none.
    """
    runs = F.regexp_extract_all(F.col(column), F.lit(f"[A-Za-zÀ-ÿ]{{{letters},}}+"), F.lit(0))
    counts = texts.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Rows of (ring, last, n): each rotation whole (last is empty), and without its last letter."""
    ring = F.concat("word", F.lit("$"))
    size = F.length("word") + 1
    whole = F.transform(F.sequence(F.lit(1), size), lambda k: F.concat(F.substr(ring, k), F.substr(ring, F.lit(1), k - 1)))
    turned = words.select("n", F.explode(whole).alias("ring"))
    last = F.right("ring", F.lit(1))
    cut = F.struct(F.left("ring", F.length("ring") - 1).alias("ring"), last.alias("last"))
    both = F.array(F.struct("ring", F.lit("").alias("last")), cut)
    return turned.select("n", F.explode(both).alias("r")).where("r.last != '$'").select("r.ring", "r.last", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: word, n_near and the near word of largest n (best: less, its n negated, and word); ties go to the smallest."""

    def word(ring: Column, last: Column) -> Column:
        turned = F.concat(ring, last)
        return F.concat(F.substring_index(turned, "$", -1), F.substring_index(turned, "$", 1))

    groups = _rotations(words).repartition("ring").groupBy("ring").agg(F.collect_list(F.struct("last", "n")).alias("members")).where(F.size("members") > 1)
    named = F.transform("members", lambda m: F.struct(m["last"].alias("last"), (-m["n"]).alias("less"), word(F.col("ring"), m["last"]).alias("word")))
    groups = groups.select(F.left("ring", F.lit(1)).alias("first"), named.alias("members"))

    # A letter beside its equal can be left out in either place: only the last place counts, or the pair would count twice.
    def near(a: Column, b: Column) -> Column:
        whole = (a["last"] == "") | (b["last"] == "")
        return (a["last"] != b["last"]) & ~(whole & (F.concat(a["last"], b["last"]) == F.col("first")))

    each = groups.select("first", "members", F.explode("members").alias("one"))
    others = each.select(F.col("one.word").alias("word"), F.filter("members", lambda m: near(m, F.col("one"))).alias("others")).where(F.size("others") > 0)
    best = F.array_min(F.transform("others", lambda m: F.struct(m["less"].alias("less"), m["word"].alias("word"))))
    return others.select("word", F.size("others").alias("k"), best.alias("best")).groupBy("word").agg(F.sum("k").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(texts: DataFrame, column: str = "text", letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of at least `letters` letters and `least` occurrences with the form that it is probably a slip of.

    form is the most frequent near word if it occurs at least `ratio` times as
    often, else null; root is where the forms lead (the word itself without
    one). Columns: word, form, root, n, n_near, form_n. Texts without such words
    give no rows.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    words = count_words(texts, column, letters).where(F.col("n") >= least).checkpoint()
    likely = -F.col("best.less") >= ratio * F.col("n")
    rows = words.join(near_words(words), "word", "left").select(
        "word",
        F.when(likely, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n"),
    )
    rows = rows.checkpoint()
    # Each step multiplies n by the ratio, which bounds the steps; each round doubles the steps that are taken.
    most = rows.agg(F.max("n")).first()[0] or 1
    steps = log10(most) / log10(ratio) + 1 if ratio > 1 else most
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(log2(steps)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    out = rows.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
