"""Near words against a comparison of all pairs; the misspelt words are made up for the tests."""

import random
import re
from collections import Counter

from tifo.llm.spelling import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_hand(texts, letters=7, least=2, ratio=10):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= letters and n >= least}
    found = {w: [v for v in words if near(v, w)] for w in words}
    forms = {}
    for w, close in found.items():
        best = min(close, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(found[w]), words.get(forms[w])))
    return out


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        word = "".join(rng.choices("abÉ", k=rng.randint(3, 5)))
        texts.append(f"{word} {word}1{word.upper()} -{word}-")
    texts += ["Letters " * 500, "leters lettters, lettters letterß " * 2, "lettter's " * 4 + "ltters " * 45 + "lters lters", None, "", "aaaaaaa aaaaaaaa " * 2, "x" * 5000, "x" * 5000]
    rows = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    for letters in (3, 7):
        out = {tuple(r) for r in spelling_variants(rows, letters=letters, ratio=3).collect()}
        assert out == by_hand(texts, letters, ratio=3)
    assert {tuple(r) for r in spelling_variants(rows).collect()} == by_hand(texts)
    assert spelling_variants(rows.limit(0)).count() == 0
