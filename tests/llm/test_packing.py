"""Packing against whole-text tokenisation, gapless places and an exhaustive search for the fewest sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tifo.llm.packing import pack, pack_documents, pack_lengths

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def fewest(lengths, capacity):
    """The fewest sequences by trying every set for the longest piece."""

    @cache
    def best(left):
        if not left:
            return 0
        out = len(left)
        rest = left[1:]
        for chosen in range(1 << len(rest)):
            if left[0] + sum(x for k, x in enumerate(rest) if chosen >> k & 1) <= capacity:
                out = min(out, 1 + best(tuple(x for k, x in enumerate(rest) if not chosen >> k & 1)))
        return out

    return best(tuple(sorted(lengths, reverse=True)))


def test_layouts_hold_every_piece_and_are_nearly_fewest():
    rng = random.Random(11)
    extra = 0
    for _ in range(300):
        capacity = rng.choice([10, 16, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 8))]
        layouts = pack_lengths(dict(Counter(lengths)), capacity)
        assert all(sum(x) <= capacity and n > 0 for x, n in layouts)
        assert Counter(k for x, n in layouts for k in x * n) == Counter(lengths)
        used = sum(n for _, n in layouts)
        extra += used - fewest(lengths, capacity)
    assert extra == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary files in TOKENIZER_DIR")
def test_documents_round_trip(spark):
    rng = random.Random(2)
    parts = ["The", "naïve", "ÉTÉ", "don't", "x", "1234", "<|endoftext|>", "!!", "ß", "日本", "é", "́", " ", "\n", "ΟΔΟΣ", "\x1c"]
    texts = [None, "", " \n\t", "word " * 3000, "same", "same"] + [" ".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id"), (3, "again")], "doc_id long, text string")
    length = 64
    out = pack_documents(rows, VOCABULARY, length).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = Counter()
    for doc_id, text in [*enumerate(texts), (None, "no id"), (3, "again")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), length):
            part = ids[k : k + length]
            expected[doc_id, k // length, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in out) == expected
    gapless(out, length)


def gapless(rows, length):
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        at = 0
        for offset, size in sorted(found):
            assert offset == at
            at += size
        assert at <= length


def test_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([(None, 3, "x")] * 50 + [(1, 7, None)] * 21 + [(2, 10, "y")] * 9, "doc_id long, length long, offset string")
    out = pack(rows, 10).collect()
    assert len(out) == 80
    gapless(out, 10)
    assert pack(rows.limit(0), 10).count() == 0
