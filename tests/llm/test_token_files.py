"""Token files against whole-text tokenisation."""

import os
import random
import subprocess
import sys
from uuid import uuid4

import numpy as np
import pytest
from tokenizers import Tokenizer

from tifo.llm.token_files import TokenFile, read_token_files, write_token_files
from tifo.session import shared_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs the vocabulary files in TOKENIZER_DIR")


def written(spark, rows, **options):
    folder = shared_dir(spark, "tests", uuid4().hex)
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start string, frame int"), folder, VOCABULARY, **options)
    return folder


def test_documents_round_trip(spark):
    rng = random.Random(5)
    parts = ["The", " naïve", "é ", "don't", "'ll", "1234", "<|endoftext|>", "!!", "×", "÷ ", "日本", " ", "　", "\u0085", " ", "  ", "\n", "\t", "\r\n", "\x1c", "́", "😀"]
    texts = [None, "", " \n\t ", "word " * 30000, "same", "same", "x" * 20000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 90))) for _ in range(3000)]
    rows = [(k * 3 - 50, t, "", 0) for k, t in enumerate(texts)] + [(None, "no id", "", 0)]
    shuffled = rows[:]
    rng.shuffle(shuffled)
    folder = written(spark, shuffled, file_bytes=1 << 16)
    assert spark.read.parquet(os.path.join(folder, "manifest")).count() > 1
    out = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    assert len(out) == len(rows)
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for doc_id, text, *_ in rows[-1:] + rows[:-1]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        found = out[doc_id]
        assert (found.start, found.n_tokens, np.frombuffer(found.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_one_document_is_read_alone(spark):
    folder = written(spark, [(7, "seven", "", 0), (7, "seven", "", 0), (1, "one two", "", 0)])
    [path] = [os.path.join(folder, "files", f) for f in os.listdir(os.path.join(folder, "files")) if f.endswith(".txt")]
    [dictionary] = [os.path.join(folder, "dictionary", f) for f in os.listdir(os.path.join(folder, "dictionary")) if f.endswith(".txt")]
    with open(path, "rb") as f:
        file = TokenFile(f.read())
    with open(dictionary, "rb") as f:
        unpacker = file.unpacker(f.read()[:-1])
    assert file.index["doc_id"].to_pylist() == [1, 7, 7]
    assert file.ids(0, unpacker).tolist() == Tokenizer.from_file(VOCABULARY).encode("one two").ids + [0]
    with pytest.raises(ValueError):
        file.unpacker(b"another")


def test_empty_table(spark):
    assert read_token_files(spark, written(spark, [])).count() == 0


def test_workers_start_no_threads_of_their_own():
    code = """
import os, sys
import numpy as np
from tifo.llm.blocks import Block
from tifo.llm.packing import WordTokens
encoder, text = WordTokens(sys.argv[1]), " ".join(map(str, range(5000))).encode()
before = len(os.listdir("/proc/self/task"))
encoder.encode(Block(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code, VOCABULARY], env=env, capture_output=True, text=True, check=True).stdout.strip() == "0"
