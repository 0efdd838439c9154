"""Raw CSV export lines against Python's csv module over the same lines."""

from __future__ import annotations

import csv
import io
import os
import random
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tifo.functions.text import READER_NULL_TOKENS
from tifo.operators import delimited as dl
from tifo.plans import exports


def _files(path):
    files = {}
    for r in pq.read_table(path).to_pylist():
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {f: "\n".join(line for _, line in sorted(v)) for f, v in files.items()}


def _delim(name):
    return ";" if name.rsplit("/", 1)[-1] in dl.SEMICOLON_FILES else ","


def brute_rows(path):
    out = []
    for name, text in _files(path).items():
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=_delim(name))
        records = list(reader)
        header = records[0]
        for i, rec in enumerate(records[1:]):
            if len(rec) > len(header):
                continue
            vals = [None if v in READER_NULL_TOKENS else v for v in rec] + [None] * (len(header) - len(rec))
            out.append((name, i, tuple(header), tuple(vals)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_match_csv_module(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(
        ((r.file_name, r.record_no, tuple(r.header), tuple(r.fields)) for r in exports.parse_export_rows(spark, d).collect()),
        key=repr,
    )
    want = brute_rows(os.path.join(d, "export_lines.parquet"))
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]


def test_sniff(spark, sf001):
    rows = {r.file_name: r for r in exports.sniff_delimiters(spark, sf001).collect()}
    for name, text in _files(os.path.join(sf001, "export_lines.parquet")).items():
        assert rows[name].delimiter == _delim(name)
        head = text.split("\n", 1)[0]
        assert rows[name].header_fields == len(next(csv.reader([head], delimiter=_delim(name))))
        assert rows[name].data_lines == text.count("\n")


@pytest.mark.parametrize("chunk_rows", [1, 2, 3, 7])
def test_records_do_not_depend_on_chunking(spark, odd, chunk_rows):
    lines = spark.read.parquet(os.path.join(odd, "export_lines.parquet"))
    whole = sorted(tuple(r) for r in dl.records(lines).collect())
    chunked = sorted(tuple(r) for r in dl.records(lines, chunk_rows=chunk_rows).collect())
    assert chunked == whole


def test_any_quotes_match_csv_module(spark):
    """Lines of made-up text in which quotes stand anywhere, cut into chunks anywhere."""
    rng = random.Random(3)
    lines, want = [], {}
    for n in range(60):
        name = f"made/{rng.choice(['players.csv', 'youtube_comments.csv'])[:-4]}-{n}.csv"
        parts = ['"', '"', '""', ",", ",", "a", " ", 'tv 5"', "x" * 50]
        text = ["h1,h2,h3"] + ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(rng.randint(0, 25))]
        lines += [(name, k, line) for k, line in enumerate(text)]
        want[name] = [r or [""] for r in csv.reader([*(t + "\n" for t in text[:-1]), text[-1]])]
    # A long cell with many doubled quotes, and one that a carriage return ends.
    lines += [("long.csv", 0, "h"), ("long.csv", 1, '"' + '""k"": 1, ' * 20000), ("long.csv", 2, '"'), ("long.csv", 3, 'b"\r')]
    want["long.csv"] = [["h"], ['"k": 1, ' * 20000 + "\n"], ['b"\r']]
    rng.shuffle(lines)
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for chunk_rows in (1, 4, 100):
        out = dl.records(df, chunk_rows=chunk_rows).select("file_name", "rec_idx", dl.split_fields(F.col("record"), F.lit(",")).alias("f"))
        got = {}
        for r in sorted(out.collect()):
            got.setdefault(r.file_name, []).append(r.f)
        assert got == want


def _writers(spark, rows: dict[str, int]) -> dict[str, set[str]]:
    """The numbers of the tasks that wrote each file's part of a table with so many rows per file."""
    table = spark.createDataFrame([(f, n) for f, count in rows.items() for n in range(count)], "_file string, n long")
    out = {}
    for folder, _, names in os.walk(exports.write_by_file(table, tempfile.mkdtemp(prefix="tifo-files-"), rows)):
        if os.path.basename(folder).startswith("_file="):
            out[os.path.basename(folder)[6:]] = {re.match(r"part-(\d+)", n)[1] for n in names if n.endswith(".parquet")}
    return out


def test_short_files_are_written_side_by_side(spark):
    """Creating many files takes long, so one task must not get them all because they are small."""
    writers = _writers(spark, {f"f{k}": 3 for k in range(64)})
    assert len(writers) == 64 and {len(w) for w in writers.values()} == {1}
    assert len(set.union(*writers.values())) >= 8


def test_long_files_are_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr(exports, "SHARE_ROWS", 100)
    writers = _writers(spark, {"short": 5, "long": 1000})
    assert len(writers["short"]) == 1 and len(writers["long"]) > 1
