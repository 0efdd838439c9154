"""Spans against the plain patterns, and disguises by their source offsets. All identifiers are made up for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from tifo.llm.pii import KINDS, find_spans, personal_data, plain_spans, redact, redacted

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    out += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(out)


def test_plain_spans_equal_the_patterns():
    rng = random.Random(5)
    parts = ["a", "é", "@", ".", "..", "-", " ", "+", "+1", "(", "7", "12", "255", "0", "4111111111111111", "x.y@b.c", "1.2.3.4", "\n", "+1 (555) 010-9999"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert [tuple(s) for s in plain_spans(text)] == brute(text), text


def test_disguises_keep_source_offsets():
    for text, found, kind in (
        ("write to jane [at] example (dot) com today", "jane [at] example (dot) com", "email"),
        ("write to jane at mail dot example dot com today", "jane at mail dot example dot com", "email"),
        ("é jаne\u200b@exаmple.com.", "jаne\u200b@exаmple.com", "email"),
        ("call plus one five five five zero one zero nine nine nine nine now", "plus one five five five zero one zero nine nine nine nine", "phone"),
        ("card ４111 1111 1111 1111", "４111 1111 1111 1111", "card"),
    ):
        _, added = find_spans(text)
        assert [(text[s.start : s.end], s.kind) for s in added] == [(found, kind)]
        assert found not in redact(text)


def test_partly_disguised_addresses_are_redacted_whole():
    for address in ("jаne@example.com", "john dot doe@example.com", "jane@mail.example dot com"):
        text = f"write to: {address}, please"
        assert address in [text[s.start : s.end] for s in find_spans(text)[1]]
        assert redact(text) == "write to: [EMAIL], please"


def test_numbers_side_by_side_are_told_apart():
    text = "+1 (555) 010-9999 4111111111111111 10.0.0.1 end"
    plain, added = find_spans(text)
    assert [text[s.start : s.end] for s in plain] == ["10.0.0.1"]
    assert [text[s.start : s.end] for s in added] == ["+1 (555) 010-9999", "4111111111111111"]
    assert redact(text) == "[PHONE] [CARD] [IP] end"


def test_ordinary_prose_has_none():
    for text in ("Look at example.com for one or two of these.", "We met at noon (at the dot) and won 3 to one.", "one two three go", ""):
        assert find_spans(text) == ([], [])


def test_odd_rows(spark):
    long = "7" * 300_000 + " a@b.c " + "." * 300_000
    rows = spark.createDataFrame([(None,), ("",), (long,), (long,)], "text string")
    counts = [[len(r.s.plain), len(r.s.disguised)] for r in rows.select(personal_data(F.col("text")).alias("s")).collect()]
    assert counts == [[0, 0], [0, 0], [1, 0], [1, 0]]
    assert [r[0] for r in rows.select(redacted(F.col("text"))).collect()][:2] == [None, ""]
    assert set(KINDS) == {"email", "ip", "card", "phone"}


def test_prose_before_an_address_is_no_mailbox():
    for text in ("We looked at example dot com for help", "Find it at shop dot example dot org today"):
        assert redact(text) == text


def test_long_white_space_takes_time_in_proportion():
    start = time.process_time()
    for gap in (" ", "\n", " \t"):
        for text in (f"x{gap * 200_000}one two three", f"a at{gap * 200_000}b dot c", f"jane{gap * 200_000}[at] example (dot) com", f"({gap * 200_000}at one two"):
            find_spans(text)
    assert time.process_time() - start < 10


def test_no_rows(spark):
    assert spark.createDataFrame([], "text string").select(personal_data(F.col("text")), redacted(F.col("text"))).count() == 0
