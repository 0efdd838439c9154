"""Listed rules against a plain reading of them, mined rules on made-up addresses."""

import itertools
import random

from tifo.llm.url_rules import LISTED, judge_addresses, mine_rules

LABELS = "doc_id long, quality int, toxic int"


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in LISTED if (host == (h := r.split("/", 1)[0]) or host.endswith("." + h)) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_listed_rules(spark):
    urls = [None, "", "a.com/en/", "http://", "HTTP://WWW.Example.COM/en/1?x=/es/", "https://example.com/en/", "https://a.example.com/en", "x://b.net/es/1#q", "x://net/fr/"]
    urls += ["x://b.net/de/", "x://notcom/", "x://É.com/", "x://a.com?u=http://b.net/es/", "x://a.com", "x://\nb.net/es/\n1", "x://b.net/es/://c.com/", "x://b.net/es/1" * 10000]
    pages = spark.createDataFrame([(u, "old") for u in urls + urls[:3]], "url string, verdict string")
    rows = judge_addresses(pages, spark.createDataFrame([], LABELS)).collect()
    assert len(rows) == len(urls) + 3
    for r in rows:
        host, path, rule = plain(r.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, LISTED.get(rule, "allow"))


def test_mined_combinations_block_unlabelled_addresses(spark):
    rows, labels = [], []
    for k in range(400):
        name, word = ("shop", "deals") if k % 8 == 0 else (("shop", "news") if k % 2 else ("blog", "deals"))
        rows.append((f"https://{name}.test.org/{word}/{k}",))
        labels.append((k, int(k % 8 != 0), 0))
    fresh = [("https://shop.test.org/deals/9999",), ("https://shop.test.org/news/9999",), ("https://blog.test.org/deals/9999",)]
    out = judge_addresses(spark.createDataFrame(rows + fresh, "url string"), spark.createDataFrame(labels + [(None, 0, 1), (1, None, None)], LABELS))
    verdicts = {r.url: r.verdict for r in out.collect()}
    assert [verdicts[u] for (u,) in fresh] == ["block", "allow", "allow"]


def test_mined_rules_equal_all_combinations(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(600):
        tokens = [t for t in "abcde" if rng.random() < 0.5]
        # "a" and "b" are ordinary alone and bad together.
        rows.append((tokens, rng.random() < (0.9 if {"a", "b"} <= set(tokens) else 0.1)))
    expected = set()
    for size in range(1, 6):
        for needs in itertools.combinations("abcde", size):
            found = [bad for tokens, bad in rows if set(needs) <= set(tokens)]
            if sum(found) >= 0.02 * len(rows) and sum(found) >= 0.6 * len(found):
                expected.add(needs)
    mined = mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"), 0.02, 0.6)
    assert {tuple(sorted(r.needs)) for r in mined.collect()} == expected
    assert ("a", "b") in expected and ("a",) not in expected
