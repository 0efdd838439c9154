"""Nested posts, TikTok fields and the hashtag graph against brute force in
plain Python over the same rows."""

from __future__ import annotations

import ast
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from tifo.operators import graph


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    if t in ("", "nan", "None", "[]"):
        return None
    try:
        v = json.loads(t)
    except ValueError:
        try:
            v = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            return None
    return v if isinstance(v, list) else None


def _count(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(float(v))
    except (TypeError, ValueError):
        return None


def _date(v):
    if not isinstance(v, str):
        return None
    s = v.strip()
    if s.endswith(("Z", "z")):
        s = s[:-1]
    try:
        return dt.datetime.fromisoformat(s).replace(tzinfo=None)
    except ValueError:
        return None


def _followers(v):
    s = (v or "").strip()
    return int(s) if s.isdigit() and s.isascii() else None


def brute_twitter(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        if r["dataset"] != "twitter_competitors":
            continue
        posts = _parse(r["posts"])
        for i, p in enumerate(posts or []):
            if not isinstance(p, dict):
                continue
            rows.append(
                (
                    r["profile_id"],
                    i,
                    r["profile_name"],
                    _followers(r["followers"]),
                    p.get("post_id"),
                    p.get("description"),
                    _date(p.get("date_posted")),
                    *[_count(p.get(k)) for k in ("likes", "views", "reposts", "replies")],
                    tuple(p["hashtags"]) if isinstance(p.get("hashtags"), list) else None,
                )
            )
    return sorted(rows, key=repr)


def _rows(df):
    return sorted(
        (tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr
    )


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, t in edges:
        a, b = find("profile:" + p), find("tag:" + t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            kind, name = m.split(":", 1)
            out[(kind, name)] = (label, len(members))
    return out


def test_chain_component(spark):
    # A long chain p0-t0-p1-t1-... needs many propagation rounds.
    rows = []
    for i in range(12):
        rows.append((f"p{i:02d}", f"t{i:02d}"))
        rows.append((f"p{i + 1:02d}", f"t{i:02d}"))
    edges = spark.createDataFrame(rows, "profile_name string, tag string")
    got = graph.connected_components(edges).collect()
    assert {r.component for r in got} == {"profile:p00"}
    assert {r.size for r in got} == {25}


def brute_instagram(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        if r["dataset"] != "instagram_competitors":
            continue
        for i, p in enumerate(_parse(r["posts"]) or []):
            if not isinstance(p, dict):
                continue
            tags = p.get("hashtags")
            rows.append(
                (
                    r["profile_id"],
                    i,
                    r["profile_name"],
                    _followers(r["followers"]),
                    p.get("id"),
                    p.get("caption"),
                    _count(p.get("likes")),
                    _count(p.get("comments")),
                    _date(p.get("date_posted")),
                    tuple(tags) if isinstance(tags, list) else None,
                )
            )
    return sorted(rows, key=repr)
