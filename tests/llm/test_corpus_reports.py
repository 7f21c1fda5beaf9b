"""Search, filter audit and repeated lines against brute-force versions, on small invented texts."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import filter_audit, lexical_search, line_dedup

WORDS = "River stone OLD mill town quiet café 日本 night R2 x-ray ét".split()


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


# --- search

def _terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _fold(text or ""))


def _best(docs, text, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for i, c in counts:
        m = 10 + 90 * sum(c.values()) * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in set(_terms(text)) if c[t])
        rows.append((-score, i is None, i))
    return [(rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(r for r in rows if r[0] < 0)[:k])]


@pytest.mark.parametrize("block_postings, items_per_pass", [(2_000_000, 5000), (20, 2)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_postings, items_per_pass):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(1, 30))) for _ in range(120)]
    docs = list(enumerate(texts + texts[:20] + [None, "", " - ", "stone " * 4000])) + [(None, texts[3]), (5, texts[5])]
    items = [(1, "River stone, stone!"), (2, "quiet night 日本 ét unknown"), (2, "MILL"), (3, None), (4, "?!"), (5, " ".join(WORDS))]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, item int").repartition(3)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block_postings)
    found = lexical_search.best_documents(table, spark.createDataFrame(items, "item_id long, text string"), items_per_pass=items_per_pass)
    want = sorted(((i, *row) for i, text in items for row in _best(docs, text, 10)), key=str)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want


def test_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "stone")], "doc_id long, text string")
    items = one.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(one, items.limit(0)).count() == 0


# --- filter audit

def _failed(text, copy):
    words = (text or "").split()
    return {f for f, bad in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text or "")) > 2 * len(text or ""),
        bool(re.search("[#$%&*|]", text or "")), copy)) if bad}


def test_every_order_of_filters(spark):
    rng = random.Random(7)
    many = [f"{w}{i}" for w in ("stone", "Mill", "night") for i in range(120)]
    texts = [" ".join(rng.sample(many, n)) + tail for n in (50, 210, 300) for tail in ("", " #1", " A" * 300, " SHOUTED WORDS " * 9)]
    rows = [(i, t, ["a", "", None][i % 3]) for i, t in enumerate(texts * 2 + [None, "", "x " * 400])] + [(None, texts[0], "a"), (0, texts[0], "b")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 20)] + [(3, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, failed int")
    survivors = filter_audit.subset_survivors(filter_audit.with_failures(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.order_report(survivors).collect()}

    marks = {i: (any(a == i and q == 1 for a, q, _ in labels), any(a == i and t == 1 for a, _, t in labels)) for i, _, _ in rows if i is not None}
    want, shapley = {}, Counter()
    parts = defaultdict(list)
    for i, text, source in rows:
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in rows)
        parts[source or ""].append((_failed(text, copy), marks.get(i, (False, False))))
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order):
                gone, left_after = [m for m in left if f in m[0]], [m for m in left if f not in m[0]]
                shapley[part, f] += len(gone)
                want[part, order, step + 1] = (len(left_after), len(gone), sum(f in m[0] for m in members) - len(gone),
                                               sum(m[0] == {f} for m in members), sum(m[1][0] for m in gone), sum(m[1][1] for m in gone))
                left = left_after
    assert found == {(p, o, s): (*row, shapley[p, o[s - 1]]) for (p, o, s), row in want.items()}


def test_audit_of_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_report(filter_audit.subset_survivors(filter_audit.with_failures(none), labels)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 8, 1000])
def test_positional_popcount(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


# --- repeated lines

def _kept(rows, i, text):
    def key(line):
        return _fold(line.strip(" \t\n\x0b\x0c\r"))

    def goes(line):
        holders = {j for j, t in rows if key(line) in map(key, (t or "").split("\n"))}
        most = max((j for j in holders if j is not None), default=None)
        return len(key(line)) >= 20 and len(holders) >= 3 and i != most
    return "\n".join(line for line in (text or "").split("\n") if not goes(line))


@pytest.mark.parametrize("frequent", [500, 1])
def test_repeated_lines_stay_in_one_document(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "MOST_FREQUENT", frequent)
    rng = random.Random(9)
    lines = [f"line number {i} of the old mill" for i in range(12)] + ["short", "", " exactly nineteen é", "日" * 20]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(lines)) + "\r" * rng.randint(0, 1)
                       for _ in range(rng.choice([1, 5, 9, 150]))) for _ in range(25)]
    rows = list(enumerate(texts + [None, "", "\n\n", "\n".join(lines)])) + [(None, texts[0]), (None, texts[1]), (2, texts[2]), (4, texts[3])]
    docs = spark.createDataFrame([(i, t, 5, "k") for i, t in rows], "doc_id long, text string, at int, key string")
    found = line_dedup.with_keep_bitmap(docs)
    assert found.columns == [*docs.columns, "keep"]
    got = found.select("doc_id", "text", F.coalesce(line_dedup.kept_text(F.col("text"), F.col("keep")), F.lit("")).alias("kept"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(((i, t, _kept(rows, i, t)) for i, t in rows), key=str)


def test_repeated_lines_of_empty_table(spark):
    assert line_dedup.with_keep_bitmap(spark.createDataFrame([], "doc_id long, text string")).count() == 0
