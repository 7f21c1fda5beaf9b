"""Show how text filters interact: what each removes, in every order in which they could run.

Five filters have 32 subsets. Each document becomes one 32-bit word with a bit for every subset that it
survives, and positional popcounts of the words give the survivors of every subset, per part of the
table and per label. What a filter removes at any place in any order is the difference between two of
those counts, so the texts are read once however many orders are compared.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import text_or_empty, words

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COUNTS = ("kept", "good", "toxic")


def _text_failures(text: Column) -> list[Column]:
    """Filters A to D; E needs the other documents."""
    w = words(text)
    return [F.size(w) < 200, 100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), text.rlike("[#$%&*|]")]


def with_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed``: bit ``i`` of ``failed`` is set where the document fails filter ``i``.

    A has under 200 words; B has fewer distinct words than half its words; C has more than 2% capital
    letters; D holds one of ``#$%&*|``; E repeats the text of a document with a smaller ``doc_id``.
    A null text is an empty one, a null source the empty part. A null ``doc_id`` is not smaller than
    any other and never fails E; rows with equal ids do not fail E for each other.
    """
    text = text_or_empty("text")
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                       F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    firsts = rows.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(_text_failures(F.col("text")))), F.lit(0))
    judged = rows.select("doc_id", "part", "h1", "h2", bits.alias("bits"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["doc_id", "h1", "h2"], "left").select("doc_id", "part", (F.col("bits") + F.when(copy, 16).otherwise(0)).alias("failed"))


def positional_popcount(words_: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a word of that weight and a carry of twice
    the weight, bit by bit, until at most two words are left per weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words_):
        carries = []
        while len(words_) > 2:
            n = len(words_) // 3
            a, b, c = words_[:n], words_[n:2 * n], words_[2 * n:3 * n]
            either = a ^ b
            carries.append((a & b) | (either & c))
            words_ = np.concatenate([either ^ c, words_[3 * n:]])
        counts += weight * ((words_[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)).sum(0, dtype=np.int64)
        words_, weight = np.concatenate(carries) if carries else words_[:0], 2 * weight
    return counts


def _survivors_by_part(batches):
    subset, failed = np.arange(SUBSETS), np.arange(SUBSETS)[:, None]
    word_of = ((failed & subset == 0).astype(np.uint32) << subset.astype(np.uint32)).sum(1, dtype=np.uint32)
    for batch in batches:
        survived = word_of[batch["failed"].to_numpy()]
        for part, at in batch.groupby("part").indices.items():
            own = survived[at]
            yield pd.DataFrame({"part": part, "subset": subset, "kept": positional_popcount(own),
                                "good": positional_popcount(own[batch["good"].to_numpy()[at]]),
                                "toxic": positional_popcount(own[batch["toxic"].to_numpy()[at]])})


def subset_survivors(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, subset, kept, good, toxic``: documents that pass every filter in ``subset`` (bit ``i``: filter ``i``).

    ``good`` and ``toxic`` count those with such a label. A document with several labels counts as
    good or toxic if any of them says so; one without labels is neither.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = failures.join(marks, "doc_id", "left").select("part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in COUNTS[1:]])
    counts = rows.mapInPandas(_survivors_by_part, "part string, subset int, kept long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in COUNTS])


def _orders(batches):
    """Every order of the filters, for parts whose survivors are given as arrays by subset."""
    orders = list(permutations(range(len(FILTERS))))
    bit = np.array(orders)
    after = np.cumsum(1 << bit, axis=1)
    before, alone, every = after - (1 << bit), 1 << bit, SUBSETS - 1
    names, steps = np.repeat(["".join(FILTERS[i] for i in o) for o in orders], len(FILTERS)), np.tile(np.arange(1, len(FILTERS) + 1), len(orders))
    for batch in batches:
        for row in batch.itertuples(index=False):
            kept, good, toxic = (np.asarray(getattr(row, c)) for c in COUNTS)
            removed = kept[before] - kept[after]
            total = np.bincount(bit.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
            columns = {"kept": kept[after], "removed": removed, "redundant": kept[0] - kept[alone] - removed,
                       "unique_fails": kept[every - alone] - kept[every], "good_lost": good[before] - good[after],
                       "toxic_lost": toxic[before] - toxic[after], "shapley": total[bit]}
            yield pd.DataFrame({"part": row.part, "filter_order": names, "step": steps} | {k: v.ravel() for k, v in columns.items()})


def order_report(survivors: DataFrame) -> DataFrame:
    """What each filter does at each place of each of the 120 orders, per part.

    ``shapley`` is what the filter removes summed over all orders. An empty table has no parts.
    """
    by_subset = F.array_sort(F.collect_list(F.struct("subset", *COUNTS)))
    parts = survivors.groupBy("part").agg(by_subset.alias("s")).select("part", *[F.col("s")[c].alias(c) for c in COUNTS])
    return parts.mapInPandas(_orders, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                      "unique_fails long, good_lost long, toxic_lost long, shapley long")
