"""Quality rules kept as a ledger: measure once, decide later.

``rule_ledger`` measures every document once and stores the measurements together with one bit
per failed rule. Policies are named, versioned lists of rules; applying one, or asking what each
of its rules removes, only reads the stored bits, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import WORD, let, text_or_empty, words

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Bit positions are part of the stored ledger: append new rules, never reorder.
RULES = ("too_short", "repeated_windows", "symbols", "repeated_lines", "shouting", "word_length")

POLICIES = {
    "base-1": ("too_short", "repeated_windows"),
    "full-1": RULES,
}
DEFAULT_POLICY = "full-1"


def _next(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places on: windows of twice the length."""
    return F.transform(F.col(hashes), lambda x, i: F.xxhash64(x, F.get(F.col(hashes), i + step)))


def _covered_words(h: Column) -> Column:
    """Words inside any window whose hash occurs at least twice in the array ``h`` of window hashes."""
    bits = F.length(F.bin(F.size(h)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    # Hash and position share one long, so a plain sort brings equal windows together; the full
    # hashes then confirm each neighbour.
    packed = F.array_sort(F.transform(
        h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long"))))

    def covered(s: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            close = F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0
            return F.coalesce(close & (F.get(h, a.bitwiseAND(low).cast("int"))
                                       == F.get(h, b.bitwiseAND(low).cast("int"))), F.lit(False))

        found = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))
        return let(F.array_sort(F.transform(found, lambda x: x.bitwiseAND(low))), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda a, b: a + b))

    return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(let(packed, covered))


def _measured(rows: DataFrame) -> DataFrame:
    """``row, text`` to ``row, measures``; one projection per step keeps the hashing in generated code."""
    rows = rows.select("row", "text", words(F.col("text")).alias("w"),
                       F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select("*", F.transform("w", lambda x: F.xxhash64(x)).alias("h1"))
    rows = rows.select("*", _next("h1", 1).alias("h2")).select("*", _next("h2", 2).alias("h4"))
    rows = rows.select("*", F.slice(_next("h4", 4), 1, F.greatest(F.size("w") - (WINDOW - 1), F.lit(0))).alias("h8"))
    return rows.select("row", F.struct(
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("lines") == F.size(F.array_distinct("lines")), F.lit(0)).otherwise(
            F.size("w") - F.regexp_count(F.array_join(F.array_distinct("lines"), "\n"), F.lit(WORD))).cast("long").alias("n_dup_line_words"),
        _covered_words(F.col("h8")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit("!!")).cast("long").alias("n_shouts")).alias("measures"))


def _failures(m: Column) -> dict[str, Column]:
    return {
        "too_short": m["n_words"] < 20,
        "repeated_windows": 100 * m["n_repeat_words"] > 30 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > 3 * m["n_words"],
        # A few short lines come back in clean texts too: they must be most lines or hold many words.
        "repeated_lines": (m["n_lines"] >= 4) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])
        & ((2 * m["n_dup_lines"] > m["n_lines"]) | (10 * m["n_dup_line_words"] > 3 * m["n_words"])),
        "shouting": 10 * m["n_shouts"] > 3 * m["n_words"],
        "word_length": m["word_chars"] > 100 * m["n_words"],
    }


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``measures`` (struct of counts) and ``failures`` (one bit per failed rule).

    A null text counts as empty: no words, so it fails ``too_short``. Equal rows get equal
    results; an empty table gives an empty ledger. Input columns named ``measures`` or
    ``failures`` are replaced; all others pass through, nulls included.
    """
    rows = _measured(docs.select(F.struct(*docs.columns).alias("row"), text_or_empty(text).alias("text")))
    bits = [F.when(failed, F.lit(1 << RULES.index(name)).cast("long")).otherwise(F.lit(0).cast("long"))
            for name, failed in _failures(F.col("measures")).items()]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("measures", "failures")]
    return rows.select(*own, "measures", total.alias("failures"))


def policy_mask(policy: str) -> int:
    return sum(1 << RULES.index(name) for name in POLICIES[policy])


def passes(policy: str = DEFAULT_POLICY) -> Column:
    """True for ledger rows on which no rule of the policy failed."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_passing(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with their own columns only."""
    row = docs.select(F.struct(*docs.columns).alias("row"), "text")
    # The partition number keeps the filter above the measurements: pushed below them it would
    # repeat every one of them for each rule.
    judged = rule_ledger(row).select("row", passes(policy).alias("kept"), F.spark_partition_id().alias("part"))
    return judged.where("kept and part >= 0").select("row.*")


def ablations(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Per rule of the policy: documents it fails, and documents that only it removes."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    counts = []
    for name in POLICIES[policy]:
        bit = 1 << RULES.index(name)
        counts.append(F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(bit).cast("long")) != 0).alias("failed"),
                               F.count_if(failed == bit).alias("only_this_rule")))
    return ledger.agg(F.array(*counts).alias("c")).select(F.inline("c"))
