"""Find and redact personal data: fixed formats always, further candidates by boosted trees.

Emails, IP addresses, card and phone numbers in their standard formats are taken by rule. Generators
with high recall then propose further, possibly overlapping spans (numbers without a country code or
a valid check digit, long keys); boosted trees score them by format and context, and those above
their kind's calibrated threshold are added.
"""

from __future__ import annotations

import functools
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import boosting

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:int,end:int,by_rule:boolean,score:double>>"
PRECISION = 0.99

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs and the look-behind keep the searches linear; they find what the plain forms do.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![\w.+(])\(?[0-9][0-9().\x20-]{5,24}[0-9](?!\w)")
_KEY = re.compile(r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+")
_CONTEXT = [re.compile(p, re.I) for p in (
    r"phone|call|tel\b|tel\.|mobile|fax|ring", r"card|visa|master|credit|pay", r"token|secret|passw|api.?key|private|auth|\bkey",
    r"order|invoice|isbn|item|serial|ticket|version|page|ref\b|no\.|id\b", r"=\s*[\"']?$", r"https?:|/$|#$")]


def _digits(s: str) -> str:
    return "".join(c for c in s if c in "0123456789")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in standard formats, leftmost and without overlap within a kind."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1):m.start()]
        start = m.start() - len(before) + len(before.rstrip(_LOCAL))
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if len(m[0]) >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data; they may overlap."""
    found = []
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        found += [("phone", *m.span())] * (7 <= n <= 15) + [("card", *m.span())] * (13 <= n <= 19)
    return found + [("secret", *m.span()) for m in _KEY.finditer(text) if any(c in "0123456789" for c in m[0])]


def features(text: str, span: tuple[str, int, int]) -> list[float]:
    kind, start, end = span
    s, before = text[start:end], text[max(0, start - 24):start]
    digits = _digits(s)
    groups = [len(g) for g in re.findall("[0-9]+", s)]
    return [KINDS.index(kind), len(s), len(digits), len(digits) / len(s), len(groups), groups[-1], groups == [3, 3, 4], set(groups) == {4},
            luhn(digits), len(set(s)), any(c.islower() for c in s) + any(c.isupper() for c in s), s.count("-") + s.count("."),
            *[bool(p.search(before)) for p in _CONTEXT]]


def training_lines(rng: random.Random, n: int):
    """Invented lines as (text, kind, personal); every name, number and key in them is made up."""
    d = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    key = lambda k: "".join(rng.choice("abcdef0123456789" if rng.random() < 0.5 else "abcdefghijkLMNOPQRSTuvwxyz0123456789") for _ in range(k))
    for _ in range(n):
        local = rng.choice([f"{d(3)}-{d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)} {d(3)} {d(4)}", f"{d(3)}.{d(3)}.{d(4)}"])
        card = rng.choice([" ", "-", ""]).join(d(4) for _ in range(4))
        long = key(rng.choice([20, 24, 32, 40]))
        filler = rng.choice(["the", "we saw", "on this", "and then of", "le", "der", "que"])
        yield from ((f"{filler} {rng.choice(['call', 'phone', 'tel.', 'mobile:', 'ring me at'])} {local}", "phone", 1),
                    (f"{filler} {rng.choice(['card', 'credit card', 'visa:', 'paid by card'])} {card}", "card", 1),
                    (f"{filler} {rng.choice(['token', 'secret', 'api_key', 'password'])} {rng.choice(['= ', ': '])}\"{long}\"", "secret", 1),
                    (f"{filler} {rng.choice(['order', 'invoice', 'item no.', 'serial'])} {rng.choice([local, d(9), d(12)])}", "phone", 0),
                    (f"{filler} {rng.choice([d(8), d(11), f'{d(4)}-{d(2)}-{d(2)}', f'{d(2)} {d(3)} {d(3)}', d(14), local])} {filler}", "phone", 0),
                    (f"{filler} {rng.choice(['order', 'ticket', filler])} {rng.choice([d(16), card, d(13)])}", "card", 0),
                    (f"{filler} {rng.choice(['https://a.example/', '#', filler + ' ', 'item '])}{rng.choice([long, 'chapter-12-part-of-a-name'])}", "secret", 0))


@functools.cache
def model(seed: int = 5, lines: int = 400) -> tuple[list, dict[str, float]]:
    """Trees fitted on invented lines, and each kind's lowest threshold that is precise on unseen ones."""
    rng, sets = random.Random(seed), []
    for _ in range(2):
        rows = [(features(t, c), label, kind) for t, kind, label in training_lines(rng, lines) for c in candidates(t) if c[0] == kind]
        sets.append((np.array([r[0] for r in rows], float), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])))
    trees, thresholds = boosting.fit(*sets[0][:2]), {}
    x, y, kinds = sets[1]
    p = boosting.probability(trees, x)
    for kind in np.unique(kinds):
        good = [t for t in np.linspace(0.5, 0.99, 50) if (chosen := (p >= t) & (kinds == kind)).any() and y[chosen].mean() >= PRECISION]
        thresholds[str(kind)] = float(good[0]) if good else 2.0
    return trees, thresholds


def spans_of(text: str, fitted) -> list[tuple[str, int, int, bool, float]]:
    trees, thresholds = fitted
    found = [(*s, True, 1.0) for s in rule_spans(text)]
    if more := candidates(text):
        taken = np.array(sorted((s[1], s[2]) for s in found) or [(0, 0)])
        highest = np.maximum.accumulate(taken[:, 1])
        for span, p in zip(more, boosting.probability(trees, np.array([features(text, c) for c in more], float)).tolist()):
            before = int(np.searchsorted(taken[:, 0], span[2])) - 1
            if p >= thresholds[span[0]] and not (before >= 0 and highest[before] > span[1]):
                found.append((*span, False, p))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``pii``: spans by kind, then start, in code points with exclusive ends.

    A null or empty text has no spans. Added spans never overlap those found by rule, which always
    stay. An input column named ``pii`` is replaced; all other columns and repeated rows pass through.
    """
    fitted = model()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "by_rule", "score"), s)) for s in spans_of(t, fitted)] for t in texts], dtype=object)

    return docs.withColumn("pii", find(F.coalesce("text", F.lit(""))))


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(ordered, start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
            a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("out")))
    return F.transform(F.array(done), lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text)))).getItem(0)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by marks such as ``[EMAIL]``."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = with_spans(packed)
    text = F.when(F.size("pii") > 0, _redacted(F.col("text"), F.col("pii"))).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
