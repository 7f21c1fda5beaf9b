"""Exact removal of long passages that occur more than once in a corpus.

A passage is a run of ``length`` symbols, words or bytes. Every run of that length picks the short
piece in it with the smallest hash as its anchor, so equal runs pick equal anchors. Neighbouring
runs with one anchor form a span. Equal spans are counted, so that copies of a passage, however
many, are looked at once. Where an anchor occurs with different surroundings, the pieces of text
around it meet in a shard, and an index of the shard finds the runs that it holds twice: a suffix
automaton for words, a family of suffix arrays for bytes. A shard that would hold too many pieces
is split: its pieces are cut into parts of fewer runs, whose runs have a longer text in common, and
parts meet by that text. Equal parts are counted, so that only different ones go on.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.automata import repeated_words
from shelfwise.llm.columns import mark_listed, with_keys_in
from shelfwise.llm.suffix_levels import repeated_bytes
from shelfwise.session import staged

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(31)  # no value in a table is longer than 2^31 bytes
SHARD_PIECES = 256
SHARD_SPLIT = 8


class Symbols(NamedTuple):
    """How texts are read: cut into symbols, hashed symbol by symbol, joined again, and indexed."""

    split: Callable[[bytes], bytes | list[bytes]]
    codes: Callable[[bytes | list[bytes]], np.ndarray]
    join: Callable[[bytes | list[bytes]], bytes]
    repeated: Callable[[list[bytes], int], list[np.ndarray]]


def _word_codes(found: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


WORDS = Symbols(bytes.split, _word_codes, b" ".join, repeated_words)
BYTES = Symbols(bytes, lambda text: _BYTE_CODES[np.frombuffer(text, np.uint8)], bytes, repeated_bytes)


class Hashes:
    """Hashes of any run of symbols, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        if len(Hashes.powers) <= len(codes):
            size = 2 * len(codes) + 2
            Hashes.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _FACTOR)], dtype=np.uint64)
            Hashes.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE)], dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum(codes * self.powers[:len(codes)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverses[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n, step = len(values) - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def spans(codes: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Of each span of a text: hash of its anchor, hash, first and last run, and its two sides.

    A run reaches at least ``half`` symbols beyond its anchor on one side. Runs up to ``turn`` do so
    on the left, later ones on the right; ``left`` and ``right`` hash the anchor with that side.
    """
    piece = max(1, length // 4)
    if len(codes) < length:
        return {}
    hashes, at = Hashes(codes), np.arange(len(codes) - piece + 1)
    pieces = hashes.of(at, at + piece)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    anchor = (_least((pieces & ~low) | at.astype(np.uint64), length - piece + 1) & low).astype(np.int64)
    first = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1]
    last = np.r_[first[1:], len(anchor)] - 1
    place, half = anchor[first], (length - piece) // 2

    def side(a, b):
        return hashes.of(np.clip(a, 0, None), np.clip(b, None, len(codes)))

    return dict(anchor=pieces[place], span=hashes.of(first, last + length) + (place - first).astype(np.uint64) * _FACTOR,
                first=first, last=last, turn=place - half, left=side(place - half, place + piece), right=side(place, place + piece + half))


def _frame(**columns) -> pd.DataFrame:
    return pd.DataFrame({k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()})


def parts_of(piece: bytes, offset: int, symbols: Symbols, length: int, width: int) -> list[tuple]:
    """The parts of a piece with at most ``width`` runs: core, hash, first run, end and text of each.

    ``offset`` is the place of the piece's first run in its window, the same for equal runs. So equal
    runs fall into the same part, and both parts have the same core: the text that all its runs share.
    """
    found = symbols.split(piece)
    hashes, runs = Hashes(symbols.codes(found)), len(found) - length + 1
    begin = np.arange(offset // width, (offset + runs - 1) // width + 1) * width - offset
    first, end = np.maximum(begin, 0), np.minimum(begin + width, runs) - 1 + length
    cores, wholes = hashes.of(begin + width - 1, begin + length), hashes.of(first, end)
    return [(c, w, a, b, symbols.join(found[a:b])) for c, w, a, b in zip(
        cores.view(np.int64).tolist(), wholes.view(np.int64).tolist(), first.tolist(), end.tolist())]


def repeated_runs(docs: DataFrame, symbols: Symbols, length: int, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``key, starts, ends``: the symbol ranges of each text of ``docs(key, text)`` that occur elsewhere too."""
    anchor = max(1, length // 4)
    reach = length - anchor - (length - anchor) // 2  # a window of runs with one side in common has one more

    def find_spans(batches):
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                if found := spans(symbols.codes(symbols.split(text)), length):
                    yield _frame(key=np.full(len(found["first"]), key), **found)

    found = staged(docs.mapInPandas(_gathered(find_spans), ", ".join(
        f"{c} long" for c in ("key", "anchor", "span", "first", "last", "turn", "left", "right"))), "spans")
    kinds = found.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "turn", "left", "right")).alias("one"))
    kinds = staged(kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).withColumnRenamed("anchor", "a"),
                              F.expr("anchor = a and (n > 1 or kinds > 1)")).drop("a"), "span-kinds")
    whole = with_keys_in(found, kinds.where("n > 1"), ["anchor", "span"]).select(
        "key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    # Anchors with several surroundings: one text for each kind of span goes on, cut into the two
    # pieces whose runs hold one side in full. Pieces meet by that side.
    sides = kinds.where("kinds > 1").select("one.*").select("key", F.inline(F.array(
        F.struct(F.col("left").alias("side"), F.col("first").alias("low"), F.least("turn", "last").alias("high"), (F.col("turn") - reach).alias("window")),
        F.struct(F.col("right").alias("side"), F.greatest("first", F.col("turn") + 1).alias("low"), F.col("last").alias("high"),
                 (F.col("turn") + 1).alias("window"))))).where("low <= high")
    shared = sides.groupBy("side").agg(F.count("*").alias("pieces")).where("pieces > 1").select(
        "side", (F.col("pieces") > shard_pieces).alias("crowded"))
    open_spans = staged(sides.join(shared, "side").groupBy("key").agg(
        F.collect_list(F.struct("side", "low", "high", "window", "crowded")).alias("open")), "open-spans")

    def cut_pieces(batches):
        for batch in batches:
            for key, text, rows in zip(batch["key"], batch["text"], batch["open"]):
                found = symbols.split(text)
                yield pd.DataFrame([(key, r["side"], r["low"], r["low"] - r["window"], symbols.join(found[r["low"]:r["high"] + length]), r["crowded"])
                                    for r in rows], columns=["key", "meet", "start", "offset", "piece", "crowded"])

    def split_pieces(width):
        def split(batches):
            for batch in batches:
                yield pd.DataFrame(
                    [(key, core, whole, start + a, start + b, offset + a, text)
                     for key, start, offset, piece in zip(batch["key"], batch["start"], batch["offset"], batch["piece"])
                     for core, whole, a, b, text in parts_of(piece, offset, symbols, length, width)],
                    columns=["key", "meet", "whole", "start", "end", "offset", "piece"])
        return split

    def search_shards(batches):
        for rows in _shards(batches):
            for key, start, at in zip(rows["key"], rows["start"], symbols.repeated(rows["piece"].tolist(), length)):
                if len(at):
                    cuts = np.flatnonzero(np.diff(at) > 1)
                    first, last = at[np.r_[0, cuts + 1]], at[np.r_[cuts, len(at) - 1]]
                    yield pd.DataFrame({"key": key, "start": start + first, "end": start + last + length})

    opened = mark_listed(docs, open_spans).where("listed").drop("listed")
    met = staged(opened.dropDuplicates(["key"]).join(open_spans, "key").mapInPandas(
        _gathered(cut_pieces, 20_000), "key long, meet long, start long, offset long, piece binary, crowded boolean"), "pieces")
    few, width = met.where("not crowded"), reach + 1
    while width > 1 and not met.where("crowded").isEmpty():
        width = -(-width // SHARD_SPLIT)
        parts = staged(met.where("crowded").mapInPandas(
            split_pieces(width), "key long, meet long, whole long, start long, end long, offset long, piece binary"), "parts")
        equal = staged(parts.groupBy("meet", "whole").agg(F.count("*").alias("n")), "equal-parts")
        whole = whole.unionByName(with_keys_in(parts.select("key", "start", "end", "meet", "whole"), equal.where("n > 1"), ["meet", "whole"]).select(
            "key", "start", "end"))
        shared = equal.groupBy("meet").agg(F.count("*").alias("pieces")).where("pieces > 1").select(
            "meet", (F.col("pieces") > shard_pieces).alias("crowded"))
        met = staged(parts.join(shared, "meet").dropDuplicates(["meet", "whole"]).select(met.columns), "pieces")
        few = few.unionByName(met.where("not crowded"))
    shards = few.select("meet", "key", "start", "piece").repartition("meet").sortWithinPartitions("meet")
    partly = shards.mapInPandas(_gathered(search_shards), "key long, start long, end long")
    return whole.unionByName(partly).groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def _shards(batches):
    """The rows of each shard, from batches sorted by ``meet``."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cuts = np.flatnonzero(np.diff(rows["meet"].to_numpy())) + 1
        for a, b in zip(np.r_[0, cuts[:-1]], cuts):
            yield rows.iloc[a:b]
        held = rows.iloc[cuts[-1] if len(cuts) else 0:]
    if held is not None and len(held):
        yield held


def _gathered(find, rows: int = 200_000):
    """``find`` with its many small frames joined into larger ones."""

    def gather(batches):
        held, size = [], 0
        for frame in find(batches):
            held.append(frame)
            size += len(frame)
            if size >= rows:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)
    return gather


def covered(n: int, starts, ends) -> np.ndarray:
    """Which of ``n`` symbols lie in any of the ranges."""
    change = np.zeros(n + 1, np.int64)
    if starts is not None:
        np.add.at(change, np.asarray(starts, np.int64), 1)
        np.add.at(change, np.asarray(ends, np.int64), -1)
    return np.cumsum(change[:-1]) > 0


def _cut(docs: DataFrame, symbols: Symbols, length: int, keep, **options) -> DataFrame:
    added = ("kept", "n_symbols", "n_removed", "n_runs")
    data = F.coalesce("text", F.lit("")).cast("binary")
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("key"))
    runs = staged(repeated_runs(packed.select("key", data.alias("text")), symbols, length, **options), "ranges")

    @F.pandas_udf("kept binary, n_symbols long, n_removed long, n_runs long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s, e in zip(texts, starts, ends):
            n, parts = keep(t)
            gone = covered(n, s, e)
            rows.append((parts(~gone), n, int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())))
        return pd.DataFrame(rows, columns=list(added))

    marked = mark_listed(packed, runs)
    touched = marked.where("listed").join(runs, "key", "left").select("row", "text", "starts", "ends")
    none = F.lit(None).cast("array<int>")
    rest = marked.where("not listed").select("row", "text", none.alias("starts"), none.alias("ends"))
    done = touched.unionByName(rest).select("row", "text", cut(data, "starts", "ends").alias("cut"))
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added], "cut.*")


def _words(text: bytes):
    found = text.split()
    return len(found), lambda keep: b" ".join(w for w, k in zip(found, keep.tolist()) if k)


def _bytes(text: bytes):
    return len(text), lambda keep: np.frombuffer(text, np.uint8)[keep].tobytes()


def without_repeated_words(docs: DataFrame, length: int = 35, **options) -> DataFrame:
    """``docs`` plus ``kept`` (the words left, joined by spaces), ``n_symbols``, ``n_removed`` and ``n_runs``.

    Removes every word in a run of ``length`` words that starts at another place too, in the same or
    another document. Runs are judged on the input. Null and short texts lose nothing; repeated rows
    count as copies of each other. Input columns named like the added ones are replaced.
    """
    return _cut(docs, WORDS, length, _words, **options)


def without_repeated_bytes(docs: DataFrame, length: int = 400, **options) -> DataFrame:
    """Like ``without_repeated_words``, over the UTF-8 bytes of the texts; ``kept`` may split a character."""
    return _cut(docs, BYTES, length, _bytes, **options)
