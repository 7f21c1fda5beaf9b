"""Order MinHash fingerprints, which feel the order of a text's words as edit distance does.

Every run of five words is numbered by its occurrence in the text and hashed. The hashes fall into
bins; each bin keeps its smallest two runs, puts them back in text order and hashes the pair. Two
texts agree on a bin if they share its smallest runs in the same order.

An edit can touch every run of a text with few words. Short texts therefore have a second set of
bins, for runs of three characters, and each character of a very long word counts as a word.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import let
from shelfwise.session import staged

RUN = 5
KEPT = 2
BIN_BITS = 6  # the first tells runs of characters from runs of words
PLACE_BITS = 30  # the same for all texts, or their hashes would not compare
SHORT_CHARS = 256
SHORT_RUN = 3
RANGE_ROWS = 20_000
# Words of up to 24 characters, and the single characters of longer ones.
UNIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,24}(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"


def _next(hashes: str, others: str, step: int) -> Column:
    return F.transform(F.col(hashes), lambda x, i: F.xxhash64(x, F.get(F.col(others), i + step)))


def _pack(value: Column, place: Column) -> Column:
    """High bits of a hash and a position in one long, so that a plain sort orders by hash."""
    return value.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place.cast("long"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def _numbered(h: Column, n_words: Column) -> Column:
    """Hash of each run together with how often the text had it before, packed with its position.

    The first bit is set for the runs of characters, which follow the ``n_words`` runs of words.
    """
    def packed(value: Column, place: Column) -> Column:
        return _pack(value, place).bitwiseAND(F.lit((1 << 63) - 1)).bitwiseOR(
            F.when(place < n_words, F.lit(0).cast("long")).otherwise(F.lit(-1 << 63)))

    def from_sorted(s: Column) -> Column:
        def value(x):
            return F.get(h, _place(x))

        firsts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (value(F.get(s, i)) != value(F.get(s, i - 1))))
        return let(firsts, lambda f: F.flatten(F.transform(f, lambda a, j: F.transform(
            F.sequence(a, F.coalesce(F.get(f, j + 1), F.size(s)) - 1),
            lambda i: packed(F.xxhash64(value(F.get(s, i)), i - a), _place(F.get(s, i)))))))

    return F.when(F.size(F.array_distinct(h)) == F.size(h), F.transform(h, lambda x, i: packed(F.xxhash64(x, F.lit(0)), i))).otherwise(
        let(F.array_sort(F.transform(h, lambda x, i: _pack(x, i))), from_sorted))


def _signature(v: Column) -> Column:
    """One number per bin in use: the bin, then a hash of its smallest runs in text order."""
    def bin_of(x):
        return F.shiftrightunsigned(x, 64 - BIN_BITS)

    def from_least(c: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(c) - 1), lambda i: (i == 0) | (bin_of(F.get(c, i)) != bin_of(F.get(c, i - 1))))
        return F.transform(starts, lambda i: let(F.get(c, i), lambda least: F.shiftleft(bin_of(least), 32 - BIN_BITS).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(F.transform(
                F.array_sort(F.transform(F.filter(F.slice(c, i + 1, KEPT), lambda x: bin_of(x) == bin_of(least)),
                                         lambda x: F.struct(_place(x).alias("place"), F.shiftrightunsigned(x, PLACE_BITS).alias("hash")))),
                lambda x: x["hash"])), 32 + BIN_BITS))))

    least = F.filter(v, lambda x, i: (i < KEPT) | (bin_of(F.get(v, i - KEPT)) != bin_of(x)))
    return F.when(F.size(v) == 0, F.array().cast("array<bigint>")).otherwise(let(least, from_least))


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the fingerprint of column ``text`` as an array of numbers.

    One to four words count as one run; null, empty and blank texts have no numbers. Equal
    texts have equal fingerprints. An input column called ``name`` is replaced.
    """
    own = [c for c in rows.columns if c != name]
    r = rows.select(F.struct(*own).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    r = r.select("row", "text", F.regexp_extract_all("text", F.lit(UNIT), F.lit(0)).alias("w"))
    r = r.select("*", F.transform("w", lambda x: F.xxhash64(x)).alias("h1"))
    r = r.select("*", _next("h1", "h1", 1).alias("h2")).select("*", _next("h2", "h2", 2).alias("h4"))
    r = r.select("row", "text", F.slice(_next("h4", "h1", 4), 1, F.greatest(F.size("w") - (RUN - 1), F.least(F.size("w"), F.lit(1)))).alias("h"))
    short = (F.size("h") > 0) & (F.length("text") <= SHORT_CHARS)
    of_characters = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text") - (SHORT_RUN - 1), F.lit(1))),
                                lambda i: F.xxhash64(F.substring(F.col("text"), i, F.lit(SHORT_RUN)), F.lit(SHORT_RUN)))
    r = r.select("row", F.size("h").alias("n_words"), F.when(short, F.concat("h", of_characters)).otherwise(F.col("h")).alias("h"))
    r = r.select("row", F.sort_array(_numbered(F.col("h"), F.col("n_words"))).alias("v"))
    return r.select(*[F.col("row")[c].alias(c) for c in own], _signature(F.col("v")).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of the bins in use on which two fingerprints agree; 1 for two without any.

    Two short texts are compared by their runs of characters, all others by their runs of words.
    """
    def of_characters(x: Column) -> Column:
        return x >= F.lit(1 << 31)

    def share(x: Column, y: Column) -> Column:
        def bins(c: Column) -> Column:
            return F.transform(c, lambda v: F.shiftrightunsigned(v, 32 - BIN_BITS))

        used = F.size(F.array_union(bins(x), bins(y)))
        return F.when(used == 0, F.lit(1.0)).otherwise(F.try_divide(F.size(F.array_intersect(x, y)), used))

    both_short = F.exists(a, of_characters) & F.exists(b, of_characters)
    return F.when(both_short, share(F.filter(a, of_characters), F.filter(b, of_characters))).otherwise(
        share(F.filter(a, lambda x: ~of_characters(x)), F.filter(b, lambda x: ~of_characters(x))))


def as_text(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_next(rows: DataFrame, order: str, columns: list[str], parts: int | None = None) -> DataFrame:
    """``rows`` plus ``next``, a struct of ``columns`` in the next row by ``order``; the last gets the first's.

    Rows are dealt into ranges of ``order`` (a number), as many as keep a range near ``RANGE_ROWS`` rows, and
    each range is sorted by itself. Only a range's last row looks beyond it, in a table with one row per
    range. Nulls come last; ties are ordered by ``columns``. A single row is its own next. All other
    columns pass through; an input column named ``next`` is replaced.
    """
    own = [c for c in rows.columns if c != "next"]
    parts = parts or max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)
    at = F.coalesce(F.col(order).cast("double"), F.lit(float("nan")))  # no number: a range of its own, after the others
    packed = rows.select(F.struct(*own).alias("row"), at.alias("at"), F.col(order).alias("order"), F.struct(*columns).alias("value"))
    cuts = rows.agg(F.percentile_approx(F.col(order).cast("double"), [i / parts for i in range(1, parts)])).first()[0] if parts > 1 else None
    ranges = Bucketizer(splits=[float("-inf"), *sorted(set(cuts or [0.0])), float("inf")], inputCol="at", outputCol="range", handleInvalid="keep")
    dealt = ranges.transform(packed).drop("at")
    firsts = dealt.groupBy("range").agg(F.min(F.struct(F.col("order").isNull(), "order", "value")).alias("first"))
    firsts = staged(firsts.select("range", "first.value"), "range-starts")
    round_trip = Window.orderBy("range")
    beyond = firsts.select("range", F.coalesce(F.lead("value").over(round_trip), F.first("value").over(round_trip)).alias("beyond"))
    following = F.lead("value").over(Window.partitionBy("range").orderBy(F.asc_nulls_last("order"), "value"))
    return dealt.withColumn("following", following).join(beyond, "range").select(
        *[F.col("row")[c].alias(c) for c in own], F.coalesce("following", "beyond").alias("next"))
