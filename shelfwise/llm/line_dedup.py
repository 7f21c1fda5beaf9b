"""Drop lines that many documents repeat, and keep each in one document only.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text. The hashes are dealt into
ranges and sorted by document and position, so each repeated line's first holder is simply the first
row of its run. A line that fills a noticeable share of the table, such as a cookie notice, would make
one range as large as that share; such lines are found with a sketch and settled by a broadcast table
of a few hundred rows. Results are bitmaps of the lines to keep, small enough to store and join;
:func:`kept_text` applies one to its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import let, mark_listed, text_or_empty
from shelfwise.session import staged

MIN_CHARS = 20
MIN_DOCUMENTS = 3
MOST_FREQUENT = 500  # lines settled by broadcast; the sketch behind them tracks 20 times as many
WORD_BITS = 64
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _occurrences(rows: DataFrame, min_chars: int) -> DataFrame:
    """``doc, key, at, h1, h2`` for every line that is long enough to count."""
    line = F.translate(F.btrim("line", F.lit(_SPACE)), _UPPER, _LOWER)
    return rows.select("doc", "key", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select(
        "doc", "key", "at", line.alias("line")).where(F.length("line") >= min_chars).select(
        "doc", "key", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def _frequent(lines: DataFrame) -> DataFrame:
    """The first hash of up to ``MOST_FREQUENT`` lines that hold the most rows."""
    top = F.expr(f"approx_top_k(h1, {MOST_FREQUENT}, {20 * MOST_FREQUENT})")
    return lines.agg(top.alias("top")).select(F.inline("top")).select(F.col("item").alias("h1"))


def _first_holders(lines: DataFrame, min_documents: int) -> DataFrame:
    """The rows to drop: hashes in ranges, each run sorted so that the document that keeps the line leads."""
    run = Window.partitionBy("h1", "h2")
    ordered = run.orderBy(F.desc_nulls_last("doc"), "key", "at")
    first_row = (F.row_number().over(ordered) == 1) | ~F.col("doc").eqNullSafe(F.lag("doc").over(ordered))
    sorted_rows = lines.repartitionByRange("h1", "h2").select("*", F.first("doc").over(ordered).alias("holder"), first_row.alias("opens"))
    counted = sorted_rows.withColumn("documents", F.count_if("opens").over(run))
    return counted.where((F.col("documents") >= min_documents) & ~F.col("doc").eqNullSafe(F.col("holder")))


def _by_broadcast(lines: DataFrame, min_documents: int) -> DataFrame:
    """The same for the few most frequent lines, whose documents are counted where they are."""
    holders = lines.select("h1", "h2", "doc").distinct().groupBy("h1", "h2").agg(
        F.max("doc").alias("holder"), F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    return lines.join(F.broadcast(holders), ["h1", "h2"]).where(~F.col("doc").eqNullSafe(F.col("holder")))


def with_keep_bitmap(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` plus ``keep``: a bitmap of the lines to keep, as a map from word number to 64 bits.

    Bit ``i % 64`` of word ``i / 64`` stands for line ``i``. Words in which every line stays are left
    out, so most documents have a null map. A line goes if its trimmed, lower-cased text has at least
    ``min_chars`` characters and occurs in at least ``min_documents`` documents, except in the
    document with the largest ``doc_id`` that holds it, where all its copies stay.

    A null text is one empty line. Rows with the same ``doc_id`` count as one document; null ids
    count as one document too, and come last. An empty table gives an empty result. Other columns pass
    through; an input column named ``keep`` is replaced.
    """
    own = [c for c in docs.columns if c != "keep"]
    text = text_or_empty("text")
    rows = docs.select(F.struct(*own).alias("row"), F.col("doc_id").alias("doc"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    lines = staged(_occurrences(rows, min_chars), "lines")
    frequent = F.broadcast(_frequent(lines))
    dropped = _first_holders(lines.join(frequent, "h1", "left_anti"), min_documents).select("key", "at").unionByName(
        _by_broadcast(lines.join(frequent, "h1", "left_semi"), min_documents).select("key", "at"))
    one_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % WORD_BITS)
    words = dropped.groupBy("key", F.floor(F.col("at") / WORD_BITS).cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(one_bit)).alias("bits"))
    bitmaps = staged(words.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")), "line-bitmaps")
    marked = mark_listed(rows.select("row", "key"), bitmaps)
    untouched = marked.where("not listed").select("row", F.lit(None).cast(bitmaps.schema["keep"].dataType).alias("keep"))
    # A hash join leaves the texts unsorted.
    joined = marked.where("listed").join(bitmaps.hint("shuffle_hash"), "key", "left").select("row", "keep")
    return untouched.unionByName(joined).select(*[F.col("row")[c].alias(c) for c in own], "keep")


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap keeps."""
    def chosen(lines: Column) -> Column:
        n_words = F.floor((F.size(lines) - 1) / WORD_BITS).cast("int")
        words = F.transform(F.sequence(F.lit(0), n_words), lambda w: F.coalesce(F.try_element_at(keep, w), F.lit(-1).cast("long")))
        return let(words, lambda bits: F.filter(lines, lambda _, i: F.getbit(F.get(bits, F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS) == 1))

    return let(_lines(text), lambda lines: F.when(keep.isNull(), lines).otherwise(chosen(lines)))


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that its bitmap drops."""
    return F.when(keep.isNull(), text).otherwise(F.array_join(kept_lines(text, keep), "\n"))
