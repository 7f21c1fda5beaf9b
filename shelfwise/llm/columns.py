"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), lambda x: body(x)).getItem(0)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


_SLOTS = 1 << 23


def mark_listed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` plus ``listed``, false only where their ``key`` (a 64-bit hash) is not in ``keys``.

    Lets a join with few keys leave most of a wide table unshuffled. The keys are held as bits of
    a fixed 8 million slots, so the broadcast table has at most 256 rows of 4 KB at any input size;
    rows that share a slot with a key are marked too, and the join after this decides on them.
    """
    slot = F.pmod("key", F.lit(_SLOTS))
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket", "left").withColumn(
        "listed", listed).drop("bucket", "bits")


def with_keys_in(rows: DataFrame, counted: DataFrame, keys: list[str], most_broadcast: int = 1000) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``counted(*keys, n)``, where ``n`` is the number of rows with these keys.

    Keys that hold over one in ``most_broadcast`` of the rows are fewer than that, so they are
    broadcast, and their rows stay where they are; only the other rows are shuffled.
    """
    limit = rows.count() / most_broadcast
    frequent = F.broadcast(counted.where(F.col("n") > limit).select(*keys))
    others = counted.where(F.col("n") <= limit).select(*keys)
    return rows.join(frequent, keys, "left_semi").unionByName(rows.join(frequent, keys, "left_anti").join(others, keys, "left_semi"))
