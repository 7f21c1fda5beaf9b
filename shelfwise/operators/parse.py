"""Split landed lines into accepted JSON objects, blanks and rejects.

A line is trimmed of space, tab, CR and LF. It is accepted when the rest is exactly one strict
JSON object (no NaN or Infinity, nothing after it; a repeated key keeps its last value).
Strictness is checked by parsing ``[<line>,"<mark>"]`` as a VARIANT and requiring exactly two
elements ending in the mark, since a bare parse tolerates trailing text. The mark is a hash of the
line, so no line can hold its own. Once the wrapped
text parses, its first character tells whether the value is an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources import landing

OK, BLANK, NOT_OBJECT, MALFORMED = "ok", "blank", "not_object", "malformed"
REJECTED = (NOT_OBJECT, MALFORMED)
_JSON_SPACE = " \t\r\n"


def end_mark(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def _wrapped(trimmed: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"'), end_mark(trimmed), F.lit('"]')))


def classify(lines: DataFrame, prefix: str = landing.DEFAULT_PREFIX,
             dataset: str = landing.DEFAULT_DATASET, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every line of a candidate batch file with ``status``, ``record`` and the parsed ``v``.

    Columns: path, line_no, load_date, batch_time, status, record, v (VARIANT, null unless ok) and
    rejected_text (the line, if rejected).
    Lines of other files (malformed folders, temporary or hidden names) are left out. Columns
    named in ``carry`` are passed through.
    """
    carry = tuple(carry)
    stamped = landing.stamp_paths(lines.select("path", "line_no", "line", *carry), prefix, dataset)
    trimmed = F.btrim(F.col("line"), F.lit(_JSON_SPACE))
    wrapped = _wrapped(trimmed)
    staged = stamped.where("candidate").select(
        "path", "line_no", "load_date", "batch_time", *carry, trimmed.alias("_t"), wrapped.alias("_w")
    )
    strict = (
        F.col("_w").isNotNull()
        & (F.try_variant_get("_w", "$[1]", "string") == end_mark(F.col("_t")))
        & F.try_variant_get("_w", "$[2]", "variant").isNull()
    )
    status = (
        F.when(F.col("_t") == "", BLANK)
        .when(strict & F.col("_t").startswith("{"), OK)
        .when(strict, NOT_OBJECT)
        .otherwise(MALFORMED)
    )
    out = staged.select(
        "path", "line_no", "load_date", "batch_time", *carry, status.alias("status"), "_t", "_w"
    )
    return out.select(
        "path", "line_no", "load_date", "batch_time", *carry, "status",
        F.when(F.col("status") == OK, F.col("_t")).alias("record"),
        F.when(F.col("status") == OK, F.try_variant_get("_w", "$[0]", "variant")).alias("v"),
        F.when(F.col("status").isin(*REJECTED), F.col("_t")).alias("rejected_text"),
    )


def parse_jsonl(lines: DataFrame, prefix: str = landing.DEFAULT_PREFIX) -> DataFrame:
    """Public shape: path, line_no, load_date, status, record."""
    return classify(lines, prefix).select("path", "line_no", "load_date", "status", "record")


def accepted(lines: DataFrame, prefix: str = landing.DEFAULT_PREFIX,
             dataset: str = landing.DEFAULT_DATASET, carry: tuple[str, ...] = ()) -> DataFrame:
    """Only the accepted records: path, line_no, load_date, batch_time, ``carry``, record, v."""
    # The partition number keeps the filter above the parse: pushed below, it would parse every line again.
    classified = classify(lines, prefix, dataset, carry).withColumn("_part", F.spark_partition_id())
    return classified.where((F.col("status") == OK) & (F.col("_part") >= 0)).drop("status", "rejected_text", "_part")


def rejects(classified: DataFrame) -> DataFrame:
    """The rejected lines with their reason and text, as kept in the quarantine."""
    return classified.where(F.col("status").isin(*REJECTED)).select(
        "path", "line_no", "status", F.col("rejected_text").alias("line"), "load_date")
