"""Erase records from every layer: landed files, the ODS and its marts.

A record that is only deleted from the tables comes back with the next reload of its dates, so the landed
files are rewritten too. They are written under their old names below a folder of their own, and the zone's
owner swaps them in; nothing that has landed is changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import normalize, parse
from shelfwise.plans import daily
from shelfwise.plans.tables import CatalogTables
from shelfwise.session import staged
from shelfwise.sources import landing, landing_files


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` plus ``erased``: whether ``record_id`` is listed. An id may hold much of the table, so it is a plain join."""
    listed = ids.select("record_id").where("record_id is not null").distinct().withColumn("listed", F.lit(True))
    return rows.join(listed, "record_id", "left").withColumn("erased", F.coalesce("listed", F.lit(False))).drop("listed")


def _per_date(layer: str, rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_date").agg(F.count_if("erased").alias("erased"), F.count_if(~F.col("erased")).alias("kept")).select(
        F.lit(layer).alias("layer"), "load_date", "erased", "kept")


def erase_from_files(lines: DataFrame, ids: DataFrame, root: str, prefix: str = landing.DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Rewrite the batch files that hold listed records below ``root``; returns (lines left, counts per date).

    Other lines, blank and rejected ones included, keep their text and order. A file that held nothing
    else becomes an empty one. Files without a listed record are not written.
    """
    parsed = normalize.extract_fields(parse.classify(lines, prefix).withColumnRenamed("status", "parse_status"))
    found = parsed.select("path", "line_no", "load_date", F.when(F.col("parse_status") == parse.OK, F.col("record_id")).alias("record_id"))
    found = staged(_marked(found, ids).drop("record_id"), "erasure-lines")
    gone = found.where("erased").select("path", "line_no").distinct()
    files = gone.select("path").distinct()
    left = lines.select("path", "line_no", "line").join(gone, ["path", "line_no"], "left_anti")
    rewritten = left.join(files, "path", "left_semi").select(F.col("path").alias("key"), F.col("line_no").alias("seq"), F.col("line").alias("record"))
    # A row without a record makes the file, even if no line is left for it.
    made = files.select(F.col("path").alias("key"), F.lit(0).alias("seq"), F.lit(None).cast("string").alias("record"))
    landing_files.write_files(rewritten.unionByName(made), root)
    return left, _per_date("raw", found)


def erase_from_ods(spark: SparkSession, ods: DataFrame, ids: DataFrame, tables: CatalogTables) -> DataFrame:
    """Rewrite the ODS dates that hold listed records and refresh their marts; returns counts per date."""
    marked = _marked(ods, ids)
    counts = staged(_per_date("ods", marked), "erasure-dates")
    dates = [r[0] for r in counts.where("erased > 0").select("load_date").collect()]
    if dates:
        tables.replace_dates("ods", marked.where(~F.col("erased")), dates)
        daily.refresh_marts(spark, tables.read_dates("ods", dates), dates, tables)
    return counts


def erase_records(spark: SparkSession, lines: DataFrame, ods: DataFrame, ids: DataFrame, tables: CatalogTables,
                  files_root: str, prefix: str = landing.DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Erase the records listed in ``ids(record_id)`` from both layers.

    Returns the landed lines that are left and, per layer and load date, the lines or rows erased and kept.
    The list is written down first, so it may be computed from the tables themselves.
    """
    ids = staged(ids.select("record_id").distinct(), "erasure-ids")
    left, raw = erase_from_files(lines, ids, files_root, prefix)
    return left, raw.unionByName(erase_from_ods(spark, ods, ids, tables))
