"""The three daily marts over the ODS: summary, daily status counts and average year.

All are hash aggregates on (load_date, ...) with partial aggregation before the shuffle. The
average is computed from an exact integer sum and count and rounded half away from zero to two
decimals, so no intermediate rounding can move a value across a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.snapshot import KEEP_ORDER

SUMMARY_SCHEMA = "load_date date, year int, status string, record_count bigint"
DAILY_COUNTS_SCHEMA = "load_date date, status string, record_count bigint"
AVG_YEAR_SCHEMA = "load_date date, status string, avg_year decimal(10,2)"


def rounded_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 decimals, as decimal(10,2); null if n = 0."""
    up, twice = F.abs(total).cast("long") * 200 + n, F.greatest(n, F.lit(1)) * 2
    hundredths = F.signum(total).cast("long") * ((up - up % twice) / twice).cast("long")
    return F.when(n > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))


def mart_summary(ods: DataFrame) -> DataFrame:
    return ods.groupBy("load_date", "year", "status").agg(F.count(F.lit(1)).alias("record_count"))


def mart_daily_counts(ods: DataFrame) -> DataFrame:
    return ods.groupBy("load_date", "status").agg(F.count(F.lit(1)).alias("record_count"))


def usable_year(year: Column) -> Column:
    return F.when(year != 0, year)


def mart_avg_year(ods: DataFrame) -> DataFrame:
    y = usable_year(F.col("year"))
    agg = ods.groupBy("load_date", "status").agg(F.sum(y).alias("_s"), F.count(y).alias("_n"))
    return agg.select("load_date", "status", rounded_mean(F.col("_s"), F.col("_n")).alias("avg_year"))


def daily_from_summary(summary: DataFrame) -> DataFrame:
    """Roll the daily status counts up from the summary mart instead of rescanning the ODS."""
    return summary.groupBy("load_date", "status").agg(F.sum("record_count").alias("record_count"))


def all_marts_long(ods_day: DataFrame) -> DataFrame:
    """The three marts of the given ODS rows as one table tagged by ``mart``.

    One aggregation by (load_date, year, status) carries counts and year sums; the daily counts
    and the average are rolled up from it, so the ODS is scanned once (the three branches share one exchange).
    """
    y = usable_year(F.col("year"))
    base = ods_day.groupBy("load_date", "year", "status").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(y).alias("_s"), F.count(y).alias("_n")
    )
    summary = base.select(
        F.lit("summary").alias("mart"), "load_date", "year", "status", "record_count",
        F.lit(None).cast("decimal(10,2)").alias("avg_year"))
    by_status = base.groupBy("load_date", "status").agg(
        F.sum("record_count").alias("record_count"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    daily = by_status.select(
        F.lit("daily_counts").alias("mart"), "load_date", F.lit(None).cast("int").alias("year"), "status",
        "record_count", F.lit(None).cast("decimal(10,2)").alias("avg_year"))
    avg = by_status.select(
        F.lit("avg_year").alias("mart"), "load_date", F.lit(None).cast("int").alias("year"), "status",
        F.lit(None).cast("long").alias("record_count"), rounded_mean(F.col("_s"), F.col("_n")).alias("avg_year"))
    return summary.unionByName(daily).unionByName(avg)


def status_revisions(records: DataFrame, files: DataFrame) -> DataFrame:
    """Every change of a day's status counts as further files landed for it.

    ``records`` are normalized records, ``files`` has ``path, modified_at``. An id moves from one status
    to another when a file brings a later copy of it, so the counts follow from the sum of those moves.
    A hot id is reduced to one row per moment before anything is sorted.
    """
    landed = records.join(files.select("path", "modified_at"), "path")
    copies = landed.groupBy("load_date", "record_id", "modified_at").agg(
        F.max(F.struct(*KEEP_ORDER, "status")).alias("copy"))
    by_id = Window.partitionBy("load_date", "record_id").orderBy("modified_at")
    kept = copies.withColumn("kept", F.max("copy").over(by_id)).select(
        "load_date", "modified_at", F.col("kept.status").alias("status"), F.lag("kept").over(by_id).alias("before"))
    moves = kept.where(F.col("before").isNull() | ~F.col("status").eqNullSafe(F.col("before.status"))).select(
        "load_date", F.col("modified_at").alias("revised_at"), F.inline(F.array(
            F.struct(F.col("status"), F.lit(1).alias("change")),
            F.struct(F.col("before.status").alias("status"), F.when(F.col("before").isNotNull(), -1).otherwise(0).alias("change")))))
    changes = moves.groupBy("load_date", "status", "revised_at").agg(F.sum("change").alias("change")).where("change != 0")
    count = F.sum("change").over(Window.partitionBy("load_date", "status").orderBy("revised_at"))
    return changes.withColumn("record_count", count).select(
        "load_date", "status", "revised_at", "record_count", (F.col("record_count") - F.col("change")).alias("previous_count"))


def status_share(ods: DataFrame) -> DataFrame:
    per = ods.groupBy("load_date", "status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("load_date"))
    return per.select("load_date", "status", "rows", (F.col("rows") / total).cast("double").alias("share"))


def year_decades(ods: DataFrame) -> DataFrame:
    y = F.col("year")
    dec = (F.floor(y / 10) * 10).cast("int")
    return ods.where(y.isNotNull() & (y != 0)).groupBy("load_date", dec.alias("decade")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("ids"))


def year_quantiles(ods: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile year per status with a rank error of at most n / accuracy."""
    y = usable_year(F.col("year"))
    agg = ods.where(y.isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(y, [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("status", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


# Reference SQL (DuckDB dialect) over the table ``ods_prior`` for the plain marts; the tests
# compare the DataFrame versions with these.
MART_SUMMARY_SQL = """
SELECT load_date, year, status, CAST(count(*) AS BIGINT) AS record_count
FROM ods_prior GROUP BY load_date, year, status
"""

MART_DAILY_COUNTS_SQL = """
SELECT load_date, status, CAST(count(*) AS BIGINT) AS record_count
FROM ods_prior GROUP BY load_date, status
"""

MART_AVG_YEAR_SQL = """
SELECT load_date, status,
       CAST(round(CAST(sum(NULLIF(year, 0)) AS DECIMAL(38, 10)) / count(NULLIF(year, 0)), 2) AS DECIMAL(10, 2)) AS avg_year
FROM ods_prior GROUP BY load_date, status
"""

STATUS_SHARE_SQL = """
SELECT load_date, status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY load_date) AS share
FROM ods_prior GROUP BY load_date, status
"""

YEAR_DECADES_SQL = """
SELECT load_date, CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT record_id) AS BIGINT) AS ids
FROM ods_prior WHERE year IS NOT NULL AND year <> 0 GROUP BY 1, 2
"""

SNAPSHOT_FOR_DATE_SQL = """
SELECT record_id, title, status, last_chapter, year, tags, updated_at, load_date
FROM ods_prior WHERE load_date = DATE '2024-03-20'
"""

MART_RECONCILIATION_SQL = """
WITH m AS (SELECT load_date, status, sum(record_count) AS mart_count FROM status_counts_prior GROUP BY 1, 2),
     o AS (SELECT load_date, status, count(*) AS ods_count FROM ods_prior GROUP BY 1, 2),
     j AS (SELECT coalesce(m.load_date, o.load_date) AS load_date,
                  CASE WHEN m.load_date IS NOT NULL THEN m.status ELSE o.status END AS status,
                  CAST(coalesce(m.mart_count, 0) AS BIGINT) AS mart_count, CAST(coalesce(o.ods_count, 0) AS BIGINT) AS ods_count
           FROM m FULL OUTER JOIN o ON m.load_date = o.load_date AND m.status IS NOT DISTINCT FROM o.status)
SELECT load_date, status, mart_count, ods_count, mart_count - ods_count AS diff FROM j WHERE mart_count <> ods_count
"""

REPLACE_PARTITION_SQL = """
SELECT load_date, status, record_count FROM status_counts_prior
WHERE load_date NOT BETWEEN DATE '2024-02-25' AND DATE '2024-03-05'
UNION ALL
SELECT load_date, status, CAST(count(*) AS BIGINT) FROM ods_prior
WHERE load_date BETWEEN DATE '2024-02-25' AND DATE '2024-03-05' GROUP BY load_date, status
"""


def rollup_check(summary: DataFrame, daily: DataFrame) -> DataFrame:
    """The stored summary mart, summed over years, against the stored daily counts."""
    sides = summary.select("load_date", "status", F.col("record_count").alias("s"), F.lit(0).alias("d")).unionByName(
        daily.select("load_date", "status", F.lit(0).alias("s"), F.col("record_count").alias("d")))
    return sides.groupBy("load_date", "status").agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("summary_count"), F.coalesce(F.sum("d"), F.lit(0)).alias("daily_count")).withColumn(
        "diff", F.col("summary_count") - F.col("daily_count"))


ROLLUP_CHECK_SQL = """
SELECT load_date, status, CAST(sum(s) AS BIGINT) AS summary_count, CAST(sum(d) AS BIGINT) AS daily_count,
       CAST(sum(s) - sum(d) AS BIGINT) AS diff
FROM (SELECT load_date, status, record_count AS s, 0 AS d FROM summary_counts_prior
      UNION ALL SELECT load_date, status, 0, record_count FROM status_counts_prior)
GROUP BY load_date, status
"""
