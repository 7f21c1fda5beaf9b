"""Reports over the sequence of daily snapshots of each record.

Snapshot rows hold one row per (load_date, record_id), so a window partitioned by record_id
holds at most one row per load date: its size is bounded by the number of days, not by how
often an id repeats in the raw feed. Global per-date facts (the ordered list of load dates) are
one row per day and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.normalize import SNAPSHOT_FIELDS
from shelfwise.operators.snapshot import fields_differ

def _by_record():
    return Window.partitionBy("record_id").orderBy("load_date")


def load_dates(snap: DataFrame) -> DataFrame:
    """Distinct load dates with their 0-based index and the previous date (one row per day)."""
    dates = snap.select("load_date").distinct()
    w = Window.orderBy("load_date")
    return F.broadcast(dates.select(
        "load_date", (F.row_number().over(w) - 1).alias("date_index"),
        F.lag("load_date").over(w).alias("previous_date")))


def with_previous(snap: DataFrame, cols=SNAPSHOT_FIELDS) -> DataFrame:
    """Add ``prev_date`` and ``prev_<field>`` from the record's previous appearance."""
    out = snap.withColumn("prev_date", F.lag("load_date").over(_by_record()))
    for c in cols:
        out = out.withColumn("prev_" + c, F.lag(c).over(_by_record()))
    return out


def status_transitions(snap: DataFrame) -> DataFrame:
    p = with_previous(snap, ["status"])
    changed = p.where(F.col("prev_date").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select("record_id", F.col("prev_date").alias("from_date"), F.col("load_date").alias("to_date"),
                          F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))


def catalog_diff_daily(snap: DataFrame) -> DataFrame:
    """Per load date after the first: ids added, removed, changed and unchanged vs the previous date."""
    dates = load_dates(snap)
    cur = snap.select("load_date", "record_id", *SNAPSHOT_FIELDS)
    prev = snap.join(dates.where(F.col("previous_date").isNotNull())
                     .select(F.col("previous_date").alias("load_date"), F.col("load_date").alias("next_date")),
                     "load_date").select(F.col("next_date").alias("load_date"), "record_id",
                                         *[F.col(f).alias("p_" + f) for f in SNAPSHOT_FIELDS], F.lit(True).alias("_in_p"))
    cur = cur.withColumn("_in_c", F.lit(True))
    j = cur.join(prev, ["load_date", "record_id"], "full_outer")
    in_c = F.coalesce("_in_c", F.lit(False))
    in_p = F.coalesce("_in_p", F.lit(False))
    differ = fields_differ("", "p_")
    counts = j.groupBy("load_date").agg(
        F.count(F.when(in_c & ~in_p, 1)).alias("added"), F.count(F.when(in_p & ~in_c, 1)).alias("removed"),
        F.count(F.when(in_c & in_p & differ, 1)).alias("changed"),
        F.count(F.when(in_c & in_p & ~differ, 1)).alias("unchanged"))
    later = dates.where(F.col("previous_date").isNotNull())
    return later.join(counts, "load_date", "left").select(
        "load_date", "previous_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed", "changed", "unchanged")])


def record_history_scd2(snap: DataFrame) -> DataFrame:
    """One version per unbroken run of identical values on consecutive load dates."""
    dates = load_dates(snap)
    last_index = dates.agg(F.max("date_index").alias("last_index"))
    p = with_previous(snap.join(dates.select("load_date", "date_index"), "load_date"))
    p = p.withColumn("prev_index", F.lag("date_index").over(_by_record()))
    starts = (F.col("prev_index").isNull() | (F.col("date_index") - F.col("prev_index") > 1)
              | fields_differ("", "prev_"))
    v = p.withColumn("version", F.sum(F.when(starts, 1).otherwise(0)).over(
        _by_record().rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    agg = v.groupBy("record_id", "version").agg(
        F.min("load_date").alias("valid_from"), F.max("load_date").alias("valid_to"),
        F.max("date_index").alias("_to_index"),
        *[F.first(f, ignorenulls=False).alias(f) for f in SNAPSHOT_FIELDS])
    agg = agg.crossJoin(F.broadcast(last_index))
    return agg.select("record_id", "valid_from", "valid_to", *SNAPSHOT_FIELDS,
                      (F.col("_to_index") == F.col("last_index")).alias("is_current"))


def first_last_seen(snap: DataFrame) -> DataFrame:
    return snap.groupBy("record_id").agg(
        F.min("load_date").alias("first_date"), F.max("load_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"), F.count_distinct("title").alias("titles"))


def disappeared_records(snap: DataFrame) -> DataFrame:
    last = snap.agg(F.max("load_date").alias("_last"))
    latest = snap.groupBy("record_id").agg(F.max(F.struct("load_date", "status", "title")).alias("_k"))
    gone = latest.crossJoin(F.broadcast(last)).where(F.col("_k.load_date") < F.col("_last"))
    return gone.select("record_id", F.col("_k.load_date").alias("last_seen"),
                       F.col("_k.status").alias("last_status"), F.col("_k.title").alias("last_title"))


def numeric_chapter(col: str = "last_chapter"):
    trimmed = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+(\.[0-9]+)?$"), trimmed.try_cast("decimal(20,3)"))


def chapter_progress(snap: DataFrame) -> DataFrame:
    n = snap.select("record_id", "load_date", numeric_chapter().alias("ch")).where(F.col("ch").isNotNull())
    agg = n.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("load_date", "ch")).alias("_f"),
        F.max(F.struct("load_date", "ch")).alias("_l"))
    agg = agg.where("_n >= 2")
    return agg.select(
        "record_id", F.col("_f.load_date").alias("first_date"), F.col("_l.load_date").alias("last_date"),
        F.col("_f.ch").alias("first_chapter"), F.col("_l.ch").alias("last_chapter"),
        (F.col("_l.ch") - F.col("_f.ch")).cast("decimal(20,3)").alias("gain"),
        F.datediff(F.col("_l.load_date"), F.col("_f.load_date")).alias("days"))


def stale_records(snap: DataFrame, canonical_status, days: int = 90) -> DataFrame:
    last = snap.agg(F.max("load_date").alias("_last"))
    on_last = snap.join(F.broadcast(last), F.col("load_date") == F.col("_last"))
    ongoing = on_last.where(canonical_status(F.col("status")) == "ongoing")
    since = F.datediff(F.col("_last"), F.to_date("updated_at"))
    return ongoing.where(F.col("updated_at").isNull() | (since > days)).select(
        "record_id", "status", "updated_at", since.alias("days_since"))


def update_lag(snap: DataFrame) -> DataFrame:
    dates = load_dates(snap)
    first = dates.where(F.col("date_index") == 0).select(F.col("load_date").alias("_first"))
    p = with_previous(snap, ["updated_at"]).crossJoin(F.broadcast(first))
    fresh = F.col("updated_at").isNotNull() & (
        (F.col("prev_date").isNotNull() & ~F.col("updated_at").eqNullSafe(F.col("prev_updated_at")))
        | (F.col("prev_date").isNull() & (F.col("load_date") != F.col("_first"))))
    lag = (F.unix_timestamp(F.col("batch_time").cast("timestamp"))
           - F.unix_timestamp(F.col("updated_at").cast("timestamp")))
    f = p.where(fresh).withColumn("lag", lag)
    return f.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("fresh"), F.min("lag").alias("min_lag_s"), F.max("lag").alias("max_lag_s"),
        F.avg("lag").alias("avg_lag_s"))


def updated_at_regressions(snap: DataFrame) -> DataFrame:
    p = with_previous(snap, ["updated_at"])
    back = p.where(F.col("prev_updated_at").isNotNull() & F.col("updated_at").isNotNull()
                   & (F.col("updated_at") < F.col("prev_updated_at")))
    return back.select("record_id", "load_date", F.col("prev_date").alias("previous_date"),
                       F.col("prev_updated_at").alias("previous_updated_at"), "updated_at")


def daily_growth(snap: DataFrame) -> DataFrame:
    firsts = snap.groupBy("record_id").agg(F.min("load_date").alias("load_date"))
    new_ids = firsts.groupBy("load_date").agg(F.count(F.lit(1)).alias("new_ids"))
    titles = snap.groupBy("load_date").agg(F.count_distinct("record_id").alias("titles"))
    w = Window.orderBy("load_date")
    j = titles.join(new_ids, "load_date", "left").withColumn("new_ids", F.coalesce("new_ids", F.lit(0)))
    return j.select("load_date", "titles", (F.col("titles") - F.lag("titles").over(w)).alias("delta"), "new_ids",
                    F.sum("new_ids").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                    .cast("long").alias("cumulative_ids"))
