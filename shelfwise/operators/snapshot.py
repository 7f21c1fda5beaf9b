"""Daily snapshot rows: one kept record per (load_date, record_id).

When a record id appears several times on one load date (two extraction jobs, reruns, late
files), the kept copy has the latest batch time, then the latest update time (nulls last),
then the greatest path, then the greatest line number. The choice is a ``max`` over a struct,
so it is an aggregate with a map-side partial step: a hot id that fills a tenth of every
page is reduced inside each map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.normalize import SNAPSHOT_FIELDS


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   values: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (nulls lowest), with ``values`` carried."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_kept"))
    return agg.select(*keys, *[F.col("_kept")[v].alias(v) for v in values])


KEEP_ORDER = ("batch_time", "updated_at", "path", "line_no")


def snapshot_rows(normalized: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicate normalized records to one row per (load_date, record_id).

    Columns: load_date, record_id, the six fields, batch_time, path, line_no and ``extra``.
    """
    values = [*SNAPSHOT_FIELDS, "batch_time", "path", "line_no", *extra]
    return latest_per_key(normalized, ["load_date", "record_id"], KEEP_ORDER, values)


def fields_differ(a: str, b: str, fields: Sequence[str] = SNAPSHOT_FIELDS) -> Column:
    """True when any field differs between prefixes ``a`` and ``b`` (null equals null only)."""
    out = F.lit(False)
    for f in fields:
        out = out | ~F.col(f"{a}{f}").eqNullSafe(F.col(f"{b}{f}"))
    return out


def restated_rows(records: DataFrame) -> DataFrame:
    """One row per id and day, each batch under the day whose catalog it holds.

    A batch runs just after its day has ended, so it holds the catalog of the day before its batch
    time, whatever folder it was stored in. Of several rows the latest batch wins, then the latest
    update, then the last line.
    """
    kept = ["title", "status", "last_chapter", "year", "tags", "load_date"]
    day = F.coalesce(F.date_sub(F.to_date("batch_time"), 1), F.col("load_date"))
    best = records.groupBy(day.alias("snapshot_date"), "record_id").agg(
        F.max(F.struct("batch_time", "updated_at", "path", "line_no", *kept)).alias("best"))
    return best.select("snapshot_date", "record_id", *[f"best.{c}" for c in [*kept[:-1], "updated_at", "load_date"]])
