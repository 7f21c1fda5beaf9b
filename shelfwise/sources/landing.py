"""The landing zone of JSON Lines batches, addressed by load date.

Objects live under ``<prefix>load_date=YYYY-MM-DD/<name>``; the name of a batch file carries
the UTC batch time as ``catalog_YYYYMMDD_HHMMSS_<shard>.jsonl``. A line table has the columns
``path, line_no, line`` (1-based line numbers), whether it comes from a stored table of lines
or from reading the files themselves with :func:`read_landed_lines`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PREFIX = "raw/catalog/"
DEFAULT_DATASET = "catalog"


# These run for every landed line, so each takes one match of the path.
def _path_regex(prefix: str, name: str = "[^/]+$") -> str:
    return "^" + prefix.replace(".", "\\.") + r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/" + name


def folder_date(path: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Load date from a folder named exactly ``load_date=YYYY-MM-DD`` holding a real date."""
    return F.regexp_extract(path, _path_regex(prefix), 1).try_cast("date")


def batch_time(path: Column, dataset: str = DEFAULT_DATASET) -> Column:
    """UTC batch time from a name ``<dataset>_YYYYMMDD_HHMMSS_*``, else null."""
    stamp = F.regexp_extract(path, "(?:^|/)" + dataset + r"_([0-9]{8}_[0-9]{6})_[^/]*$", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")


def is_candidate(path: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """A batch file of a real load date: a ``.jsonl`` name not starting with ``_`` or a dot."""
    return path.rlike(_path_regex(prefix, r"[^/_.][^/]*\.jsonl\z")) & folder_date(path, prefix).isNotNull()


def stamp_paths(df: DataFrame, prefix: str = DEFAULT_PREFIX, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Add ``load_date``, ``batch_time`` and ``candidate`` derived from ``path``."""
    return (
        df.withColumn("load_date", folder_date(F.col("path"), prefix))
        .withColumn("batch_time", batch_time(F.col("path"), dataset))
        .withColumn("candidate", F.coalesce(is_candidate(F.col("path"), prefix), F.lit(False)))
    )


def date_folder(ds: dt.date, prefix: str = DEFAULT_PREFIX) -> str:
    return f"{prefix}load_date={ds.isoformat()}/"


def scan_partition(lines: DataFrame, ds: dt.date, prefix: str = DEFAULT_PREFIX,
                   dataset: str = DEFAULT_DATASET) -> DataFrame:
    """All stored lines of one load date's batch files, blank and malformed ones included.

    The prefix test is pushed to the scan, so only that date's row groups are read.
    """
    folder = date_folder(ds, prefix)
    rows = lines.where(F.col("path").startswith(folder))
    rows = rows.where(is_candidate(F.col("path"), prefix) & (folder_date(F.col("path"), prefix) == F.lit(ds)))
    return rows.select("path", "line_no", batch_time(F.col("path"), dataset).alias("batch_time"), "line")


def read_landed_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read JSON Lines files into ``path, line_no, line`` rows.

    Each file is read whole (batch files are written in bounded parts), split on LF only, so
    U+2028 and other separators stay inside their line. A final LF ends the last line rather
    than starting an empty one. ``path`` is the full file URI.
    """
    files = (
        spark.read.option("pathGlobFilter", "*.jsonl").text(paths, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    )
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    exploded = files.select(
        "path",
        F.posexplode(F.when(F.col("value") != "", F.split(body, "\n", -1))).alias("pos", "line"),
    )
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def partition_status(files: DataFrame, dates: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per requested load date: batch files, non-empty ones, bytes, readiness, last landing time.

    ``files`` is a listing ``path, size_bytes, modified_at``, as from ``landing_files.list_files``; ``dates`` one ``load_date`` per row.
    """
    cand = files.where(is_candidate(F.col("path"), prefix)).withColumn("load_date", folder_date(F.col("path"), prefix))
    per = cand.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("size_bytes") > 0, 1)).alias("nonempty_files"),
        F.sum("size_bytes").alias("total_bytes"), F.max("modified_at").alias("last_modified"))
    j = dates.join(per, "load_date", "left")
    return j.select(
        "load_date", F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("nonempty_files", F.lit(0)).alias("nonempty_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        (F.coalesce("nonempty_files", F.lit(0)) > 0).alias("ready"), "last_modified")


def batch_inventory(files: DataFrame, prefix: str = DEFAULT_PREFIX, dataset: str = DEFAULT_DATASET) -> DataFrame:
    cand = stamp_paths(files, prefix, dataset).where(F.col("candidate") & F.col("batch_time").isNotNull())
    rerun = F.datediff(F.to_date("batch_time"), F.col("load_date")) >= 2
    return cand.groupBy("load_date").agg(
        F.count_distinct("batch_time").alias("batches"), F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"),
        F.count_distinct(F.when(rerun, F.col("batch_time"))).alias("rerun_batches"))


def arrival_lag(files: DataFrame, prefix: str = DEFAULT_PREFIX, dataset: str = DEFAULT_DATASET) -> DataFrame:
    cand = stamp_paths(files, prefix, dataset).where("candidate")
    arrived = F.unix_seconds(F.col("modified_at"))
    day_end = F.unix_seconds(F.to_utc_timestamp(F.date_add("load_date", 1).cast("timestamp"), "UTC"))
    upload = arrived - F.unix_seconds(F.col("batch_time").cast("timestamp"))
    return cand.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("files"), F.max(arrived - day_end).alias("max_day_lag_s"),
        F.max(upload).alias("max_upload_lag_s"))
