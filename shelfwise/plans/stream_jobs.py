"""The streaming jobs over a folder of source tables (``raw_lines``, ``raw_files``, ``ods_prior``).

Executors write the lines, with their file's arrival time, to the shared folder in order of arrival;
the jobs take them from there as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import session as sw
from shelfwise.operators import marts
from shelfwise.plans.jobs import table
from shelfwise.plans.tables import CatalogTables
from shelfwise.streaming import landing_stream as ls
from shelfwise.streaming.chapter_releases import chapter_releases

# Each micro-batch has a fixed cost, so larger tables get larger files and not more of them.
PARTS = 12


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "raw_files").groupBy("path").agg(F.min("modified_at").alias("modified_at"))


def _landed(spark: SparkSession, source_dir: str, with_lines: bool = True) -> str:
    sw.configure(spark)
    rows = _files(spark, source_dir)
    if with_lines:
        rows = table(spark, source_dir, "raw_lines").join(rows, "path").select("path", "modified_at", "line_no", "line")
    folder = sw.new_run_dir(spark, "arrivals")
    ls.land_in_order(rows, folder, PARTS)
    return folder


def _run(job, spark: SparkSession, source_dir: str, max_files: int | None, with_lines: bool = True) -> DataFrame:
    base = sw.new_run_dir(spark, job.__name__)
    stream = ls.arrivals(spark, _landed(spark, source_dir, with_lines), max_files)
    return job(stream, f"{base}/out", f"{base}/checkpoint")


def _ingest(spark: SparkSession, source_dir: str, max_files: int | None, stops: tuple[int | None, ...]) -> DataFrame:
    folder = _landed(spark, source_dir)
    tables = CatalogTables(spark, sw.new_run_dir(spark, "stream"))
    tables.ensure()
    table(spark, source_dir, "ods_prior").write.mode("append").partitionBy("load_date").parquet(tables.path("ods"))
    for stop in stops:
        ls.incremental_ingest(ls.arrivals(spark, folder, max_files), tables, tables.path("_checkpoint"), stop)
    return marts.mart_daily_counts(tables.read("ods"))


def incremental_ingest_stream(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    """Daily status counts of the ODS after every landed file has arrived."""
    return _ingest(spark, source_dir, max_files, (None,))


def ingest_restart_recovery(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    """The same with the job stopped after its first micro-batch and started again."""
    return _ingest(spark, source_dir, max_files, (1, None))


def stream_status_counts(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(ls.status_counts, spark, source_dir, max_files)


def stream_new_ids(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(ls.first_arrivals, spark, source_dir, max_files)


def stream_new_fields(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(ls.new_fields, spark, source_dir, max_files)


def stream_reject_monitor(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(ls.reject_monitor, spark, source_dir, max_files)


def stream_late_file_detection(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(ls.late_files, spark, source_dir, max_files, with_lines=False)


def stream_chapter_releases(spark: SparkSession, source_dir: str, max_files: int | None = 6) -> DataFrame:
    return _run(chapter_releases, spark, source_dir, max_files)
