"""The catalog's tables as Parquet folders partitioned by load date.

Layout under one root (a shared folder on the cluster)::

    ods/load_date=YYYY-MM-DD/         the daily snapshot table
    marts/summary|daily_counts|avg_year/load_date=.../
    quarantine/load_date=.../         rejected raw lines with their reason
    arrived/load_date=.../            the kept record of each id among the files a stream has loaded
    staging/<run>/                    a run's typed batch, written once
    history/ tags/ exports/ models/   derived tables

Dates are replaced in one write that swaps their folders in when all rows are written, so new rows may
be computed from the table itself. A date that ends without rows is emptied.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import marts
from shelfwise.operators.normalize import ODS_SCHEMA

_DS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

TABLE_SCHEMAS = {
    "ods": ODS_SCHEMA,
    "marts/summary": marts.SUMMARY_SCHEMA,
    "marts/daily_counts": marts.DAILY_COUNTS_SCHEMA,
    "marts/avg_year": marts.AVG_YEAR_SCHEMA,
    "quarantine": "path string, line_no int, status string, line string, load_date date",
    "arrived": ODS_SCHEMA + ", batch_time timestamp_ntz, path string, line_no int",
}


def parse_ds(ds: str | dt.date) -> dt.date:
    """A load date given as a date or as YYYY-MM-DD text; anything else is rejected."""
    if isinstance(ds, dt.datetime):
        raise ValueError(f"load date must be a date, got {ds!r}")
    if isinstance(ds, dt.date):
        return ds
    if not isinstance(ds, str) or not _DS.match(ds):
        raise ValueError(f"load date must be YYYY-MM-DD, got {ds!r}")
    return dt.date.fromisoformat(ds)


def table_columns(table: str) -> list[str]:
    """Column names of a table's DDL schema (commas inside type parameters are skipped)."""
    names, depth, start = [], 0, 0
    ddl = TABLE_SCHEMAS[table] + ","
    for i, ch in enumerate(ddl):
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


class CatalogTables:
    """Reads and writes the catalog tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _hadoop(self, table: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, table: str) -> bool:
        files, path = self._hadoop(table)
        return bool(files.exists(path))

    def ensure(self, tables: Iterable[str] = tuple(TABLE_SCHEMAS)) -> list[str]:
        """Create missing tables as empty folders; returns the ones created."""
        created = []
        for table in tables:
            if not self.exists(table):
                files, path = self._hadoop(table)
                files.mkdirs(path)
                created.append(table)
        return created

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def read_dates(self, table: str, dates: Iterable[dt.date]) -> DataFrame:
        return self.read(table).where(F.col("load_date").isin(list(dates)))

    def replace_date(self, table: str, rows: DataFrame, ds: dt.date) -> None:
        """Replace one date's partition with ``rows`` (which may be empty)."""
        self.replace_dates(table, rows, [ds])

    def replace_dates(self, table: str, rows: DataFrame, dates: Iterable[dt.date]) -> None:
        """Replace several dates in one write; dates that had rows and get none are emptied."""
        dates = sorted(set(dates))
        written = Observation()
        body = rows.where(F.col("load_date").isin(dates)).select(*table_columns(table)).observe(
            written, F.collect_set("load_date").alias("dates"))
        (body.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date").parquet(self.path(table)))
        filled = set(written.get["dates"])
        for ds in dates:
            folder = f"{table}/load_date={ds.isoformat()}"
            if ds not in filled and self.exists(folder):
                self.spark.createDataFrame([], TABLE_SCHEMAS[table]).drop("load_date").write.mode("overwrite").parquet(self.path(folder))

    def staging_path(self, label: str) -> str:
        return f"{self.root}/staging/{label}-{uuid.uuid4().hex[:12]}"
