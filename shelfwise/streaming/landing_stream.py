"""Streaming jobs over the lines and the file listing of the landing zone.

A job takes a stream of ``path, modified_at, line_no, line`` rows (or ``path, modified_at`` for the
file checks), from :func:`arrivals` or :func:`jsonl_arrivals`. Each micro-batch writes its own
summary under its batch number, and a result combines the summaries of all batches. A replayed
micro-batch therefore rewrites its own part and changes nothing else, and results do not depend on
how the input was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import normalize, ods as ods_ops, parse
from shelfwise.operators.snapshot import snapshot_rows
from shelfwise.plans import daily
from shelfwise.plans.tables import CatalogTables, table_columns
from shelfwise.sources import landing


ROW_GROUP_BYTES = 8 << 20


def land_in_order(rows: DataFrame, folder: str, parts: int) -> None:
    """Write rows with ``modified_at`` and ``path`` as about ``parts`` Parquet files, by arrival.

    Tasks finish in any order, so the files then get rising modification times: a stream takes them by those.
    Row groups are small, so that all cores can share the few files of a micro-batch.
    """
    order = [c for c in ("modified_at", "path", "line_no") if c in rows.columns]
    rows.repartitionByRange(parts, *order).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    context = rows.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    files = sorted((f for f in store.listStatus(path) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())
    latest = max((f.getModificationTime() for f in files), default=0)
    for back, file in enumerate(reversed(files)):
        store.setTimes(file.getPath(), latest - 1000 * back, -1)


def arrivals(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files of ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def jsonl_arrivals(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The lines of JSON Lines batch files as they land under ``root``; each file is read whole."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", "*.jsonl").option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(root).select(
        _below_root(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value"))
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select("path", "modified_at", F.posexplode(F.when(F.col("value") != "", F.split(body, "\n", -1))).alias(
        "pos", "line")).select("path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _below_root(path):
    return F.regexp_extract(path, "(" + landing.DEFAULT_PREFIX + ".*)$", 1)


class _Stopped(Exception):
    """Ends a query that has done the micro-batches asked for."""


def incremental_ingest(stream: DataFrame, tables: CatalogTables, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Load the ODS and refresh marts as lines arrive; runs until what is present is done.

    Each load date holds what a load from all its files so far would give, so a late file updates
    its own date. Earlier files are not read again: the ``arrived`` table keeps one row per id and date,
    and new lines compete with those. ``stop_after_batches`` stops the query after that many
    micro-batches; a restart with the same checkpoint resumes it.
    """
    done = {"batches": 0}

    def load(batch: DataFrame, batch_id: int) -> None:
        if done["batches"] == stop_after_batches:
            raise _Stopped  # left uncommitted, so a restart takes it up
        load_arrivals(batch, batch_id, tables, f"{checkpoint}-merged")
        done["batches"] += 1

    query = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if done["batches"] != stop_after_batches:
            raise


def load_arrivals(lines: DataFrame, batch_id: int, tables: CatalogTables, merged: str) -> None:
    """Merge the lines of one micro-batch into the ODS partitions of their dates, then refresh the marts.

    New partitions are first written to ``merged``, where the last two micro-batches are kept. If a run
    stops while it replaces the old ones, the next run finds them there and only repeats the replacement.
    """
    spark = tables.spark
    ready = CatalogTables(spark, f"{merged}/{batch_id % 2}")
    if not (ready.exists("ods/_SUCCESS") and ready.exists(f"ods/batch={batch_id}")):
        staged, accepted = daily.stage_lines(spark, tables, lines, "stream")
        rejects = daily.staged_rejects(staged)
        days = [r[0] for r in staged.select("load_date").distinct().collect()]
        earlier = tables.read_dates("quarantine", days)
        tables.replace_dates("quarantine", earlier.unionByName(rejects).dropDuplicates(["path", "line_no"]), days)
        if not accepted:
            return
        ok = staged.where(F.col("parse_status") == parse.OK)
        best = snapshot_rows(ok.select(table_columns("arrived")).unionByName(tables.read_dates("arrived", days)))
        number = F.lit(batch_id).alias("batch")
        best.select("*", number).write.mode("overwrite").partitionBy("batch").parquet(ready.path("arrived"))
        best = spark.read.parquet(ready.path("arrived"))
        ods_ops.merge_dates(tables.read_dates("ods", days), best).select("*", number).write.mode("overwrite").partitionBy(
            "batch").parquet(ready.path("ods"))
    best, rows = spark.read.parquet(ready.path("arrived")), spark.read.parquet(ready.path("ods"))
    loaded = [r[0] for r in rows.select("load_date").distinct().collect()]
    tables.replace_dates("arrived", best, loaded)
    tables.replace_dates("ods", rows, loaded)
    daily.refresh_marts(spark, tables.read_dates("ods", loaded), loaded, tables)


def _summaries(stream: DataFrame, out: str, checkpoint: str, summarize: Callable[[DataFrame], DataFrame],
               alert: Callable[[DataFrame, DataFrame], DataFrame] | None = None, mode: str = "append") -> DataFrame:
    """Write ``summarize`` of every micro-batch to ``out``; returns the summaries of all batches.

    ``alert(earlier, new)`` picks what to report at once; its rows go to ``<out>-alerts``.
    """
    spark, schema = stream.sparkSession, summarize(stream).schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if alert:
            parts = spark.read.parquet(out)
            alert(parts.where(F.col("batch") < batch_id), parts.where(F.col("batch") == batch_id)).drop("batch").write.mode(
                "overwrite").parquet(f"{out}-alerts/batch={batch_id}")

    stream.writeStream.foreachBatch(write).outputMode(mode).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.parquet(out).drop("batch")


def _accepted(lines: DataFrame) -> DataFrame:
    return parse.classify(lines, carry=("modified_at",)).where(F.col("status") == parse.OK)


def status_counts(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Accepted records per load date and status, repeats included."""
    parts = _summaries(lines, out, checkpoint, lambda batch: normalize.extract_fields(_accepted(batch)).groupBy(
        "load_date", "status").agg(F.count("*").alias("records")))
    return parts.groupBy("load_date", "status").agg(F.sum("records").alias("records"))


def first_arrivals(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Each record id's first record in order of arrival, path and line.

    The stream keeps every id's first record as state, across restarts too, so no micro-batch reads what
    earlier ones wrote. A micro-batch writes only ids whose first record came with it.
    """
    # ``seen`` is the same for all rows of a micro-batch, and when it is replayed.
    seen = normalize.extract_fields(_accepted(lines)).withColumn("seen", F.current_timestamp()).groupBy("record_id").agg(
        F.min(F.struct("modified_at", "path", "line_no", "load_date", "seen")).alias("first"), F.max("seen").alias("updated"))
    parts = _summaries(seen, out, checkpoint, lambda batch: batch.where("first.seen = updated").drop("updated"), mode="update")
    return parts.groupBy("record_id").agg(F.min("first").alias("first")).select(
        "record_id", F.col("first.path").alias("first_path"), F.col("first.line_no").alias("first_line_no"),
        F.col("first.load_date").alias("first_load_date"), F.col("first.modified_at").alias("first_arrival"))


def new_fields(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Each top-level field's first arrival and number of records; fields not seen before are alerts."""
    names = F.explode(F.map_keys(F.try_variant_get("v", "$", "map<string,variant>"))).alias("field")
    parts = _summaries(
        lines, out, checkpoint, lambda batch: _accepted(batch).select("path", "line_no", "modified_at", names).groupBy("field").agg(
            F.min(F.struct("modified_at", "path", "line_no")).alias("first"), F.count("*").alias("records")),
        lambda earlier, new: new.join(earlier, "field", "left_anti"))
    return parts.groupBy("field").agg(F.min("first").alias("first"), F.sum("records").alias("records")).select(
        "field", F.col("first.path").alias("first_path"), F.col("first.modified_at").alias("first_arrival"), "records")


def reject_monitor(lines: DataFrame, out: str, checkpoint: str, threshold: float = 0.01) -> DataFrame:
    """Lines and rejected lines per file; files above ``threshold`` are alerts."""
    def totals(parts: DataFrame) -> DataFrame:
        return parts.groupBy("path", "modified_at").agg(F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected")).withColumn(
            "alert", F.col("rejected") > F.col("lines") * threshold)

    parts = _summaries(
        lines, out, checkpoint, lambda batch: parse.classify(batch, carry=("modified_at",)).groupBy("path", "modified_at").agg(
            F.count("*").alias("lines"), F.count(F.when(F.col("status").isin(*parse.REJECTED), 1)).alias("rejected")),
        lambda earlier, new: totals(earlier.unionByName(new)).where("alert").join(new, "path", "left_semi"))
    return totals(parts)


def late_files(files: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Files that land for a load date older than one already seen; they are alerts, to reload their dates."""
    parts = _summaries(
        files, out, checkpoint, lambda batch: landing.stamp_paths(batch).where("candidate").select("path", "load_date", "modified_at"),
        lambda earlier, new: _late(earlier.unionByName(new)).join(new, "path", "left_semi"))
    return _late(parts)


def _late(files: DataFrame) -> DataFrame:
    files = files.groupBy("path", "load_date").agg(F.min("modified_at").alias("modified_at"))
    # One row, with one entry per load date.
    days = files.groupBy("load_date").agg(F.min(F.struct("modified_at", "path")).alias("first")).agg(
        F.collect_list(F.struct("load_date", "first")).alias("days"))
    seen = F.filter("days", lambda d: (d["load_date"] > F.col("load_date")) & (d["first"] < F.struct("modified_at", "path")))
    late = files.crossJoin(F.broadcast(days)).withColumn("max_seen_date", F.array_max(F.transform(seen, lambda d: d["load_date"])))
    return late.where("max_seen_date is not null").select(
        "path", "load_date", "modified_at", "max_seen_date", F.datediff("max_seen_date", "load_date").alias("days_behind"))
