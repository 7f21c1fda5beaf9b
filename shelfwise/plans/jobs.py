"""Ready-to-run jobs over a folder of source tables (``<name>.parquet``).

Each function takes a SparkSession and the folder holding the landing-zone line table
(``raw_lines``), its file listing (``raw_files``), the recorded API responses
(``api_responses``), the ODS as found (``ods_prior``) and the daily count mart as found
(``status_counts_prior``), and returns a DataFrame. Jobs that write tables write them under the
session's shared folder (see :func:`shelfwise.session.shared_root`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import session as sw
from shelfwise.functions.text import canonical_status
from shelfwise.operators import history, marts, normalize as norm, ods as ods_ops, parse, quality, tags as tag_ops
from shelfwise.operators.snapshot import restated_rows, snapshot_rows
from shelfwise.plans import daily
from shelfwise.plans.tables import CatalogTables
from shelfwise.sources import api_replay, landing, landing_files


SMALL_SPLITS = 8


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _ready(spark: SparkSession) -> SparkSession:
    return sw.configure(spark)


def _tables(spark: SparkSession, label: str) -> CatalogTables:
    return CatalogTables(spark, sw.new_run_dir(spark, label))


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(spark, table(spark, source_dir, "raw_lines"))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a table that fits in a few splits over all cores.

    Parsing and field extraction are CPU-bound per line, so a table stored in one or two row groups
    would otherwise run on one or two cores. Anything above ``SMALL_SPLITS`` splits is left where it is,
    so no more than about a gigabyte is ever shuffled. Filters still reach the scan.
    """
    target = spark.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < min(target, SMALL_SPLITS) else df


def normalized(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return norm.normalize_records(lines(spark, source_dir), keep=keep)


def snapshots(spark: SparkSession, source_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated daily snapshot rows of every load date in the landing zone."""
    return snapshot_rows(normalized(spark, source_dir, keep=extra), extra=extra)


def _staged_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshots written once, for reports that use them several times."""
    return sw.staged(snapshots(spark, source_dir).drop("batch_time", "path", "line_no"), "snapshots")


# --- landing zone -------------------------------------------------------------------------

def stamp_load_date(spark, source_dir):
    _ready(spark)
    files = table(spark, source_dir, "raw_files").select("path")
    return landing.stamp_paths(files).select("path", "load_date", "batch_time", "candidate")


def scan_raw_partition(spark, source_dir, ds="2024-03-12"):
    _ready(spark)
    from shelfwise.plans.tables import parse_ds
    return landing.scan_partition(lines(spark, source_dir), parse_ds(ds))


def parse_jsonl(spark, source_dir):
    """Parse every landed line once; rejected lines are also written to a quarantine table."""
    _ready(spark)
    tables = _tables(spark, "parse")
    parsed = sw.staged(parse.classify(lines(spark, source_dir)).drop("v"), "parsed-lines")
    parse.rejects(parsed).write.partitionBy("load_date").parquet(tables.path("quarantine"))
    return parsed.select("path", "line_no", "load_date", "status", "record")


def normalize_records(spark, source_dir):
    _ready(spark)
    return normalized(spark, source_dir)


def _field(name):
    def job(spark, source_dir):
        _ready(spark)
        return normalized(spark, source_dir).select("path", "line_no", name)
    job.__name__ = f"extract_{name}"
    job.__doc__ = f"The ``{name}`` of every accepted record (see shelfwise.functions.json_fields)."
    return job


extract_id = _field("record_id")
extract_title = _field("title")
extract_status = _field("status")
extract_last_chapter = _field("last_chapter")
extract_year = _field("year")
extract_tags = _field("tags")
extract_updated_at = _field("updated_at")


def batch_row_count(spark, source_dir):
    """Per load date: accepted records, distinct ids, candidate files and rejected lines."""
    _ready(spark)
    raw = lines(spark, source_dir)
    staged = daily.classify_and_normalize(raw)
    per_date = staged.groupBy("load_date").agg(
        F.count(F.when(F.col("parse_status") == parse.OK, 1)).alias("records"),
        F.count_distinct(F.when(F.col("parse_status") == parse.OK, F.col("record_id"))).alias("distinct_ids"),
        F.count(F.when(F.col("parse_status").isin(*parse.REJECTED), 1)).alias("rejected"),
    )
    files = landing.stamp_paths(table(spark, source_dir, "raw_files").select("path")).where("candidate")
    file_counts = files.groupBy("load_date").agg(F.count(F.lit(1)).alias("files"))
    out = file_counts.join(per_date, "load_date", "left")
    return out.select("load_date", F.coalesce("records", F.lit(0)).alias("records"),
                      F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"), "files",
                      F.coalesce("rejected", F.lit(0)).alias("rejected"))


# --- ODS and marts --------------------------------------------------------------------------

def ods_prior(spark, source_dir):
    return table(spark, source_dir, "ods_prior")


def mart_summary(spark, source_dir):
    _ready(spark)
    return marts.mart_summary(ods_prior(spark, source_dir))


def mart_daily_counts(spark, source_dir):
    _ready(spark)
    return marts.mart_daily_counts(ods_prior(spark, source_dir))


def mart_avg_year(spark, source_dir):
    _ready(spark)
    return marts.mart_avg_year(ods_prior(spark, source_dir))


def snapshot_for_date(spark, source_dir, ds="2024-03-20"):
    _ready(spark)
    from shelfwise.plans.tables import parse_ds
    return ods_prior(spark, source_dir).where(F.col("load_date") == F.lit(parse_ds(ds)))


def build_all_marts(spark, source_dir, ds="2024-03-10"):
    _ready(spark)
    return daily.build_all_marts(spark, ods_prior(spark, source_dir), ds, _tables(spark, "marts"))


def load_ods_for_date(spark, source_dir, ds="2024-03-15"):
    _ready(spark)
    return daily.load_ods_for_date(spark, lines(spark, source_dir), ods_prior(spark, source_dir), ds,
                                   _tables(spark, "load"))


def daily_catalog_run(spark, source_dir, ds="2024-03-15"):
    _ready(spark)
    return daily.daily_catalog_run(spark, lines(spark, source_dir), ods_prior(spark, source_dir), ds,
                                   _tables(spark, "daily"))


def _backfill(spark, source_dir, start, end):
    """Backfill a range and report its dates that had nothing to load; returns (whole ODS, report)."""
    tables, ods = _tables(spark, "backfill"), ods_prior(spark, source_dir)
    out, missing = daily.backfill(spark, lines(spark, source_dir), ods, start, end, tables)
    return out, daily.report_nothing_to_load(spark, missing, table(spark, source_dir, "raw_files"), ods, tables)


def backfill_catalog(spark, source_dir, start="2024-03-01", end="2024-03-30"):
    _ready(spark)
    return _backfill(spark, source_dir, start, end)[0]


def upsert_ods_keep_duplicates(spark, source_dir, ds="2024-03-25"):
    _ready(spark)
    return daily.upsert_keep_duplicates(spark, lines(spark, source_dir), ods_prior(spark, source_dir), ds,
                                        _tables(spark, "keep"))


def replace_partition(spark, source_dir, start="2024-02-25", end="2024-03-05"):
    _ready(spark)
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return daily.replace_partition(spark, table(spark, source_dir, "status_counts_prior"),
                                   ods_prior(spark, source_dir), days, _tables(spark, "replace"))


def ods_dedup_repair(spark, source_dir):
    """Repair duplicated (record_id, load_date) rows and write the repaired ODS partitions."""
    _ready(spark)
    tables = _tables(spark, "repair")
    repaired = ods_ops.repair(ods_prior(spark, source_dir))
    repaired.write.partitionBy("load_date").parquet(tables.path("ods"))
    return tables.read("ods").select("record_id", "load_date", *norm.SNAPSHOT_FIELDS)


def ods_current_view(spark, source_dir):
    _ready(spark)
    return ods_ops.current_view(ods_prior(spark, source_dir))


def upsert_change_report(spark, source_dir, start="2024-03-01", end="2024-03-30"):
    _ready(spark)
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    n = norm.normalize_records(lines(spark, source_dir)).where(F.col("load_date").between(F.lit(first), F.lit(last)))
    batch = snapshot_rows(n)
    loaded = batch.select("load_date").distinct()
    target = ods_prior(spark, source_dir).join(loaded, "load_date", "left_semi")
    return ods_ops.change_counts(target, batch).select("load_date", "inserted", "changed", "unchanged", "untouched")


# --- history over daily snapshots -----------------------------------------------------------

def status_transitions(spark, source_dir):
    _ready(spark)
    return history.status_transitions(snapshots(spark, source_dir))


def catalog_diff_daily(spark, source_dir):
    _ready(spark)
    return history.catalog_diff_daily(_staged_snapshots(spark, source_dir))


def record_history_scd2(spark, source_dir):
    """Build the version history and write it as a table; returns the table read back."""
    _ready(spark)
    tables = _tables(spark, "history")
    history.record_history_scd2(_staged_snapshots(spark, source_dir)).write.parquet(tables.path("history/records"))
    return spark.read.parquet(tables.path("history/records"))


def first_last_seen(spark, source_dir):
    _ready(spark)
    return history.first_last_seen(snapshots(spark, source_dir))


def disappeared_records(spark, source_dir):
    _ready(spark)
    return history.disappeared_records(snapshots(spark, source_dir))


def chapter_progress(spark, source_dir):
    _ready(spark)
    return history.chapter_progress(snapshots(spark, source_dir))


def stale_records(spark, source_dir):
    _ready(spark)
    return history.stale_records(snapshots(spark, source_dir), canonical_status)


def update_lag(spark, source_dir):
    _ready(spark)
    return history.update_lag(snapshots(spark, source_dir))


def updated_at_regressions(spark, source_dir):
    _ready(spark)
    return history.updated_at_regressions(snapshots(spark, source_dir))


def daily_growth(spark, source_dir):
    _ready(spark)
    return history.daily_growth(snapshots(spark, source_dir))


# --- tags -----------------------------------------------------------------------------------

def _tag_snap(spark, source_dir):
    return snapshots(spark, source_dir, extra=("tag_list",))


def record_tags(spark, source_dir):
    """Explode snapshot tags and write the bridge table partitioned by load date."""
    _ready(spark)
    tables = _tables(spark, "tags")
    tag_ops.record_tags(_tag_snap(spark, source_dir)).write.partitionBy("load_date").parquet(tables.path("tags/record_tags"))
    return spark.read.parquet(tables.path("tags/record_tags")).select("load_date", "record_id", "pos", "tag")


def tag_counts_daily(spark, source_dir):
    _ready(spark)
    return tag_ops.tag_counts_daily(tag_ops.record_tags(_tag_snap(spark, source_dir)))


def tag_cooccurrence(spark, source_dir):
    _ready(spark)
    return tag_ops.tag_cooccurrence(_tag_snap(spark, source_dir))


def top_tags_per_status(spark, source_dir):
    _ready(spark)
    snap = _tag_snap(spark, source_dir)
    return tag_ops.top_tags_per_status(snap, tag_ops.record_tags(snap))


def tag_trend(spark, source_dir):
    _ready(spark)
    return tag_ops.tag_trend(sw.staged(_tag_snap(spark, source_dir).select("load_date", "record_id", "tag_list"), "tag-snapshots"))


def approx_top_tags(spark, source_dir):
    _ready(spark)
    return tag_ops.heavy_hitters(tag_ops.record_tags(_tag_snap(spark, source_dir)))


# --- quality --------------------------------------------------------------------------------

def reject_summary(spark, source_dir):
    _ready(spark)
    return quality.reject_summary(parse.parse_jsonl(lines(spark, source_dir))).select(
        "load_date", "path", "status", "lines", "first_line_no")


def duplicate_ids_report(spark, source_dir):
    _ready(spark)
    return quality.duplicate_ids_report(normalized(spark, source_dir))


def conflicting_duplicates(spark, source_dir):
    _ready(spark)
    return quality.conflicting_duplicates(normalized(spark, source_dir))


def null_rate_scorecard(spark, source_dir):
    _ready(spark)
    return quality.null_rate_scorecard(normalized(spark, source_dir))


def status_spelling_audit(spark, source_dir):
    _ready(spark)
    return quality.status_spelling_audit(normalized(spark, source_dir))


def year_outliers(spark, source_dir):
    _ready(spark)
    return quality.year_outliers(normalized(spark, source_dir, keep=("work",)))


def timestamp_quality(spark, source_dir):
    _ready(spark)
    return quality.timestamp_quality(normalized(spark, source_dir, keep=("work",)))


def field_source_profile(spark, source_dir):
    _ready(spark)
    return quality.field_source_profile(normalized(spark, source_dir, keep=("work",)))


def raw_vs_ods_reconciliation(spark, source_dir):
    _ready(spark)
    return quality.raw_vs_ods(normalized(spark, source_dir), ods_prior(spark, source_dir))


def mart_reconciliation(spark, source_dir):
    _ready(spark)
    return quality.mart_reconciliation(table(spark, source_dir, "status_counts_prior"), ods_prior(spark, source_dir))


def status_share_daily(spark, source_dir):
    _ready(spark)
    return marts.status_share(ods_prior(spark, source_dir))


def year_decade_histogram(spark, source_dir):
    _ready(spark)
    return marts.year_decades(ods_prior(spark, source_dir))


def approx_distinct_ids_daily(spark, source_dir):
    _ready(spark)
    return quality.approx_distinct_ids(normalized(spark, source_dir))


def approx_year_quantiles(spark, source_dir):
    _ready(spark)
    return marts.year_quantiles(ods_prior(spark, source_dir))


# --- recorded API responses -------------------------------------------------------------------

def responses(spark, source_dir):
    return spread(spark, table(spark, source_dir, "api_responses"))


def _kept_objects(spark, source_dir):
    """Kept records of successful runs that are JSON objects, with the snapshot fields."""
    kept = api_replay.kept_records(responses(spark, source_dir))
    objs = kept.where(F.col("record").startswith("{")).withColumn("v", F.try_parse_json("record"))
    return norm.extract_fields(objs.where(F.col("v").isNotNull()))


def unwrap_envelope(spark, source_dir):
    _ready(spark)
    return api_replay.unwrap_envelope(responses(spark, source_dir))


def api_page_outcomes(spark, source_dir):
    _ready(spark)
    return api_replay.api_page_outcomes(responses(spark, source_dir))


def run_outcomes(spark, source_dir):
    _ready(spark)
    return api_replay.run_outcomes(responses(spark, source_dir))


def retry_stats(spark, source_dir):
    _ready(spark)
    return api_replay.retry_stats(responses(spark, source_dir))


def endpoint_mix_daily(spark, source_dir):
    _ready(spark)
    return api_replay.endpoint_mix_daily(responses(spark, source_dir))


def page_overlap_detection(spark, source_dir):
    _ready(spark)
    recs = _kept_objects(spark, source_dir)
    per = recs.groupBy("run_id", "record_id").agg(
        F.count_distinct("page_offset").alias("pages"), F.count(F.lit(1)).alias("copies"))
    return per.where("pages >= 2")


def cross_endpoint_consistency(spark, source_dir):
    _ready(spark)
    recs = _kept_objects(spark, source_dir)

    def value_set(endpoint, c):
        return F.array_sort(F.collect_set(F.when(F.col("endpoint") == endpoint, F.struct(F.col(c).alias("x")))))

    per = recs.groupBy("load_date", "record_id").agg(
        F.count(F.when(F.col("endpoint") == "primary", 1)).alias("primary_copies"),
        F.count(F.when(F.col("endpoint") == "fallback", 1)).alias("fallback_copies"),
        *[value_set(e, c).alias(f"_{e}_{c}") for e in ("primary", "fallback") for c in ("status", "year", "last_chapter")])
    both = per.where((F.col("primary_copies") > 0) & (F.col("fallback_copies") > 0))
    return both.select("load_date", "record_id", *[
        (F.col(f"_primary_{c}") == F.col(f"_fallback_{c}")).alias(f"{c}_agree") for c in ("status", "year", "last_chapter")
    ], "primary_copies", "fallback_copies")


def _land_recorded_runs(spark, source_dir, root):
    """Land the successful runs under ``root`` and report the failed ones; returns (kept records, landed lines)."""
    from shelfwise.sources import sinks
    answers = api_replay.parsed_answers(responses(spark, source_dir))
    outcomes = api_replay.page_outcomes(answers)
    kept = sw.staged(api_replay.kept_records(answers, outcomes), "kept-records")
    api_replay.failed_runs(answers, outcomes).write.parquet(f"{root}/reports/failed_runs")
    return kept, sinks.land_runs(spark, kept, api_replay.run_batches(answers, outcomes), root)


def extract_catalog_run(spark, source_dir):
    """Replay the recorded runs; land each successful run as a JSONL batch and report failed ones."""
    _ready(spark)
    return _land_recorded_runs(spark, source_dir, sw.new_run_dir(spark, "landing"))[0]


def land_jsonl(spark, source_dir):
    """Land the kept records of each successful run and read the files back."""
    _ready(spark)
    return _land_recorded_runs(spark, source_dir, sw.new_run_dir(spark, "landing"))[1].drop("line_no")


def live_api_scan_replay(spark, source_dir):
    """Scan every recorded run again as if it were live, land it, and compare with the recorded extraction."""
    _ready(spark)
    from shelfwise.sources import api_scan, sinks
    answers, root = responses(spark, source_dir), sw.new_run_dir(spark, "scan")
    kept, failed = api_scan.replay_runs(answers)
    kept = sw.staged(kept, "scanned-records")
    failed.write.parquet(f"{root}/reports/failed_runs")
    runs = answers.groupBy("run_id").agg(F.max("load_date").alias("load_date"), F.min("requested_at").alias("batch_time"))
    sinks.land_runs(spark, kept, runs.join(failed, "run_id", "left_anti"), root)
    scanned = kept.join(runs.select("run_id", "load_date"), "run_id")
    expected = api_replay.kept_records(answers).select("run_id", "seq", F.struct("load_date", "page_offset", "endpoint", "record").alias("expected"))
    same = F.struct("load_date", "page_offset", "endpoint", "record").eqNullSafe(F.col("expected"))
    return scanned.join(expected, ["run_id", "seq"], "full_outer").select(
        "run_id", "load_date", "seq", "page_offset", "endpoint", "tries", "record", same.alias("matches"))


def api_to_marts_run(spark, source_dir):
    """From the API's answers to the marts: land every run, load its dates into the ODS, refresh their marts."""
    _ready(spark)
    tables = _tables(spark, "chain")
    tables.ensure()
    # Files are few and long, so their lines are dealt anew before they are parsed.
    lines_ = _land_recorded_runs(spark, source_dir, tables.root)[1].select("path", "line_no", "line").repartition("path", "line_no")
    filled = landing_files.list_files(spark, tables.root).where("size_bytes > 0")
    days = [r[0] for r in landing.stamp_paths(filled).where("candidate").select("load_date").distinct().collect()]
    if days:
        daily.backfill(spark, lines_, ods_prior(spark, source_dir), min(days), max(days), tables)
    return tables.read("marts/summary").select("load_date", "year", "status", "record_count")


# --- landing-zone listings, exports, title keys ---------------------------------------------------

def _date_range(spark, start, end):
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("load_date"))


def raw_partition_status(spark, source_dir, start="2024-02-28", end="2024-03-31"):
    _ready(spark)
    return landing.partition_status(table(spark, source_dir, "raw_files"), _date_range(spark, start, end))


def batch_inventory(spark, source_dir):
    _ready(spark)
    return landing.batch_inventory(table(spark, source_dir, "raw_files"))


def stream_arrival_lag(spark, source_dir):
    _ready(spark)
    return landing.arrival_lag(table(spark, source_dir, "raw_files"))


def export_csv(spark, source_dir):
    """Export the ODS as CSV with a header into a fresh export folder and read it back."""
    _ready(spark)
    from shelfwise.sources import sinks
    out = sw.new_run_dir(spark, "export") + "/ods_csv"
    sinks.export_csv(ods_prior(spark, source_dir).select(*norm.ODS_COLUMNS), out)
    return sinks.read_csv(spark, out, norm.ODS_SCHEMA)


def title_key_groups(spark, source_dir):
    _ready(spark)
    from shelfwise.operators import similarity
    return similarity.title_key_groups(snapshots(spark, source_dir))


def id_fallback_collisions(spark, source_dir):
    _ready(spark)
    from shelfwise.operators import similarity
    recs = normalized(spark, source_dir, keep=("record", "work"))
    return similarity.legacy_id_collisions(recs)


def near_duplicate_titles(spark, source_dir):
    _ready(spark)
    from shelfwise.operators import similarity
    sw.shared_root(spark)
    return similarity.near_duplicate_titles(snapshots(spark, source_dir))


def title_entity_resolution(spark, source_dir):
    _ready(spark)
    from shelfwise.operators import similarity
    sw.shared_root(spark)
    return similarity.entity_clusters(snapshots(spark, source_dir))


def tag_graph_rank(spark, source_dir):
    _ready(spark)
    from shelfwise.operators import graph
    sw.shared_root(spark)
    snap = sw.staged(_tag_snap(spark, source_dir).select("load_date", "record_id", "tag_list"), "tag-lists")
    nodes = tag_ops.record_tags(snap).select(F.col("tag").alias("node")).distinct()
    edges = tag_ops.tag_cooccurrence(snap).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"),
                                                  F.col("pairs").cast("double").alias("w"))
    return graph.pagerank(nodes, edges).select(F.col("node").alias("tag"), "rank")


def status_classifier(spark, source_dir):
    """Train the status model, save it under the shared folder, and predict held-out records."""
    _ready(spark)
    from shelfwise.operators import learn
    preds, _ = learn.status_classifier(_tag_snap(spark, source_dir), sw.new_run_dir(spark, "models") + "/status")
    return preds.select("record_id", "predicted_status")


def chapter_release_forecast(spark, source_dir, as_of="2024-03-25"):
    _ready(spark)
    from shelfwise.operators import learn
    return learn.chapter_forecast(snapshots(spark, source_dir), dt.date.fromisoformat(as_of))


def dashboard_refresh(spark, source_dir):
    """Rebuild the dashboard's chart table from the ODS and write it under the shared folder.

    Charts: records per status per day, records per publication year and status per day, the
    average year per status per day, and the stored daily count mart next to the recount so a
    stale tile is visible. One long table: chart, load_date, status, year, value.
    """
    _ready(spark)
    ods = ods_prior(spark, source_dir)
    long = marts.all_marts_long(ods)
    stored = table(spark, source_dir, "status_counts_prior").groupBy("load_date", "status").agg(
        F.sum("record_count").alias("value"))
    charts = long.select(
        F.when(F.col("mart") == "summary", "records_by_year_status")
        .when(F.col("mart") == "daily_counts", "records_by_status")
        .otherwise("avg_year_by_status").alias("chart"),
        "load_date", "status", "year",
        F.when(F.col("mart") == "avg_year", F.col("avg_year").cast("double"))
        .otherwise(F.col("record_count").cast("double")).alias("value"))
    stored_tile = stored.select(F.lit("stored_status_counts").alias("chart"), "load_date", "status",
                                F.lit(None).cast("int").alias("year"), F.col("value").cast("double"))
    out = charts.unionByName(stored_tile)
    path = sw.new_run_dir(spark, "dashboard") + "/charts"
    out.write.partitionBy("chart").parquet(path)
    return spark.read.parquet(path).select("chart", "load_date", "status", "year", "value")


def failed_run_errors(spark, source_dir):
    _ready(spark)
    return api_replay.failed_runs(responses(spark, source_dir))


def mart_rollup_check(spark, source_dir):
    _ready(spark)
    return marts.rollup_check(table(spark, source_dir, "summary_counts_prior"), table(spark, source_dir, "status_counts_prior"))


def restated_snapshot_history(spark, source_dir):
    """Daily snapshots by the day each batch describes, written as a history table."""
    _ready(spark)
    path = _tables(spark, "restated").path("history/restated")
    restated_rows(normalized(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def backfill_report(spark, source_dir, start="2024-02-25", end="2024-04-05"):
    """Backfill a range and list its dates that had nothing to load."""
    _ready(spark)
    return _backfill(spark, source_dir, start, end)[1]
