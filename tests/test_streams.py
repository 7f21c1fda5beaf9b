"""Streams against batch results: cutting the input into micro-batches must not change anything."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.operators import marts, parse
from shelfwise.plans import jobs, stream_jobs
from shelfwise.plans.tables import CatalogTables
from shelfwise.streaming import landing_stream as ls


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _timed(spark, source, lines):
    return lines.join(jobs.table(spark, source, "raw_files").select("path", "modified_at").distinct(), "path")


def test_ingest_equals_backfill_after_a_restart_too(spark, source):
    want = _rows(marts.mart_daily_counts(jobs.backfill_catalog(spark, source)))
    assert _rows(stream_jobs.incremental_ingest_stream(spark, source, 12)) == want
    assert _rows(stream_jobs.ingest_restart_recovery(spark, source, 8)) == want


def test_status_counts(spark, source):
    want = jobs.normalized(spark, source).groupBy("load_date", "status").count()
    assert _rows(stream_jobs.stream_status_counts(spark, source)) == _rows(want)


def test_new_ids(spark, source):
    order = Window.partitionBy("record_id").orderBy("modified_at", "path", "line_no")
    want = _timed(spark, source, jobs.normalized(spark, source)).withColumn("n", F.row_number().over(order)).where("n = 1")
    assert _rows(stream_jobs.stream_new_ids(spark, source)) == _rows(
        want.select("record_id", "path", "line_no", "load_date", "modified_at"))


def test_new_ids_keep_their_first_record_after_a_restart(spark, tmp_path):
    # Invented records: ids 3 to 5 come again after the restart, 6 and 7 are new then.
    def land(hour, ids):
        rows = [(f"raw/catalog/load_date=2024-03-01/catalog_20240301T0{hour}0000Z_1.jsonl", dt.datetime(2024, 3, 1, hour), n + 1, json.dumps({"id": i}))
                for n, i in enumerate(ids)]
        spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string").write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        found = ls.first_arrivals(ls.arrivals(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return {r.record_id: (r.first_arrival.hour, r.first_line_no) for r in found.collect()}

    session.configure(spark)
    land(1, ["1", "2", "3", "4", "5", "1"])
    first = {"1": (1, 1), "2": (1, 2), "3": (1, 3), "4": (1, 4), "5": (1, 5)}
    assert run() == first
    land(2, ["3", "7", "4", "5", "6", "7"])
    assert run() == first | {"7": (2, 2), "6": (2, 5)}
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7  # ids seen before are not written again


def test_new_fields(spark, source):
    rows = _timed(spark, source, parse.accepted(jobs.table(spark, source, "raw_lines"))).select(
        "modified_at", "path", "line_no", "record").collect()
    want = {}
    for when, path, _, record in sorted(rows, key=lambda r: r[:3]):
        for name in json.loads(record):
            first = want.setdefault(name, [name, path, when, 0])
            first[3] += 1
    assert _rows(stream_jobs.stream_new_fields(spark, source)) == sorted(map(tuple, want.values()))


def test_rejects(spark, source):
    want = {}
    for path, status in parse.parse_jsonl(jobs.table(spark, source, "raw_lines")).select("path", "status").collect():
        n = want.setdefault(path, [0, 0])
        n[0] += 1
        n[1] += status in parse.REJECTED
    got = stream_jobs.stream_reject_monitor(spark, source).collect()
    assert {r["path"]: [r["lines"], r["rejected"]] for r in got} == want
    assert all(r["alert"] == (100 * r["rejected"] > r["lines"]) for r in got)


def test_late_files(spark, source):
    files = jobs.stamp_load_date(spark, source).where("candidate").select("path", "load_date").distinct()
    want, seen = [], None
    for when, path, day in sorted(tuple(r) for r in _timed(spark, source, files).select("modified_at", "path", "load_date").collect()):
        if seen and day < seen:
            want.append((path, day, when, seen, (seen - day).days))
        seen = max(seen or day, day)
    assert want
    assert _rows(stream_jobs.stream_late_file_detection(spark, source)) == sorted(want)


def test_jsonl_files_and_an_interrupted_replacement(spark, scratch):
    folder = f"{scratch}/raw/catalog/load_date=2024-01-01"
    os.makedirs(folder)
    for shard, ids in enumerate([("a", "b"), ("b", "c")]):
        with open(f"{folder}/catalog_20240102_000000_{shard:05}.jsonl", "w") as out:
            out.write("\n".join(json.dumps({"id": i, "status": "ongoing"}) for i in ids))
    tables = CatalogTables(spark, f"{scratch}/tables")
    tables.ensure()
    arrivals = ls.jsonl_arrivals(spark, scratch, max_files=1)
    ls.incremental_ingest(arrivals, tables, f"{scratch}/checkpoint", stop_after_batches=1)
    assert tables.read("ods").count() == 2  # only the file that has arrived, though both are there
    ls.incremental_ingest(arrivals, tables, f"{scratch}/checkpoint")
    rows = _rows(tables.read("ods"))
    assert [r[0] for r in rows] == ["a", "b", "c"]
    # As if the run had stopped after it removed the old partition.
    day = tables.read("ods").first()["load_date"]
    tables.replace_date("ods", tables.read("ods").limit(0), day)
    ls.load_arrivals(None, 1, tables, f"{scratch}/checkpoint-merged")
    assert _rows(tables.read("ods")) == rows


def test_more_shuffle_partitions_make_no_more_files(spark, source):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        folder = stream_jobs._landed(spark, source)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(spark.read.parquet(folder).inputFiles()) <= stream_jobs.PARTS
