"""Reports on the landing zone, over a small invented one on disk."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.plans import jobs
from shelfwise.sources import landing

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
FILES = {
    "load_date=2024-03-01/catalog_20240301T010000Z_1.jsonl": '{"id": 1}\n{"id": 2}\n\n{"id": 1}\nnot json',
    "load_date=2024-03-01/catalog_20240301T010000Z_2.jsonl": "",
    "load_date=2024-03-01/_catalog_3.jsonl": '{"id": 3}',
    "load_date=2024-03-01/catalog_4.jsonl.tmp": '{"id": 4}',
    "load_date=2024-03-02/catalog_20240302T010000Z_1.jsonl": "",
    "load_date=2024-3-3/catalog_20240303T010000Z_1.jsonl": '{"id": 5}',
    "load_date=2024-03-04/deeper/catalog_20240304T010000Z_1.jsonl": '{"id": 6}',
}


def _zone(root):
    for name, text in FILES.items():
        path = os.path.join(root, landing.DEFAULT_PREFIX, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(text)


def _lines(spark):
    rows = [(landing.DEFAULT_PREFIX + name, n + 1, line) for name, text in FILES.items() if text for n, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_scan_returns_every_line_of_the_date(spark):
    found = landing.scan_partition(_lines(spark), DAYS[0]).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in found] == [(1, '{"id": 1}'), (2, '{"id": 2}'), (3, ""), (4, '{"id": 1}'), (5, "not json")]
    assert landing.scan_partition(_lines(spark), DAYS[2]).count() == 0


def test_batch_row_count(spark, scratch):
    _lines(spark).write.parquet(f"{scratch}/raw_lines.parquet")
    files = spark.createDataFrame([(landing.DEFAULT_PREFIX + name,) for name in FILES], "path string")
    files.write.parquet(f"{scratch}/raw_files.parquet")
    found = {r.load_date: tuple(r)[1:] for r in jobs.batch_row_count(spark, scratch).collect()}
    assert found == {DAYS[0]: (3, 2, 2, 1), DAYS[1]: (0, 0, 1, 0)}


def test_result_outlives_the_tables_staged_for_it(spark):
    steps = []

    def job():
        steps.append(session.staged(spark.range(10), "step"))
        return steps[0].where(F.col("id") > 6)

    earlier = session.staged(spark.range(3), "earlier")
    result = session.staged_result(job, "result")
    folders = [os.path.dirname(df.inputFiles()[0]).removeprefix("file://") for df in (earlier, steps[0], result)]
    assert [os.path.exists(f) for f in folders] == [True, False, True]
    assert (earlier.count(), result.count()) == (3, 3)
