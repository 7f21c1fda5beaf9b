"""Reports over small landing zones invented for the test."""

import datetime as dt
import json

from shelfwise.operators.normalize import ODS_SCHEMA, normalize_records
from shelfwise.operators.snapshot import restated_rows
from tests.conftest import lines_df


def _line(status):
    return json.dumps({"id": "a", "status": status})


def test_batches_count_for_the_day_they_describe(spark):
    lines = lines_df(spark, [_line("on time")]).unionByName(
        lines_df(spark, [_line("rerun")], name="catalog_20240105_000000_00000.jsonl")).unionByName(
        lines_df(spark, [_line("older"), _line("newer")], date="2024-01-04", name="catalog_20240105_000000_00000.jsonl")).unionByName(
        lines_df(spark, [_line("untimed")], date="2024-01-09", name="part.jsonl"))
    rows = restated_rows(normalize_records(lines)).collect()
    first, fourth, ninth = (dt.date(2024, 1, d) for d in (1, 4, 9))
    assert {(r["snapshot_date"], r["status"], r["load_date"]) for r in rows} == {
        (first, "on time", first), (fourth, "newer", fourth), (ninth, "untimed", ninth)}
