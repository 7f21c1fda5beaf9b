"""Inputs that once gave wrong results."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.canonical import content_digest
from shelfwise.functions.json_fields import parse_utc_timestamp
from shelfwise.operators import parse, similarity
from shelfwise.operators.components import connected_components
from shelfwise.operators.marts import rounded_mean
from shelfwise.operators.normalize import ODS_SCHEMA
from shelfwise.plans.tables import CatalogTables
from tests.conftest import lines_df


def test_edited_titles_are_found(spark):
    title = "the long and winding chronicle of number {} and the castle beyond the northern sea"
    rows = []
    for i in range(60):
        t = title.format(1000 + 37 * i)
        rows += [(f"a{i}", t), (f"b{i}", ["x" + t, t + "x", t.replace("castle", "castles")][i % 3])]
    snap = spark.createDataFrame(rows, "record_id string, title string").withColumn("load_date", F.current_date())
    found = {(r.id_a, r.id_b) for r in similarity.near_duplicate_titles(snap).collect()}
    assert sum((f"a{i}", f"b{i}") in found for i in range(60)) >= 57


def test_trailing_text_is_rejected(spark):
    rows = parse.classify(lines_df(spark, ['{"a":1}', '{"a":1},"eol"] junk', '{"a":1} x']))
    assert [r.status for r in rows.orderBy("line_no").collect()] == ["ok", "malformed", "malformed"]


def test_time_with_line_feed_is_no_time(spark):
    rows = spark.createDataFrame([("2024-03-01T10:00:00Z",), ("2024-03-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_utc_timestamp(F.col("t"))).collect()] == [False, True]


def test_digest_of_a_cut_character():
    assert len(content_digest('{"title":"cut \\ud83d"}')) == 64


def test_mean_of_large_groups_is_exact(spark):
    row = spark.createDataFrame([(4001 * 10**9 + 10**7, 2 * 10**9)], "total long, n long")
    assert str(row.select(rounded_mean(F.col("total"), F.col("n"))).first()[0]) == "2000.51"


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id as u", "id + 1 as v").unionByName(spark.createDataFrame([(900, 901)], "u long, v long"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 301)} | {900: 900, 901: 900}


def test_tables_can_be_rewritten_from_themselves(spark, scratch):
    tables = CatalogTables(spark, scratch)
    assert len(tables.ensure()) > 1 and tables.ensure() == [] and tables.read("ods").count() == 0
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(d, "ongoing", i) for i, d in enumerate(days)], "load_date date, status string, record_count long")
    tables.replace_dates("marts/daily_counts", rows, days)
    stored = tables.read("marts/daily_counts")
    tables.replace_dates("marts/daily_counts", stored.where("record_count = 1").withColumn("status", F.lit("done")), days[:2])
    assert sorted(tuple(r) for r in tables.read("marts/daily_counts").select("load_date", "status", "record_count").collect()) == [
        (days[1], "done", 1), (days[2], "ongoing", 2)]


def test_update_times_in_every_form(spark):
    want = {
        "2024-03-01": "2024-03-01 00:00:00", "2024-03-01Z": "2024-03-01 00:00:00", "2024-03-01+09:00": "2024-02-29 15:00:00",
        "2024-03-01 10:20": "2024-03-01 10:20:00", "2024-03-01T10:20-03:30": "2024-03-01 13:50:00",
        "2024-03-01T10:20:30.1234567Z": "2024-03-01 10:20:30.123456", "2024-03-01T10:20:30.5+09:00": "2024-03-01 01:20:30.5",
        "2023-02-29": None, "2024-03-01T24:00": None, "2024-03-01T10:20:60": None, "2024-03-01T10:20+24:00": None, "2024-03-01T1:20": None, "soon": None,
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", parse_utc_timestamp(F.col("t")).cast("string").alias("at"))
    assert {r["t"]: r["at"] for r in rows.collect()} == want
