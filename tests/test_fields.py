"""Golden records for the field rules; the records are invented for the test."""

import datetime as dt

from shelfwise.operators import normalize, parse
from tests.conftest import lines_df

DAY = [
    '{"id":"a1","title":"Alpha","status":"ongoing","lastChapter":"12.5","year":1999,"tags":[{"name":"Action"},{"name":"Drama"}],"updatedAt":"2024-01-01T10:00:00Z"}',
    '{"id":"b2","attributes":{"title":{"ja":"ベータ","en":"Beta"},"status":"completed","lastChapter":"40","year":2004,"tags":[{"attributes":{"name":{"en":"Comedy"}}}],"updatedAt":"2024-01-01T11:00:00Z"}}',
    '{"mangaId":3,"title":{"en":"","ru":"Гамма"},"status":"ongoing","last_chapter":7,"publishYear":"2003"}',
    '{"uuid":"d4","title":{"zh":"Z","de":"D"},"status":"ongoing","year":0}',
    '{"manga_id":"e5","status":"hiatus","year":null,"attributes":{"year":2010,"title":"Plain"}}',
    '{"id":"f6","year":"n/a","publishYear":2001,"tags":["Action"],"updatedAt":"soon"}',
    '{"id":"g7","status":"ongoing","year":1999,"lastChapter":10.5,"tags":[],"attributes":{"last_chapter":"10","tags":[{"attributes":{"name":{"ja":"J","ru":"R"}}},{"name":""}]}}',
]

EXPECTED = [
    ("a1", "Alpha", "ongoing", "12.5", 1999, "Action, Drama", dt.datetime(2024, 1, 1, 10)),
    ("b2", "Beta", "completed", "40", 2004, "Comedy", dt.datetime(2024, 1, 1, 11)),
    ("3", "Гамма", "ongoing", "7", 2003, None, None),
    ("d4", "Z", "ongoing", None, 0, None, None),
    ("e5", None, "hiatus", None, None, None, None),
    ("f6", None, None, None, None, None, None),
    ("g7", None, "ongoing", "10", 1999, "R", None),
]

COLS = ["record_id", "title", "status", "last_chapter", "year", "tags", "updated_at"]


def _norm(spark, rows):
    df = normalize.normalize_records(lines_df(spark, rows)).orderBy("line_no")
    return [tuple(r[c] for c in COLS) for r in df.collect()]


def test_one_day_golden(spark):
    assert _norm(spark, DAY) == EXPECTED


def _one(spark, line, col):
    return _norm(spark, [line])[0][COLS.index(col)]


def test_edge_cases(spark):
    cases = [
        ('{"id":true}', "record_id", "True"),
        ('{"id":1.5,"uuid":"u"}', "record_id", "u"),
        ('{"id":12345678901234567890123,"uuid":"u"}', "record_id", "u"),
        ('{"title":"","attributes":{"title":{"en":"E"}}}', "title", ""),
        ('{"title":{"en":"","de":"D"}}', "title", ""),
        ('{"title":{"zz":"","de":"D"}}', "title", ""),
        ('{"title":{},"attributes":{"title":{"ja":"J"}}}', "title", "J"),
        ('{"title":{"en":5,"de":"D"}}', "title", "D"),
        ('{"status":1,"attributes":{"status":"s"}}', "status", "s"),
        ('{"status":" Ongoing "}', "status", " Ongoing "),
        ('{"last_chapter":"1","attributes":{"lastChapter":"2"}}', "last_chapter", "2"),
        ('{"lastChapter":false}', "last_chapter", "False"),
        ('{"year":2020.0,"publishYear":" 1999 "}', "year", 1999),
        ('{"year":"1999.0","publishYear":2000}', "year", None),
        ('{"year":12345}', "year", None),
        ('{"year":true}', "year", 1),
        ('{"year":"-12"}', "year", -12),
        ('{"year":"1_999"}', "year", None),
        ('{"tags":"x","attributes":{"tags":[{"name":"A"}]}}', "tags", None),
        ('{"tags":0,"attributes":{"tags":[{"name":"A"}]}}', "tags", "A"),
        ('{"tags":{},"attributes":{"tags":[{"name":"A"}]}}', "tags", "A"),
        ('{"tags":[{"name":"A"},{"name":"A"}]}', "tags", "A, A"),
        ('{"tags":[{"attributes":{"name":{"zh":"Z","ja":"J"}}}]}', "tags", "Z"),
        ('{"tags":[{"name":5,"attributes":{"name":{"ru":"R"}}},"plain",{"name":" b "}]}', "tags", "R,  b "),
        ('{"updatedAt":"bad","attributes":{"updatedAt":"2024-01-01"}}', "updated_at", None),
        ('{"updatedAt":"2024-03-01T12:00:00+09:00"}', "updated_at", dt.datetime(2024, 3, 1, 3)),
        ('{"updatedAt":"2024-03-01"}', "updated_at", dt.datetime(2024, 3, 1)),
        ('{"updatedAt":"2024-03-01 05:06"}', "updated_at", dt.datetime(2024, 3, 1, 5, 6)),
        ('{"updatedAt":"2024-03-01T05:06:07.5-01:30"}', "updated_at", dt.datetime(2024, 3, 1, 6, 36, 7, 500000)),
        ('{"updatedAt":"2024-02-30T00:00:00Z"}', "updated_at", None),
        ('{"updatedAt":1709251200}', "updated_at", None),
        ('{"id":"x","attributes":null}', "record_id", "x"),
        ('{"id":"x","title":"a b"}', "title", "a b"),
        ('{"id":"a","id":"b"}', "record_id", "b"),
    ]
    got = _norm(spark, [line for line, _, _ in cases])
    for (line, col, want), row in zip(cases, got):
        assert row[COLS.index(col)] == want, (line, col)


def test_parse_status(spark):
    rows = ["", "   ", '{"a":1}', ' {"a":1}\r', "[1]", "null", "42", '{"id":', '{"id":1} junk',
            '{"a":NaN}', '{"a":123456789012345678901234567890}', '{"a":1},"eol"']
    got = [r["status"] for r in parse.parse_jsonl(lines_df(spark, rows)).orderBy("line_no").collect()]
    assert got == ["blank", "blank", "ok", "ok", "not_object", "not_object", "not_object",
                   "malformed", "malformed", "malformed", "ok", "malformed"]


def test_digest_ids_are_value_based(spark):
    rows = ['{"title":"X","n":1.50}', '{"n":1.50, "title":"X"}', '{"title":"X","n":1.5}']
    ids = [r[0] for r in _norm(spark, rows)]
    assert ids[0] == ids[1] and ids[0] != ids[2] and len(ids[0]) == 64


def test_non_candidate_files_are_ignored(spark):
    df = lines_df(spark, ['{"id":"a"}'], date="2024-3-12").unionByName(
        lines_df(spark, ['{"id":"b"}'], name="catalog_x.json.tmp")).unionByName(
        lines_df(spark, ['{"id":"c"}'], name="_hidden.jsonl"))
    assert parse.parse_jsonl(df).count() == 0
