"""Star schema, search index, erasure, revisions, run completeness and chapter releases against plain Python."""

import datetime as dt
import json
import math
import os
import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.operators import parse
from shelfwise.operators.search_index import term_index
from shelfwise.plans import erasure, jobs, stream_jobs
from shelfwise.streaming import landing_stream as ls
from shelfwise.streaming.chapter_releases import chapter_releases
from tests.conftest import lines_df

SNAP = ("load_date date, record_id string, title string, year int, tags string, status string, last_chapter string,"
        " updated_at timestamp_ntz")


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def records(spark, source):
    """Normalized records with their file's arrival, in order of arrival."""
    rows = jobs.normalized(spark, source).join(jobs.table(spark, source, "raw_files").select("path", "modified_at"), "path")
    return sorted(rows.collect(), key=lambda r: (r.modified_at, r.path, r.line_no))


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _snap(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, 3, day), i, title, None, None, status, "1", None) for day, i, title, status in rows], SNAP)


# --- star schema


# --- search index

def test_terms_of_all_languages(spark):
    # Invented records.
    texts = ['{"title": {"en": "The CAF\\u00c9", "ja": "\\u30ab\\u30d5\\u30a7 2", "n": 5}, "description": "the caf\\u0065\\u0301, the end"}',
             '{"title": null, "attributes": {"title": "Stra\\u00dfe", "description": ["the"]}, "tags": "the"}', '{"title": "--"}', '{"title": "THE"}']
    records = parse.accepted(lines_df(spark, texts)).withColumn("record_id", F.col("line_no").cast("string"))
    got = {(r.term, r.record_id): (r.occurrences, r.records, round(r.weight, 6)) for r in term_index(records).collect()}
    one = round(math.log(3), 6)
    assert got == {("the", "1"): (3, 2, round(3 * math.log(1.5), 6)), ("the", "4"): (1, 2, round(math.log(1.5), 6)), ("café", "1"): (2, 1, round(2 * math.log(3), 6)),
                   ("カフェ", "1"): (1, 1, one), ("2", "1"): (1, 1, one), ("end", "1"): (1, 1, one), ("strasse", "2"): (1, 1, one)}


def _texts(record):
    for part in (record, record.get("attributes")):
        for field in ("title", "description"):
            value = part.get(field) if isinstance(part, dict) else None
            yield from [value] if isinstance(value, str) else [x for x in value.values() if isinstance(x, str)] if isinstance(value, dict) else []


# --- erasure


# --- revisions of the daily counts


# --- runs that missed the end


# --- chapter releases

def _releases(records):
    highest = {}
    for r in records:
        text = (r.last_chapter or "").strip()
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) and Decimal(text) == round(Decimal(text), 3) < 10 ** 17:
            chapter, before = Decimal(text), highest.get(r.record_id)
            if before is not None and chapter > before:
                yield r.record_id, round(chapter, 3), round(before, 3), r.load_date, r.modified_at, r.path, r.line_no
            highest[r.record_id] = chapter if before is None else max(before, chapter)


@pytest.mark.parametrize("max_files", [None, 3])
def test_chapter_releases(spark, source, records, max_files):
    want = _sorted(_releases(records))
    assert want and _sorted(stream_jobs.stream_chapter_releases(spark, source, max_files).collect()) == want


def test_chapters_are_announced_once_across_restarts(spark, scratch):
    # Invented records, one file an hour.
    def land(hour, chapters):
        rows = [(f"raw/catalog/load_date=2024-03-01/catalog_20240301_0{hour}0000_0.jsonl", dt.datetime(2024, 3, 1, hour), n + 1,
                 json.dumps({"id": i, "lastChapter": c})) for n, (i, c) in enumerate(chapters)]
        spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string").write.mode("append").parquet(f"{scratch}/in")

    def run():
        found = chapter_releases(ls.arrivals(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
        return sorted((r.record_id, str(r.chapter), str(r.previous_chapter), r.arrived_at.hour) for r in found.collect())

    session.configure(spark)
    land(1, [("a", "1"), ("b", "7.5"), ("a", "2"), ("a", "2.0"), ("a", "x"), ("a", "1")])
    first = [("a", "2.000", "1.000", 1)]
    assert run() == first == run()
    land(2, [("a", "2"), ("b", " 7.50 "), ("b", "7.6"), ("b", "7.7001"), ("a", "3")])
    assert run() == [*first, ("a", "3.000", "2.000", 2), ("b", "7.600", "7.500", 2)]
