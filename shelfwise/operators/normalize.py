"""Project accepted records to the typed snapshot fields, with no filtering or deduplication.

Extraction runs as three projections: the VARIANT value at every fixed key path, then the JSON
type of each, then the field rules over those columns. Each lookup is computed once per record
and the generated code stays small enough for whole-stage compilation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json_fields as jf
from shelfwise.functions.canonical import content_digest_udf
from shelfwise.operators import parse
from shelfwise.sources import landing

SNAPSHOT_FIELDS = ("title", "status", "last_chapter", "year", "tags", "updated_at")
ODS_COLUMNS = ("record_id",) + SNAPSHOT_FIELDS + ("load_date",)
ODS_SCHEMA = (
    "record_id string, title string, status string, last_chapter string, year int,"
    " tags string, updated_at timestamp_ntz, load_date date"
)
LEAVES = jf.Leaves(materialized=True)


def work_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(("_j_", "_t_")) or c in ("_doc", "_title_map", "_attr_title_map")]


def with_leaves(records: DataFrame) -> DataFrame:
    """Add the fixed-path values, their JSON types, title maps and document-order text."""
    vals, types = jf.leaf_columns(F.col("v"))
    extra = {**jf.title_maps(F.col("v")), "_doc": jf.doc_order(F.col("record"))}
    return records.withColumns({**vals, **extra}).withColumns(types)


def extract_fields(records: DataFrame, keep_tag_list: bool = False, keep_work: bool = False) -> DataFrame:
    """Add ``record_id`` and the six snapshot fields to rows holding ``record`` and ``v``.

    ``record_id`` is the first usable id key, else the SHA-256 of the record's canonical JSON;
    the digest UDF receives the record text only when no id key qualifies.
    """
    r = LEAVES
    staged = with_leaves(records)
    staged = staged.withColumns({
        "_id": jf.record_id_key(r),
        "title": jf.title(r, F.col("_doc"), F.col("_title_map"), F.col("_attr_title_map")),
        "status": jf.status(r),
        "last_chapter": jf.last_chapter(r),
        "year": jf.year(r),
        "tag_list": jf.tag_list(r, F.col("_doc")),
        "_updated_text": jf.updated_at_text(r),
    })
    digest = content_digest_udf(F.when(F.col("_id").isNull(), F.col("record")))
    joined = F.array_join("tag_list", jf.TAG_SEPARATOR)
    out = staged.withColumns({
        # Every accepted record has an id (the digest exists for all of them); the final literal
        # only tells the optimizer the column is never null, so it infers no null filter that
        # would be pushed below these projections and repeat the whole extraction inside it.
        "record_id": F.coalesce(F.col("_id"), digest, F.lit("")),
        "tags": F.when(joined != "", joined),
        "updated_at": jf.parse_utc_timestamp(F.col("_updated_text")),
    })
    drop = ["_id"]
    if not keep_work:
        drop += work_columns(out) + ["_updated_text"]
    if not keep_tag_list:
        drop.append("tag_list")
    return out.drop(*drop)


def normalize_records(lines: DataFrame, prefix: str = landing.DEFAULT_PREFIX,
                      dataset: str = landing.DEFAULT_DATASET, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted line: path, line_no, the seven fields, load_date, batch_time.

    ``keep`` names extra working columns to carry: ``record``, ``v``, ``tag_list`` and
    ``work`` (the per-path values and types used by the field-source reports).
    """
    acc = parse.accepted(lines, prefix, dataset)
    out = extract_fields(acc, keep_tag_list="tag_list" in keep, keep_work="work" in keep)
    cols = ["path", "line_no", "record_id", *SNAPSHOT_FIELDS, "load_date", "batch_time"]
    extra = [c for c in keep if c not in ("work",)]
    if "work" in keep:
        extra += work_columns(out) + ["_updated_text"]
    return out.select(*cols, *extra)
