"""Matching records that describe the same work: title keys, near-duplicate titles, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.canonical import legacy_id_udf
from shelfwise.functions.text import title_key
from shelfwise.operators.components import connected_components


def with_title_key(snap: DataFrame) -> DataFrame:
    """Add ``title_key``; the Python helper only sees distinct titles, joined back by title."""
    titles = snap.select("title").where(F.col("title").isNotNull()).distinct()
    keys = titles.withColumn("title_key", title_key(F.col("title")))
    return snap.join(keys, "title", "left")


def title_key_groups(snap: DataFrame) -> DataFrame:
    keyed = with_title_key(snap).where(F.col("title_key").isNotNull())
    ids = keyed.select("title_key", "record_id").distinct()
    per = ids.groupBy("title_key").agg(F.count(F.lit(1)).alias("ids"), F.min("record_id").alias("min_id"))
    return per.where("ids >= 2")


def legacy_id_collisions(records: DataFrame) -> DataFrame:
    """Id-less records whose truncated legacy text id is shared by different content digests.

    Needs ``record`` and the ``work`` columns (to know which records had no id key).
    """
    from shelfwise.functions import json_fields as jf
    from shelfwise.operators.normalize import LEAVES
    idless = records.where(jf.record_id_key(LEAVES).isNull())
    legacy = idless.select("record_id", "load_date", legacy_id_udf(F.col("record")).alias("legacy_id"))
    per = legacy.groupBy("legacy_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("record_id").alias("distinct_ids"),
        F.count_distinct("load_date").alias("dates"))
    return per.where("distinct_ids >= 2")


def _grams(key):
    """Distinct character 3-grams of a title key; a key shorter than 3 is its own gram."""
    n = F.length(key)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(key, i, 3))
    return F.array_distinct(F.when(n < 3, F.array(key)).otherwise(grams))


def _min_hash(grams, seed: int):
    """The smallest hash of any gram under the hash function numbered ``seed``."""
    return F.array_min(F.transform(grams, lambda g: F.xxhash64(F.lit(seed), g)))


def near_duplicate_titles(snap: DataFrame, min_similarity: float = 0.9, bands: int = 10, rows: int = 5) -> DataFrame:
    """Pairs of records on the latest load date whose title keys' 3-gram Jaccard is high.

    Candidates come from MinHash banding over *distinct* title keys (``bands`` x ``rows``
    signatures; a pair at Jaccard 0.9 collides in some band with probability above 0.999), and
    each candidate's Jaccard is then computed exactly. Records sharing one key are similar with
    Jaccard 1 and are paired directly.
    """
    last = snap.agg(F.max("load_date").alias("_last"))
    latest = snap.join(F.broadcast(last), F.col("load_date") == F.col("_last")).select("record_id", "title")
    keyed = with_title_key(latest).where(F.col("title_key").isNotNull()).select("record_id", "title_key")
    keys = keyed.select("title_key").distinct().withColumn("grams", _grams(F.col("title_key")))
    sig = keys.select("title_key", "grams", F.array(*[
        _min_hash(F.col("grams"), i) for i in range(bands * rows)
    ]).alias("mh"))
    banded = sig.select("title_key", F.posexplode(F.array(*[
        F.xxhash64(F.slice("mh", b * rows + 1, rows)) for b in range(bands)])).alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                  & (F.col("a.title_key") < F.col("b.title_key"))).select(
        F.col("a.title_key").alias("ka"), F.col("b.title_key").alias("kb")).distinct()
    ga = sig.select(F.col("title_key").alias("ka"), F.col("grams").alias("ga"))
    gb = sig.select(F.col("title_key").alias("kb"), F.col("grams").alias("gb"))
    scored = cand.join(ga, "ka").join(gb, "kb").select(
        "ka", "kb", (F.size(F.array_intersect("ga", "gb")) / F.size(F.array_union("ga", "gb"))).alias("similarity"))
    similar_keys = scored.where(F.col("similarity") >= min_similarity)
    same = keyed.select(F.col("title_key").alias("ka"), F.col("title_key").alias("kb"), F.lit(1.0).alias("similarity"))
    key_pairs = similar_keys.unionByName(same)
    ia = keyed.select(F.col("title_key").alias("ka"), F.col("record_id").alias("ra"))
    ib = keyed.select(F.col("title_key").alias("kb"), F.col("record_id").alias("rb"))
    pairs = key_pairs.join(ia, "ka").join(ib, "kb").where((F.col("ra") < F.col("rb")) | ((F.col("ka") != F.col("kb")) & (F.col("ra") > F.col("rb"))))
    ordered = pairs.select(F.least("ra", "rb").alias("id_a"), F.greatest("ra", "rb").alias("id_b"), "similarity")
    return ordered.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))


def entity_clusters(snap: DataFrame) -> DataFrame:
    """Records linked by a shared title key, or by equal non-null tags, year and last chapter on a date."""
    keyed = with_title_key(snap)
    by_title = keyed.where(F.col("title_key").isNotNull()).select(F.concat(F.lit("t:"), "title_key").alias("g"), "record_id")
    fp = snap.where(F.col("tags").isNotNull() & F.col("year").isNotNull() & F.col("last_chapter").isNotNull())
    by_fp = fp.select(F.concat_ws("\u0001", F.lit("f:"), F.col("load_date").cast("string"), "tags",
                                  F.col("year").cast("string"), "last_chapter").alias("g"), "record_id")
    members = by_title.unionByName(by_fp).distinct()
    hubs = members.groupBy("g").agg(F.min("record_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n >= 2")
    found = connected_components(members.join(hubs, "g").select(F.col("record_id").alias("u"), F.col("hub").alias("v")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("record_id"), F.col("component").alias("cluster_id"), "size")
