"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Two fingerprints that differ in at most three of 64 bits agree fully on at least two of five bit
bands, so they meet in one of the ten shards named by a pair of bands and its bits. In each shard
a BK-tree, whose children are keyed by their Hamming distance to the parent, finds the links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import staged

SHINGLE = 3
RADIUS = 3
TREE_ROWS = 8192
_GROUP = "near_group"
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED) for i in range(n)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` plus ``simhash``. A text without words, or null, has fingerprint 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("simhash", simhash(F.col("text").cast("binary")))


class BKTree:
    """Integers under Hamming distance; a search follows only edges within the radius."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        found, stack = [], [self.root]
        while stack:
            here, children = stack.pop()
            d = (here ^ value).bit_count()
            if d <= radius:
                found.append(here)
            stack += [child for edge, child in children.items() if d - radius <= edge <= d + radius]
        return found


def _links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join ``values`` into their groups, each value linked to its group's first member."""
    group: dict[int, int] = {}

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    tree = None
    for v in values:
        group[v] = v
        if tree is None:
            tree = BKTree(v)
            continue
        for other in tree.within(v, radius):
            group[top(other)] = top(v)
        tree.add(v)
    return [(v, t) for v in values if (t := top(v)) != v]


def near_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``docs`` plus ``simhash`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Fingerprints link if they differ in at most ``radius`` (up to 3) bits. Equal fingerprints are
    compared once, however many rows share them. Shards above ``tree_rows`` fingerprints are split,
    and every two parts meet in a tree of their own. Rows with a null ``doc_id`` keep their group's
    id. Input columns named like the added ones are replaced.
    """
    return _grouped(docs, shingle, radius, tree_rows).drop(_GROUP)


def _grouped(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """``near_groups`` with a number that no two groups share, even if a ``doc_id`` is in both."""
    if not 0 <= radius <= 3:
        raise ValueError("the bands find links of up to 3 bits")
    prints = staged(with_fingerprint(docs.select("doc_id", "text"), shingle).groupBy("simhash").agg(
        F.min("doc_id").alias("first_id")), "simhash")
    edges = np.linspace(0, 64, 6).astype(int)
    masks = [sum(((1 << int(edges[b + 1] - edges[b])) - 1) << int(edges[b]) for b in pair) for pair in combinations(range(5), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("bands", "bits"))
    sizes = shards.groupBy("bands", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / tree_rows).cast("int")
    own = F.pmod(F.xxhash64("simhash"), parts).cast("int")
    members = shards.join(sizes, ["bands", "bits"]).select(
        "bands", "bits", "simhash", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    members = members.withColumn("tree", F.xxhash64("bands", "bits", F.least("own", "other"), F.greatest("own", "other")))

    def search(batches):
        for key, rows in _runs(batches):
            found = _links(sorted(set(rows)), radius)
            if found:
                yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["u", "v"])

    links = members.select("tree", "simhash").repartition("tree").sortWithinPartitions("tree").mapInPandas(search, "u long, v long")
    component = connected_components(links).withColumnRenamed("node", "simhash")
    named = component.join(prints, "simhash")
    least = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    groups = prints.join(named.join(least, "component").select("simhash", "least_id", "component"), "simhash", "left").select(
        "simhash", F.coalesce("least_id", "first_id").alias("component_id"), F.coalesce("component", "simhash").alias(_GROUP))
    rest = docs.drop("simhash", "component_id")
    return with_fingerprint(rest, shingle).join(groups, "simhash").select(*rest.columns, "simhash", "component_id", _GROUP)


def _runs(batches):
    """Runs of equal ``tree`` over sorted batches, as (tree, unsigned fingerprints)."""
    key, held = None, []
    for batch in batches:
        trees, values = batch["tree"].to_numpy(), batch["simhash"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.diff(trees)) + 1
        for tree, part in zip(trees[np.r_[0, cuts]] if len(trees) else [], np.split(values, cuts)):
            if tree != key and held:
                yield key, held
                held = []
            key = tree
            held.extend(part.tolist())
    if held:
        yield key, held


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents whose id names their group: one of each group, with the columns of ``docs``.

    Rows of a group that repeat that id stay only once, and so do rows without an id if nothing in
    their group has one.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return _grouped(packed, **options).where("doc_id <=> component_id").dropDuplicates([_GROUP]).select("row.*")
