"""Count tokens per document in flat token files that have no index.

A file is a run of little-endian 16-bit ids in which a separator id ends each document. Files are
read in blocks by many tasks; each finds the separators in its block at once. A document may cross
any number of blocks, so its start is carried over by a running maximum over the blocks' ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import staged

WIDTH = 2
BLOCK_TOKENS = 4_000_000
MOST_TASKS = 100_000


def document_lengths(spark: SparkSession, files: DataFrame, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document, start, n_tokens`` for every document in ``files(path, n_bytes)``.

    ``document`` counts from 0 within its file and ``start`` is in tokens; separators belong to no
    document. Tokens after a file's last separator form a document of their own. Two separators in
    a row hold an empty document; an empty file holds none. Files listed twice are read once.
    """
    tokens = F.floor(F.col("n_bytes") / WIDTH).cast("long")
    blocks = files.where("n_bytes >= 2").dropDuplicates(["path"]).select("path", tokens.alias("size"), F.explode(
        F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(block_tokens).cast("long"))).alias("first"))

    def scan(batches):
        for batch in batches:
            for path, size, first in batch.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as data:
                    ids = np.frombuffer(data.read_at(WIDTH * min(block_tokens, size - first), WIDTH * first), "<u2")
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == size and (not len(ends) or ends[-1] != size - 1):
                    ends = np.r_[ends, size]
                yield pd.DataFrame({"path": [path], "first": [first], "ends": [ends]})

    # One row per block until the end, so that only the blocks' last separators are sorted and joined.
    tasks = min(MOST_TASKS, max(1, blocks.count()))
    found = staged(blocks.repartition(tasks, "path", "first").mapInPandas(scan, "path string, first long, ends array<long>"), "separators")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "first", F.try_element_at("ends", F.lit(-1)).alias("last"), F.size("ends").alias("n")).select(
        "path", "first", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    joined = found.join(carried, ["path", "first"]).repartition(tasks, "path", "first")
    start = F.when(F.col("number") == 0, F.col("carried")).otherwise(F.get("ends", F.col("number") - 1)) + 1
    return joined.select("*", F.posexplode("ends").alias("number", "end")).select(
        "path", (F.col("documents") + F.col("number")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
