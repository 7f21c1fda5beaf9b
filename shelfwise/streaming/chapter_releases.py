"""Announce each new chapter of a title once, as soon as a landed file shows it.

Every micro-batch compares its chapters with the highest one of each title so far and writes its own
announcements under its batch number. The highest chapters after the last two micro-batches are kept
next to the checkpoint, so a micro-batch that runs again after a stop starts from the same ones: none is
lost or repeated. Files must arrive in the order of their modification times, which is how a file stream
takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import normalize, parse
from shelfwise.operators.history import numeric_chapter

RELEASES = ("record_id string, chapter decimal(20,3), previous_chapter decimal(20,3), load_date date, arrived_at timestamp,"
            " path string, line_no int")
HIGHEST = "record_id string, chapter decimal(20,3)"
# Up to 17 digits before the point and 3 after it, not counting zeros at either end.
EXACT = r"(?U)^\s*0*[0-9]{1,17}(\.[0-9]{1,3}0*)?\s*$"


def _risen(chapters: DataFrame, highest: DataFrame) -> DataFrame:
    """Rows higher than all before them for their title: its ``highest`` one so far, then those of ``chapters`` by arrival."""
    # Only a chapter's first row can announce it, so a title with very many rows sends few to its window.
    shown = chapters.groupBy("record_id", "chapter").agg(F.min(F.struct("modified_at", "path", "line_no", "load_date")).alias("first"))
    earlier = Window.partitionBy("record_id").orderBy("first", "chapter").rowsBetween(Window.unboundedPreceding, -1)
    rows = shown.unionByName(highest, allowMissingColumns=True).withColumn("previous_chapter", F.max("chapter").over(earlier))
    return rows.where("chapter > previous_chapter or (chapter is not null and previous_chapter is null)")


def chapter_releases(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Records with a higher chapter than any that arrived before for their id; returns all announced so far.

    A title's first record only sets the start. Chapters that are no plain number, or that
    ``decimal(20,3)`` can't hold exactly, are left out.
    """
    spark = lines.sparkSession
    # Not filtered here: a filter would be pushed below the extraction and repeat it.
    chapters = normalize.extract_fields(parse.accepted(lines, carry=("modified_at",))).select(
        "record_id", F.when(F.col("last_chapter").rlike(EXACT), numeric_chapter()).cast("decimal(20,3)").alias("chapter"),
        "load_date", "modified_at", "path", "line_no")
    spark.createDataFrame([], RELEASES).write.mode("overwrite").parquet(f"{out}/batch=-1")

    def announce(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{checkpoint}-highest/{n % 2}" for n in (batch_id - 1, batch_id))
        known = spark.read.parquet(before) if batch_id else spark.createDataFrame([], HIGHEST)
        _risen(batch, known.groupBy("record_id").agg(F.max("chapter").alias("chapter"))).write.mode("overwrite").parquet(after)
        spark.read.parquet(after).where("first is not null and previous_chapter is not null").select(
            "record_id", "chapter", "previous_chapter", "first.load_date", F.col("first.modified_at").alias("arrived_at"),
            "first.path", "first.line_no").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    chapters.writeStream.foreachBatch(announce).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.schema(RELEASES).parquet(out).drop("batch")
