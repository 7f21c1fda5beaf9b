"""Mix sources to target weights with weighted sampling without replacement.

Every source gets a word budget. Whole passes over the source come first; the rest of the budget
is a weighted sample: each document draws an exponential key divided by its quality weight, and
the documents with the smallest keys are taken until their sizes fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import WORD, text_or_empty
from shelfwise.session import staged

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
KEY_BUCKETS = 4096


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0 and 1, lower for texts with many symbols per word."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\\]"))
    return 1.0 / (1.0 + symbols / F.greatest(size, F.lit(1)))


def _targets(sources: DataFrame, weights, total_share, most_passes) -> DataFrame:
    """``source, source_size`` plus ``target``: shares by weight, capped, the excess shared again.

    One row per source, so the windows over all of them stay small. In order of cap per weight, a
    source is capped if its cap lies below its share of what the sources before it leave.
    """
    cycle = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1))
    s = sources.withColumn("w", cycle).withColumn("cap", F.col("source_size") * float(most_passes))
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    s = s.select("*", (F.sum("source_size").over(everyone) * total_share).alias("budget"),
                 F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("before"),
                 F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("w_left"))
    s = s.withColumn("capped", F.col("cap") * F.col("w_left") <= F.col("w") * (F.col("budget") - F.col("before")))
    free = F.col("budget") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everyone)
    free_w = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("w"))).over(everyone)
    return s.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(
        F.least("cap", F.col("w") * F.try_divide(free, free_w))).alias("target"))


def mix(docs: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, most_passes: int = MOST_PASSES,
        seed: int = 7) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null text has size 0 and nothing is taken
    from it; rows without a source form a source of their own. The document at the edge of a budget
    is taken in part, so a source's taken words equal its target but for rounding. Draws depend on
    id, text and seed alone: reruns agree, and equal rows share one draw. Input columns named like
    the added ones are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    text = text_or_empty("text")
    sized = docs.select(F.struct(*docs.columns).alias("row"), "source",
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), "text",
                        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"))
    uniform = (F.shiftrightunsigned("draw", 11) + 1) / F.lit(float(1 << 53))
    sized = sized.withColumn("key", -F.log(uniform) / quality_weight(text_or_empty("text"), F.col("size")))
    sized = sized.withColumn("bucket", F.least(F.lit(KEY_BUCKETS - 1), F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS)).cast("int"))
    keyed = sized.select("source", "size", "key", "bucket")

    # Sizes per source and range of keys: enough to place every budget's edge in one range.
    ranges = staged(keyed.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Rounded before it is split into passes, so that the rest is always less than one pass.
    budget = F.round("target").cast("long")
    plan = _targets(sources, weights, total_share, most_passes).withColumn(
        "passes", F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")).withColumn(
        "rest", budget - F.col("passes") * F.col("source_size"))
    running = ranges.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
    edge = running.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source and r.upto > p.rest and r.upto - r.size <= p.rest"))
    plan = staged(plan.alias("p").join(edge.select(
        F.col("p.source").alias("s"), F.col("r.bucket").alias("edge_bucket"), (F.col("r.upto") - F.col("r.size")).alias("before")),
        F.expr("p.source <=> s"), "left").drop("s"), "mix-plan")

    # Inside that range, the exact key at which the budget is full.
    near = keyed.alias("k").join(plan.alias("p"), F.expr("k.source <=> p.source and k.bucket = p.edge_bucket"))
    near = near.groupBy("p.source", "p.rest", "p.before", "k.key").agg(F.sum("k.size").alias("at_key"))
    near = near.withColumn("upto", F.col("before") + F.sum("at_key").over(Window.partitionBy("source").orderBy("key")))
    cut = near.where("upto > rest and upto - at_key <= rest").select(
        F.col("source").alias("s"), F.col("key").alias("edge_key"), "at_key", (F.col("rest") - F.col("upto") + F.col("at_key")).alias("part"))
    plan = staged(plan.join(cut, F.expr("source <=> s"), "left").drop("s"), "mix-cut")

    chosen = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    sample = (F.when(F.col("edge_key").isNull() | (F.col("key") > F.col("edge_key")), F.lit(0))
              .when(F.col("key") < F.col("edge_key"), F.col("size"))
              .otherwise(F.floor(F.try_divide(F.col("part") * F.col("size"), F.col("at_key")))))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return chosen.select(*own, "size", "source_size", "target",
                         (F.col("passes") * F.col("size") + F.coalesce(sample, F.lit(0))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row per pass over a document.

    Texts stay whole: the document at the edge of a budget is in if at least half of it fits, which
    is nearer to the target than leaving it out. Documents the sample leaves out, and those without
    a word, give no row.
    """
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    copies = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size"))).cast("int")
    mixed = mix(packed, **options).where("taken > 0").select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy"))
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns])
