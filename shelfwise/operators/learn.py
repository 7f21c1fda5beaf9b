"""Models over the snapshot: a status classifier and a next-chapter date forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import canonical_status
from shelfwise.operators.history import numeric_chapter
from shelfwise.session import staged

STATUS_LABELS = ("ongoing", "completed", "hiatus", "cancelled")


def status_features(snap: DataFrame) -> DataFrame:
    """Numeric features from the non-status fields of a snapshot row."""
    ch = numeric_chapter().cast("double")
    age = F.datediff(F.col("load_date"), F.to_date("updated_at")).cast("double")
    return snap.select(
        "record_id", "status",
        F.coalesce(ch, F.lit(-1.0)).alias("f_chapter"),
        F.coalesce(F.col("year").cast("double"), F.lit(-1.0)).alias("f_year"),
        F.coalesce(age, F.lit(-1.0)).alias("f_age_days"),
        F.col("updated_at").isNull().cast("double").alias("f_no_update"),
        F.coalesce(F.size("tag_list"), F.lit(0)).cast("double").alias("f_tag_count"),
        F.coalesce(F.col("tag_list"), F.array().cast("array<string>")).alias("tag_tokens"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("f_title_len"),
    )


def test_split(record_id) -> F.Column:
    """Held-out records: those whose id's SHA-256 starts with c, d, e or f."""
    return F.substring(F.sha2(record_id, 256), 1, 1).isin("c", "d", "e", "f")


def train_status_classifier(labeled: DataFrame, seed: int = 7) -> PipelineModel:
    stages = [
        StringIndexer(inputCol="label_status", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="tag_tokens", outputCol="f_tags", numFeatures=256),
        VectorAssembler(inputCols=["f_chapter", "f_year", "f_age_days", "f_no_update", "f_tag_count",
                                   "f_title_len", "f_tags"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=10, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(labeled)
    labels = model.stages[0].labelsArray[0]
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_status",
                                                               labels=list(labels))])


def status_classifier(snap: DataFrame, model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Train on the latest date's labeled rows outside the held-out split; predict the held-out ones.

    The rows are written once, since training reads them many times.
    """
    snap = staged(snap.select("load_date", "record_id", "status", "title", "last_chapter", "year", "updated_at", "tag_list"), "status-rows")
    last = snap.agg(F.max("load_date").alias("_last"))
    latest = snap.join(F.broadcast(last), F.col("load_date") == F.col("_last")).drop("_last")
    feats = status_features(latest).withColumn("label_status", canonical_status(F.col("status")))
    labeled = feats.where(F.col("label_status").isin(*STATUS_LABELS))
    train = labeled.where(~test_split(F.col("record_id")))
    test = labeled.where(test_split(F.col("record_id")))
    model = train_status_classifier(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select("record_id", "predicted_status", "label_status"), model


def chapter_forecast(snap: DataFrame, as_of: dt.date) -> DataFrame:
    """Forecast, per record with at least two chapter increases up to ``as_of``, the first later
    load date with a higher chapter: the last increase plus the median gap between increases,
    moved forward by whole gaps until it falls after ``as_of``.
    """
    hist = snap.where(F.col("load_date") <= F.lit(as_of)).select("record_id", "load_date", numeric_chapter().alias("ch"))
    hist = hist.where(F.col("ch").isNotNull())
    w = Window.partitionBy("record_id").orderBy("load_date")
    inc = hist.withColumn("prev", F.lag("ch").over(w)).where(F.col("ch") > F.col("prev"))
    inc = inc.withColumn("gap", F.datediff("load_date", F.lag("load_date").over(w.orderBy("load_date"))))
    present = hist.where(F.col("load_date") == F.lit(as_of)).select("record_id")
    per = inc.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_inc"), F.max("load_date").alias("last_inc"),
        F.percentile_approx("gap", 0.5).alias("gap"), F.min("load_date").alias("first_inc"))
    per = per.join(present, "record_id").where("n_inc >= 2")
    gap = F.greatest(F.coalesce(F.col("gap"), F.floor(F.datediff("last_inc", "first_inc") / (F.col("n_inc") - 1))),
                     F.lit(1)).cast("int")
    behind = F.datediff(F.lit(as_of), F.col("last_inc"))
    steps = F.floor(behind / gap) + 1
    return per.select("record_id", F.date_add("last_inc", (steps * gap).cast("int")).alias("predicted_date"))
