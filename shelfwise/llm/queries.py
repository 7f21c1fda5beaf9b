"""The text operators applied to a folder of tables, with compact digests as results.

Every function takes a session and the folder that holds ``documents.parquet`` (and, where the
operator learns from labels, ``labels.parquet``), and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import session as sw
from shelfwise.llm import bpe, filter_audit, lexical_search, line_dedup, mixing, order_minhash, pii, quality, repeats, simhash, toxicity
from shelfwise.llm.columns import text_or_empty


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    sw.configure(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select(*columns) if columns else docs


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed-rule bits and the verdict of the default policy, per document."""
    ledger = quality.rule_ledger(_documents(spark, folder, "doc_id", "text"))
    m = F.col("measures")
    return ledger.select("doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
                         m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
                         m["n_repeat_words"].alias("n_repeat_words"),
                         (~quality.passes("base-1")).alias("base_failed"), quality.passes().alias("kept"), "failures")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies, per document."""
    groups = simhash.near_groups(_documents(spark, folder, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document, with its source's size and target."""
    return mixing.mix(_documents(spark, folder, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder, "doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data, per document; the digest covers the spans found by rule."""
    found = pii.with_spans(_documents(spark, folder, "doc_id", "text"))
    by_rule = F.filter("pii", lambda s: s["by_rule"])
    return found.select("doc_id", *[_count_of(by_rule, kind).alias(f"n_{kind}") for kind in pii.KINDS[:4]],
                        F.sha2(_span_list(by_rule), 256).alias("base_sha256"), _span_list(F.col("pii")).alias("spans"))


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document, learned from the labelled documents outside the held-out fifth."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.with_score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages of 35 words found elsewhere."""
    cut = repeats.without_repeated_words(_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to strings of 400 bytes found elsewhere."""
    cut = repeats.without_repeated_bytes(_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.col("n_runs").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash of each text and of an edited copy, whose last quarter comes from the next document."""
    docs = _documents(spark, folder, "doc_id", "text").withColumn("text", text_or_empty("text"))
    pairs = order_minhash.with_next(order_minhash.with_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next.text"), F.lit(1), quarter))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"), edited.alias("edited"))
    done = order_minhash.with_fingerprint(pairs, "edited", "changed")
    return done.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       order_minhash.as_text("own").alias("fingerprint"), order_minhash.as_text("changed").alias("edited_fingerprint"),
                       order_minhash.likeness("own", "changed").alias("near_edited"),
                       order_minhash.likeness("own", "following").alias("near_next"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs = _documents(spark, folder, "doc_id", "text")
    return lexical_search.best_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per source, at every place of every order."""
    failures = filter_audit.with_failures(_documents(spark, folder, "doc_id", "text", "source"))
    return filter_audit.order_report(filter_audit.subset_survivors(failures, spark.read.parquet(f"{folder}/labels.parquet")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because later documents hold them too."""
    docs = _documents(spark, folder, "doc_id", "text").withColumn("text", text_or_empty("text"))
    n_lines = F.size(F.split("text", "\n"))
    kept = line_dedup.kept_lines(F.col("text"), F.col("keep"))
    rows = line_dedup.with_keep_bitmap(docs).select("doc_id", n_lines.cast("long").alias("n_lines"), kept.alias("kept"))
    return rows.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                       F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
