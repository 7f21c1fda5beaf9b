"""A word index over the catalog's titles and descriptions, in all their languages."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TEXT_PATHS = ("$.title", "$.description", "$.attributes.title", "$.attributes.description")
TERM = r"[\p{L}\p{M}\p{N}]+"


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """NFKC and full case folding, which Spark has no functions for."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t).casefold())


def _strings(v: Column, path: str) -> Column:
    """The string at ``path``, or all strings of the object there (one per language)."""
    value = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(value)
    inside = F.map_values(F.when(kind.startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>")))
    texts = F.transform(F.filter(inside, lambda x: F.schema_of_variant(x) == "STRING"), lambda x: F.try_variant_get(x, "$", "string"))
    return F.coalesce(F.when(kind == "STRING", F.array(F.try_variant_get(value, "$", "string"))), texts, F.array().cast("array<string>"))


def term_index(records: DataFrame) -> DataFrame:
    """``term, record_id, occurrences, records, weight`` from ``record_id, v`` rows, one per record.

    ``records`` counts the records with the term. ``weight`` is higher for terms that are frequent in the
    record and rare elsewhere; a term that every record has weighs 0.
    """
    # Terms are never joined across strings, since a line break is no part of a term.
    text = F.array_join(F.concat(*[_strings(F.col("v"), p) for p in TEXT_PATHS]), "\n")
    terms = records.select("record_id", folded(text).alias("text")).select(
        "record_id", F.explode(F.regexp_extract_all("text", F.lit(TERM), 0)).alias("term"))
    found = terms.groupBy("term", "record_id").agg(F.count("*").alias("occurrences"))
    holders = found.groupBy("term").agg(F.count("*").alias("records"))
    size = found.agg(F.count_distinct("record_id").alias("size"))
    return found.join(holders, "term").crossJoin(F.broadcast(size)).select(
        "term", "record_id", "occurrences", "records", (F.col("occurrences") * F.log(F.col("size") / F.col("records"))).alias("weight"))
