"""Canonical JSON text of a record, for ids of records that carry no id key.

Two forms are produced from the record's own text, with object keys sorted at every level and
numbers kept exactly as written:

* the digest form: compact, strings escaped only where JSON requires (quote, backslash, control
  characters); its SHA-256 is the fallback record id, so equal JSON values get equal ids;
* the legacy form: ``", "`` and ``": "`` separators and non-ASCII escaped as ``\\uXXXX``, whose
  first 64 characters were the older truncated fallback id.

These run in Arrow-batched pandas UDFs and receive null for every record that has an id key, so
only id-less records cross into Python.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEGACY_ID_LENGTH = 64


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _load(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def _dump(value, compact: bool) -> str:
    item_sep, key_sep = (",", ":") if compact else (", ", ": ")
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=not compact)
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    if isinstance(value, list):
        return "[" + item_sep.join(_dump(x, compact) for x in value) + "]"
    keys = sorted(value)
    return "{" + item_sep.join(
        json.dumps(k, ensure_ascii=not compact) + key_sep + _dump(value[k], compact) for k in keys
    ) + "}"


def canonical_text(text: str, compact: bool = True) -> str:
    return _dump(_load(text), compact)


def content_digest(text: str) -> str:
    return hashlib.sha256(canonical_text(text, True).encode("utf-8", "surrogatepass")).hexdigest()


def legacy_id(text: str) -> str:
    return canonical_text(text, False)[:LEGACY_ID_LENGTH].encode("utf-8", "replace").decode("utf-8")


def _apply(fn, texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else fn(t))


@F.pandas_udf(T.StringType())
def content_digest_udf(texts: pd.Series) -> pd.Series:
    return _apply(content_digest, texts)


@F.pandas_udf(T.StringType())
def legacy_id_udf(texts: pd.Series) -> pd.Series:
    return _apply(legacy_id, texts)
