"""Text keys used to compare titles and statuses across spellings."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def title_key_of(text: str | None) -> str | None:
    """NFKC, full case folding, white-space runs as one space, trimmed; None when empty."""
    if text is None:
        return None
    key = _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", text).casefold()).strip()
    return key or None


@F.pandas_udf(T.StringType())
def title_key_udf(texts: pd.Series) -> pd.Series:
    return texts.map(title_key_of)


def title_key(title: Column) -> Column:
    """Normalized title used to match the same work listed under different spellings.

    Spark has no Unicode normalization or full case folding function, so this is a small
    Arrow-batched helper; titles that are null skip it.
    """
    return title_key_udf(title)


def canonical_status(status: Column) -> Column:
    """Status with leading and trailing Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+$", ""))
