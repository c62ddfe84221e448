"""Text keys for name search and duplicate candidates.

The normal form is Unicode NFKC, then full case folding, then every run of white
space collapsed to one space and the ends trimmed.  Spark has no NFKC or full case
folding built in, so this is an Arrow-batched pandas UDF over plain Python string
methods; it is the only Python in the hot path of the name reports.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(s: str | None) -> str | None:
    """Normal form of one text (``None`` stays ``None``)."""
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normal_form_udf(s: pd.Series) -> pd.Series:
    return s.map(normalize_text, na_action="ignore")


def normal_form(c: str | Column) -> Column:
    """Column of normal forms; NULL stays NULL."""
    return _normal_form_udf(F.col(c) if isinstance(c, str) else c)
