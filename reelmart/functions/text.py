"""Text normal forms computed in Arrow batches (pandas UDF), not row by row."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def fold_tag(text: str | None) -> str | None:
    """NFKC form, full Unicode case folding, runs of white space as one space, trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACES.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def folded_tag(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_tag` over one Arrow batch."""
    return texts.map(fold_tag, na_action="ignore")
