"""Text normalisation that Spark has no built-in for (Unicode NFC)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlens.session import ship_with_tasks

ship_with_tasks(__name__)

# Unicode white space, as Java's \s under UNICODE_CHARACTER_CLASS: used to split words.
WHITESPACE_RUN = r"(?U)\s+"


def _tidy(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).lower().strip()


@F.pandas_udf(StringType())
def tidy_line(lines: pd.Series) -> pd.Series:
    """NFC-normalise, lower-case by Unicode rules, strip surrounding white space."""
    return lines.map(_tidy)
