"""Words and lines of a text as Spark columns, and the same word rule for Arrow batches.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def lower_ascii(text: str) -> str:
    """Lower-case A to Z only, so offsets and other scripts stay as they are."""
    return text.lower() if text.isascii() else text.translate(_LOWER_ASCII)
