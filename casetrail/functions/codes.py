"""Identifier and code rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetrail.functions.text import trim_controls


def pad_code(c: Column, width: int) -> Column:
    """Digit code zero-padded on the left to ``width``; longer codes are kept; non-digit text is NULL."""
    t = trim_controls(c.cast("string"))
    return F.when(t.rlike(r"^\d+\z"), F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t))


def case_id_from_text(c: Column) -> Column:
    """Case id as bigint when the trimmed text is 1 to 18 digits, else NULL."""
    t = trim_controls(c.cast("string"))
    return F.when(t.rlike(r"^\d{1,18}\z"), t.try_cast("long"))
