"""Row and value cleaning before the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions import clean_text
from casetrail.spec import CASE_ID, ZERO_DATE


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_sentinels(df: DataFrame, values: list[str] | str = ZERO_DATE,
                      subset: list[str] | None = None) -> DataFrame:
    """Turn text equal to one of ``values`` (whole value only) into NULL in the text columns."""
    values = [values] if isinstance(values, str) else list(values)
    targets = set(subset if subset is not None else text_columns(df))
    return df.select(*[
        F.when(F.col(c).isin(values), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def trim_text(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Trim U+0000-U+0020 at both ends and turn empty text into NULL, as a CSV round trip does."""
    targets = set(subset if subset is not None else text_columns(df))
    return df.select(*[clean_text(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns])


def drop_null_keys(df: DataFrame, key: str = CASE_ID) -> DataFrame:
    """Drop rows whose key is NULL."""
    return df.where(F.col(key).isNotNull())


def drop_repeated_headers(df: DataFrame, key: str = CASE_ID) -> DataFrame:
    """Drop header lines that came from concatenated files: rows whose key is its own column name."""
    return df.where(~F.col(key).cast("string").eqNullSafe(F.lit(key)))


def drop_invalid_case_ids(df: DataFrame, key: str = CASE_ID) -> DataFrame:
    """Both id rules, as the reports apply them."""
    return drop_repeated_headers(drop_null_keys(df, key), key)


def is_header_row(df: DataFrame) -> F.Column:
    """True when every value of the row equals its column name."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & F.col(c).eqNullSafe(F.lit(c))
    return cond
