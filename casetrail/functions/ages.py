"""Age rules.

The reports read an age with a lenient integer cast: the exact text "0" means unknown, a
fraction is truncated toward zero, and anything that is not a plain decimal number is NULL.
A plain ``cast('int')`` would throw under ANSI mode and ``try_cast`` rejects fractions, so the
rule is spelled out with a regular expression and ``try_cast`` of the integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional sign, then digits with an optional fraction, or a bare fraction ('.', '.5', '5.')
_HAS_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d*)\s*\z"
_WHITESPACE = " \t\n\x0b\f\r"


def lenient_int(c: Column) -> Column:
    """Integer part of decimal text, truncated toward zero; NULL when unparsable or out of 32-bit range.

    One pattern check, then plain string functions: the text before the first '.' is the
    signed integer part; an empty part (".5", "-.") is zero.
    """
    text = c.cast("string")
    whole = F.substring_index(F.btrim(text, F.lit(_WHITESPACE)), ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(text.rlike(_HAS_NUMBER), value)


def null_if_placeholder(c: Column, placeholder: str = "0") -> Column:
    """NULL when the text equals the placeholder exactly."""
    return F.nullif(c.cast("string"), F.lit(placeholder))


def report_age(c: Column) -> Column:
    """The age the reports use: exact "0" is unknown, otherwise the lenient integer."""
    return lenient_int(null_if_placeholder(c))


def age_in_years(age: Column, unit_code: Column) -> Column:
    """Age in whole years from an age and its unit code (1 years, 2 months, 3 days); NULL for other units.

    ``unit_code`` is the parsed integer code (``lenient_int`` of the unit text); pass columns
    computed in an earlier projection so each is evaluated once per row.
    """
    return (F.when(unit_code == 1, age)
            .when(unit_code == 2, F.floor(age / F.lit(12)).cast("int"))
            .when((unit_code == 3) & age.isNotNull(), F.lit(0)))


def age_band(age_years: Column, width: int = 10, top: int = 90) -> Column:
    """Lower bound of the age band; every age at or above ``top`` is in the top band; NULL for negatives."""
    banded = (F.floor(age_years / F.lit(width)) * F.lit(width)).cast("int")
    return F.when(age_years >= 0, F.least(banded, F.lit(top)))
