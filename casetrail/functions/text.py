"""Text clean-up rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetrail.spec import CANONICAL_STATES

# Characters U+0000..U+0020, the ones a CSV round trip strips from both ends of a value.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_controls(c: Column) -> Column:
    """Remove leading and trailing characters U+0000-U+0020 (a plain trim, no regular expression).

    Most texts have nothing to trim. Their first and last byte tell that, and only the others are searched for the characters.
    """
    t = c.cast("string")
    return F.when((t >= "!") & (F.substring(t.cast("binary"), -1, 1) >= F.lit(b"!")), t).otherwise(F.btrim(t, F.lit(CONTROL_CHARS)))


def clean_text(c: Column) -> Column:
    """Trimmed text, with empty text turned into NULL (what the trusted CSV gives back)."""
    return F.nullif(trim_controls(c), F.lit(""))


def canonical_status(c: Column, states: list[str] = CANONICAL_STATES) -> Column:
    """Match a status ignoring case and outer spaces to its canonical spelling, else NULL.

    Most are spelled that way already, and changing the case of a text costs more than comparing it.
    """
    lookup = F.create_map(*[F.lit(x) for s in states for x in (s.lower(), s)])
    return F.when(c.isin(states), c).otherwise(F.try_element_at(lookup, F.lower(trim_controls(c))))
