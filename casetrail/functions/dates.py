"""Date parsing for the feeds' mixed encodings.

The feeds write dates as 'YYYY-MM-DD HH:MM:SS', as 'D/M/YYYY H:MM:SS' or as epoch milliseconds.
Each form is recognised by a pattern first, so no parse ever raises, whatever the ANSI setting.
The pattern of the first form leaves out impossible months, days and times: the feeds write "no
date" as a zero date, and a parser that fails costs far more than one that succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetrail.functions.text import trim_controls

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}\z"
EPOCH_PATTERN = r"^\d+\z"
_MS_PER_DAY = 86_400_000
_POSSIBLE_ISO = (r"^(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01]) "
                 r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")


def iso_day(t: Column) -> Column:
    """DATE of trimmed 'YYYY-MM-DD HH:MM:SS' text, else NULL."""
    return F.when(t.rlike(_POSSIBLE_ISO), t.try_cast("date"))


def parse_iso_date(c: Column) -> Column:
    """DATE of 'YYYY-MM-DD HH:MM:SS' text, else NULL."""
    return iso_day(trim_controls(c))


def parse_case_date(c: Column) -> Column:
    """DATE from any of the three encodings (epoch milliseconds read as UTC); anything else NULL.

    The first form is by far the most frequent, so it is looked for before anything is trimmed.
    """
    text = c.cast("string")
    t = trim_controls(text)
    epoch_day = F.floor(t.try_cast("long") / F.lit(_MS_PER_DAY))
    return (
        F.when(text.rlike(_POSSIBLE_ISO), text.try_cast("date"))
        .when(F.length(t) <= 15, F.when(t.rlike(r"^\d+\z"), F.date_from_unix_date(epoch_day.cast("int"))))
        .when(t.rlike(DMY_PATTERN), F.try_to_date(t, "d/M/yyyy H:mm:ss"))
        .otherwise(iso_day(t))
    )
