"""Column -> Column rules used by the operators. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never depend on the session's ANSI setting."""

from casetrail.functions.ages import age_band, age_in_years, lenient_int, null_if_placeholder, report_age
from casetrail.functions.codes import case_id_from_text, pad_code
from casetrail.functions.dates import parse_case_date, parse_iso_date
from casetrail.functions.text import canonical_status, clean_text, trim_controls

__all__ = [
    "age_band", "age_in_years", "lenient_int", "null_if_placeholder", "report_age",
    "case_id_from_text", "pad_code", "parse_case_date", "parse_iso_date",
    "canonical_status", "clean_text", "trim_controls",
]
