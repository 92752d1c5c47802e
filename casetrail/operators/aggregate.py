"""Per-key report aggregates.

The three published reports share one grouping key, so they are computed in a single
``groupBy().agg()``: one scan, one partial aggregation per task and one shuffle of at most
one row per key and task. Hot keys cost nothing extra because rows are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions import report_age
from casetrail.spec import DEATH, DEPARTMENT_NAME, RECOVERY


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(column).alias(name))


def count_values_by(df: DataFrame, keys: list[str], column: str, names_by_value: dict[str, str]) -> DataFrame:
    return df.groupBy(*keys).agg(*_value_counts(column, names_by_value))


def _value_counts(column: str, names_by_value: dict[str, str]) -> list[Column]:
    return [F.count_if(F.col(column) == F.lit(v)).alias(n) for v, n in names_by_value.items()]


def department_report_columns(age_column: str = "edad", status_column: str = "estado") -> list[Column]:
    """The aggregate expressions of the three reports, for rows that already passed the id rules."""
    return [
        F.count(F.lit(1)).alias("total_casos"),
        F.avg(report_age(F.col(age_column))).alias("edad_promedio"),
        *_value_counts(status_column, {DEATH: "total_fallecidos", RECOVERY: "total_recuperados"}),
    ]


def department_report(valid_rows: DataFrame, key: str = DEPARTMENT_NAME) -> DataFrame:
    """Fused report: total_casos, edad_promedio, total_fallecidos, total_recuperados per key."""
    return valid_rows.groupBy(key).agg(*department_report_columns())
