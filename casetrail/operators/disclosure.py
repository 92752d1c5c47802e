"""Case lists that can be published without singling anybody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions import age_band

LIST_COLUMNS = ["mes", "banda", "sexo", "codigo_departamento", "codigo_municipio", "estado"]
_TRAITS = LIST_COLUMNS[:5]
STEP = 10_000


def anonymous_counts(cases: DataFrame, k: int = 5) -> DataFrame:
    """How many cases are alike in all published columns, with places hidden until ``k`` share the first five.

    First the municipality is hidden, then the department. Cases that are still too few are marked
    as withheld. All of it is decided on counts, never on single cases.
    """
    counts = (cases.withColumn("banda", age_band(F.col("edad_anios"))).withColumn("mes", F.trunc("fecha_notificacion", "month").cast("date"))
              .groupBy(*LIST_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    few = lambda: F.sum("n").over(Window.partitionBy(*_TRAITS)) < k
    for hidden, given in (("codigo_municipio", F.lit(True)), ("codigo_departamento", F.col("codigo_municipio").isNull())):
        counts = counts.withColumn("_few", few()).withColumn(hidden, F.when(~(F.col("_few") & given), F.col(hidden)))
    return counts.withColumn("retenido", few()).drop("_few")


def list_cases(counts: DataFrame) -> DataFrame:
    """One row per counted case, in an order that has nothing to do with the cases' own."""
    parts = F.explode(F.expr(f"sequence(0L, (n - 1) div {STEP})")).alias("parte")
    return (counts.select(*LIST_COLUMNS, "n", parts)
            .select(*LIST_COLUMNS, F.explode(F.expr(f"sequence(1L, least({STEP}, n - parte * {STEP}))")).alias("_")).drop("_"))
