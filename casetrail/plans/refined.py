"""Trusted zone -> three refined reports and their catalog tables.

The three reports are projections of one fused aggregate, so the trusted zone is read once:
the fused rows (one per department name) are written first and the three report folders are
projected from that small folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.functions import report_age
from casetrail.operators.aggregate import department_report
from casetrail.operators.clean import drop_invalid_case_ids
from casetrail.plans.trusted import read_trusted_zone, trusted_from_tables, write_trusted_zone
from casetrail.session import new_work_dir
from casetrail.sinks.catalog import publish_tables
from casetrail.sinks.files import write_parquet
from casetrail.sources.files import read_parquet
from casetrail.spec import CASE_ID, DEATH, DEPARTMENT_NAME, RECOVERY, REPORT_COLUMNS

DEFAULT_DATABASE = "casos_covid"
FUSED_COLUMNS = ["nombre_departamento", "total_casos", "edad_promedio", "total_fallecidos",
                 "total_recuperados"]


def valid_case_rows(trusted: DataFrame) -> DataFrame:
    """Trusted rows with a case id that is not a repeated header line."""
    return drop_invalid_case_ids(trusted, CASE_ID)


def refined_report(trusted: DataFrame) -> DataFrame:
    """The fused per-department report over trusted rows."""
    return department_report(valid_case_rows(trusted), DEPARTMENT_NAME).select(*FUSED_COLUMNS)


def write_refined(report: DataFrame, refined_dir: str) -> dict[str, str]:
    """Write the fused rows once, then each report folder as a projection of them."""
    fused_path = f"{refined_dir}/_departamentos"
    write_parquet(report, fused_path)
    fused = read_parquet(report.sparkSession, fused_path)
    paths = {}
    for table, cols in REPORT_COLUMNS.items():
        paths[table] = f"{refined_dir}/{table}"
        write_parquet(fused.select(*cols), paths[table])
    return paths


def build_refined(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE,
                  root: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Trusted zone -> three refined Parquet folders -> three catalog tables; returns the fused rows."""
    root = root or new_work_dir(spark, "reports")
    zone = f"{root}/trusted/casos"
    write_trusted_zone(trusted_from_tables(spark, tables_dir), zone)
    paths = write_refined(refined_report(read_trusted_zone(spark, zone)), f"{root}/refined")
    publish_tables(spark, database, paths, mode=mode, location=f"{root}/warehouse/{database}.db")
    return read_parquet(spark, f"{root}/refined/_departamentos")


def _valid(tables_dir: str, spark: SparkSession) -> DataFrame:
    return valid_case_rows(trusted_from_tables(spark, tables_dir))


def drop_invalid_case_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(tables_dir, spark).select(CASE_ID, DEPARTMENT_NAME)


def parse_age_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(tables_dir, spark).select(
        CASE_ID, F.col("edad").alias("edad_texto"), report_age(F.col("edad")).alias("edad"))


def _single_report(spark: SparkSession, tables_dir: str, table: str, aggs: list) -> DataFrame:
    report = _valid(tables_dir, spark).groupBy(DEPARTMENT_NAME).agg(*aggs)
    path = f"{new_work_dir(spark, table)}/{table}"
    write_parquet(report, path)
    return read_parquet(spark, path)


def count_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """casos_por_departamento: valid rows per department name (repeats count)."""
    return _single_report(spark, tables_dir, "casos_por_departamento",
                          [F.count(F.lit(1)).alias("total_casos")])


def mean_age_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """edad_promedio_por_departamento: unrounded mean of the report ages, units ignored."""
    return _single_report(spark, tables_dir, "edad_promedio_por_departamento",
                          [F.avg(report_age(F.col("edad"))).alias("edad_promedio")])


def outcomes_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """estado_por_departamento: exact-match death and recovery counts from the status column."""
    return _single_report(spark, tables_dir, "estado_por_departamento", [
        F.count_if(F.col("estado") == DEATH).alias("total_fallecidos"),
        F.count_if(F.col("estado") == RECOVERY).alias("total_recuperados")])
