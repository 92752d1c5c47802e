"""Raw feeds -> the trusted zone.

Both feeds are renamed and projected onto the 23 trusted text columns, cleared of the zero
date, trimmed and stacked. Every step is a projection, so the whole stage is one scan per feed
with no shuffle; the write is a map-only stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casetrail.operators.clean import nullify_sentinels, trim_text
from casetrail.operators.conform import conform_schema, rename_columns, union_by_name
from casetrail.operators.places import restore_codes
from casetrail.session import new_work_dir
from casetrail.sinks.files import write_csv
from casetrail.sources.files import read_csv_parts
from casetrail.sources.tables import load_table
from casetrail.spec import API_RENAMES, TRUSTED_COLUMNS, ZERO_DATE

log = logging.getLogger(__name__)


def conform_api_feed(api: DataFrame) -> DataFrame:
    """API feed renamed and projected on the trusted columns (text)."""
    return conform_schema(rename_columns(api, API_RENAMES), TRUSTED_COLUMNS, label="api")


def conform_db_feed(db: DataFrame) -> DataFrame:
    """Database feed projected on the trusted columns, typed values turned to text.

    Integers become decimal text and doubles a double's text (34.0); text is left as it is.
    Casting before the union keeps ANSI type widening from turning text into numbers.
    """
    return conform_schema(db, TRUSTED_COLUMNS, label="db")


def stack_conformed(api: DataFrame, db: DataFrame) -> DataFrame:
    """Both conformed feeds, API first, before sentinel clearing and trimming."""
    return union_by_name(conform_api_feed(api), conform_db_feed(db))


def clean_trusted(df: DataFrame) -> DataFrame:
    """Zero date -> NULL, then trim and empty -> NULL: the values the trusted CSV holds."""
    return trim_text(nullify_sentinels(df, ZERO_DATE))


def trusted_cases(api: DataFrame, db: DataFrame) -> DataFrame:
    """The trusted rows, computed without going through files."""
    return clean_trusted(stack_conformed(api, db))


def trusted_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_cases(load_table(spark, tables_dir, "api_case_rows"),
                         load_table(spark, tables_dir, "db_case_rows"))


def write_trusted_zone(df: DataFrame, path: str) -> None:
    write_csv(df.select(*TRUSTED_COLUMNS), path)


def read_trusted_zone(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_parts(spark, path, TRUSTED_COLUMNS)


def build_trusted(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Conform, clean and stack both feeds, replace the trusted zone and return it as read back."""
    zone = zone or f"{new_work_dir(spark, 'trusted')}/casos"
    write_trusted_zone(trusted_from_tables(spark, tables_dir), zone)
    return read_trusted_zone(spark, zone)


def restore_trusted_codes(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Write the trusted zone with the place codes that the API feed lacks, found from the written names."""
    zone = zone or f"{new_work_dir(spark, 'trusted')}/casos"
    filled = restore_codes(trusted_from_tables(spark, tables_dir), load_table(spark, tables_dir, "divipola"))
    codes, seen = ["codigo_divipola_departamento", "codigo_divipola_municipio"], Observation()
    write_trusted_zone(filled.observe(seen, F.count_if(F.col(codes[0]).isNull() | F.col(codes[1]).isNull()).alias("n")), zone)
    log.info("restore_trusted_codes: %d rows still lack a code", seen.get["n"])
    return filled.select("id_de_caso", "nombre_departamento", "nombre_municipio", *codes, "completado")
