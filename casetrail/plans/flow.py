"""The whole report flow: sources -> raw -> trusted -> refined -> published tables.

Stages run in order and each replaces only its own outputs, so a flow stopped at any point
can simply be run again. A failing stage stops the flow and is named in the error; report
tables are only touched by the last stage, so they never hold partial results.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.plans.landing import land_api_extract, read_jdbc_table
from casetrail.plans.refined import DEFAULT_DATABASE, FUSED_COLUMNS, refined_report, write_refined
from casetrail.plans.trusted import read_trusted_zone, trusted_cases, write_trusted_zone
from casetrail.session import new_work_dir
from casetrail.sinks.catalog import ensure_database, publish_tables
from casetrail.sinks.files import land_csv, land_json
from casetrail.sources.api import archive_batches
from casetrail.sources.files import read_csv, read_json, text_schema
from casetrail.sources.tables import load_table, table_path
from casetrail.spec import REPORT_COLUMNS, TRUSTED_COLUMNS

log = logging.getLogger(__name__)

STAGES = ["raw", "trusted", "refined", "publish"]


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: BaseException):
        self.stage = stage
        super().__init__(f"stage {stage} failed: {cause}")


def land_sources(api: DataFrame, db: DataFrame, raw_dir: str) -> None:
    """Raw zone: the API records as CSV (API names, header) and the database rows as JSON Lines."""
    land_csv(api, f"{raw_dir}/api_csv")
    land_json(db, f"{raw_dir}/db_json")


def trusted_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Text schemas spare a pass over the files, and numbers keep the text they were landed with."""
    return trusted_cases(read_csv(spark, f"{raw_dir}/api_csv", multi_line=True),
                         read_json(spark, f"{raw_dir}/db_json", text_schema(TRUSTED_COLUMNS)))


def read_published(spark: SparkSession, database: str) -> DataFrame:
    """The three published reports joined on department (NULL is a department of its own)."""
    names = list(REPORT_COLUMNS)
    a, b, c = (spark.table(f"`{database}`.`{t}`") for t in names)
    key = "nombre_departamento"
    j = (a.join(b, a[key].eqNullSafe(b[key]), "full")
         .select(F.coalesce(a[key], b[key]).alias(key), "total_casos", "edad_promedio"))
    j = (j.join(c, j[key].eqNullSafe(c[key]), "full")
         .select(F.coalesce(j[key], c[key]).alias(key), "total_casos", "edad_promedio", "total_fallecidos",
                 "total_recuperados"))
    return j.select(*FUSED_COLUMNS)


def run_stages(spark: SparkSession, land: Callable[[str], None], root: str, database: str = DEFAULT_DATABASE,
               mode: str = "overwrite", stop_after: str | None = None,
               on_stage: Callable[[str], None] | None = None) -> DataFrame | None:
    """Run the stages in order, the first by ``land(raw_dir)``; ``stop_after`` ends the run after the named stage.

    ``on_stage`` is called after each completed stage (for progress reporting). Returns the
    published reports, or None when the run was stopped before publishing.
    """
    raw, zone, refined = f"{root}/raw", f"{root}/trusted/casos", f"{root}/refined"
    steps: list[tuple[str, Callable[[], object]]] = [
        ("raw", lambda: land(raw)),
        ("trusted", lambda: write_trusted_zone(trusted_from_raw(spark, raw), zone)),
        ("refined", lambda: write_refined(refined_report(read_trusted_zone(spark, zone)), refined)),
        ("publish", lambda: publish_tables(spark, database, {t: f"{refined}/{t}" for t in REPORT_COLUMNS},
                                           mode=mode, location=f"{root}/warehouse/{database}.db")),
    ]
    for stage, step in steps:
        try:
            step()
        except Exception as exc:
            raise StageFailed(stage, exc) from exc
        log.info("stage %s done", stage)
        if on_stage:
            on_stage(stage)
        if stop_after == stage:
            return None
    return read_published(spark, database)


def run_flow(spark: SparkSession, api: DataFrame, db: DataFrame, root: str, database: str = DEFAULT_DATABASE,
             **options) -> DataFrame | None:
    """The stages over two feeds that are already tables; ``options`` as in ``run_stages``."""
    return run_stages(spark, lambda raw: land_sources(api, db, raw), root, database, **options)


def report_from_sources(spark: SparkSession, root: str, database: str, register: dict, table: dict, **options) -> DataFrame | None:
    """The stages from the live sources, each read to its end.

    ``register`` holds the settings of the open-data API (``url``, ``page_size``, ``app_token``,
    ``username``, ``password`` and others of ``sources.api``), ``table`` those of the database
    (``url``, ``table``, ``column``, ``num_ranges``, ``properties`` with the login). Credentials come
    from the caller and are not stored. If a source fails, the published tables stay as they were.
    """
    def land(raw: str) -> None:
        land_api_extract(spark, raw, **{"limit": None, **register})
        land_json(read_jdbc_table(spark, **table), f"{raw}/db_json")
    return run_stages(spark, land, root, database, **options)


def analyze_trusted_zone(spark: SparkSession, zone: str, refined: str, database: str = DEFAULT_DATABASE,
                         location: str | None = None) -> DataFrame:
    """Renew the reports from a stored trusted zone alone; returns them joined on department.

    A missing zone, or a part with other columns, fails before any report is touched.
    """
    write_refined(refined_report(read_trusted_zone(spark, zone)), refined)
    publish_tables(spark, database, {t: f"{refined}/{t}" for t in REPORT_COLUMNS}, location=location)
    return read_published(spark, database)


def report_from_live_sources(spark: SparkSession, tables_dir: str, database: str = "casos_covid_fuentes", page_size: int = 1000,
                             root: str | None = None) -> DataFrame:
    """The flow over the whole register, its fetch log ``api_case_json`` served in pages in place of the API.

    ``db_case_rows`` takes the place of the database table.
    """
    root = root or new_work_dir(spark, "case_reports")
    log_table = load_table(spark, tables_dir, "api_case_json")

    def land(raw: str) -> None:
        land_api_extract(spark, raw, None, page_size, kind="archive", path=table_path(tables_dir, "api_case_json"),
                         batches=archive_batches(log_table))
        land_json(load_table(spark, tables_dir, "db_case_rows"), f"{raw}/db_json")
    return run_stages(spark, land, root, database)


def run_case_reports(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE,
                     root: str | None = None) -> DataFrame:
    """Entry point over a folder of source tables standing for the API feed and the database table."""
    root = root or new_work_dir(spark, "case_reports")
    result = run_flow(spark, load_table(spark, tables_dir, "api_case_rows"),
                      load_table(spark, tables_dir, "db_case_rows"), root, database)
    return result


def rerun_after_failure(spark: SparkSession, tables_dir: str, database: str = "casos_covid_rerun",
                        root: str | None = None, stopped_at: str = "refined") -> DataFrame:
    """A run stopped after ``stopped_at``, then a complete run in the same place."""
    root = root or new_work_dir(spark, "case_reports")
    api, db = load_table(spark, tables_dir, "api_case_rows"), load_table(spark, tables_dir, "db_case_rows")
    run_flow(spark, api, db, root, database, stop_after=stopped_at)
    return run_flow(spark, api, db, root, database)


def publish_report_tables(spark: SparkSession, tables_dir: str, database: str = "casos_covid_publicados",
                          mode: str = "overwrite", root: str | None = None) -> DataFrame:
    """Write the refined folders and publish them as catalog tables; returns rows per table."""
    root = root or new_work_dir(spark, "case_reports")
    api, db = load_table(spark, tables_dir, "api_case_rows"), load_table(spark, tables_dir, "db_case_rows")
    refined = f"{root}/refined"
    write_refined(refined_report(trusted_cases(api, db)), refined)
    ensure_database(spark, database, f"{root}/warehouse/{database}.db")
    return publish_tables(spark, database, {t: f"{refined}/{t}" for t in REPORT_COLUMNS}, mode=mode,
                          location=f"{root}/warehouse/{database}.db")
