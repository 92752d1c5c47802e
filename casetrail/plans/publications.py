"""Jobs whose results are made for the public."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.operators import bulletins, disclosure, epi, register_history
from casetrail.plans.analytics import standardized
from casetrail.plans.refined import FUSED_COLUMNS, valid_case_rows
from casetrail.plans.trusted import clean_trusted, conform_db_feed
from casetrail.session import new_work_dir
from casetrail.sinks.catalog import ensure_database, point_table, publish_tables
from casetrail.sinks.files import write_parquet
from casetrail.sinks.versions import add_version, current_version, every_version, read_version, write_version
from casetrail.sources.tables import load_table
from casetrail.spec import REPORT_COLUMNS

log = logging.getLogger(__name__)


def publish_anonymous_case_list(spark: SparkSession, tables_dir: str, k: int = 5, folder: str | None = None) -> DataFrame:
    """Store the case list as open data: nobody shares month, age band, sex and place with fewer than ``k - 1`` others."""
    folder = folder or new_work_dir(spark, "open_data")
    write_parquet(disclosure.anonymous_counts(standardized(spark, tables_dir), k), f"{folder}/_conteos")
    counts = spark.read.parquet(f"{folder}/_conteos")
    withheld = counts.agg(F.coalesce(F.sum(F.when(F.col("retenido"), F.col("n"))), F.lit(0)).alias("casos_retenidos"))
    write_parquet(withheld, f"{folder}/retenidos")
    log.info("publish_anonymous_case_list: %d cases withheld", spark.read.parquet(f"{folder}/retenidos").first()[0])
    write_parquet(disclosure.list_cases(counts.where(~F.col("retenido"))), f"{folder}/casos")
    return spark.read.parquet(f"{folder}/casos")


def fetch_run_bulletin(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish a bulletin for each fetch run that has none yet, going on from the stored register.

    The register and the bulletins are one version of the stored state, so a run that stops midway
    leaves both as they were.
    """
    path = path or f"{new_work_dir(spark, 'bulletins')}/boletines"
    last = current_version(spark, path)
    register, published = (spark.read.parquet(f"{last}/{name}") if last else spark.createDataFrame([], schema)
                           for name, schema in (("registro", bulletins.REGISTER), ("boletines", bulletins.BULLETIN)))
    register, published = bulletins.next_bulletins(load_table(spark, tables_dir, "api_case_json"), register, published)

    def write(folder: str) -> None:
        write_parquet(register, f"{folder}/registro")
        write_parquet(published, f"{folder}/boletines")
    return spark.read.parquet(f"{add_version(spark, path, write)}/boletines")


def publish_case_cube(spark: SparkSession, tables_dir: str, database: str = "casos_covid_cubo", root: str | None = None) -> DataFrame:
    """Publish the table ``cubo_casos``, from which dashboards read any breakdown of the cases and its subtotals."""
    root = root or new_work_dir(spark, "cube")
    write_parquet(epi.case_cube(standardized(spark, tables_dir)), f"{root}/cubo_casos")
    publish_tables(spark, database, {"cubo_casos": f"{root}/cubo_casos"}, location=f"{root}/warehouse/{database}.db")
    return spark.table(f"`{database}`.cubo_casos")


# --- releases -----------------------------------------------------------------------------

def show_releases(spark: SparkSession, path: str, database: str) -> None:
    """Let the three report tables show the current one of the releases stored at ``path``.

    They are views of one table, ``lanzamientos``, which changes in a single step, so readers never
    see reports of different releases.
    """
    ensure_database(spark, database, f"{path}/warehouse")
    point_table(spark, f"`{database}`.lanzamientos", current_version(spark, path))
    for name, columns in REPORT_COLUMNS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT {', '.join(columns)} FROM `{database}`.lanzamientos WHERE vigente")


def choose_release(spark: SparkSession, path: str, database: str, batch_id: int) -> None:
    """Make an earlier or later release the current one."""
    releases = read_version(spark, path)
    if releases is None or releases.where(F.col("batch_id") == batch_id).isEmpty():
        raise ValueError(f"there is no release {batch_id}")
    chosen = releases.withColumn("vigente", F.col("batch_id") == batch_id)
    write_version(spark, path, lambda folder: write_parquet(chosen, folder))
    show_releases(spark, path, database)


def release_reports_by_run(spark: SparkSession, tables_dir: str, database: str = "casos_covid_lanzamientos", path: str | None = None) -> DataFrame:
    """Release the department reports as they were after each fetch run; the newest run's become current.

    Runs that are released already are left as they are, even if the database rows have changed since.
    """
    path = path or f"{new_work_dir(spark, 'releases')}/lanzamientos"
    payloads, released = load_table(spark, tables_dir, "api_case_json"), read_version(spark, path)
    runs = payloads.select("batch_id").distinct()
    if released is not None:
        runs = runs.join(released.select("batch_id").distinct(), "batch_id", "left_anti")
    newest = runs.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        records = clean_trusted(register_history.register_records(payloads).withColumnRenamed("departamento_nom", "nombre_departamento"))
        db = valid_case_rows(clean_trusted(conform_db_feed(load_table(spark, tables_dir, "db_case_rows"))))
        reports = register_history.reports_by_run(records, db, payloads.select("batch_id")).join(F.broadcast(runs), "batch_id")
        if released is not None:
            reports = released.drop("vigente").unionByName(reports)
        releases = reports.withColumn("vigente", F.col("batch_id") == newest)
        write_version(spark, path, lambda folder: write_parquet(releases, folder))
    show_releases(spark, path, database)
    return read_version(spark, path).select("batch_id", *FUSED_COLUMNS)


def audit_register_changes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Log each field that a fetch run changed, with its old and new value; runs in the log already add nothing."""
    path = path or f"{new_work_dir(spark, 'register')}/cambios"
    last = current_version(spark, path)
    register = spark.read.parquet(f"{last}/registro") if last else spark.createDataFrame([], register_history.REGISTER)
    payloads = load_table(spark, tables_dir, "api_case_json")
    logged = register.agg(F.max("batch_id")).first()[0]
    new = payloads if logged is None else payloads.where(F.col("batch_id") > logged)
    if last is None or not new.isEmpty():
        current, changes = register_history.audit_runs(new, register)

        def write(folder: str) -> None:
            write_parquet(current, f"{folder}/registro")
            write_parquet(changes, f"{folder}/cambios")
        add_version(spark, path, write)
    return spark.read.schema(register_history.CHANGES).parquet(*[f"{v}/cambios" for v in every_version(spark, path)])
