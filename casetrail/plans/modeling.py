"""Named jobs for record linkage, risk scoring, curve clustering, forecasts and nowcasts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from casetrail.operators import linkage, models
from casetrail.operators.standardize import case_ids
from casetrail.plans.analytics import notified, standardized
from casetrail.session import new_work_dir
from casetrail.sinks.files import write_parquet
from casetrail.sources.tables import load_table


def _risk_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that the death-risk model uses, stored, so that fitting and scoring work them out once."""
    path = f"{new_work_dir(spark, 'risk_cases')}/casos"
    write_parquet(standardized(spark, tables_dir).select("id_de_caso", "edad_anios", "estado", "sexo", models.DEPT, "tipo_contagio"), path)
    return spark.read.parquet(path)


def link_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids grouped by shared personal and date details, closed transitively."""
    api, db = load_table(spark, tables_dir, "api_case_rows"), load_table(spark, tables_dir, "db_case_rows")
    return linkage.link_case_records(case_ids(api, db), api, db)


def death_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the death-risk model on non-held-out cases, store it, reload it and score the held-out cases."""
    cases = _risk_cases(spark, tables_dir)
    model_path = model_path or f"{new_work_dir(spark, 'models')}/riesgo_muerte"
    models.fit_death_risk(cases).write().overwrite().save(model_path)
    return models.score_death_risk(PipelineModel.load(model_path), cases)


def cluster_department_curves(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Departments grouped by the shape of their normalized weekly curves."""
    return models.cluster_curves(notified(spark, tables_dir), k)


def forecast_daily_cases(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Fourteen-day daily case forecasts per department."""
    return models.forecast_daily(notified(spark, tables_dir), horizon)


def nowcast_recent_cases(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Eventual counts of the last 28 notification days as known at ``as_of`` (default: latest publication)."""
    return models.nowcast(notified(spark, tables_dir), as_of)


def death_risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cases with a higher death-risk score do die as often as it says, in ten groups of held-out cases."""
    cases = _risk_cases(spark, tables_dir)
    return models.calibration(models.score_death_risk(models.fit_death_risk(cases), cases, "label"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the fourteen-day forecast would have been off every four weeks of the past."""
    return models.backtest_forecast(notified(spark, tables_dir))
