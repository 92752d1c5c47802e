"""Named analytic jobs over the case tables.

Each job reads only the tables it needs from ``tables_dir`` and returns a lazy DataFrame;
projections and filters reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.functions import trim_controls
from casetrail.operators import changes, epi, quality
from casetrail.operators.standardize import pick_one_per_case, standardize_cases as _standardize, typed_api_rows, typed_db_rows
from casetrail.plans.refined import valid_case_rows
from casetrail.plans.trusted import trusted_from_tables
from casetrail.sources.tables import load_table


def standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per case from both feeds (see ``operators.standardize``)."""
    return _standardize(load_table(spark, tables_dir, "api_case_rows"),
                        load_table(spark, tables_dir, "db_case_rows"),
                        load_table(spark, tables_dir, "divipola"))


def notified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, notification and publication of each case: all that counts by day and place need."""
    api, db = _feeds(spark, tables_dir)
    return _standardize(api, db, _divipola(spark, tables_dir),
                        ["id_de_caso", "codigo_departamento", "codigo_municipio", "fecha_reporte", "fecha_notificacion"])


def _divipola(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "divipola")


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables_dir, "api_case_rows"), load_table(spark, tables_dir, "db_case_rows")


# --- case curves -------------------------------------------------------------------------

def daily_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.daily_cases(notified(spark, tables_dir))


def cumulative_cases_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.cumulative_cases(notified(spark, tables_dir))


def rolling_7day_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.rolling_7day(notified(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.daily_count_anomalies(notified(spark, tables_dir))


def effective_reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.effective_reproduction(notified(spark, tables_dir))


def peak_day_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.peak_day(notified(spark, tables_dir))


def week_over_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.week_over_week(notified(spark, tables_dir))


def weekly_epi_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.weekly_epi_curve(standardized(spark, tables_dir))


def active_cases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.active_cases_by_day(standardized(spark, tables_dir))


def daily_deaths_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = standardized(spark, tables_dir)
    return (s.where((F.col("estado") == "Fallecido") & F.col("fecha_muerte").isNotNull()
                    & F.col("codigo_departamento").isNotNull())
            .groupBy("codigo_departamento", "fecha_muerte").agg(F.count(F.lit(1)).alias("muertes")))


# --- fatality, demography, places -------------------------------------------------------

def case_fatality_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.case_fatality(standardized(spark, tables_dir))


def department_fatality_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.fatality_rank(standardized(spark, tables_dir))


def age_sex_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.age_sex_pyramid(standardized(spark, tables_dir))


def deaths_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.deaths_by_age_band(standardized(spark, tables_dir))


def age_standardized_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.age_standardized_fatality(standardized(spark, tables_dir))


def transmission_mix_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.transmission_mix(standardized(spark, tables_dir))


def sex_ratio_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.sex_ratio(standardized(spark, tables_dir))


def location_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.location_status(standardized(spark, tables_dir))


def top_municipalities_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.top_municipalities(notified(spark, tables_dir))


def first_case_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.first_case_by_municipality(notified(spark, tables_dir))


def incidence_per_100k_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.incidence_by_department(notified(spark, tables_dir), _divipola(spark, tables_dir))


def incidence_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.incidence_by_municipality(notified(spark, tables_dir), _divipola(spark, tables_dir))


def impute_missing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.impute_missing_age(standardized(spark, tables_dir))


# --- intervals -----------------------------------------------------------------------------

def reporting_delay_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.reporting_delay(notified(spark, tables_dir))


def onset_to_death_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.onset_to_death(standardized(spark, tables_dir))


def recovery_time_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.recovery_time(standardized(spark, tables_dir))


# --- approximate and sampled summaries ----------------------------------------------------

def approx_distinct_cases_by_department(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    valid = valid_case_rows(trusted_from_tables(spark, tables_dir))
    return valid.groupBy("nombre_departamento").agg(
        F.approx_count_distinct("id_de_caso", rsd).alias("casos_distintos"))


def approx_median_age_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.approx_median_age(standardized(spark, tables_dir))


def approx_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.approx_delay_percentiles(notified(spark, tables_dir))


def approx_heavy_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epi.heavy_municipalities(notified(spark, tables_dir))


def sample_cases_by_department(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return epi.sample_cases(standardized(spark, tables_dir), 0.01, seed)


# --- feed audits ---------------------------------------------------------------------------

def validate_location_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.location_problems(standardized(spark, tables_dir), _divipola(spark, tables_dir))


def duplicate_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_case_ids(*_feeds(spark, tables_dir))


def conflicting_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_feed_values(*_feeds(spark, tables_dir))


def date_format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_format_census(*_feeds(spark, tables_dir))


def reconcile_feed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reconcile_feed_totals(*_feeds(spark, tables_dir))


def department_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.department_name_variants(*_feeds(spark, tables_dir), _divipola(spark, tables_dir))


def dedupe_api_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_api_rows(load_table(spark, tables_dir, "api_case_rows"))


def ethnic_group_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ethnic_group_breakdown(valid_case_rows(trusted_from_tables(spark, tables_dir)))


def imported_cases_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.imported_cases_by_country(valid_case_rows(trusted_from_tables(spark, tables_dir)))


def profile_trusted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casetrail.spec import TRUSTED_COLUMNS
    return quality.profile_columns(trusted_from_tables(spark, tables_dir), TRUSTED_COLUMNS)


# --- change feed ---------------------------------------------------------------------------

def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "case_status_updates")


def case_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.status_history(_updates(spark, tables_dir))


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.late_change_report(_updates(spark, tables_dir))


def withdrawn_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    api, db = _feeds(spark, tables_dir)
    return changes.withdrawn_cases(_updates(spark, tables_dir), db, api)


def status_as_of(spark: SparkSession, tables_dir: str, instant: str = "2021-06-30 23:59:59") -> DataFrame:
    known = changes.changes_known_by(_updates(spark, tables_dir), instant)
    return changes.upsert_case_status(standardized(spark, tables_dir), known)


def hospital_occupancy_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital and intensive-care cases per department and day, to plan beds."""
    return changes.hospital_occupancy(standardized(spark, tables_dir), _updates(spark, tables_dir))


def reporting_completeness_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete a week's count was 7, 14 and 28 days after it ended."""
    return epi.reporting_completeness(notified(spark, tables_dir))


def outcome_risk_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a case has died or recovered by each day after its notification, by age."""
    return epi.outcome_risk(standardized(spark, tables_dir))


def outbreak_episodes_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate outbreaks of each municipality, with their size, their peak and whether they are over."""
    return epi.outbreak_episodes(notified(spark, tables_dir))


def age_standardized_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidence of women and men per department, comparable between young and old populations."""
    return epi.age_standardized_incidence(standardized(spark, tables_dir), load_table(spark, tables_dir, "poblacion_edad_sexo"))


def ethnic_death_disparity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an ethnic group's cases die more often than others of the same age, sex and department."""
    api, db = _feeds(spark, tables_dir)
    code = lambda column: F.when(trim_controls(F.col(column).cast("string")).rlike(r"^[1-6]\z"), trim_controls(F.col(column).cast("string")))
    typed = (typed_api_rows(api.withColumn("grupo", code("per_etn_")), ["grupo"])
             .unionByName(typed_db_rows(db.withColumn("grupo", code("pertenencia_etnica")), ["grupo"])))
    return epi.death_disparity(pick_one_per_case(typed, ["grupo"]))


def hospital_stay_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stays in hospital and intensive care last and where patients go next, to plan beds."""
    return changes.hospital_stay_paths(_updates(spark, tables_dir))
