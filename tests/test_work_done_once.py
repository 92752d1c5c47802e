"""Steps that must not be repeated, or run as code that the JVM does not compile, on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from casetrail.functions import canonical_status, parse_case_date, parse_iso_date, trim_controls
from casetrail.operators.models import nowcast
from casetrail.operators.standardize import case_ids, standardize_cases, typed_api_rows, typed_db_rows
from casetrail.plans import analytics
from casetrail.plans.analytics import standardized
from casetrail.plans.landing import land_db_table
from casetrail.plans.modeling import death_risk_calibration, death_risk_model
from casetrail.sources.tables import load_table


def test_typing_rows_is_compiled(spark, sf0001, capsys):
    for rows in (typed_api_rows(load_table(spark, sf0001, "api_case_rows")), typed_db_rows(load_table(spark, sf0001, "db_case_rows"))):
        rows.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000  # the JVM compiles no longer method


@pytest.mark.parametrize("job", [analytics.rolling_7day_cases, analytics.cumulative_cases_by_department,
                                 analytics.reporting_delay_by_department])
def test_counts_by_day_read_no_other_columns(spark, sf0001, capsys, job):
    job(spark, sf0001).explain("formatted")
    read = [s for s in re.findall(r"ReadSchema: (.*)", capsys.readouterr().out) if "fecha_reporte_web" in s]
    assert read and not [s for s in read if re.search("edad|estado|sexo|fecha_muerte|recuperacion", s)]


@pytest.mark.parametrize("last", ["fecha_reporte", "fecha_notificacion", "edad_anios", "estado"])
def test_fewer_columns_have_the_same_values(spark, sf0001, last):
    api, db, places = (load_table(spark, sf0001, t) for t in ("api_case_rows", "db_case_rows", "divipola"))
    # made up for the test: rows of one case and publication day that differ in their other values
    rivals = api.withColumns({"departamento": F.lit("5"), "estado": F.lit("Grave"), "edad": F.lit("7"), "fecha_de_notificaci_n": F.lit("2020-04-01 00:00:00")})
    columns = ["id_de_caso", "nombre_departamento", last]
    some = standardize_cases(api.union(rivals), db, places, columns)
    whole = standardize_cases(api.union(rivals), db, places).select(*columns)
    assert some.count() == whole.count() and some.exceptAll(whole).isEmpty()


def test_impossible_dates_are_null(spark):
    day = "2020-02-29"
    texts = {f"{day} 23:59:59": day, f" {day} 00:00:00\t": day, "0000-00-00 00:00:00": None, "2021-02-29 00:00:00": None,
             "2020-13-01 00:00:00": None, "0000-01-01 00:00:00": None, f"{day} 24:00:00": None, day: None, f"{day} 00:00:00x": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_case_date(F.col("t")).cast("string"), parse_iso_date(F.col("t")).cast("string")).collect()
    assert {r[0]: r[1] for r in got} == {r[0]: r[2] for r in got} == texts


def test_only_texts_with_something_to_trim_are_searched(spark, capsys):
    texts = {"Córdoba": "Córdoba", "Bogotá": "Bogotá", "a\x1f": "a", "\x00a b": "a b", " ñ ": "ñ", "\x7f": "\x7f", "!": "!", "\u2003": "\u2003",
             " ": "", "": "", None: None}
    trimmed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", trim_controls(F.col("t")).alias("trimmed"))
    assert dict(trimmed.collect()) == texts
    trimmed.explain()
    assert re.search(r"CASE WHEN .* THEN t#\d+ ELSE ", capsys.readouterr().out)


def test_only_unusual_statuses_are_lower_cased(spark, capsys):
    texts = {"Fallecido": "Fallecido", "FALLECIDO": "Fallecido", " leve\t": "Leve", "Grave ": "Grave", "N/A": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", canonical_status(F.col("t")).alias("estado"))
    assert dict(found.collect()) == texts
    found.explain()
    assert re.search(r"CASE WHEN t#\d+ IN \(.*\) THEN t#\d+ ELSE", capsys.readouterr().out)


def test_nowcast_works_the_cases_out_once(spark, sf0001):
    assert not nowcast(standardized(spark, sf0001)).inputFiles()


@pytest.mark.parametrize("job", [death_risk_model, death_risk_calibration])
def test_scoring_reads_the_stored_cases(spark, sf0001, job):
    assert not [f for f in job(spark, sf0001).inputFiles() if "_case_rows" in f]


def test_case_ids_are_those_of_the_standardized_cases(spark, sf0001):
    ids = case_ids(load_table(spark, sf0001, "api_case_rows"), load_table(spark, sf0001, "db_case_rows"))
    assert sorted(ids.collect()) == sorted(standardized(spark, sf0001).select("id_de_caso").collect())


def test_landed_rows_are_compressed(spark, sf0001, tmp_path):
    landed = land_db_table(spark, sf0001, raw_dir=str(tmp_path))
    assert all(f.endswith(".json.gz") for f in landed.inputFiles())
