"""Stored jobs are safe to run again, stop cleanly and never leave partial results behind."""

import pytest

from casetrail.operators.conform import SchemaConflict
from casetrail.plans.flow import StageFailed, read_published, run_flow
from casetrail.plans.refined import refined_report
from casetrail.plans.trusted import trusted_cases

COLS = "id_de_caso string, departamento_nom string, edad string, estado string"
DB_COLS = "id_de_caso long, nombre_departamento string, edad double, estado string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_rerun_after_a_stop_equals_one_clean_run(spark, tmp_path):
    old_api = spark.createDataFrame([("1", "OLD", "10", "Leve"), ("2", "STALE", "20", "Fallecido")], COLS)
    api = spark.createDataFrame([("1", "A", "30", "Leve"), ("2", "B", "40", "Fallecido")], COLS)
    db = spark.createDataFrame([(3, "B", 50.0, "Recuperado")], DB_COLS)
    root, database = str(tmp_path / "flow"), "rerun_test_db"
    run_flow(spark, old_api, db, root, database)
    for stage in ["raw", "trusted", "refined"]:
        run_flow(spark, api, db, root, database, stop_after=stage)
    final = run_flow(spark, api, db, root, database)
    assert _rows(final) == _rows(refined_report(trusted_cases(api, db)))
    assert {r[0] for r in read_published(spark, database).collect()} == {"A", "B"}


def test_failed_stage_is_named_and_tables_are_untouched(spark, tmp_path):
    api = spark.createDataFrame([("1", "A", "30", "Leve")], COLS)
    db = spark.createDataFrame([(3, "B", 50.0, "Recuperado")], DB_COLS)
    root, database = str(tmp_path / "flow"), "failed_stage_db"
    before = _rows(run_flow(spark, api, db, root, database))
    clashing = spark.createDataFrame([("1", "A", "X")], "id_de_caso string, departamento_nom string, "
                                                         "nombre_departamento string")
    with pytest.raises(StageFailed) as err:
        run_flow(spark, clashing, db, root, database)
    assert err.value.stage == "trusted" and isinstance(err.value.__cause__, SchemaConflict)
    assert _rows(read_published(spark, database)) == before
