"""The log of changed fields and the releases of each fetch run, on made-up records."""

import json
import random

import pytest

from casetrail.plans.publications import audit_register_changes, release_reports_by_run
from casetrail.spec import TRUSTED_COLUMNS


def _store(spark, folder, runs, db=()):
    rows = [(b, o, r if isinstance(r, str) else json.dumps(r)) for b, o, r in runs]
    spark.createDataFrame(rows, "batch_id long, offset_no long, payload string").write.mode("overwrite").parquet(f"{folder}/api_case_json.parquet")
    spark.createDataFrame([tuple(r.get(c) for c in TRUSTED_COLUMNS) for r in db], ", ".join(f"{c} string" for c in TRUSTED_COLUMNS)) \
        .write.mode("overwrite").parquet(f"{folder}/db_case_rows.parquet")
    return str(folder)


def test_changed_fields_are_logged_once(spark, tmp_path):
    case = {"id_de_caso": "7", "estado": "Leve", "fecha_muerte": None, "departamento": "5", "edad": "30", "unidad_medida": "1"}
    runs = [(1, 0, {**case, "estado": "Grave"}), (1, 1, case), (1, 2, {"id_de_caso": "8", "sexo": "f"}),
            (2, 0, {"id_de_caso": "8", "sexo": " F "}), (2, 1, "cut off {"),  # written otherwise, but the same
            (4, 0, {**case, "id_de_caso": " 7 ", "departamento": "05", "estado": "fallecido", "fecha_muerte": "2021-03-04 00:00:00", "edad": "31"}),
            (6, 0, {**case, "estado": "Fallecido", "fecha_muerte": "4/3/2021 0:00:00", "edad": "0"}), (6, 1, {"id_de_caso": "x", "sexo": "M"})]
    expected = [(7, 4, "edad_anios", "30", "31"), (7, 4, "estado", "Leve", "Fallecido"), (7, 4, "fecha_muerte", None, "2021-03-04"),
                (7, 6, "edad_anios", "31", None)]
    for last in (1, 2, 4, 4, 6, 6):
        folder = _store(spark, tmp_path / str(last), [r for r in runs if r[0] <= last])
        got = sorted(map(tuple, audit_register_changes(spark, folder, f"{tmp_path}/log").collect()))
        assert got == [r for r in expected if r[1] <= last]
    assert sorted(map(tuple, audit_register_changes(spark, f"{tmp_path}/6").collect())) == expected  # all runs at once


def _reports(runs, db):
    """Each run's reports, counted plainly from the records known by then."""
    result = set()
    for run in {b for b, _, _ in runs}:
        held = {r["id_de_caso"]: r for b, _, r in sorted((x for x in runs if x[0] <= run and isinstance(x[2], dict)), key=lambda x: x[:2])}
        rows = [(r.get("departamento_nom"), r.get("edad"), r.get("estado")) for r in held.values()]
        rows += [(r["nombre_departamento"], r["edad"], r["estado"]) for r in db]
        for name in {r[0] for r in rows}:
            own = [r for r in rows if r[0] == name]
            ages = [int(r[1]) for r in own if r[1] not in (None, "0")]
            states = [r[2] for r in own]
            result.add((run, name, len(own), round(sum(ages) / len(ages), 9) if ages else None, states.count("Fallecido"), states.count("Recuperado")))
    return result


def _released(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)
