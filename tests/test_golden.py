"""The hand-made fixture through real files: raw CSV and JSON -> trusted zone -> three reports -> catalog."""

import json
import os

import pytest

from casetrail.plans.flow import read_published, run_flow, trusted_from_raw
from casetrail.plans.refined import refined_report
from casetrail.plans.trusted import read_trusted_zone, write_trusted_zone
from casetrail.sources.files import read_csv, read_json

# Made-up case records for the test: an API landing file with a repeated header line and
# a database dump on one line, with padded, lower-case, NULL and non-ASCII values.
API_CSV = """id_de_caso,departamento_nom,edad,estado,recuperado,fecha_de_notificaci_n,fecha_muerte,extra
1,ANTIOQUIA,30,Leve,Recuperado,2020-03-06 00:00:00,,x
2,ANTIOQUIA,80,Fallecido,Fallecido,2020-03-07 00:00:00,2020-03-20 00:00:00,x
3,ANTIOQUIA,0,Recuperado,Recuperado,0000-00-00 00:00:00,,x
4,BOGOTA,34.9,fallecido,Fallecido,2020-03-08 00:00:00,0000-00-00,x
5,BOGOTA,abc,,,2020-03-08 00:00:00,,x
id_de_caso,departamento_nom,edad,estado,recuperado,fecha_de_notificaci_n,fecha_muerte,extra
,BOGOTA,50,Fallecido,Fallecido,2020-03-09 00:00:00,,x
6,,25,Leve,Recuperado,2020-03-09 00:00:00,,x
"""
DB_ROWS = [
    {"id_de_caso": 2, "nombre_departamento": "ANTIOQUIA", "edad": 80.0, "estado": "Fallecido",
     "fecha_notificacion": 1583539200000, "fecha_muerte": 1584662400000},
    {"id_de_caso": 7, "nombre_departamento": " BOGOTA ", "edad": 0.0, "estado": "Recuperado",
     "fecha_notificacion": 1583452800000, "fecha_muerte": "0000-00-00 00:00:00"},
    {"id_de_caso": 8, "nombre_departamento": "NARIÑO", "edad": None, "estado": "Leve", "fecha_notificacion": None,
     "fecha_muerte": None},
    {"id_de_caso": 9, "nombre_departamento": "Antioquia", "edad": 41.0, "estado": "Recuperado",
     "fecha_notificacion": 1583452800000, "fecha_muerte": None},
]
EXPECTED = {
    "ANTIOQUIA": (4, 63.333333, 2, 1),
    "Antioquia": (1, 41.0, 0, 1),
    "BOGOTA": (3, 17.0, 0, 1),
    "NARIÑO": (1, None, 0, 0),
    None: (1, 25.0, 0, 0),
}


@pytest.fixture()
def raw_zone(tmp_path):
    raw = tmp_path / "raw"
    (raw / "api_csv").mkdir(parents=True)
    (raw / "db_json").mkdir(parents=True)
    (raw / "api_csv" / "datos.csv").write_text(API_CSV, encoding="utf-8")
    (raw / "db_json" / "datos_mysql.json").write_text(json.dumps(DB_ROWS, ensure_ascii=False), encoding="utf-8")
    return str(tmp_path)


def _report_dict(df):
    out = {}
    for r in df.collect():
        avg = None if r["edad_promedio"] is None else round(r["edad_promedio"], 6)
        out[r["nombre_departamento"]] = (r["total_casos"], avg, r["total_fallecidos"], r["total_recuperados"])
    return out


def test_trusted_zone_from_raw_files(spark, raw_zone):
    api = read_csv(spark, f"{raw_zone}/raw/api_csv")
    db = read_json(spark, f"{raw_zone}/raw/db_json", multi_line=True)
    from casetrail.plans.trusted import trusted_cases
    zone = f"{raw_zone}/trusted"
    write_trusted_zone(trusted_cases(api, db), zone)
    back = read_trusted_zone(spark, zone)
    rows = back.collect()
    assert len(rows) == 12 and len(back.columns) == 23
    by_id = {r["id_de_caso"]: r for r in rows}
    assert by_id["3"]["fecha_notificacion"] is None
    assert by_id["7"]["fecha_muerte"] is None and by_id["7"]["nombre_departamento"] == "BOGOTA"
    assert by_id["4"]["fecha_muerte"] == "0000-00-00"
    assert by_id["7"]["edad"] == "0.0"
    assert _report_dict(refined_report(back)) == EXPECTED


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_with_ansi_on_and_off(spark, raw_zone, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        api = read_csv(spark, f"{raw_zone}/raw/api_csv")
        db = read_json(spark, f"{raw_zone}/raw/db_json", multi_line=True)
        from casetrail.plans.trusted import trusted_cases
        assert _report_dict(refined_report(trusted_cases(api, db))) == EXPECTED
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_flow_publishes_twice_without_doubling(spark, tmp_path):
    api = spark.createDataFrame([("1", "ANTIOQUIA", "30", "Leve"), ("2", "BOGOTA", "0", "Fallecido")],
                                "id_de_caso string, departamento_nom string, edad string, estado string")
    db = spark.createDataFrame([(3, "BOGOTA", 41.0, "Recuperado")],
                               "id_de_caso long, nombre_departamento string, edad double, estado string")
    root = str(tmp_path / "flow")
    first = _report_dict(run_flow(spark, api, db, root, "golden_flow_db"))
    second = _report_dict(run_flow(spark, api, db, root, "golden_flow_db"))
    assert first == second == {"ANTIOQUIA": (1, 30.0, 0, 0), "BOGOTA": (2, 41.0, 1, 1)}
    assert os.path.isdir(f"{root}/raw/api_csv") and os.path.isdir(f"{root}/refined/casos_por_departamento")
    assert read_published(spark, "golden_flow_db").count() == 2


def test_flow_from_raw_round_trips_quotes_and_newlines(spark, tmp_path):
    # made-up values with a comma, a doubled quote and a line break inside fields
    api = spark.createDataFrame([("1", 'SAN "JOSÉ", NORTE', "30", "Leve"), ("2", "LINE\nBREAK", "40", "Leve")],
                                "id_de_caso string, departamento_nom string, edad string, estado string")
    db = spark.createDataFrame([(3, "X", 1.0, "Leve")], "id_de_caso long, nombre_departamento string, edad double, "
                                                        "estado string")
    root = str(tmp_path / "quotes")
    from casetrail.plans.flow import land_sources
    land_sources(api, db, f"{root}/raw")
    names = sorted(r["nombre_departamento"] for r in trusted_from_raw(spark, f"{root}/raw").collect())
    assert names == ["LINE\nBREAK", 'SAN "JOSÉ", NORTE', "X"]
