"""The flow from a register served in pages and a database, both replaced here, and what it leaves when they fail."""

import gzip
import io
import json
import os
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.sql import functions as F

from casetrail.plans.erasure import erase_withdrawn_cases
from casetrail.plans.flow import StageFailed, analyze_trusted_zone, read_published, report_from_sources, run_case_reports
from casetrail.plans.refined import refined_report
from casetrail.plans.trusted import build_trusted, trusted_cases
from casetrail.sinks.catalog import PublishError, publish_tables
from casetrail.sources import api
from casetrail.spec import API_COLUMNS

# made up: a register with a repeated case, numbers, a cut record and one that is no object
RECORDS = [json.dumps({"id_de_caso": str(i), "departamento_nom": "CAUCA" if i % 3 else "HUILA", "estado": "Fallecido" if i % 5 == 0 else "Leve",
                       "nom_grupo_": 'a "quoted"\nname'}) for i in range(1, 48)]
RECORDS += [RECORDS[3], '{"id_de_caso": 90, "edad": 40.50, "departamento_nom": "HUILA"}', '["no record"]', "7"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _register(folder, most=1000):
    """A server of RECORDS that sends up to ``most`` a page and fails each page once."""
    def urlopen(request, timeout):
        page = {k: int(v[0]) for k, v in parse_qs(urlparse(request.full_url).query).items() if k != "$order"}
        assert request.get_header("X-app-token") == "made up" and request.get_header("Authorization").startswith("Basic ")
        mark = f"{folder}/{page['$offset']}-{page['$limit']}"
        if not os.path.exists(mark):
            open(mark, "w").close()
            raise HTTPError(request.full_url, 503, "busy", {}, None) if page["$offset"] % 2 else URLError("lost")
        rows = RECORDS[page["$offset"]:][:min(page["$limit"], most)]
        return io.BytesIO(f"[{', '.join(rows)} ]".encode())
    return urlopen


@pytest.fixture()
def database(spark, monkeypatch):
    """The JDBC reader replaced by a table, with the arguments of each call."""
    rows = spark.createDataFrame([(5, "CAUCA", 30.0, "Leve"), (900, None, 0.0, "Recuperado")],
                                 "id_de_caso long, nombre_departamento string, edad double, estado string")
    calls = []

    def jdbc(self, url, table, **options):
        calls.append((url, table, options))
        return rows.agg(F.min("id_de_caso"), F.max("id_de_caso")) if "MIN(" in table else rows
    monkeypatch.setattr(type(spark.read), "jdbc", jdbc)
    return rows, calls


REGISTER = {"url": "https://register.example/cases.json", "app_token": "made up", "username": "made up", "password": "made up", "wait": 0}
TABLE = {"url": "jdbc:mysql://example/cases", "table": "casos", "column": "id_de_caso", "num_ranges": 3, "properties": {"user": "made up"}}


@pytest.mark.parametrize("page_size", [7, 10, 51, 500])
def test_every_record_is_taken_once(spark, tmp_path, monkeypatch, database, page_size):
    rows, calls = database
    monkeypatch.setattr(api, "urlopen", _register(str(tmp_path)))
    got = report_from_sources(spark, f"{tmp_path}/root", "live_db", {**REGISTER, "page_size": page_size}, TABLE)
    records = [json.loads(r) for r in RECORDS[:-2]]
    feed = spark.createDataFrame([tuple(None if r.get(c) is None else "40.50" if c == "edad" else str(r[c]) for c in API_COLUMNS) for r in records],
                                 ", ".join(f"{c} string" for c in API_COLUMNS))
    assert _rows(got) == _rows(refined_report(trusted_cases(feed, rows)))
    assert spark.read.parquet(f"{tmp_path}/root/raw/cuarentena_api").count() == 2
    assert spark.read.text(f"{tmp_path}/root/raw/api_json").where("value like '%40.50%'").count() == 1
    assert calls[-1][2]["numPartitions"] == 3 and calls[-1][2]["lowerBound"] == 5 and calls[-1][2]["properties"] == {"user": "made up"}
    spark.sql("DROP DATABASE live_db CASCADE")


def test_a_source_that_fails_leaves_the_reports(spark, tmp_path, monkeypatch, database):
    monkeypatch.setattr(api, "urlopen", _register(str(tmp_path)))
    before = _rows(report_from_sources(spark, f"{tmp_path}/root", "kept_db", {**REGISTER, "page_size": 20}, TABLE))
    for k, (most, settings) in enumerate([(10, {"page_size": 20}), (40, {"page_size": 500}), (1000, {"page_size": 20, "attempts": 1})]):
        os.mkdir(tmp_path / str(k))
        monkeypatch.setattr(api, "urlopen", _register(f"{tmp_path}/{k}", most))  # smaller pages than asked for, or no second attempt
        with pytest.raises(StageFailed, match="stage raw"):
            report_from_sources(spark, f"{tmp_path}/root", "kept_db", {**REGISTER, **settings}, TABLE)
        assert _rows(read_published(spark, "kept_db")) == before
    spark.sql("DROP DATABASE kept_db CASCADE")


def test_only_passing_failures_are_tried_again(monkeypatch):
    outcomes = []

    def urlopen(request, timeout):
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(outcome)
    monkeypatch.setattr(api, "urlopen", urlopen)
    options = {"url": "https://register.example", "wait": "0"}
    refused = HTTPError("u", 403, "no", {}, None)
    outcomes[:] = [HTTPError("u", 429, "slowly", {}, None), TimeoutError(), IncompleteRead(b"["), b' [ {"a" : 1.50} ,\n "x, ]" ]']
    assert api.fetch_socrata(options, 30, 10) == [(0, 30, '{"a" : 1.50}'), (0, 31, '"x, ]"')]
    outcomes[:] = [refused, b"[]"]
    with pytest.raises(HTTPError):
        api.fetch_socrata(options, 0, 10)
    assert outcomes == [b"[]"]
    for damaged in (b'{"error": 1}', b'[{"a": 1}', b'[{"a": 1} {"b": 2}]', b"["):
        outcomes[:] = [damaged]
        with pytest.raises(ValueError):
            api.fetch_socrata(options, 0, 10)


def test_a_damaged_folder_leaves_the_published_table(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/good")
    spark.range(7).coalesce(1).write.parquet(f"{tmp_path}/bad")
    publish_tables(spark, "damaged_db", {"report": f"{tmp_path}/good"}, location=f"{tmp_path}/db")
    part = next(p for p in (tmp_path / "bad").iterdir() if p.name.endswith(".parquet"))
    data = part.read_bytes()
    part.write_bytes(data[:4] + b"\0" * 30 + data[34:])  # made up: its values are damaged, its schema is not
    (tmp_path / "bad" / f".{part.name}.crc").unlink()
    with pytest.raises(PublishError, match="report"):
        publish_tables(spark, "damaged_db", {"report": f"{tmp_path}/bad"})
    assert spark.table("damaged_db.report").count() == 5
    spark.range(3).selectExpr("id", "id as more").write.parquet(f"{tmp_path}/wider")
    publish_tables(spark, "damaged_db", {"report": f"{tmp_path}/wider"})
    assert spark.table("damaged_db.report").columns == ["id", "more"]
    spark.sql("DROP DATABASE damaged_db CASCADE")


def test_the_reports_of_a_stored_zone(spark, sf0001, tmp_path):
    zone, refined, place = f"{tmp_path}/zone", f"{tmp_path}/refined", f"{tmp_path}/db"
    trusted = build_trusted(spark, sf0001, zone)
    expected = _rows(refined_report(trusted))
    for _ in range(2):
        assert _rows(analyze_trusted_zone(spark, zone, refined, "zone_db", place)) == expected
    trusted.select(*reversed(trusted.columns)).write.mode("append").option("header", True).csv(zone)
    for broken in (zone, f"{tmp_path}/missing"):
        with pytest.raises(Exception):  # Spark names the part's header or the missing path
            analyze_trusted_zone(spark, broken, refined, "zone_db", place)
        assert _rows(read_published(spark, "zone_db")) == expected
    spark.sql("DROP DATABASE zone_db CASCADE")


def test_withdrawn_cases_are_in_no_stored_file(spark, tmp_path):
    # made up: ids 11 and 12 are withdrawn, 13 was and is back
    api_row = lambda i, name: tuple({"id_de_caso": i, "departamento_nom": name, "nom_grupo_": "", "sexo": " F"}.get(c) for c in API_COLUMNS)
    ids = ["11", " 11\t", "12", "13", "14", "14", None, "", "id_de_caso", "x11"]
    (spark.createDataFrame([api_row(i, "HUILA" if i == "12" else "CAUCA") for i in ids], ", ".join(f"{c} string" for c in API_COLUMNS))
     .write.parquet(f"{tmp_path}/api_case_rows.parquet"))
    (spark.createDataFrame([(11, "CAUCA", 30.0), (15, "CAUCA", None)], "id_de_caso long, nombre_departamento string, edad double")
     .write.parquet(f"{tmp_path}/db_case_rows.parquet"))
    changes = [(1, 11, "D", 5), (2, 11, "U", 4), (3, 12, "D", 1), (4, 13, "D", 1), (5, 13, "U", 2), (6, 77, "D", 1)]
    updates = spark.createDataFrame([(*c, *[None] * 6) for c in changes],
                                    "update_id long, id_de_caso long, op string, reported_at int, estado string, recuperado string, "
                                    "ubicacion_caso string, fecha_muerte string, fecha_recuperacion string, tipo_recuperacion string")
    root = f"{tmp_path}/root"
    run_case_reports(spark, str(tmp_path), "erased_db", root)
    read = lambda name: _rows(spark.read.text(f"{root}/{name}"))
    before = {name: read(name) for name in ("raw/api_csv", "raw/db_json", "trusted/casos")}
    for _ in range(2):
        got = erase_withdrawn_cases(spark, root, updates, "erased_db")
        assert [r[:2] for r in _rows(got)] == [("CAUCA", 5)]  # 13, 14 twice, x11 and 15
        for name, lines in before.items():
            header = [(",".join(API_COLUMNS),)] if name == "raw/api_csv" else []
            left = [r for r in lines if not any(t in r[0].replace("x11", "") for t in ("11", "12"))]
            assert sorted(set(read(name)) | set(header)) == sorted(set(left) | set(header)) and len(left) < len(lines)
    searched = set()
    for folder, _, names in os.walk(root):
        assert not [n for n in names if n.endswith((".csv", ".json", ".txt"))]
        for name in (n for n in names if n.endswith((".csv.gz", ".json.gz", ".txt.gz"))):
            text = gzip.open(os.path.join(folder, name), "rt").read().replace("x11", "")
            searched.add(os.path.basename(folder))
            assert "11" not in text and "12" not in text
    assert searched == {"api_csv", "db_json", "casos"}
    assert not os.listdir(f"{root}/_limpio")
    spark.sql("DROP DATABASE erased_db CASCADE")
