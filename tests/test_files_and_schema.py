"""Readers, writers, schema conformance and publishing edge cases."""

import pytest
from pyspark.sql import functions as F

from casetrail.operators.clean import nullify_sentinels
from casetrail.operators.conform import SchemaConflict, conform_schema, records_to_table, rename_columns
from casetrail.sinks.catalog import PublishError, publish_tables
from casetrail.sinks.files import write_csv, write_parquet
from casetrail.sources.files import read_csv_parts, read_json
from casetrail.spec import API_RENAMES, TRUSTED_COLUMNS


def test_rename_ignores_case_and_absent_columns(spark):
    df = spark.createDataFrame([("a", "b")], "DEPARTAMENTO_NOM string, otra string")
    assert rename_columns(df, API_RENAMES).columns == ["nombre_departamento", "otra"]


def test_rename_onto_existing_column_is_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "departamento_nom string, nombre_departamento string")
    with pytest.raises(SchemaConflict):
        rename_columns(df, API_RENAMES)


def test_conform_fills_typed_nulls_and_csv_write_succeeds(spark, tmp_path):
    df = conform_schema(spark.createDataFrame([(5, "x")], "id_de_caso long, extra string"), TRUSTED_COLUMNS)
    assert df.columns == TRUSTED_COLUMNS
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert df.first()["id_de_caso"] == "5"
    write_csv(df, str(tmp_path / "out"))
    assert read_csv_parts(spark, str(tmp_path / "out"), TRUSTED_COLUMNS).count() == 1


def test_conform_is_idempotent(spark):
    df = conform_schema(spark.createDataFrame([(5, 34.0)], "id_de_caso long, edad double"), TRUSTED_COLUMNS)
    again = conform_schema(df, TRUSTED_COLUMNS)
    assert [tuple(r) for r in df.collect()] == [tuple(r) for r in again.collect()]
    assert df.first()["edad"] == "34.0"


def test_sentinel_clearing_is_whole_value_only_and_idempotent(spark):
    df = spark.createDataFrame([("0000-00-00 00:00:00", 1), (" 0000-00-00 00:00:00", 2), ("0000-00-00", 3),
                                ("x0000-00-00 00:00:00", 4)], "f string, n int")
    once = nullify_sentinels(df)
    assert [r["f"] for r in once.orderBy("n").collect()] == [None, " 0000-00-00 00:00:00", "0000-00-00",
                                                             "x0000-00-00 00:00:00"]
    assert once.collect() == nullify_sentinels(once).collect()


def test_part_files_with_another_column_order_fail(spark, tmp_path):
    folder = tmp_path / "trusted"
    folder.mkdir()
    cols = ["a", "b"]
    (folder / "part-0.csv").write_text("a,b\n1,2\n")
    (folder / "part-1.csv").write_text("b,a\n3,4\n")
    (folder / "_SUCCESS").write_text("")
    with pytest.raises(Exception):
        read_csv_parts(spark, str(folder), cols).collect()


def test_part_files_each_with_header_and_marker(spark, tmp_path):
    folder = tmp_path / "trusted"
    folder.mkdir()
    (folder / "part-0.csv").write_text('a,b\n1,"x, ""y"""\n')
    (folder / "part-1.csv").write_text('a,b\n3,"line\nbreak"\n')
    (folder / "_SUCCESS").write_text("")
    rows = sorted(tuple(r) for r in read_csv_parts(spark, str(folder), ["a", "b"]).collect())
    assert rows == [("1", 'x, "y"'), ("3", "line\nbreak")]


def test_json_framings_give_the_same_rows(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "array").mkdir()
    (tmp_path / "empty").mkdir()
    (tmp_path / "lines" / "a.json").write_text('{"id": 1, "v": "x"}\n{"id": 2}\n')
    (tmp_path / "array" / "a.json").write_text('[\n  {"id": 1, "v": "x"},\n  {"id": 2}\n]\n')
    (tmp_path / "empty" / "a.json").write_text("[]")
    a = read_json(spark, str(tmp_path / "lines")).select("id", "v").collect()
    b = read_json(spark, str(tmp_path / "array"), multi_line=True).select("id", "v").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == [("1", "x"), ("2", None)]
    empty = conform_schema(read_json(spark, str(tmp_path / "empty"), multi_line=True), TRUSTED_COLUMNS)
    assert empty.count() == 0 and len(empty.columns) == 23


def test_records_with_different_keys(spark):
    # made-up fetched records: differing key sets, a nested value and a cut-off payload
    df = spark.createDataFrame([('{"a": "1", "b": "x"}',), ('{"a": "2", "c": {"d": 5}}',), ('{"a": "3"',), ("[1]",)],
                               "p string")
    rows = records_to_table(df, "p", ["a", "b", "c"]).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [("1", "x", None), ("2", None, '{"d":5}')]


def test_publish_overwrite_append_and_missing_folder(spark, tmp_path):
    good = str(tmp_path / "good")
    write_parquet(spark.createDataFrame([("A", 1), ("B", 2)], "k string, n long"), good)
    (tmp_path / "good" / "notes.txt").write_text("not parquet")
    loc = str(tmp_path / "wh")
    out = publish_tables(spark, "publish_test_db", {"t1": good}, location=loc)
    assert out.collect()[0]["row_count"] == 2
    publish_tables(spark, "publish_test_db", {"t1": good}, location=loc)
    assert spark.table("publish_test_db.t1").count() == 2
    publish_tables(spark, "publish_test_db", {"t1": good}, mode="append", location=loc)
    assert spark.table("publish_test_db.t1").count() == 4
    with pytest.raises(PublishError) as err:
        publish_tables(spark, "publish_test_db", {"t2": good, "t3": str(tmp_path / "missing")}, location=loc)
    assert err.value.failed.keys() == {"t3"}
    assert spark.table("publish_test_db.t2").count() == 2


def test_union_keeps_leading_zeros_from_text(spark):
    from casetrail.plans.trusted import trusted_cases
    api = spark.createDataFrame([("05", "A")], "id_de_caso string, departamento_nom string")
    db = spark.createDataFrame([(5, "B")], "id_de_caso long, nombre_departamento string")
    ids = sorted(r["id_de_caso"] for r in trusted_cases(api, db).select("id_de_caso").collect())
    assert ids == ["05", "5"]
    assert trusted_cases(api, db).where(F.col("id_de_caso") == "05").count() == 1
