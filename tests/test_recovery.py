"""Stops in the middle of a write, text with odd white space, and records that are not valid."""

import pytest
from pyspark.sql import functions as F

from casetrail.functions.codes import case_id_from_text, pad_code
from casetrail.functions.dates import parse_case_date
from casetrail.operators.conform import records_to_table
from casetrail.operators.linkage import group_labels
from casetrail.operators.models import forecast_daily
from casetrail.plans.landing import take_first_valid
from casetrail.sinks.catalog import publish_tables


def test_ids_codes_and_dates_with_odd_white_space(spark):
    rows = [("\t12 ",), ("12\u0085",), ("12 ",), ("12\n",)]
    got = spark.createDataFrame(rows, "t string").select(case_id_from_text(F.col("t")), pad_code(F.col("t"), 3)).collect()
    assert [tuple(r) for r in got] == [(12, "012"), (None, None), (None, None), (12, "012")]
    dates = spark.createDataFrame([("\t2021-03-04 00:00:00",), ("2021-03-04 00:00:00\u0085",)], "t string")
    assert [str(r[0]) for r in dates.select(parse_case_date(F.col("t"))).collect()] == ["2021-03-04", "None"]


def test_publishing_onto_a_leftover_folder(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/in")
    spark.range(9).write.parquet(f"{tmp_path}/db/report")  # from an earlier session
    for _ in range(2):
        done = publish_tables(spark, "leftover", {"report": f"{tmp_path}/in"}, location=f"file:{tmp_path}/db").collect()
        assert [tuple(r) for r in done] == [("report", 5)]
    publish_tables(spark, "leftover", {"report": f"{tmp_path}/in"}, mode="append")
    assert spark.table("leftover.report").count() == 10
    spark.sql("DROP DATABASE leftover CASCADE")


@pytest.mark.parametrize(("limit", "quarantined"), [(9, {1, 4, 5}), (3, {1}), (2, {1})])
def test_invalid_records_at_the_end_are_quarantined(spark, limit, quarantined):
    rows = [(p // 2, p, p not in (1, 4, 5)) for p in range(6)]
    taken, rest = take_first_valid(spark.createDataFrame(rows, "page long, position long, _ok boolean"), limit)
    assert {r.position for r in rest.collect()} == quarantined
    assert taken.count() == min(limit, 3)


def test_long_chains_of_links(spark):
    rows = [(i, k) for i in range(130) for k in (i, i + 1)]
    assert {r.label for r in group_labels(spark.createDataFrame(rows, "node long, key long")).collect()} == {0}


def test_only_whole_json_objects_are_records(spark):
    texts = [' \t{"a":"1"}', '{"a":"1"} x', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', '["a"]', '"a"', "null", "", None, '{"a":{"b":[1]}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["a"] for r in records_to_table(rows, "t", ["a"], keep=["i"]).collect()}
    assert got == {0: "1", 9: '{"b":[1]}'}


def test_forecast_days_are_the_same_for_all_departments(spark):
    days = [("05", f"2021-03-{d:02}") for d in range(1, 22)] + [("11", "2021-03-02"), ("11", "2021-03-20")]
    cases = spark.createDataFrame(days, "codigo_departamento string, fecha string").withColumn("fecha_notificacion", F.to_date("fecha"))
    got = {(r[0], str(r[1])): r[3] for r in forecast_daily(cases.drop("fecha"), 7).collect()}
    assert {k for k in got} == {(d, f"2021-03-{k}") for d in ("05", "11") for k in range(22, 29)}
    assert all(abs(got["05", f"2021-03-{k}"] - 1) < 1e-9 for k in range(22, 29))
    assert abs(got["11", "2021-03-23"] - 7 / 2 / 14) < 1e-9 and got["11", "2021-03-22"] == 0  # its cases fell on a Tuesday and a Saturday
