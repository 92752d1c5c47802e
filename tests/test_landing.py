"""Raw-zone extraction: ordered paged API reads up to a limit, and id-range table reads."""

import pytest
from pyspark.sql import functions as F

from casetrail.plans import landing
from casetrail.plans import reference_sql as R
from casetrail.plans.refined import refined_report
from casetrail.plans.trusted import trusted_from_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("limit,page_size", [(333, 100), (1000, 64), (10_000, 1000), (1, 7)])
def test_api_extract_takes_the_first_valid_records_once(spark, sf0001, tmp_path, limit, page_size):
    df = landing.land_api_records(spark, sf0001, limit=limit, page_size=page_size, raw_dir=str(tmp_path / "raw"))
    assert_same_rows(df, sf0001, R.land_api_records_sql(limit))
    assert df.select("batch_id", "offset_no").distinct().count() == df.count()
    csv = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(
        str(tmp_path / "raw" / "api_csv"))
    assert csv.count() == df.count() and csv.columns[:3] == ["fecha_reporte_web", "id_de_caso",
                                                             "fecha_de_notificaci_n"]


def test_api_extract_quarantines_invalid_payloads(spark, sf001, tmp_path):
    landing.land_api_records(spark, sf001, limit=100_000, page_size=500, raw_dir=str(tmp_path / "raw"))
    quarantined = spark.read.parquet(str(tmp_path / "raw" / "cuarentena_api"))
    bad = spark.read.parquet(f"{sf001}/api_case_json.parquet").where(
        F.from_json("payload", "map<string,string>").isNull())
    assert quarantined.count() == bad.count() > 0


def test_id_ranges_read_every_row_once(spark):
    df = spark.createDataFrame([(i,) for i in [-50, 1, 2, 3, 10, 11, 999, None]], "id long")
    for n in [1, 3, 8]:
        got = sorted(landing.read_id_ranges(df, "id", n).collect(), key=lambda r: (r[0] is None, r[0] or 0))
        assert [r[0] for r in got] == [-50, 1, 2, 3, 10, 11, 999, None]


def test_db_extract_lands_the_table_unchanged(spark, sf0001, tmp_path):
    df = landing.land_db_table(spark, sf0001, num_ranges=5, raw_dir=str(tmp_path / "raw"))
    assert_same_rows(df, sf0001, R.LAND_DB_TABLE)


def test_partitioning_never_changes_the_reports(spark, sf0001):
    base = refined_report(trusted_from_tables(spark, sf0001))
    rows = sorted(map(tuple, base.collect()), key=str)
    for n in [1, 13]:
        again = refined_report(trusted_from_tables(spark, sf0001).repartition(n))
        assert sorted(map(tuple, again.collect()), key=str) == rows
