"""Physical plan shapes: no shuffle where none is needed, pruned scans, no Python in the hot path."""

import contextlib
import io
import re

from casetrail.plans import analytics as A
from casetrail.plans.refined import refined_report
from casetrail.plans.trusted import trusted_from_tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(p: str, name: str) -> int:
    """Number of physical operators called ``name`` in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, flags=re.M))


def hash_exchanges(p: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", p))


def test_trusted_build_is_map_only(spark, sf001, tmp_path):
    p = plan(trusted_from_tables(spark, sf001))
    # projections only: nothing is shuffled
    assert hash_exchanges(p) == 0
    assert nodes(p, "Scan parquet") == 2
    for t in ["api_case_rows", "db_case_rows"]:
        spark.read.parquet(f"{sf001}/{t}.parquet").repartition(16).write.parquet(str(tmp_path / f"{t}.parquet"))
    assert nodes(plan(trusted_from_tables(spark, str(tmp_path))), "Exchange") == 0


def test_fused_report_reads_each_feed_once_and_shuffles_once(spark, sf001):
    p = plan(refined_report(trusted_from_tables(spark, sf001)))
    assert nodes(p, "Scan parquet") == 2
    assert hash_exchanges(p) == 1
    assert "partial_count" in p


def test_report_scan_reads_only_needed_columns(spark, sf001):
    p = plan(refined_report(trusted_from_tables(spark, sf001)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all("nom_grupo_" not in s and "fecha_muerte" not in s for s in schemas)


def test_standardized_cases_stay_in_the_jvm(spark, sf001):
    p = plan(A.daily_cases_by_department(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_lookup_of_department_names_is_broadcast(spark, sf001):
    p = plan(A.standardized(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
