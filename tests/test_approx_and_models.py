"""Approximate, sampled and learned outputs, checked against exact answers, brute force or held-out data."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casetrail.operators import models
from casetrail.plans import analytics as A
from casetrail.plans import modeling as M
from casetrail.plans.refined import valid_case_rows
from casetrail.plans.trusted import trusted_from_tables


@pytest.fixture(scope="module")
def cases_pdf(spark, sf001):
    return A.standardized(spark, sf001).toPandas()


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in A.approx_distinct_cases_by_department(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in valid_case_rows(trusted_from_tables(spark, sf001))
             .groupBy("nombre_departamento").agg(F.count_distinct("id_de_caso")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    above = sum(x > v for x in values)
    return v in values and below <= (q + slack) * n and above <= (1 - q + slack) * n


def test_approx_median_age_rank_error(spark, sf001, cases_pdf):
    rows = A.approx_median_age_by_department(spark, sf001).collect()
    df = cases_pdf.dropna(subset=["codigo_departamento", "edad_anios"])
    for r in rows:
        ages = list(df[df.codigo_departamento == r["codigo_departamento"]].edad_anios.astype(int))
        assert r["n"] == len(ages)
        assert _rank_ok(ages, r["mediana"], 0.5)


def test_approx_delay_percentiles_rank_error(spark, sf001, cases_pdf):
    df = cases_pdf.dropna(subset=["codigo_departamento", "fecha_reporte", "fecha_notificacion"])
    delays = (pd.to_datetime(df.fecha_reporte) - pd.to_datetime(df.fecha_notificacion)).dt.days
    for r in A.approx_delay_percentiles(spark, sf001).collect():
        vals = list(delays[df.codigo_departamento == r["codigo_departamento"]])
        assert r["n"] == len(vals)
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[c], q)


def test_heavy_municipalities(spark, sf001, cases_pdf):
    df = cases_pdf.dropna(subset=["codigo_municipio"])
    n = len(df)
    exact = df.groupby("codigo_municipio").size()
    got = {r[0]: r[1] for r in A.approx_heavy_municipalities(spark, sf001).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_sample_is_reproducible_and_within_bounds(spark, sf001, cases_pdf):
    a = A.sample_cases_by_department(spark, sf001, seed=3)
    b = A.sample_cases_by_department(spark, sf001, seed=3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    kept = a.toPandas().groupby("codigo_departamento").size()
    for dept, n in cases_pdf.groupby("codigo_departamento").size().items():
        k = kept.get(dept, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_death_risk_on_held_out_cases(spark, sf001, cases_pdf):
    scored = M.death_risk_model(spark, sf001).toPandas().merge(cases_pdf[["id_de_caso", "estado"]], on="id_de_caso")
    assert (scored.id_de_caso % 5 == 0).all()
    y = (scored.estado == "Fallecido").astype(int)
    ranks = scored.p_muerte.rank()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= (0.80 if pos >= 50 else 0.70)
    r, m = y.mean(), len(y)
    assert abs(scored.p_muerte.mean() - r) <= max(0.15 * r, 3 * math.sqrt(r * (1 - r) / m))


def test_forecast_beats_zero_on_held_out_days(spark, sf001):
    cases = A.standardized(spark, sf001)
    cut = "2021-06-30"
    fc = models.forecast_daily(cases, 14, until=cut).toPandas()
    dense = A.epi.dense_daily_cases(cases).toPandas()
    merged = fc.merge(dense, on=["codigo_departamento", "fecha"], how="left").fillna({"casos": 0})
    assert len(fc) > 0 and (fc.prevision >= 0).all()
    assert (merged.prevision - merged.casos).abs().mean() < merged.casos.abs().mean()


def test_nowcast_is_closer_than_the_observed_counts(spark, sf001):
    cases = A.standardized(spark, sf001)
    as_of = "2021-01-31"
    now = models.nowcast(cases, as_of).toPandas()
    truth = (cases.where(F.col("fecha_notificacion").isNotNull()).groupBy("fecha_notificacion")
             .agg(F.count("*").alias("eventual")).toPandas())
    m = now.merge(truth, on="fecha_notificacion")
    assert len(m) > 0
    assert (m.estimados - m.eventual).abs().sum() < (m.observados - m.eventual).abs().sum()


def test_curves_with_the_same_shape_cluster_together(spark):
    rows = []
    for dept, scale in [("01", 1), ("02", 3), ("03", 1), ("04", 2)]:
        peak = "2020-04-06" if dept in ("01", "02") else "2020-06-01"
        for i in range(10 * scale):
            rows.append((len(rows) + 1, dept, peak))
        rows.append((len(rows) + 1, dept, "2020-05-04"))
    df = spark.createDataFrame(rows, "id_de_caso long, codigo_departamento string, fecha_notificacion string")
    df = df.withColumn("fecha_notificacion", F.to_date("fecha_notificacion"))
    groups = {r[0]: r[1] for r in models.cluster_curves(df, k=2).collect()}
    assert groups["01"] == groups["02"] and groups["03"] == groups["04"] and groups["01"] != groups["03"]


def test_linkage_matches_brute_force(spark, sf0001):
    from casetrail.operators.linkage import record_signatures
    from casetrail.sources.tables import load_table
    api, db = load_table(spark, sf0001, "api_case_rows"), load_table(spark, sf0001, "db_case_rows")
    sigs = record_signatures(api, db).select("node", F.to_json("key").alias("k")).toPandas()
    ids = [r[0] for r in A.standardized(spark, sf0001).select("id_de_caso").collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for _, grp in sigs.groupby("k"):
        nodes = list(grp.node)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in ids}
    sizes = pd.Series(comp).value_counts()
    got = {r[0]: (r[1], r[2]) for r in M.link_case_records(spark, sf0001).collect()}
    assert got == {i: (comp[i], int(sizes[comp[i]])) for i in ids}
