"""Competing risks, outbreaks, standardized rates, backtests and publications on rows worked out by hand."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetrail.operators import disclosure, epi, models
from casetrail.operators.ranks import ranked
from casetrail.plans.publications import fetch_run_bulletin

DATES = ["fecha_notificacion", "fecha_muerte", "fecha_recuperacion"]


def _cases(spark, rows, columns):
    """Case rows; date columns are given as text."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'edad_anios' else 'string'}" for c in columns))
    return df.select(*[F.to_date(c).alias(c) if c.startswith("fecha") else F.col(c) for c in columns])


def test_risks_of_dying_and_recovering(spark):
    rows = [(34, "2021-01-01", "2021-01-03", None), (30, "2021-01-01", None, "2021-01-03"), (39, "2021-01-05", "2021-01-20", "2021-01-09"),
            (31, "2021-01-01", None, None), (30, "2021-01-09", "2021-01-08", None), (None, "2021-01-01", "2021-06-01", None),
            (95, "2021-01-01", "2021-01-01", "2021-01-01"), (3, None, "2021-06-01", None), (8, "2021-01-21", None, None)]
    got = {tuple(r)[:5]: (round(r[5], 9), round(r[6], 9)) for r in epi.outcome_risk(_cases(spark, rows, ["edad_anios", *DATES])).collect()}
    assert got == {(30, 2, 4, 1, 1): (0.25, 0.25), (30, 4, 2, 0, 1): (0.25, 0.5), (90, 0, 1, 1, 0): (1.0, 0.0)}


def test_risks_never_fall_and_never_exceed_one(spark):
    rng = random.Random(3)
    day = lambda: f"2021-0{rng.randrange(1, 7)}-{rng.randrange(1, 28):02}"
    rows = [(rng.choice([5, 25]), day(), *(day() if rng.random() < 0.4 else None for _ in range(2))) for _ in range(400)]
    last = {}
    for r in epi.outcome_risk(_cases(spark, rows, ["edad_anios", *DATES])).orderBy("banda", "dia").collect():
        died, recovered = last.get(r.banda, (0, 0))
        assert r.riesgo_muerte >= died and r.riesgo_recuperacion >= recovered and r.riesgo_muerte + r.riesgo_recuperacion < 1 + 1e-9
        last[r.banda] = r.riesgo_muerte, r.riesgo_recuperacion


def test_outbreaks(spark):
    days = {"05001": ["2021-01-01", "2021-01-29", "2021-01-29", "2021-02-10", "2021-02-10", "2021-03-11"], "11001": ["2021-03-12"], None: ["2021-01-01"]}
    rows = [(m, d) for m, ds in days.items() for d in ds] + [("11001", None)]
    got = epi.outbreak_episodes(_cases(spark, rows, ["codigo_municipio", "fecha_notificacion"])).collect()
    assert sorted(tuple(map(str, r)) for r in got) == [
        ("05001", "2021-01-01", "2021-02-10", "5", "2021-01-29", "2", "True"),
        ("05001", "2021-03-11", "2021-03-11", "1", "2021-03-11", "1", "False"),
        ("11001", "2021-03-12", "2021-03-12", "1", "2021-03-12", "1", "False")]


def test_standardized_incidence(spark):
    people = [("05", 0, "F", 100), ("05", 90, "F", 300), ("05", 90, "F", 300), ("11", 0, "F", 1000), ("11", 90, "F", 0), ("11", 0, "M", 600), ("13", 0, "M", 0)]
    population = spark.createDataFrame(people, "codigo_divipola_departamento string, edad_desde long, sexo string, poblacion long")
    rows = [(4, "F", "05")] * 2 + [(97, "F", "05")] * 3 + [(97, "F", "11"), (5, "F", "11"), (5, "X", "11"), (None, "F", "11"), (5, "F", "99")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in epi.age_standardized_incidence(_cases(spark, rows, ["edad_anios", "sexo", "codigo_departamento"]), population).collect()}
    # nationally 1,700 are under ten and 300 are over ninety
    assert got["05", "F"] == pytest.approx((5, 1e5 * 5 / 400, 1e5 * (1700 * 2 / 100 + 300 * 3 / 300) / 2000))
    assert got["11", "F"] == pytest.approx((1, 100, 100)) and got["11", "M"] == (0, 0, 0) and got["13", "M"] == (0, None, None)
    assert len(got) == 4


def test_nobody_can_be_singled_out(spark):
    rng = random.Random(1)
    rows = [(rng.choice([4, 15, -1, None]), rng.choice("FM"), f"2021-0{rng.choice('112')}-0{rng.randrange(1, 9)}" if rng.random() < 0.9 else None,
             d := rng.choice(["05", "05", "11", None]), d and f"{d}{rng.choice(['001', '001', '002', '003'])}", rng.choice(["Leve", None])) for _ in range(500)]
    cases = _cases(spark, rows, ["edad_anios", "sexo", "fecha_notificacion", "codigo_departamento", "codigo_municipio", "estado"])
    k = 7
    plain = [[f"{date[:7]}-01" if date else None, age // 10 * 10 if age is not None and age >= 0 else None, sex, dept, town, state]
             for age, sex, date, dept, town, state in rows]
    for hidden in (4, 3):  # the municipality, then the department of those without one
        alike = Counter(tuple(r[:5]) for r in plain)
        for r, few in [(r, alike[tuple(r[:5])] < k) for r in plain]:
            if few and (hidden == 4 or r[4] is None):
                r[hidden] = None
    alike = Counter(tuple(r[:5]) for r in plain)
    expected = Counter(tuple(r) for r in plain if alike[tuple(r[:5])] >= k)
    counts = disclosure.anonymous_counts(cases, k)
    got = Counter(tuple(str(v) if i == 0 and v else v for i, v in enumerate(r)) for r in disclosure.list_cases(counts.where("not retenido")).collect())
    assert got == expected and 0 < sum(got.values()) < len(rows)
    assert counts.agg(F.sum("n")).first()[0] == len(rows)


def test_long_groups_are_listed_whole(spark, monkeypatch):
    monkeypatch.setattr(disclosure, "STEP", 3)
    row = "null as mes, 1 as banda, 'F' as sexo, null as codigo_departamento, null as codigo_municipio, null as estado"
    assert [disclosure.list_cases(spark.sql(f"select {row}, {n}L as n")).count() for n in (1, 3, 7)] == [1, 3, 7]


def test_bulletins_go_on_from_the_stored_ones(spark, tmp_path):
    say = lambda i, state: json.dumps({"id_de_caso": i, "estado": state})
    runs = [(1, 0, say("1", "Leve")), (1, 1, say(" 1", "fallecido ")), (1, 2, say("2", "Leve")),  # the later record of a run counts
            (3, 0, "cut off {"), (4, 0, say("1", "Recuperado")), (4, 1, say("2", "FALLECIDO")), (4, 2, say("3", "Fallecido")),
            (5, 0, say("2", "Fallecido")), (5, 1, say("x", "Fallecido"))]
    expected = [(1, 2, 1, 0, 2, 1), (3, 0, 0, 0, 2, 1), (4, 1, 2, 1, 3, 2), (5, 0, 0, 0, 3, 2)]
    path = f"{tmp_path}/state"
    for last in (1, 4, 4, 5, 5):  # as the runs come in, some twice
        rows = spark.createDataFrame([r for r in runs if r[0] <= last], "batch_id long, offset_no long, payload string")
        rows.write.mode("overwrite").parquet(f"{tmp_path}/{last}/api_case_json.parquet")
        got = sorted(map(tuple, fetch_run_bulletin(spark, f"{tmp_path}/{last}", path).collect()))
        assert got == [r for r in expected if r[0] <= last]
    assert sorted(map(tuple, fetch_run_bulletin(spark, f"{tmp_path}/5").collect())) == expected  # all runs at once


def test_later_cases_never_change_a_past_forecast(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["05", "05", "11"]), f"2021-{m:02}-{rng.randrange(1, 29):02}") for m in range(1, 8) for _ in range(120)] + [("11", "2021-07-30")]
    cases = _cases(spark, rows, ["codigo_departamento", "fecha_notificacion"])
    got = models.backtest_forecast(cases).collect()
    cuts = sorted({str(r.corte) for r in got})
    assert cuts[-1] == "2021-07-16" and cuts[-2] == "2021-06-18" and cuts[0] >= "2021-02-26" and len(got) == len(cuts) * 2 * 14
    daily = Counter(rows)
    assert all(r.casos == daily[r.codigo_departamento, str(r.fecha)] for r in got)
    then = {(r.codigo_departamento, r.fecha): r.prevision for r in models.forecast_daily(cases.where("fecha_notificacion <= '2021-06-18'")).collect()}
    last = max(d for _, d in rows if d <= "2021-06-18")
    if last == "2021-06-18":
        assert {(r.codigo_departamento, r.fecha): r.pronostico for r in got if str(r.corte) == last} == pytest.approx(then)
    week = [f"2021-07-{d}" for d in range(10, 17)]
    assert {r.referencia for r in got if str(r.corte) == "2021-07-16" and r.codigo_departamento == "11"} == {sum(daily["11", d] for d in week) / 7}


@pytest.mark.parametrize("rows", [0, 3, 10, 57])
def test_groups_of_equal_size_by_rank(spark, rows):
    values = [(i * 7 % 20 / 20, float(i % 3 == 0)) for i in range(rows)]
    scored = spark.createDataFrame(values, "p_muerte double, label double").repartition(4)
    assert [r[0] for r in ranked(scored, "p_muerte").orderBy("posicion").select("p_muerte").collect()] == sorted(v for v, _ in values)
    got = models.calibration(scored).orderBy("decil").collect()
    sizes = [rows // 10 + (g < rows % 10) for g in range(10)]
    assert [(r.decil, r.casos) for r in got] == [(g + 1, n) for g, n in enumerate(sizes) if n]
    ordered = sorted(v for v, _ in values)
    for r in got:
        begin = sum(sizes[:r.decil - 1])
        assert r.tasa_prevista == pytest.approx(sum(ordered[begin:begin + r.casos]) / r.casos)
    assert sum(r.muertes for r in got) == sum(v for _, v in values)
