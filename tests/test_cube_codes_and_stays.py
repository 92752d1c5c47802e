"""The case cube, restored place codes, hospital stays and death disparities against plain counts."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from casetrail.operators import epi
from casetrail.operators.places import restore_codes
from casetrail.operators.ranks import median_by


def test_cube_has_every_subtotal(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["05", "11", None]), rng.choice(["2021-01-03", "2021-01-30", "2021-02-01", None]), rng.choice([3, 8, 15, 97, -1, None]),
             rng.choice(["F", "M", None]), rng.choice(["Fallecido", "Leve", None])) for _ in range(300)]
    cases = spark.createDataFrame(rows, "codigo_departamento string, fecha string, edad_anios int, sexo string, estado string") \
        .withColumn("fecha_notificacion", F.to_date("fecha"))
    groups = defaultdict(list)
    for dept, day, age, sex, state in rows:
        age = age if age is not None and age >= 0 else None
        values = [dept, day and dt.date.fromisoformat(day[:7] + "-01"), age if age is None else min(age // 10 * 10, 90), sex]
        for n in range(5):
            for own in combinations(range(4), n):
                name = ",".join(epi.CUBE[i] for i in own)
                groups[name, *[v if i in own else None for i, v in enumerate(values)]].append((age, state == "Fallecido"))
    expected = {k: (len(v), sum(d for _, d in v), median(ages) if (ages := [a for a, _ in v if a is not None]) else None) for k, v in groups.items()}
    got = epi.case_cube(cases).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == expected and len(got) == len(expected)


def test_codes_from_names(spark):
    places = [("05001", "05", "ANTIOQUIA", "MEDELLÍN"), ("05002", "05", "ANTIOQUIA", "La Unión"), ("76400", "76", "VALLE", "LA UNION"),
              ("52001", "52", "NARIÑO", "PASTO"), ("05483", "05", "ANTIOQUIA", "NARIÑO"), ("76401", "76", "VALLE", "DOBLE"), ("76402", "76", "VALLE", "DOBLE")]
    divipola = spark.createDataFrame(places, "codigo_divipola_municipio string, codigo_divipola_departamento string, nombre_departamento string, nombre_municipio string")
    table = [  # department and municipality: names, codes before, codes after
        ("antioquia", " medellin ", None, None, "05", "05001"), ("Narino", "PASTO", None, None, "52", "52001"),
        ("ANTIOQUIA", "la  unión", None, None, "05", "05002"), (None, "LA UNION", None, None, None, None), (None, "Pasto", None, None, "52", "52001"),
        ("?", "nariño", None, None, "05", "05483"), ("VALLE", "PASTO", None, None, "76", None), ("VALLE", "DOBLE", None, None, "76", None),
        ("VALLE", None, None, "5001", "05", "5001"), ("VALLE", "LA UNIÓN", "5", None, "5", "05002"), (None, "PASTO", None, "x", "52", "x"),
        (None, None, None, None, None, None), ("", "", "05", "05001", "05", "05001"), ("VALLE", "Medellín", "05", None, "05", "05001")]
    rows = spark.createDataFrame([(i, *r[:4]) for i, r in enumerate(table)] * 2,
                                 "id int, nombre_departamento string, nombre_municipio string, codigo_divipola_departamento string, codigo_divipola_municipio string")
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in restore_codes(rows, divipola).collect())
    expected = [(i, *r[4:], r[2:4] != r[4:]) for i, r in enumerate(table)]
    assert got[::2] == expected and got[1::2] == expected


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_median_without_sorting_a_group(spark, step):
    rng = random.Random(step)
    rows = [(k, int(rng.gauss(0, 60)) if rng.random() < 0.9 else None) for k in "abcde" for _ in range(1 + ord(k) % 7 * 40)] + [("one", 3), ("none", None)]
    got = dict(map(tuple, median_by(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", step).collect()))
    values = {k: [v for x, v in rows if x == k and v is not None] for k, _ in rows}
    assert got == {k: median(v) for k, v in values.items() if v}


def test_death_disparity(spark):
    rng = random.Random(6)
    rows = [(rng.choice("1226"), rng.choice([5, 25]), rng.choice(["F", None]), rng.choice(["05", "11"]), "Fallecido" if rng.random() < 0.3 else "Leve") for _ in range(400)]
    rows += [("3", 95, "F", "05", "Leve"), (None, 5, "F", "05", "Fallecido"), ("1", 5, "F", "05", None), ("1", None, "F", "05", "Leve")]
    got = {r.grupo: tuple(r)[1:] for r in epi.death_disparity(spark.createDataFrame(
        rows, "grupo string, edad_anios int, sexo string, codigo_departamento string, estado string")).collect()}
    counted = [r for r in rows if None not in (r[0], r[1], r[4])]
    for group in "126":
        terms = []
        for stratum in {r[1:4] for r in counted}:
            own = [r for r in counted if r[1:4] == stratum]
            a, b, c, d = (sum((r[0] == group) == g and (r[4] == "Fallecido") == dead for r in own) for g in (True, False) for dead in (True, False))
            n = a + b + c + d
            terms.append((a * d / n, b * c / n, (a + d) / n, (b + c) / n))
        R, S = sum(t[0] for t in terms), sum(t[1] for t in terms)
        v = (sum(p * r for r, s, p, q in terms) / (2 * R * R) + sum(p * s + q * r for r, s, p, q in terms) / (2 * R * S)
             + sum(q * s for r, s, p, q in terms) / (2 * S * S))
        own = [r for r in counted if r[0] == group]
        assert got[group] == pytest.approx((len(own), sum(r[4] == "Fallecido" for r in own), R / S, R / S * math.exp(-1.96 * v ** 0.5), R / S * math.exp(1.96 * v ** 0.5)))
    assert got["3"] == (1, 0, None, None, None) and len(got) == 4
