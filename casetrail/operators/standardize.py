"""One typed row per case from both feeds.

Each feed is typed on its own (padded codes, parsed dates, age in years, canonical status),
the two are stacked, and one row per case id is kept: the database row wins, and among API
rows the latest publication date wins. The choice is a single grouped ``max`` over a struct
whose leading fields are the priority, so rows are combined map-side before the one shuffle on
the case id; re-fetched copies of a record collapse before they cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions import (
    age_in_years, canonical_status, case_id_from_text, clean_text, lenient_int, pad_code, parse_case_date, report_age,
)

STANDARD_COLUMNS = [
    "id_de_caso", "fuente", "codigo_departamento", "codigo_municipio", "nombre_departamento",
    "fecha_reporte", "fecha_notificacion", "fecha_inicio_sintomas", "fecha_diagnostico",
    "fecha_muerte", "fecha_recuperacion", "edad_anios", "sexo", "tipo_contagio", "ubicacion",
    "estado", "recuperado", "tipo_recuperacion",
]
# the typed fields of a feed row, before the department name is looked up
_FIELDS = [c for c in STANDARD_COLUMNS if c not in ("id_de_caso", "nombre_departamento")]
# the order in which they decide between two rows of a case from the same feed
_DECIDING = ["fecha_reporte", *[f for f in _FIELDS if f not in ("fuente", "fecha_reporte")]]
_DATES = [f for f in _FIELDS if f.startswith("fecha_")]
_TEXTS = ["sexo", "tipo_contagio", "ubicacion", "recuperado", "tipo_recuperacion"]


def fields_for(columns: Sequence[str]) -> list[str]:
    """The typed fields that ``columns`` depend on: themselves and all that decide between rows before them."""
    needed = {"codigo_departamento" if c == "nombre_departamento" else c for c in columns}
    last = max((i for i, f in enumerate(_DECIDING) if f in needed), default=0)
    return ["fuente", *_DECIDING[:last + 1]]


def _typed(rows: DataFrame, case_id: Column, fuente: str, dept: str, muni: str, reporte: str, notificacion: str,
           inicio: str, diagnostico: str, muerte: str, recuperacion: str, edad: str, unidad: str, sexo: str,
           contagio: str, ubicacion: str, estado: str, recuperado: str, tipo_rec: str, keep: Sequence[str],
           fields: Sequence[str]) -> DataFrame:
    """Typed ``fields`` of one feed, named by the feed's own columns; those in ``keep`` are carried along as they are.

    The dates, and the texts that are only trimmed, are each one array to which one rule is applied.
    Written out for every column, the rules make one generated method that is too long for the JVM
    to compile, and the whole step then runs many times slower.
    """
    c = F.col
    dates = {n: c(x).cast("string") for n, x in zip(_DATES, (reporte, notificacion, inicio, diagnostico, muerte, recuperacion)) if n in fields}
    texts = {n: c(x).cast("string") for n, x in zip(_TEXTS, (sexo, contagio, ubicacion, recuperado, tipo_rec)) if n in fields}
    parsed = rows.select(
        *keep,
        case_id.alias("id_de_caso"),
        report_age(clean_text(c(edad).cast("string"))).alias("_edad"),
        lenient_int(c(unidad)).alias("_unidad"),
        pad_code(c(dept), 2).alias("codigo_departamento"),
        pad_code(c(muni), 5).alias("codigo_municipio"),
        F.transform(F.array(*dates.values()), parse_case_date).alias("_dates"),
        F.transform(F.array(*texts.values()), clean_text).alias("_texts"),
        canonical_status(c(estado)).alias("estado"),
    ).where(F.col("id_de_caso").isNotNull())
    typed = {
        "fuente": F.lit(fuente), "edad_anios": age_in_years(F.col("_edad"), F.col("_unidad")),
        **{n: F.get("_dates", F.lit(i)) for i, n in enumerate(dates)},
        **{n: F.get("_texts", F.lit(i)) for i, n in enumerate(texts)},
    }
    if "sexo" in texts:
        typed["sexo"] = F.upper(typed["sexo"])
    return parsed.select(*keep, "id_de_caso", *[typed.get(f, F.col(f)).alias(f) for f in _FIELDS if f in fields])


def typed_api_rows(api: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = _FIELDS) -> DataFrame:
    """API rows with a valid id (trimmed, 1-18 digits), typed; other rows are dropped."""
    return _typed(api, case_id_from_text(F.col("id_de_caso")), "api", "departamento", "ciudad_municipio",
                  "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_inicio_sintomas", "fecha_diagnostico",
                  "fecha_muerte", "fecha_recuperado", "edad", "unidad_medida", "sexo", "fuente_tipo_contagio",
                  "ubicacion", "estado", "recuperado", "tipo_recuperacion", keep, fields)


def typed_db_rows(db: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = _FIELDS) -> DataFrame:
    """Database rows typed by the same rules."""
    return _typed(db, F.col("id_de_caso").cast("long"), "db", "codigo_divipola_departamento",
                  "codigo_divipola_municipio", "fecha_reporte_web", "fecha_notificacion", "fecha_inicio_sintomas",
                  "fecha_diagnostico", "fecha_muerte", "fecha_recuperacion", "edad", "unidad_medida_edad", "sexo",
                  "tipo_contagio", "ubicacion_caso", "estado", "recuperado", "tipo_recuperacion", keep, fields)


def pick_one_per_case(typed: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = _FIELDS) -> DataFrame:
    """Keep one row per id: database over API, then the latest fecha_reporte, then the largest row.

    The last key only makes the choice deterministic when two different API rows tie. Fields that
    ``fields_for`` leaves out come last in it, so without them the others are the same.
    """
    ranked = F.struct(
        (F.col("fuente") == "db").alias("_db"),
        *[F.col(f) for f in _DECIDING if f in fields],
        F.col("fuente"), *keep,
    )
    best = typed.groupBy("id_de_caso").agg(F.max(ranked).alias("_best"))
    return best.select("id_de_caso", *[F.col(f"_best.{f}").alias(f) for f in [*[f for f in _FIELDS if f in fields], *keep]])


def case_ids(api: DataFrame, db: DataFrame) -> DataFrame:
    """The ids of the standardized cases alone."""
    ids = api.select(case_id_from_text(F.col("id_de_caso")).alias("id_de_caso")).union(db.select(F.col("id_de_caso").cast("long")))
    return ids.where(F.col("id_de_caso").isNotNull()).distinct()


def department_names(divipola: DataFrame) -> DataFrame:
    """Code -> official department name, one row per department."""
    return (divipola.groupBy(F.col("codigo_divipola_departamento").alias("codigo_departamento"))
            .agg(F.min("nombre_departamento").alias("nombre_departamento")))


def standardize_cases(api: DataFrame, db: DataFrame, divipola: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS) -> DataFrame:
    """One typed row per case id, with the code table's department name.

    Fewer ``columns`` save typing and shuffling the others, and have the same values.
    """
    fields = fields_for(columns)
    cases = pick_one_per_case(typed_api_rows(api, fields=fields).unionByName(typed_db_rows(db, fields=fields)), fields=fields)
    if "nombre_departamento" in columns:
        cases = cases.join(department_names(divipola), "codigo_departamento", "left")
    return cases.select(*columns)
