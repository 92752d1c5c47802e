"""The register's past, from its fetch runs: what each run changed, and the reports as of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions import case_id_from_text, report_age
from casetrail.operators.conform import records_to_table
from casetrail.operators.standardize import STANDARD_COLUMNS, typed_api_rows
from casetrail.spec import API_COLUMNS, DEATH, RECOVERY

AUDITED = [c for c in STANDARD_COLUMNS if c not in ("id_de_caso", "fuente", "nombre_departamento")]
REGISTER = "id_de_caso long, batch_id long, " + ", ".join(f"{c} string" for c in AUDITED)
CHANGES = "id_de_caso long, batch_id long, campo string, valor_anterior string, valor_nuevo string"
MEASURES = ["total_casos", "edades", "suma_edades", "total_fallecidos", "total_recuperados"]


def _last_of_run(records: DataFrame, fields: list[str]) -> DataFrame:
    """(id_de_caso, batch_id, fields): the last record that a run holds of each case."""
    return (records.groupBy("id_de_caso", "batch_id").agg(F.max_by(F.struct(*fields), "offset_no").alias("_last"))
            .select("id_de_caso", "batch_id", "_last.*"))


def audit_runs(payloads: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(register, changes) after the runs of ``payloads``, which follow those that ``register`` comes from.

    Values are compared after they were typed, so another spelling of the same date is no change.
    A case that a run leaves out keeps its state.
    """
    records = typed_api_rows(records_to_table(payloads, "payload", API_COLUMNS, keep=["batch_id", "offset_no"]), ["batch_id", "offset_no"])
    states = (_last_of_run(records, AUDITED).select("id_de_caso", "batch_id", *[F.col(c).cast("string").alias(c) for c in AUDITED])
              .withColumn("_new", F.lit(True)).unionByName(register.withColumn("_new", F.lit(False))))
    before = F.lag(F.struct(*AUDITED)).over(Window.partitionBy("id_de_caso").orderBy("batch_id"))
    pairs = F.array(*[F.struct(F.lit(c).alias("campo"), F.col(f"_before.{c}").alias("valor_anterior"), F.col(c).alias("valor_nuevo"))
                      for c in AUDITED])
    changes = (states.withColumn("_before", before).where("_new and _before is not null")
               .select("id_de_caso", "batch_id", F.inline(pairs)).where("not (valor_anterior <=> valor_nuevo)"))
    current = states.groupBy("id_de_caso").agg(F.max_by(F.struct("batch_id", *AUDITED), "batch_id").alias("_s")).select("id_de_caso", "_s.*")
    return current, changes


def _measures(rows: DataFrame, keys: list[str], sign: str = "1") -> DataFrame:
    """Sums from which the department reports follow; with ``sign`` -1, rows are taken back."""
    age = report_age(F.col("edad"))
    values = [F.lit(1), age.isNotNull().cast("int"), age, (F.col("estado") == DEATH).cast("int"), (F.col("estado") == RECOVERY).cast("int")]
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(v.cast("long") * F.expr(sign)), F.lit(0)).alias(n) for v, n in zip(values, MEASURES)])


def register_records(payloads: DataFrame) -> DataFrame:
    """Fetched records with a valid id, under the API's names, with their run and place in it."""
    records = records_to_table(payloads, "payload", API_COLUMNS, keep=["batch_id", "offset_no"])
    return records.withColumn("id_de_caso", case_id_from_text(F.col("id_de_caso"))).where("id_de_caso is not null")


def reports_by_run(records: DataFrame, db: DataFrame, runs: DataFrame) -> DataFrame:
    """The department reports as they were after each of ``runs`` (batch_id).

    ``records`` are the register's (id_de_caso, batch_id, offset_no, nombre_departamento, edad,
    estado), ``db`` the database rows, the same in every report. A record counts from its run until
    the next one that holds its case. So each is added once and taken back once, however many runs follow.
    """
    name, fields = "nombre_departamento", ["nombre_departamento", "edad", "estado"]
    held = _last_of_run(records, fields).withColumn("_until", F.lead("batch_id").over(Window.partitionBy("id_de_caso").orderBy("batch_id")))
    moves = F.array(F.struct(F.col("batch_id").alias("_run"), F.lit(1).alias("_sign")), F.struct(F.col("_until").alias("_run"), F.lit(-1).alias("_sign")))
    api = _measures(held.select(*fields, F.inline(moves)).where("_run is not null"), [name, "_run"], "_sign")
    every = F.broadcast(runs.agg(F.sort_array(F.collect_set("batch_id")).alias("_runs")))  # one row, a number for each run
    stable = _measures(db, [name]).crossJoin(every).select(name, F.get("_runs", F.lit(0)).alias("_run"), *MEASURES).where("_run is not null")
    steps = api.unionByName(stable).groupBy(name, "_run").agg(*[F.sum(m).alias(m) for m in MEASURES])
    in_time = Window.partitionBy(name).orderBy("_run")  # a row for each run
    totals = steps.select(name, "_run", F.lead("_run").over(in_time).alias("_next"), *[F.sum(m).over(in_time).alias(m) for m in MEASURES])
    lasts = F.filter("_runs", lambda r: (r >= F.col("_run")) & (F.col("_next").isNull() | (r < F.col("_next"))))
    return (totals.where("total_casos > 0").crossJoin(every).withColumn("batch_id", F.explode(lasts))
            .select("batch_id", name, "total_casos", F.expr("suma_edades / nullif(edades, 0)").alias("edad_promedio"),
                    "total_fallecidos", "total_recuperados"))
