"""What each fetch run of the register brought: new cases, deaths and deaths taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.text import trim_controls
from casetrail.operators.changes import api_snapshot_records
from casetrail.spec import DEATH

REGISTER = "id_de_caso long, batch_id long, muerto boolean"
BULLETIN = "batch_id long, casos_nuevos long, muertes_nuevas long, muertes_retiradas long, casos_total long, muertes_total long"
_NEWS = ["casos_nuevos", "muertes_nuevas", "muertes_retiradas"]


def run_states(payloads: DataFrame) -> DataFrame:
    """(id_de_caso, batch_id, muerto): each case as a run last gave it."""
    records = api_snapshot_records(payloads)
    last = records.groupBy("id_de_caso", "batch_id").agg(F.max_by("estado", "offset_no").alias("estado"))
    dead = F.coalesce(F.lower(trim_controls(F.col("estado"))) == DEATH.lower(), F.lit(False))
    return last.select("id_de_caso", "batch_id", dead.alias("muerto"))


def next_bulletins(payloads: DataFrame, register: DataFrame, published: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(register, bulletins) after the runs of ``payloads`` that follow the last published one.

    ``register`` is the state after that run. A case's states are compared in the order of the
    runs, so any number of new runs is one pass; totals go on from the last bulletin.
    """
    last = published.agg(F.max("batch_id").alias("_last"))  # one row
    new = payloads.crossJoin(F.broadcast(last)).where("_last is null or batch_id > _last").drop("_last")
    states = run_states(new).withColumn("_new", F.lit(True)).unionByName(register.withColumn("_new", F.lit(False)))
    in_time = Window.partitionBy("id_de_caso").orderBy("batch_id")
    was_dead = F.coalesce(F.lag("muerto").over(in_time), F.lit(False))
    steps = states.select("*", was_dead.alias("_was"), F.lag("muerto").over(in_time).isNull().alias("_first"))
    news = steps.where("_new").groupBy("batch_id").agg(
        F.count_if("_first").alias("casos_nuevos"), F.count_if(F.expr("muerto and not _was")).alias("muertes_nuevas"),
        F.count_if(F.expr("_was and not muerto")).alias("muertes_retiradas"))
    every = new.select("batch_id").distinct().join(news, "batch_id", "left").fillna(0, _NEWS)  # also runs without a valid record
    so_far = Window.orderBy("batch_id")  # a row for each run
    before = published.agg(*[F.coalesce(F.max_by(c, "batch_id"), F.lit(0)).alias(f"_{c}") for c in ("casos_total", "muertes_total")])
    bulletins = every.crossJoin(F.broadcast(before)).select(
        "batch_id", *_NEWS, (F.col("_casos_total") + F.sum("casos_nuevos").over(so_far)).alias("casos_total"),
        (F.col("_muertes_total") + F.sum(F.col("muertes_nuevas") - F.col("muertes_retiradas")).over(so_far)).alias("muertes_total"))
    current = states.groupBy("id_de_caso").agg(F.max(F.struct("batch_id", "muerto")).alias("s")).select("id_de_caso", "s.*")
    return current, published.unionByName(bulletins)
