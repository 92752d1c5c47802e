"""Grouping case ids that share identical personal and date details.

Links are never materialised as pairs: every record points at its signature (a star), so a
signature shared by many records costs one row per record, not one per pair: each record is
linked with the smallest id of its signature. The records are typed once and stored in the
shared checkpoint folder before the components are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.operators.components import connected_components
from casetrail.operators.standardize import typed_api_rows, typed_db_rows
from casetrail.session import shared_dir

SIGNATURE = ["codigo_municipio", "sexo", "edad_anios", "fecha_notificacion", "fecha_inicio_sintomas"]


def record_signatures(api: DataFrame, db: DataFrame) -> DataFrame:
    """(node, key): case id and a hash-free signature struct, for records with all five fields set."""
    rows = typed_api_rows(api).select("id_de_caso", *SIGNATURE).unionByName(
        typed_db_rows(db).select("id_de_caso", *SIGNATURE))
    complete: Column = F.lit(True)
    for c in SIGNATURE:
        complete = complete & F.col(c).isNotNull()
    return (rows.where(complete)
            .select(F.col("id_de_caso").alias("node"), F.struct(*SIGNATURE).alias("key")).distinct())


def group_labels(records: DataFrame) -> DataFrame:
    """(node, label): label is the smallest node reachable through shared keys, for nodes that share one."""
    shared_dir(records.sparkSession)
    records = records.checkpoint()
    smallest = records.groupBy("key").agg(F.min("node").alias("label"))
    return connected_components(records.join(smallest, "key").select("node", "label")).toDF("node", "label")


def link_case_records(cases: DataFrame, api: DataFrame, db: DataFrame) -> DataFrame:
    """One row per case id: grupo, the smallest id of its component, and tamano, its size."""
    labels = group_labels(record_signatures(api, db))
    ids = cases.select("id_de_caso")
    grouped = (ids.join(labels.withColumnRenamed("node", "id_de_caso"), "id_de_caso", "left")
               .select("id_de_caso", F.coalesce("label", "id_de_caso").alias("grupo")))
    sizes = grouped.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano"))
    return grouped.join(sizes, "grupo").select("id_de_caso", "grupo", "tamano")
