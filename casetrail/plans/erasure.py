"""Removing withdrawn cases from everything that a run of the report flow has stored.

A zone's folder can't be rewritten while it is read. So the rows that stay are first written to a
copy beside it, and the folder is then replaced from the copy. If a run stops in between, the next
one first completes that replacement, so no kept row is lost. Each copy is removed as soon as its
folder is replaced, so the store never holds more than one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.functions import case_id_from_text
from casetrail.operators.changes import winning_changes
from casetrail.plans.flow import analyze_trusted_zone
from casetrail.plans.refined import DEFAULT_DATABASE
from casetrail.plans.trusted import read_trusted_zone, write_trusted_zone
from casetrail.sinks.files import land_csv, land_lines, write_parquet
from casetrail.sinks.folders import exists, is_whole, remove_made
from casetrail.sources.files import read_csv
from casetrail.spec import CASE_ID


def withdrawn_ids(updates: DataFrame) -> DataFrame:
    """Ids whose latest change by event time withdraws the case."""
    return winning_changes(updates).where(F.col("op") == "D").select(F.col(CASE_ID).alias("_withdrawn"))


def without_cases(rows: DataFrame, case_id: Column, ids: DataFrame) -> DataFrame:
    """The rows whose id is not among ``ids``; rows without a valid id stay, spread over all tasks."""
    keyed = rows.withColumn("_key", F.coalesce(case_id_from_text(case_id), -1 - F.monotonically_increasing_id()))
    return keyed.join(ids, F.col("_key") == F.col("_withdrawn"), "left_anti").drop("_key")


def _stored_records(spark: SparkSession, root: str) -> dict[str, tuple[Callable, Callable, Column]]:
    """Folders of a run that may hold case records: how to read, how to write, and where the id is."""
    column, json_id = F.col(CASE_ID), lambda c: F.get_json_object(c, f"$.{CASE_ID}")
    lines = (spark.read.text, land_lines, json_id("value"))
    pages = (spark.read.parquet, write_parquet, json_id("record"))
    unchanged = {"nullValue": "\ufdd0", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}  # keeps "" apart from NULL
    return {f"{root}/raw/{name}": how for name, how in {
        "api_csv": (lambda path: read_csv(spark, path, multi_line=True, **unchanged), land_csv, column),
        "db_json": lines, "api_json": lines, "_fetched": pages, "_pages": pages, "cuarentena_api": pages}.items()} | {
        f"{root}/trusted/casos": (lambda path: read_trusted_zone(spark, path), write_trusted_zone, column)}


def erase_withdrawn_cases(spark: SparkSession, root: str, updates: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Erase the cases that ``updates`` withdraws from the zones under ``root`` and renew the reports.

    All other rows stay as they are, repeats, header lines and rows without a valid id included. A
    second run changes nothing. Returns the new reports.
    """
    listed = f"{root}/_limpio/retirados"  # found once; a short list is sent to the rows, not the rows to it
    write_parquet(withdrawn_ids(updates), listed)
    ids = spark.read.parquet(listed)
    for folder, (read, write, case_id) in _stored_records(spark, root).items():
        if not exists(spark, folder):
            continue
        copy = f"{root}/_limpio/{folder.removeprefix(root).strip('/').replace('/', '-')}"
        if is_whole(spark, copy):  # left by a run that stopped while it replaced the folder
            write(read(copy), folder)
        write(without_cases(read(folder), case_id, ids), copy)
        write(read(copy), folder)
        remove_made(spark, copy)
    remove_made(spark, listed)
    return analyze_trusted_zone(spark, f"{root}/trusted/casos", f"{root}/refined", database, f"{root}/warehouse/{database}.db")
