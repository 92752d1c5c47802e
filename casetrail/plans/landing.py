"""Extracting the sources into the raw zone.

The API extract fetches ordered pages in parallel up to a record limit, or to the register's end. Records that are not
JSON objects are quarantined and do not count toward the limit; when they leave the first
pages short of the limit, further pages are fetched for the remainder. The limit is applied
by ranking valid records page by page (a running count over one row per page), so no step
orders the whole extract in one task.

The database extract reads the table in parallel id ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrail.operators.conform import json_object, records_to_table
from casetrail.session import new_work_dir
from casetrail.sinks.files import land_csv, land_json, land_lines
from casetrail.sources import api as api_source
from casetrail.sources.files import read_json
from casetrail.sources.tables import load_table
from casetrail.spec import API_COLUMNS

DEFAULT_LIMIT = 10_000


class IncompleteRegister(RuntimeError):
    """The register was not read from its first to its last record."""


def fetch_register(spark: SparkSession, staging: str, limit: int | None, page_size: int, pages_at_once: int | None = None,
                   **source_options) -> DataFrame:
    """Fetched pages holding at least ``limit`` valid records, or every record (always so without a limit).

    Each round of pages is stored under ``staging`` as soon as it is fetched, so later steps
    (and retried tasks) read the stored pages instead of calling the API again. The records must
    follow each other without a gap, and after the last one the register must have none: one that
    sends smaller pages than asked for is not taken for one that has ended.
    """
    pages_at_once = pages_at_once or 2 * spark.sparkContext.defaultParallelism
    next_page, valid, exhausted, round_no = 0, 0, False, 0
    while not exhausted and (limit is None or valid < limit):
        pages = pages_at_once if limit is None else max(1, math.ceil((limit - valid) / page_size))
        batch = api_source.read_pages(spark, next_page, pages, page_size, **source_options)
        batch.withColumn("_ok", json_object(F.col("record")).isNotNull()).write.mode("overwrite").parquet(
            f"{staging}/round={round_no}")
        stats = spark.read.parquet(f"{staging}/round={round_no}").agg(
            F.count("*").alias("n"), F.count_if("_ok").alias("v"), F.max("position").alias("last")).first()
        end = next_page * page_size + stats["n"]
        if stats["n"] and stats["last"] != end - 1:
            raise IncompleteRegister(f"the register sends fewer than {page_size} records a page; ask for smaller pages")
        next_page += pages
        valid += int(stats["v"])
        exhausted = int(stats["n"]) < pages * page_size
        round_no += 1
    if exhausted and not api_source.read_pages(spark, end, 1, 1, **source_options).isEmpty():
        raise IncompleteRegister(f"the register goes on after record {end}, where a page ended early; ask for smaller pages")
    return spark.read.parquet(*[f"{staging}/round={i}" for i in range(round_no)])


def take_first_valid(fetched: DataFrame, limit: int | None) -> tuple[DataFrame, DataFrame]:
    """(taken, quarantined): the first ``limit`` valid records by position, and the invalid ones before the cut.

    Nothing is cut while the limit isn't reached, so invalid records at the end count too.
    """
    valid = fetched.where("_ok")
    if limit is None:
        return valid.drop("_ok"), fetched.where(~F.col("_ok")).drop("_ok")
    per_page = valid.groupBy("page").agg(F.count("*").alias("_n"))
    before = per_page.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = (valid.join(before.select("page", "_before"), "page")
              .withColumn("_rank", F.col("_before") + F.row_number().over(Window.partitionBy("page").orderBy("position"))))
    taken = ranked.where(F.col("_rank") <= limit).drop("_before", "_rank", "_ok")
    last = taken.agg(F.when(F.count(F.lit(1)) >= limit, F.max("position")).alias("_cut"))
    quarantined = (fetched.where(~F.col("_ok")).crossJoin(F.broadcast(last))
                   .where(F.col("_cut").isNull() | (F.col("position") < F.col("_cut"))).drop("_cut", "_ok"))
    return taken, quarantined


def flatten_api_records(records: DataFrame) -> DataFrame:
    """batch_id, offset_no and the 23 API columns as text, values as sent; other keys dropped."""
    return records_to_table(records, "record", API_COLUMNS, keep=["batch_id", "offset_no"])


def land_api_extract(spark: SparkSession, raw_dir: str, limit: int | None = DEFAULT_LIMIT, page_size: int = 1000,
                     **source_options) -> DataFrame:
    """Fetch up to ``limit`` valid records (None: all) and land them: JSON Lines, CSV with API names, quarantine."""
    fetched = fetch_register(spark, f"{raw_dir}/_pages", limit, page_size, **source_options)
    taken, quarantined = take_first_valid(fetched, limit)
    taken.select("batch_id", "offset_no", "position", "record").write.mode("overwrite").parquet(f"{raw_dir}/_fetched")
    quarantined.write.mode("overwrite").parquet(f"{raw_dir}/cuarentena_api")
    stored = spark.read.parquet(f"{raw_dir}/_fetched")
    land_lines(stored.select("record"), f"{raw_dir}/api_json")
    rows = flatten_api_records(stored)
    land_csv(rows.select(*API_COLUMNS), f"{raw_dir}/api_csv")
    return flatten_api_records(spark.read.parquet(f"{raw_dir}/_fetched"))


def land_api_records(spark: SparkSession, tables_dir: str, limit: int = DEFAULT_LIMIT, page_size: int = 1000,
                     raw_dir: str | None = None) -> DataFrame:
    """The API extract, with the archived fetch log ``api_case_json`` standing in for the live API."""
    log_path = f"{tables_dir.rstrip('/')}/api_case_json.parquet"
    batches = api_source.archive_batches(load_table(spark, tables_dir, "api_case_json"))
    raw_dir = raw_dir or f"{new_work_dir(spark, 'raw')}"
    return land_api_extract(spark, raw_dir, limit, page_size, kind="archive", path=log_path, batches=batches)


# --- database table -------------------------------------------------------------------------------

def read_id_ranges(table: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """The table in ``num_ranges`` ranges of ids, each a partition; rows without an id are in the first."""
    return table.repartitionByRange(num_ranges, column)


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str, num_ranges: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``num_ranges`` parallel ranges of ``column``; credentials come in ``properties``.

    The ranges lie between the smallest and largest value now in the table. The first and the last
    are open, so rows added meanwhile and rows without an id are read too.
    """
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties or {}).first()
    lo, hi = (int(bounds[0]), int(bounds[1])) if bounds[0] is not None else (0, 0)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_ranges,
                           properties=properties or {})


def land_db_table(spark: SparkSession, tables_dir: str, num_ranges: int = 8, raw_dir: str | None = None) -> DataFrame:
    """The database extract landed as JSON Lines, with ``db_case_rows`` standing in for the table."""
    table = load_table(spark, tables_dir, "db_case_rows")
    raw_dir = raw_dir or f"{new_work_dir(spark, 'raw')}"
    land_json(read_id_ranges(table, "id_de_caso", num_ranges), f"{raw_dir}/db_json")
    return read_json(spark, f"{raw_dir}/db_json", schema=table.schema).select(*table.columns)
