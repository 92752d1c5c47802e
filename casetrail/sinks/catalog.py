"""Publishing refined folders as catalog tables."""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casetrail.sources.files import read_parquet

log = logging.getLogger(__name__)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class PublishError(RuntimeError):
    """One or more tables could not be published; ``failed`` maps table name to the error."""

    def __init__(self, failed: dict[str, str]):
        self.failed = failed
        super().__init__("failed to publish: " + ", ".join(sorted(failed)))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if not _NAME.match(database):
        raise ValueError(f"invalid database name {database!r}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Let the table show the rows stored in ``folder``."""
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == stored.schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            return
        spark.sql(f"DROP TABLE {name}")  # other columns: the catalog has no single step for that
    spark.catalog.createTable(name, path=folder, source="parquet", schema=stored.schema)


def _replace(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Store ``rows`` in a new folder and only then let the table point to it."""
    rows.write.parquet(folder)
    point_table(spark, name, folder)


def publish_tables(spark: SparkSession, database: str, paths_by_table: dict[str, str],
                   mode: str = "overwrite", location: str | None = None,
                   raise_on_failure: bool = True) -> DataFrame:
    """Load each folder's Parquet files into ``database.table``; try every table before failing.

    ``mode`` is ``overwrite`` (default: a second publish leaves the same rows) or ``append``.
    An overwritten table keeps its rows until the new ones are stored whole in a folder of their
    own; folders of earlier versions stay until their owner removes them.
    Returns one row per published table with the row count the table holds afterwards.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    ensure_database(spark, database, location)
    base = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    counts: list[tuple[str, int]] = []
    failed: dict[str, str] = {}
    for table, path in paths_by_table.items():
        if not _NAME.match(table):
            failed[table] = "invalid table name"
            continue
        name = f"`{database}`.`{table}`"
        try:
            rows = read_parquet(spark, path)
            if mode == "overwrite" or not spark.catalog.tableExists(name):
                _replace(spark, name, rows, f"{base}/{table}-{uuid.uuid4().hex[:12]}")
            else:
                rows.write.mode("append").saveAsTable(name)
            counts.append((table, spark.table(name).count()))
        except Exception as exc:  # every table is attempted; failures are reported together
            log.error("publishing %s failed: %s", table, exc)
            failed[table] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    result = spark.createDataFrame(counts, T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False)]))
    if failed and raise_on_failure:
        raise PublishError(failed)
    return result
