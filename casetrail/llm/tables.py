"""Reading the input tables and storing intermediate ones."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import casetrail
from casetrail.session import new_work_dir
from casetrail.sinks.folders import remove_made

BATCH_ROWS = 1000
_shipped: set[str] = set()
_stored: list[str] = []  # folders that this process has written


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application."""
    if (app := spark.sparkContext.applicationId) not in _shipped:
        root = Path(casetrail.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{root.name}", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """(doc_id bigint, text string), NULL text as empty, and ``more`` columns; others are left in the scan.

    Whole texts go to Python in Arrow batches, so the session's batch size is lowered to
    BATCH_ROWS rows: a batch of very long texts must fit in a worker's memory.
    """
    ship_package(docs.sparkSession)
    conf = docs.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    _stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


def store_last(make: Callable[[], DataFrame], name: str, spent: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Store what ``make`` returns, then remove all that was stored on the way to it, and the ``spent`` folders.

    Returns the stored table and its folder. ``spent`` may hold only folders that this function returned.
    """
    before = len(_stored)
    result = store(make(), name)
    *passing, path = _stored[before:]
    del _stored[before:]
    for folder in [*passing, *spent]:
        remove_made(result.sparkSession, folder)
    return result, path


def larger_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, for work that costs much for each batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def keep_texts(docs: DataFrame, decide: Callable[[list[str]], list[bool]], batch_bytes: int = 0) -> DataFrame:
    """The rows of ``docs`` for whose texts ``decide`` gives True, with all their columns.

    ``decide`` gets the texts of an Arrow batch, or with ``batch_bytes`` those of larger batches.
    """
    id_and_text(docs)

    def keep(batches):
        for batch in larger_batches(batches, batch_bytes) if batch_bytes else batches:
            yield batch.filter(pa.array(decide([t or "" for t in batch["text"].to_pylist()]), pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
