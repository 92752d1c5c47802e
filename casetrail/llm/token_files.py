"""Documents as flat token files: one unsigned integer after another, memory-mapped by trainers.

Documents are range-partitioned and sorted by doc_id (NULL first). Each partition writes
``<part>.ids`` (16-bit ids if the vocabulary allows it, else 32-bit) and ``<part>.docs``, a
64-bit offset of each document's end followed by a 64-bit doc_id. A file's name is new for every
attempt and only the manifest, written last, says which files count, so lost executors and
repeated attempts leave the output whole. Where a partition begins in the whole corpus is the
prefix sum of the sizes before it.

NULL text is empty; every document ends with ``end_id``. Repeated rows are written as often as
they occur.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrail.llm.encoding import encoder
from casetrail.llm.tables import id_and_text, open_folder, ship_package

_PART = "part long, ids string, docs string, width long, n_docs long, n_nulls long, n_tokens long"


def _map(path: str, dtype) -> np.ndarray:
    """A flat file, memory-mapped where the shared folder is mounted."""
    system, name = open_folder(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r") if system.get_file_info(name).size else np.empty(0, dtype)
    with system.open_input_file(name) as f:
        return np.frombuffer(f.read(), dtype)


def write_token_files(docs: DataFrame, out_dir: str, tokenizer: str, end_id: int) -> None:
    """Encode all documents into ``out_dir`` (a folder that executors share) and write its manifest."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, code = TaskContext.get().partitionId(), encoder(tokenizer)
        end, name = np.array([end_id], code.dtype).tobytes(), f"{part:07d}-{uuid.uuid4().hex[:12]}"
        system, folder = open_folder(out_dir)
        system.create_dir(folder, recursive=True)
        n_docs = n_nulls = n_tokens = 0
        with system.open_output_stream(f"{folder}/{name}.ids") as ids, \
                system.open_output_stream(f"{folder}/{name}.docs") as index:
            for batch in batches:
                coded = [x + end for x in code.encode(batch["text"].to_pylist())]
                ids.write(b"".join(coded))
                rows = np.empty((len(coded), 2), "<i8")
                rows[:, 0] = n_tokens + np.cumsum([len(x) // code.width for x in coded])
                rows[:, 1] = batch["doc_id"].fill_null(0).to_numpy()
                index.write(rows.tobytes())
                n_docs, n_nulls = n_docs + len(rows), n_nulls + batch["doc_id"].null_count
                n_tokens = int(rows[-1, 0]) if len(rows) else n_tokens
        if n_docs:
            yield pa.RecordBatch.from_pylist([{
                "part": part, "ids": f"{name}.ids", "docs": f"{name}.docs", "width": code.width,
                "n_docs": n_docs, "n_nulls": n_nulls, "n_tokens": n_tokens}])

    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, _PART).write.parquet(f"{out_dir}/manifest"))


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per document, from the files: doc_id, start (ids before it), n_tokens and ids_crc32 (of 32-bit ids)."""
    ship_package(spark)
    manifest = spark.read.schema(_PART).parquet(f"{out_dir}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                ids = _map(f"{out_dir}/{p['ids']}", f"<u{p['width']}")
                index = _map(f"{out_dir}/{p['docs']}", "<i8").reshape(-1, 2)
                for a in range(0, len(index), 10_000):
                    ends = index[a:a + 10_000, 0]
                    starts = np.concatenate([[index[a - 1, 0] if a else 0], ends[:-1]])
                    crc = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(starts, ends)]
                    null = np.arange(a, a + len(ends)) < p["n_nulls"]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(index[a:a + 10_000, 1], pa.int64(), mask=null), pa.array(starts + p["base"], pa.int64()),
                         pa.array(ends - starts, pa.int64()), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
    tasks = max(1, manifest.count())  # stated, as Spark would join the few small rows into one task
    return (parts.repartition(tasks, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
