"""Exact duplicates by deterministic block naming.

Each text is cut into fixed-size blocks. Equal blocks get the same integer name, by sorting
them, and different blocks never share one. Then the names of adjacent blocks are paired and
the pairs named in the same way, until every document has a single name. Two texts are equal
exactly when they end with the same name after the same number of levels; no hash decides it.

The texts are shuffled once. A block that many documents share is sent once per Arrow batch,
with the list of its places, so a text with millions of copies does not fill one task.

NULL text counts as empty. An empty text is one empty block. Repeated rows, also those that
repeat their id, are copies of each other. A NULL id loses to every other id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.llm.tables import id_and_text, store

BLOCK_BYTES = 4096
_PLACE = "row long, doc_id long, sha binary, pos int, blocks int"


def _cut(block_bytes: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            places: dict[bytes, list[dict]] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                blocks = -(-len(text) // block_bytes) or 1
                sha = hashlib.sha256(text).digest()
                for pos in range(blocks):
                    places.setdefault(text[pos * block_bytes:(pos + 1) * block_bytes], []).append(
                        {"row": row, "doc_id": doc_id, "sha": sha if pos == 0 else None, "pos": pos, "blocks": blocks})
                row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(places), pa.binary()), pa.array(list(places.values()), _PLACES)], ["block", "places"])
    return cut


_PLACES = pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("sha", pa.binary()),
                              ("pos", pa.int32()), ("blocks", pa.int32())]))


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct blocks of a sorted partition; the partition's number makes names unique."""
    name, last = (TaskContext.get().partitionId() << 33) - 1, None
    for batch in batches:
        names = []
        for block in batch["block"].to_pylist():
            if block != last:
                name, last = name + 1, block
            names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch["places"]], ["name", "places"])


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, doc_id, sha, level, name) per input row; equal (level, name) means equal text."""
    places = f"array<struct<{_PLACE.replace(' ', ':').replace(',:', ',')}>>"
    cut = id_and_text(docs).mapInArrow(_cut(block_bytes), f"block binary, places {places}")
    named = (cut.repartition("block").sortWithinPartitions("block")
             .mapInArrow(_name_sorted, f"name long, places {places}"))
    level0 = store(named.select("name", F.explode("places").alias("p")).select("name", "p.*"), "block-names")

    heads = level0.where("pos = 0").select("row", "doc_id", "sha", "blocks", "name")
    done = [heads.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")]
    names, level = level0.where("blocks > 1").select("row", "pos", "blocks", "name"), 0
    while not names.isEmpty():
        level += 1
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = store(names.groupBy("row", F.expr("cast(pos div 2 as int)").alias("pos"),
                                    F.expr("cast((blocks + 1) div 2 as int)").alias("blocks"))
                      .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")), "block-pairs")
        numbers = store(pairs.select("left", "right").distinct()
                        .withColumn("name", F.monotonically_increasing_id()), "pair-names")
        paired = pairs.join(numbers, ["left", "right"]).select("row", "pos", "blocks", "name")
        done.append(paired.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        names = paired.where("blocks > 1")
    final = done[0]
    for part in done[1:]:
        final = final.unionByName(part)
    return heads.select("row", "doc_id", "sha").join(final, "row")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per input row: doc_id, keep_id, group_size, kept, text_sha256 and same_rows.

    The row with the largest doc_id of each group of equal texts is kept; of rows that also
    share that id, one is. same_rows counts the rows with this row's id and text.
    """
    names = store(document_names(docs, block_bytes), "document-names")
    groups = store(names.groupBy("level", "name").agg(  # stored, so that Spark can split a large group's join
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    repeats = (names.groupBy("level", "name", "doc_id").agg(F.count(F.lit(1)).alias("same_rows"))
               .where("same_rows > 1").withColumnRenamed("doc_id", "same_id"))
    return (names.join(groups, ["level", "name"])
            .join(repeats.select(F.col("level").alias("l"), F.col("name").alias("n"), "same_id", "same_rows"),
                  F.expr("level = l and name = n and doc_id <=> same_id"), "left")
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"),
                    F.coalesce("same_rows", F.lit(1)).alias("same_rows")))


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that exact_copies keeps, with all their columns."""
    kept = store(exact_copies(docs, block_bytes).where("kept")
                 .select("doc_id", "text_sha256", "same_rows"), "kept-texts")

    def rows(which: DataFrame) -> DataFrame:
        return docs.alias("d").join(which.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
                                    & (F.sha2(F.coalesce("d.text", F.lit("")).cast("binary"), 256) == F.col("w.text_sha256")), "left_semi")

    repeated = kept.where("same_rows > 1")
    if repeated.isEmpty():
        return rows(kept)
    return rows(kept.where("same_rows = 1")).unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
