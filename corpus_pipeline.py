"""From raw documents to packed training sequences, in stored stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrail.llm.decontamination import drop_contaminated
from casetrail.llm.encoding import default_tokenizer
from casetrail.llm.exact_copies import drop_exact_copies
from casetrail.llm.near_copies import drop_near_copies
from casetrail.llm.packing import sequences
from casetrail.llm.tables import read_table, store_last
from casetrail.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark items to a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 1024 token ids, each with the pieces of documents in it."""
    return sequences(docs, default_tokenizer("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, spent = read_table(spark, tables_dir, "documents"), []
    for name, stage in STAGES:
        docs, folder = store_last(lambda: stage(spark, docs, tables_dir), name, spent)
        spent = [folder]
    return docs
