"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a digest of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm.decontamination import benchmark_hits
from casetrail.llm.encoding import default_tokenizer
from casetrail.llm.exact_copies import exact_copies
from casetrail.llm.lexical_search import ranked_search
from casetrail.llm.near_copies import near_copies
from casetrail.llm.packing import sequence_digest, sequences
from casetrail.llm.personal_data import KINDS, personal_data
from casetrail.llm.repeated_passages import remove_repeats
from casetrail.llm.tables import read_table
from casetrail.llm.token_counts import token_counts
from casetrail.llm.token_files import read_token_files, write_token_files
from casetrail.llm.toxicity import toxicity
from casetrail.llm.web_archive import read_archives, write_archives
from casetrail.session import new_work_dir


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return (exact_copies(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of passages of benchmark items, and of which items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat token files and list where each lies in them."""
    out = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), out, default_tokenizer("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, out)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of at most 1024 tokens as best fit finds."""
    return sequence_digest(sequences(read_table(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json"), end_id=2))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.75 of their word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, for planning a token budget."""
    return token_counts(read_table(spark, tables_dir, "documents"), default_tokenizer("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and whether the filter rejects it."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that also occur elsewhere."""
    removed = "aggregate(removed, 0L, (n, s) -> n + s.end - s.start)"
    return (remove_repeats(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", F.expr(removed).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, card or phone numbers."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return (personal_data(read_table(spark, tables_dir, "documents"))
            .select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, for a look at what a corpus knows of it."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list what the archives hold."""
    out = new_work_dir(spark, "web-archive")
    write_archives(read_table(spark, tables_dir, "pages"), out)
    return read_archives(spark, out)
