"""File writers. Every writer replaces its target folder, so a stage can be run again.

Text files repeat names and values in every row and take a multiple of what they hold, so they are
written compressed. One task reads a compressed part, so parts have a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 500_000
_COMPRESSED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": PART_ROWS}


def land_json(df: DataFrame, path: str) -> None:
    """JSON Lines, NULL fields written explicitly, replacing the folder."""
    df.write.mode("overwrite").option("ignoreNullFields", False).options(**_COMPRESSED).json(path)


def land_lines(df: DataFrame, path: str) -> None:
    """A single text column, one line a row, replacing the folder."""
    df.write.mode("overwrite").options(**_COMPRESSED).text(path)


def land_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and values kept byte for byte (no whitespace trimming), replacing the folder."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .options(**_COMPRESSED).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, replacing the folder; outer white space is trimmed by the writer."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .options(**_COMPRESSED).csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
