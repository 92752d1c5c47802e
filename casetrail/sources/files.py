"""File readers for the raw, trusted and refined zones.

CSV is always read with ``escape='"'`` so that doubled quotes written by common CSV writers
survive. The zones' own parts are of bounded size, so they are read with line breaks in fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False, **options) -> DataFrame:
    """CSV with a header; every column text unless a schema says otherwise; empty field -> NULL.

    ``multi_line`` allows line breaks in fields. Then no file can be split among tasks.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              multi_line: bool = False, **options) -> DataFrame:
    """JSON Lines (default) or a JSON array document (``multi_line=True``).

    Without a schema, primitive values are read as text so numbers keep the text they were
    written with and no column changes type between runs.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("primitivesAsString", True)
    return reader.options(**options).json(path)


def read_csv_parts(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """All part files of a CSV folder as one all-text table.

    Each part's own header is skipped. ``enforceSchema=False`` makes Spark check every part's
    header against the expected names and fail on a different order instead of silently
    swapping values. Marker files such as ``_SUCCESS`` are ignored by the file index.
    """
    return (spark.read.schema(text_schema(columns))
            .option("header", True).option("enforceSchema", False)
            .option("escape", '"').option("multiLine", multi_line)
            .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files of a folder, ignoring any other files in it."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
