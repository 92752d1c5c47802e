"""Bringing feeds with different column names and types onto one schema."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class SchemaConflict(ValueError):
    """A rename would create a second column with an existing name."""


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping``, matching source names ignoring case.

    A pair whose source column is absent does nothing. Renaming onto a name that another
    column already has raises ``SchemaConflict`` instead of producing an ambiguous column.
    """
    by_lower = {c.lower(): c for c in df.columns}
    resolved: dict[str, str] = {}
    for old, new in mapping.items():
        actual = by_lower.get(old.lower())
        if actual is not None:
            resolved[actual] = new
    final = [resolved.get(c, c) for c in df.columns]
    clashes = sorted({n for n in final if final.count(n) > 1})
    if clashes:
        raise SchemaConflict(f"rename would duplicate column(s): {', '.join(clashes)}")
    return df.withColumnsRenamed(resolved) if resolved else df


def conform_schema(df: DataFrame, columns: list[str], dtype: T.DataType = T.StringType(),
                   label: str = "feed") -> DataFrame:
    """Project onto ``columns`` by exact name: cast present ones, fill absent ones with a typed NULL.

    Extra columns are dropped. Filled and dropped names are logged so a run can be audited.
    """
    present = set(df.columns)
    filled = [c for c in columns if c not in present]
    dropped = [c for c in df.columns if c not in set(columns)]
    if filled:
        log.info("%s: columns filled with NULL: %s", label, ", ".join(filled))
    if dropped:
        log.info("%s: columns dropped: %s", label, ", ".join(dropped))
    return df.select(*[_as_text(df, c, dtype) if c in present else F.lit(None).cast(dtype).alias(c)
                       for c in columns])


def _as_text(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    return F.col(f"`{name}`").cast(dtype).alias(name)


def schema_report(df: DataFrame, columns: list[str]) -> tuple[list[str], list[str]]:
    """(filled, dropped): target names absent from ``df`` and ``df`` names outside the target."""
    present = set(df.columns)
    return [c for c in columns if c not in present], [c for c in df.columns if c not in set(columns)]


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL matched by column name."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


# a key whose value may be or hold a number; and, from the end of the last match, texts and other
# characters up to a whole number
_HOLDS_NUMBER = r'"\s*:\s*[\[{\-0-9]'
_NEXT_NUMBER = (r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=\s*[,\]}])')
_MARK = "\ufdd0"  # no character, so no text has it


def json_object(text: Column) -> Column:
    """The keys and values of a text that is one JSON object and nothing else, otherwise NULL.

    The parser stops at the end of the first value. Read as the first of two array elements, a
    text with anything after its object is malformed or gives another number of elements. It
    would also write numbers anew (1.50 as 1.5), so they go through it as marked texts.
    """
    def parse(t: Column) -> Column:
        pair = F.from_json(F.concat(F.lit("["), t, F.lit(",null]")), "array<map<string,string>>")
        return F.when(F.size(pair) == 2, F.get(pair, F.lit(0)))
    marked = parse(F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"'))
    as_sent = F.transform_values(marked, lambda _, v: F.regexp_replace(v, f'"?{_MARK}"?', ""))
    return F.when(text.rlike(_HOLDS_NUMBER), as_sent).otherwise(parse(text))


def records_to_table(df: DataFrame, column: str, keys: list[str], keep: list[str] | None = None,
                     valid_flag: str | None = None) -> DataFrame:
    """Turn a column of JSON object text into one text column per key.

    JSON strings are returned unchanged, other JSON values as JSON text. Keys absent from a
    record give NULL. ``keep`` columns are carried in front. Rows whose text is not a JSON
    object are dropped, unless ``valid_flag`` names a boolean column to add.
    """
    keep = keep or []
    obj = df.select(*keep, json_object(F.col(column)).alias("_rec"))
    is_object = F.col("_rec").isNotNull()
    cols = [*keep, *[F.col("_rec").getItem(k).alias(k) for k in keys]]
    if valid_flag:
        return obj.select(*cols, is_object.alias(valid_flag))
    return obj.where(is_object).select(*cols)


def json_object_keys_of(df: DataFrame, column: str) -> DataFrame:
    """Distinct top-level keys found in a column of JSON object text, one row per key."""
    return df.select(F.explode(F.map_keys(json_object(F.col(column)))).alias("key")).distinct()
