"""Finding a place's code from its written name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions import clean_text, pad_code

DEPT, TOWN = "codigo_divipola_departamento", "codigo_divipola_municipio"
# Latin letters that consist of a plain letter and marks, and these plain letters
_MARKED = "".join(c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1)
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _MARKED)


def name_key(name: Column) -> Column:
    """A name without case, accents and needless spaces; NULL for an empty one."""
    plain = F.translate(F.regexp_replace(name, r"\p{M}+", ""), _MARKED, _PLAIN)
    return clean_text(F.lower(F.regexp_replace(plain, r"\s+", " ")))


def _only(places: DataFrame, keys: list[str], codes: dict[str, str]) -> DataFrame:
    """The codes, under new names, of the keys that stand for a single place."""
    place = F.struct(*codes)
    return (places.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(F.min(place).alias("_a"), F.max(place).alias("_b"))
            .where("_a = _b").select(*keys, *[F.col(f"_a.{c}").alias(new) for c, new in codes.items()]))


def restore_codes(rows: DataFrame, divipola: DataFrame) -> DataFrame:
    """``rows`` with missing department and municipality codes filled in from the code table, and ``completado``.

    Codes that are there stay. The municipality's code tells the department, otherwise the
    department's name does. The municipality's name is looked up in that department, and in the whole
    country only if the department is unknown. A name that several places share tells nothing.
    """
    places = divipola.select(F.col(DEPT).alias("_dept"), F.col(TOWN).alias("_town"), name_key(F.col("nombre_departamento")).alias("_dept_name"),
                             name_key(F.col("nombre_municipio")).alias("_town_name"))
    keyed = rows.select("*", name_key(F.col("nombre_departamento")).alias("_dept_name"), name_key(F.col("nombre_municipio")).alias("_town_name"),
                        pad_code(F.col(TOWN), 5).alias("_town"))
    found = (keyed.join(_only(places, ["_town"], {"_dept": "_by_code"}), "_town", "left")
             .join(_only(places, ["_dept_name"], {"_dept": "_by_name"}), "_dept_name", "left")
             .withColumn("_new_dept", F.coalesce(DEPT, "_by_code", "_by_name")).withColumn("_dept", pad_code(F.col("_new_dept"), 2))
             .join(_only(places, ["_dept", "_town_name"], {"_town": "_in_dept"}), ["_dept", "_town_name"], "left")
             .join(_only(places, ["_town_name"], {"_dept": "_only_dept", "_town": "_only_town"}), "_town_name", "left"))
    dept = F.coalesce("_new_dept", "_only_dept")
    town = F.coalesce(F.col(TOWN), F.col("_in_dept"), F.when(F.col("_new_dept").isNull(), F.col("_only_town")))
    filled = (F.col(DEPT).isNull() & dept.isNotNull()) | (F.col(TOWN).isNull() & town.isNotNull())
    new = {DEPT: dept.alias(DEPT), TOWN: town.alias(TOWN)}
    return found.select(*[new.get(c, F.col(c)) for c in rows.columns], filled.alias("completado"))
