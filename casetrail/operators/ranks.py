"""Exact positions in the order of a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.session import shared_dir


def ranked(df: DataFrame, column: str, name: str = "posicion") -> DataFrame:
    """Number the rows from 0 by ascending ``column``; equal values come in any order.

    Ranges of values are sorted each in a task of its own. Where a range begins is the sum of the
    sizes of those before it, so no task sees more than its range and one row for each of the others.
    """
    shared_dir(df.sparkSession)
    ordered = (df.repartitionByRange(column).sortWithinPartitions(column)
               .withColumn("_id", F.monotonically_increasing_id()).checkpoint())  # its numbers must not change
    ordered = ordered.withColumn("_range", F.shiftright("_id", 33))
    sizes = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_base"))
    inside = F.col("_id").bitwiseAND((1 << 33) - 1)
    return ordered.join(F.broadcast(bases), "_range").withColumn(name, F.col("_base") + inside).drop("_id", "_range", "_base")


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """The group, from 1, of a position when ``total`` rows are cut into groups that differ by one at most, larger ones first."""
    size, larger = F.floor(total / groups), total % groups
    in_larger = larger * (size + 1)
    return (F.when(position < in_larger, F.floor(position / (size + 1)))
            .otherwise(larger + F.floor((position - in_larger) / F.greatest(size, F.lit(1)))) + 1).cast("int")


def median_by(df: DataFrame, keys: list[str], column: str, step: int) -> DataFrame:
    """(keys, mediana): the exact median of a whole-number column in each group; groups with a NULL key are left out.

    Values are counted first, then how many lie in each stretch of ``step`` values. Only the one or
    two stretches that hold the middle of a group are sorted, so no task sorts a group.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_stretch", F.floor(F.col("_v") / F.lit(step))))
    up_to = lambda n, by, order: F.sum(n).over(Window.partitionBy(*by).orderBy(order))
    holds_middle = lambda end, n: F.expr(f"({end} - {n} <= (_total - 1) div 2 and {end} > (_total - 1) div 2)"
                                         f" or ({end} - {n} <= _total div 2 and {end} > _total div 2)")
    stretches = (counts.groupBy(*keys, "_stretch").agg(F.sum("_n").alias("_m"))
                 .select("*", up_to("_m", keys, "_stretch").alias("_end"), F.sum("_m").over(Window.partitionBy(*keys)).alias("_total"))
                 .where(holds_middle("_end", "_m")).withColumn("_before", F.col("_end") - F.col("_m")).drop("_m", "_end"))
    values = (counts.join(stretches, [*keys, "_stretch"])
              .withColumn("_end", F.col("_before") + up_to("_n", [*keys, "_stretch"], "_v")).where(holds_middle("_end", "_n")))
    return values.groupBy(*keys).agg(F.avg("_v").alias("mediana"))
