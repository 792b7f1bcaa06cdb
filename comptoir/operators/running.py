"""Running totals that hold for keys of any size.

A plain window sends all rows of a key to one task.  Here the rows are sorted
into ranges of even size, summed within each range, and every range gets the
totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.tables import written


def totals_before(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """Add the sums over all rows of the same keys that come earlier in ``order``.

    ``sums`` maps the name of a new column to what it adds up; the first row of
    a key gets 0.  ``order`` should tell all rows of a key apart: equal rows
    follow each other in any order, and many of them share one range.  Keys may
    be NULL.  The sorted rows are written to the shared work folder, so that the
    ranges stay as they are when an executor is lost.  Names that start with
    ``_range``, ``_same_`` or ``_more_`` are taken.  An empty table stays empty.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = written(rows.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row for each key and range: a key has at most as many as there are ranges.
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = dealt.groupBy(*keys, "_range").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    offsets = per_range.select(*(F.col(k).alias(f"_same_{k}") for k in keys), F.col("_range").alias("_same_range"),
                               *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_more_{name}") for name in sums))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.select("*", *(F.coalesce(F.sum(value).over(within), F.lit(0)).alias(name) for name, value in sums.items()))
    same = F.col("_range") == F.col("_same_range")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_same_{key}"))
    return summed.join(offsets, same).select(*rows.columns, *((F.col(name) + F.col(f"_more_{name}")).alias(name) for name in sums))
