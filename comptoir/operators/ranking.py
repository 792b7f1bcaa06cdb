"""Ranks and running sums over all rows of a table, in even shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.running import totals_before


def count_lower(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """For each row and each of ``values``, how many rows have a strictly lower value.

    Returns ``key`` and ``<value>_lower`` for each value; ``key`` tells rows
    apart.  NULL is lower than everything else.  Rows are counted per distinct
    value before anything is sorted, so that a value most rows share costs one
    row.  The values must be numbers.
    """
    number = "decimal(38,2)"
    pairs = F.explode(F.array(*(F.struct(F.lit(v).alias("measure"), F.col(v).cast(number).alias("value")) for v in values)))
    long = rows.select(key, pairs.alias("pair")).select(key, "pair.measure", "pair.value")
    distinct = long.groupBy("measure", "value").agg(F.count("*").alias("rows"))
    lower = totals_before(distinct, ["measure"], [F.col("value").asc_nulls_first()], {"lower": F.col("rows")})
    lower = lower.select(F.col("measure").alias("of"), F.col("value").alias("at"), "lower")
    ranked = long.join(lower, (F.col("measure") == F.col("of")) & F.col("value").eqNullSafe(F.col("at")))
    return ranked.groupBy(key).agg(*(F.max(F.when(F.col("measure") == v, F.col("lower"))).alias(f"{v}_lower") for v in values))
