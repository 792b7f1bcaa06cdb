"""Ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, column: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """All rows ordered by ``column`` descending, NULLs last (a range-partitioned sort).

    ``tie_breakers`` order rows with equal values; with high-cardinality
    columns they also let range partitioning spread a large group of equal
    values over several partitions instead of one.
    """
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc() for c in tie_breakers])


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``.

    Planned as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so nothing large moves.  ``order`` should be a
    total order for a fixed result.
    """
    return df.orderBy(*order).limit(n)
