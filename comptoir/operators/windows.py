"""Event-time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_bucket(df: DataFrame, time_col: str, duration: str = "5 seconds",
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Give each row its half-open bucket ``[start, end)`` without aggregating.

    Buckets are aligned to 1970-01-01 00:00:00 on the column's own clock
    (zone-less times stay zone-less).  Rows with a NULL time are dropped.
    This is a per-row projection: no shuffle.
    """
    w = F.window(F.col(time_col), duration)
    return (df.where(F.col(time_col).isNotNull())
            .withColumn("__bucket", w)
            .withColumn(start, F.col("__bucket.start"))
            .withColumn(end, F.col("__bucket.end"))
            .drop("__bucket"))
