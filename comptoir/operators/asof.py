"""As-of matches: the latest earlier time with the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_earlier(seekers: DataFrame, offers: DataFrame, keys: Sequence[str], time: str, found: str) -> DataFrame:
    """Add to ``seekers`` the latest ``time`` of ``offers`` with equal ``keys`` that is strictly earlier.

    Both tables have the keys and ``time``; NULL in any of them matches
    nothing.  Rows are reduced to distinct times first, which combines before
    the shuffle.  A task then handles one key's times of one day, and what
    earlier days offer comes from one row a day, so no task holds a whole key.
    Every row of ``seekers`` is kept once.
    """
    known = " AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, time])
    both = (seekers.where(known).select(*keys, time, F.lit(True).alias("sought"), F.lit(False).alias("offered"))
            .union(offers.where(known).select(*keys, time, F.lit(False), F.lit(True))))
    times = both.groupBy(*keys, time).agg(F.bool_or("sought").alias("sought"), F.bool_or("offered").alias("offered"))
    times = times.withColumns({"_day": F.col(time).cast("date"), "_offer": F.when(F.col("offered"), F.col(time))})

    def before(*partition: str, order: str):
        return Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    days = times.groupBy(*keys, "_day").agg(F.max("_offer").alias("_last"))
    days = days.select(*keys, "_day", F.max("_last").over(before(*keys, order="_day")).alias("_earlier_day"))
    matches = times.withColumn("_same_day", F.max("_offer").over(before(*keys, "_day", order=time))).where("sought")
    matches = matches.join(days, [*keys, "_day"]).select(*keys, time, F.coalesce("_same_day", "_earlier_day").alias(found))
    return seekers.join(matches, [*keys, time], "left").select(*seekers.columns, found)
