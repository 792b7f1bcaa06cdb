"""Array and map columns built per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_value_list(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per ``key`` with the ascending array of its non-NULL ``value``s.

    Every row contributes one element (repeats included); a key whose values
    are all NULL gets an empty array.  Values are first counted per
    ``(key, value)`` with map-side combining, so a hot key ships one
    ``(value, count)`` pair per distinct value rather than every row, and the
    array is expanded from those pairs.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    pairs = F.collect_list(F.when(F.col(value).isNotNull(),
                                  F.struct(F.col(value).alias("v"), F.col("__n").cast("int").alias("n"))))
    expanded = F.flatten(F.transform(F.array_sort(pairs), lambda p: F.array_repeat(p["v"], p["n"])))
    return counted.groupBy(key).agg(expanded.alias(out))


def map_rows(df: DataFrame, group: str, key: str, value: str, shards: int = 16,
             key_out: str = "entry_key", value_out: str = "entry_value") -> DataFrame:
    """Build a ``key -> value`` map per ``group``, then return one row per map entry.

    Each group's map is built in ``shards`` pieces (by a hash of the key) so a
    large group never lands in one task; exploding the pieces gives exactly
    the entries of the whole map.  Rows with a NULL group are in no map.
    Keys must be unique within a group.
    """
    shard = F.pmod(F.xxhash64(F.col(key)), F.lit(shards))
    maps = (df.where(F.col(group).isNotNull())
            .groupBy(F.col(group), shard.alias("__shard"))
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), F.col(value))))
                 .alias("__map")))
    return maps.select(group, F.explode("__map").alias(key_out, value_out))
