"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.config import run_dir


def components(links: DataFrame) -> DataFrame:
    """Return node and component (its smallest node) for every node that has a link.

    ``links`` has the columns a and b.  In each round every node moves to the
    neighbour that comes first in a random order, and links are redrawn between
    the places moved to, until none are left; chains and stars of any size
    shrink by a constant factor a round.  Rounds are written to the shared work
    folder, so a lost executor costs one round at most.  No links give no rows.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    moves = []
    while True:
        at = f"{folder}/{len(moves)}"
        links.where("a <> b").select("a", "b").distinct().write.parquet(f"{at}-links")
        links = spark.read.parquet(f"{at}-links")
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a")).toDF("node", "other")
        first = F.min(F.struct(F.xxhash64("other").alias("rank"), "other"))
        own = F.struct(F.xxhash64("node").alias("rank"), F.col("node").alias("other"))
        (both.groupBy("node").agg(first.alias("first"))
         .select("node", F.least("first", own)["other"].alias("place")).write.parquet(f"{at}-moves"))
        moves.append(move := spark.read.parquet(f"{at}-moves"))
        links = (links.join(move.toDF("a", "new_a"), "a").join(move.toDF("b", "new_b"), "b")
                 .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = moves[0]
    for move in moves[1:]:
        further = move.toDF("place", "further")
        places = places.join(further, "place", "left").select("node", F.coalesce("further", "place").alias("place"))
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
