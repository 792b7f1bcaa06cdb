"""Subtree totals of a forest by parallel tree contraction.

Going down or up a tree level by level takes as many rounds as it is deep.
Here every round compresses all unary chains into single links and then rakes
all leaves into their parents, which removes at least half of the nodes that
are left, whatever the shape.  Afterwards the chains are opened again, last
round first, to give each of their nodes its own total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.config import run_dir

#: Nodes that a task handles at least; each round leaves half of them, and takes fewer tasks.
TASK_NODES = 500_000


def subtree_totals(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return node and, for each of ``columns``, its sum over the node's subtree, the node included.

    ``nodes`` has one row a node: node (of any type that can be joined on),
    parent (NULL for a root) and the columns, which are whole numbers.  Every
    parent must be a node.  Rounds are written to the shared work folder, so a
    lost executor costs one round at most.  No nodes give no rows.
    """
    spark = nodes.sparkSession
    folder = run_dir(spark, "contraction")

    left = nodes.count()

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.coalesce(1 + left // TASK_NODES).write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # has: a node's value with those of all that was raked into it.
    # link: what its parent gets besides its total, from the chain that once stood between them.
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    active = saved(nodes.join(children, "node", "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"),
        *(F.col(c).cast("long").alias(f"has_{c}") for c in columns), *(F.lit(0).cast("long").alias(f"link_{c}") for c in columns)), "0-active")
    leaves, chains = [], []
    while left := active.count():
        turn = len(leaves)
        chain, active = _compress(active, columns, saved, turn)
        chains.append(chain)
        active = saved(active, f"{turn}-compressed")
        leaves.append(active.where("children = 0"))
        active = saved(_rake(active, columns), f"{turn + 1}-active")

    left = nodes.count()
    known = nodes.select("node", *(F.col(c).cast("long").alias(c) for c in columns)).limit(0)
    for turn in reversed(range(len(leaves))):
        raked = leaves[turn].select("node", *(F.col(f"has_{c}").alias(c) for c in columns))
        known = known.union(raked)
        inner = chains[turn].join(known.withColumnRenamed("node", "end"), "end")
        known = known.union(saved(inner.select("node", *((F.col(c) + F.col(f"sum_{c}")).alias(c) for c in columns)), f"{turn}-opened"))
    return known


def _compress(active: DataFrame, columns: Sequence[str], saved, turn: int) -> tuple[DataFrame, DataFrame]:
    """Take out all nodes with one child.

    Returns them as node, end (the first node below with more children or none)
    and sum_* (what they have more than it), and the other nodes, linked past them.
    """
    above = active.select(F.col("node").alias("parent"), F.col("children").alias("siblings"),
                          *(F.col(f"has_{c}").alias(f"above_{c}") for c in columns))
    both = active.join(above, "parent", "left")
    chain = saved(both.where("siblings = 1").select(
        F.col("parent").alias("node"), F.col("node").alias("end"), (F.col("children") == 1).alias("open"),
        *((F.col(f"above_{c}") + F.col(f"link_{c}")).alias(f"sum_{c}") for c in columns)), f"{turn}-chain-0")
    jumps = 0
    while not chain.where("open").isEmpty():  # each jump doubles the distance
        jumps += 1
        further = chain.select(F.col("node").alias("end"), F.col("end").alias("next"), F.col("open").alias("still"),
                               *(F.col(f"sum_{c}").alias(f"more_{c}") for c in columns))
        chain = saved(chain.join(further, "end", "left").select(
            "node", F.coalesce("next", "end").alias("end"), F.coalesce("still", F.lit(False)).alias("open"),
            *((F.col(f"sum_{c}") + F.coalesce(f"more_{c}", F.lit(0))).alias(f"sum_{c}") for c in columns)), f"{turn}-chain-{jumps}")
    tops = both.where("children = 1 AND coalesce(siblings, 0) <> 1").join(chain, "node").select(
        F.col("end").alias("node"), F.struct("parent").alias("top"), *((F.col(f"sum_{c}") + F.col(f"link_{c}")).alias(f"new_{c}") for c in columns))
    rest = active.where("children <> 1").join(tops, "node", "left")
    return chain.drop("open"), rest.select(
        "node", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), "children",
        *(f"has_{c}" for c in columns), *(F.coalesce(f"new_{c}", f"link_{c}").alias(f"link_{c}") for c in columns))


def _rake(active: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add all leaves to their parents and take them out."""
    gifts = active.where("children = 0 AND parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("raked"), *(F.sum(F.col(f"has_{c}") + F.col(f"link_{c}")).alias(f"gift_{c}") for c in columns))
    return active.where("children > 0").join(gifts, "node", "left").select(
        "node", "parent", (F.col("children") - F.coalesce("raked", F.lit(0))).alias("children"),
        *((F.col(f"has_{c}") + F.coalesce(f"gift_{c}", F.lit(0))).alias(f"has_{c}") for c in columns), *(f"link_{c}" for c in columns))
