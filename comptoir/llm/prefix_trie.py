"""Conversations as a trie of shared beginnings, with what sharing them saves.

Every distinct sequence of first turns is a node.  A conversation's turns are
hashed once and summed up along it, so that a prefix of any length has a name
of fixed size, and totals over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.contraction import subtree_totals
from comptoir.llm.groups import reduce_groups
from comptoir.operators.running import totals_before
from comptoir.tables import read_table, written

#: A prefix: its number of turns and two sums of hashes of its turns.
PREFIX = ("depth", "name_a", "name_b")
#: Conversation ids that are joined to one text before hashing.
IDS_AT_ONCE = 1 << 16


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Return conv_id, place (from 0), turn_a, turn_b (hashes of role and text) and chars for each turn.

    Turns are ordered by number, those without one first; turns with the same
    number by role and by how their texts start.  A null role or text counts
    as empty, repeated rows are turns of their own, and rows without a conv_id
    are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("turn_a"), F.xxhash64(F.lit(2), role, text).alias("turn_b"),
        F.length(text).cast("long").alias("chars"), role.alias("role"), F.left(text, F.lit(40)).alias("start"))
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "turn_a", "turn_b"))]
    return written(totals_before(slim, ["conv_id"], order, {"place": F.lit(1)}).drop("turn", "role", "start"), "turns")


def share_beginnings(turns: DataFrame) -> DataFrame:
    """Give each conversation the first turns of the one whose id ends in 00.

    Conversation c begins with the first h turns of conversation c - c % 100,
    with h = crc32(c) % 6, and goes on with its own after its first h.  Returns
    the turns as they come, with n_turns, and for conversations that are left
    without turns one row with NULL in place.
    """
    own = turns.groupBy("conv_id").agg(F.count("*").alias("own"))
    head = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6).alias("head")
    plans = own.select("conv_id", "own", head, (F.col("conv_id") - F.col("conv_id") % 100).alias("base"))
    plans = plans.join(own.toDF("base", "base_turns"), "base", "left")
    plans = plans.withColumn("taken", F.least("head", F.coalesce("base_turns", F.lit(0))))
    plans = plans.withColumn("n_turns", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))
    rest = ["turn_a", "turn_b", "chars", "n_turns"]
    heads = turns.where("place < 5").withColumnRenamed("conv_id", "base").join(plans, "base").where("place < head")
    tails = turns.join(plans, "conv_id").where("place >= head").withColumn("place", F.col("place") - F.col("head") + F.col("taken"))
    none = plans.where("n_turns = 0").select("conv_id", *(F.lit(None).cast("long").alias(c) for c in ("place", "turn_a", "turn_b", "chars")), "n_turns")
    return written(heads.select("conv_id", "place", *rest).union(tails.select("conv_id", "place", *rest)).union(none), "rebuilt")


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each prefix: decimal, ascending, comma-joined.

    Ids are joined to texts of bounded size first.  The texts of a prefix pass
    through one hash in order, so that no list of ids is ever held as a whole.
    """
    some = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    texts = ends.groupBy(*PREFIX, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")).agg(F.concat_ws(",", some).alias("ids"))

    def digest(parts):
        whole = hashlib.sha256()
        for n, (*_, ids) in enumerate(parts):
            whole.update(b"," * bool(n) + ids.encode())
        return (whole.hexdigest(),)

    kinds = ", ".join(f"{name} {dict(texts.dtypes)[name]}" for name in PREFIX)
    return reduce_groups(texts, PREFIX, ["part"], f"{kinds}, ends_sha256 string", digest)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of the conversations in ``turns`` (see :func:`share_beginnings`), one row per node.

    A node is a distinct sequence of first turns, told by its depth and its
    smallest member conv_id; the root has depth 0 and no parent_conv_id.
    n_convs counts its members, n_children the nodes right below and n_leaves
    the childless ones in its subtree.  saved_tokens adds up, over the subtree,
    the characters of each node's last text times its members but one.
    ends_sha256 tells which conversations end there.  No conversations give no
    rows.
    """
    part = [F.xxhash64(F.lit(i), "place", "turn_a", "turn_b").cast("decimal(20,0)") for i in (1, 2)]
    along = totals_before(turns.where("place IS NOT NULL"), ["conv_id"], [F.col("place")], {"before_a": part[0], "before_b": part[1]})
    name = "decimal(38,0)"
    along = along.select("conv_id", "chars", "n_turns", (F.col("place") + 1).alias("depth"),
                         *((F.col(f"before_{x}") + part[i]).cast(name).alias(f"name_{x}") for i, x in enumerate("ab")),
                         *(F.col(f"before_{x}").cast(name).alias(f"above_{x}") for x in "ab"))
    everyone = turns.where("place IS NULL OR place = 0").select(
        "conv_id", F.lit(0).cast("long").alias("chars"), "n_turns", F.lit(0).cast("long").alias("depth"),
        *(F.lit(0).cast(name).alias(f"name_{x}") for x in "ab"), *(F.lit(None).cast(name).alias(f"above_{x}") for x in "ab"))
    members = written(along.unionByName(everyone), "prefixes")
    nodes = members.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b"))
    nodes = nodes.join(digest_of_ids(members.where("depth = n_turns")), [*PREFIX], "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("above_a"), F.col("name_b").alias("above_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "above_a", "above_b"], "left").select(
        F.struct("depth", "conv_id").alias("node"), F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))).alias("parent"),
        "n_convs", "chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    nodes = written(nodes, "trie")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    return nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "node").select(
        "node.conv_id", "node.depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations of ``folder``, after each was given a shared beginning."""
    return prefix_trie(share_beginnings(hashed_turns(read_table(spark, folder, "conversations"))))
