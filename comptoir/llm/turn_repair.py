"""Faults of conversations and the cheapest edits that mend them.

A whole conversation is an optional system turn followed by user and assistant
in turns, the assistant last.  The edits come from dynamic programming over
the role of the last turn.  Costs are computed from the end but kept only at
about the square root of all places; walking forward, one block at a time is
computed again.
"""

from __future__ import annotations

import hashlib
from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.groups import reduce_groups
from comptoir.tables import read_table

#: Costs: a turn with another role, a turn left out, an empty turn put in, and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States are the initial of the last role, none at the start; which role follows each, besides a system turn at the start.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, None, "user", "assistant")
#: Faults of a turn, the first that applies.
WHOLE, BLANK, DUPLICATE, CUT = range(4)
SPACES = " \t\n\x0b\x0c\r"
NO_TEXT_SHA256 = hashlib.sha256().hexdigest()


def _use(state: int, role: int, fault: int) -> tuple[str, int, int] | None:
    """Edit, cost and next state if a turn with this role (0: none of the three) is used after ``state``."""
    if fault in (BLANK, DUPLICATE):
        return None
    extra = TRUNCATED * (fault == CUT)
    if role == NEXT[state] or state == START and role == SYSTEM:
        return "K", extra, role
    return "R", extra + REROLE, NEXT[state]


def _inserted(costs: list[int]) -> list[int]:
    """The costs if empty turns may be put in first."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


def _before(turn: int, after: list[int]) -> list[int]:
    """Costs of the rest from each state, one turn earlier than ``after``."""
    costs = []
    for state in range(4):
        cost = DELETE + after[state]
        if use := _use(state, turn >> 2, turn & 3):
            cost = min(cost, use[1] + after[use[2]])
        costs.append(cost)
    return _inserted(costs)


def tight_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of mending a conversation, and its edits.

    Each turn is four times its role's number plus its fault.  The edits are
    (D)elete, (I)nsert, (K)eep and (R)erole in order; among equally cheap ones
    the first in ASCII order wins.
    """
    n = len(turns)
    step = max(1, isqrt(n))
    costs = _inserted([0, 10**9, 10**9, 0])
    kept = {n: costs}
    for i in reversed(range(n)):
        costs = _before(turns[i], costs)
        if i % step == 0:
            kept[i] = costs
    total, state, edits = costs[START], START, []
    for first in range(0, n + 1, step):
        last = min(first + step, n)
        block = {last: kept[last]}
        for i in reversed(range(first, last)):
            block[i] = _before(turns[i], block[i + 1])
        i = first
        while i < last or i == n and block[n][state]:
            left = block[i][state]
            use = _use(state, turns[i] >> 2, turns[i] & 3) if i < n else None
            if i < n and left == DELETE + block[i + 1][state]:
                edits.append("D")
                i += 1
            elif left == INSERT + block[i][NEXT[state]]:
                edits.append("I")
                state = NEXT[state]
            else:
                edits.append(use[0])
                state = use[2]
                i += 1
    return total, "".join(edits)


def damage_turns(conversations: DataFrame) -> DataFrame:
    """Spoil about a quarter of the turns, chosen by crc32 of ``conv_id:turn``.

    One in twenty each is left out, emptied, robbed of its full stops, question
    and exclamation marks, repeated, or given to the user.  NULLs count as one
    space.  Rows without a conv_id are left out.
    """
    filled = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
        (F.crc32(F.concat_ws(":", "conv_id", F.coalesce(F.col("turn").cast("string"), F.lit(" "))).cast("binary")) % 20).alias("way"))
    text = F.when(F.col("way") == 1, "").when(F.col("way") == 2, F.regexp_replace("text", "[.!?]", "")).otherwise(F.col("text"))
    copies = F.when(F.col("way") == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return (filled.where("way <> 0").select("conv_id", "turn", F.when(F.col("way") == 4, "user").otherwise(F.col("role")).alias("role"),
                                            text.alias("text"), F.explode(copies).alias("copy")).drop("copy"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Count the faults of each conversation and mend it at the least cost.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost, audit (the edits,
    see :func:`tight_edits`) and repaired_sha256 of the mended ``role:text``
    lines.  ``turns`` has conv_id, turn, role and text, none of them NULL but
    turn.  Turns without a number come first; turns with the same number are
    ordered by role and by how their texts start.  For the edits only one byte
    a turn is gathered; texts pass by one after the other.
    """
    keyed = turns.select("conv_id", "turn", "role", F.left("text", F.lit(40)).alias("start"), F.xxhash64("text").alias("hash_a"),
                         F.xxhash64(F.lit(1), "text").alias("hash_b"), "text")
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "hash_a", "hash_b"))]
    said = F.rtrim("text", F.lit(SPACES))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    same = Window.partitionBy("conv_id", "role", "hash_a", "hash_b").orderBy(F.col("turn").asc_nulls_first())
    slim = keyed.select(*keyed.columns[:-1], role.alias("kind"), (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(*".!?")).alias("cut"))
    slim = slim.withColumn("times", F.row_number().over(same))
    fault = F.when(F.col("blank"), BLANK).when(F.col("times") > 1, DUPLICATE).when(F.col("cut"), CUT).otherwise(WHOLE)
    slim = slim.select(*keyed.columns[:-1], "times", (F.col("kind") * 4 + fault).alias("code"))

    def find_edits(group):
        codes, first, last, numbers = bytearray(), None, None, 0
        for row in group:
            codes.append(row[-1])
            if row[1] is not None and row[1] != last:
                first, last, numbers = row[1] if first is None else first, row[1], numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        faults = [sum(code & 3 == fault for code in codes) for fault in (BLANK, DUPLICATE, CUT)]
        illegal = sum((a >> 2, b >> 2) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(codes, codes[1:]))
        return gaps, *faults, illegal, *tight_edits(bytes(codes))

    found = reduce_groups(slim, ["conv_id"], [*order, "times"],
                          "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string", find_edits)

    def digest(group):
        audit, whole, state, some = next(group)[-1], hashlib.sha256(), START, False
        for edit in audit:
            role, text = "", ""
            if edit != "I":
                _, _, role, *_, text, _, _ = next(group)
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and role.startswith("s") else NEXT[state]
            whole.update(f"{'\n' * some}{role if edit == 'K' else ROLES[state]}:{text}".encode())
            some = True
        return (whole.hexdigest(),)

    # The edits of a conversation go before its turns.
    both = found.select("conv_id", "audit").unionByName(keyed, allowMissingColumns=True)
    both = both.select(*keyed.columns, "audit", F.col("audit").isNull().alias("later"))
    both = both.select("conv_id", "turn", "role", "start", "hash_a", "hash_b", "text", "later", "audit")
    mended = reduce_groups(both, ["conv_id"], ["later", *order], "conv_id long, repaired_sha256 string", digest, sized="text")
    return found.join(mended, "conv_id")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Damage the conversations of ``folder``, then find the faults and mend them; one row for each conversation.

    A conversation that lost all its turns has zeros and empty results.
    """
    conversations = read_table(spark, folder, "conversations")
    repaired = repair_turns(damage_turns(conversations))
    everyone = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    empty = {name: "" if name == "audit" else NO_TEXT_SHA256 if name == "repaired_sha256" else 0 for name in repaired.columns[1:]}
    return everyone.join(repaired, "conv_id", "left").fillna(empty)
