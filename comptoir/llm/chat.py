"""Conversations as training text, with their roles repaired at the least cost.

A legal conversation is an optional system turn, then user and assistant in
turns, with the assistant last.  Dynamic programming over an automaton of
these rules finds the cheapest way there: turns may be merged with the one
before, get another role, or have an empty turn put before them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.batches import map_slices
from comptoir.tables import read_table

ROLES = ("system", "user", "assistant")
#: Roles that may follow each state; the state is the role of the last turn.
AFTER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
#: Cost of joining a turn to the one before it (of the same role), of another role for it, and of an empty turn.
MERGE, RELABEL, INSERT = 1, 3, 4
#: Other names for the roles.
SAME_ROLE = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant",
             "developer": "system"}
#: What would read as the start of a turn.  In a text it gets a backslash, and one more if it has some, so that it can be undone.
_ROLE_MARK = re.compile(rf"<(\\*)\|(?=(?:{'|'.join(ROLES)})\|>)")


def repair(roles: list[str | None]) -> tuple[int, list[tuple[str, str]]]:
    """The least cost, and for each step its kind (turn, merge or insert) and role.

    ``turn`` and ``merge`` take the given turns in order.  An unknown or
    missing role can become any role at the cost of a new one.  Among equally
    cheap ways, the one with merges first, then with the fewest insertions wins.
    """
    # Per state: cost, and the step before it as (state before, steps taken).
    best: dict[str, tuple[int, tuple | None]] = {"": (0, None)}

    def improve(costs: dict, state: str, cost: int, before: tuple | None, step: tuple[str, str]) -> None:
        if state not in costs or cost < costs[state][0]:
            costs[state] = (cost, (before, step))

    def insert(costs: dict) -> None:
        for _ in range(2):  # no way needs more than two empty turns in a row
            for state, (cost, path) in list(costs.items()):
                for role in AFTER[state]:
                    if role != "system":
                        improve(costs, role, cost + INSERT, path, ("insert", role))

    for given in roles:
        insert(best)
        new: dict[str, tuple[int, tuple | None]] = {}
        for state, (cost, path) in best.items():
            if state:
                improve(new, state, cost + MERGE + RELABEL * (given != state), path, ("merge", state))
        for state, (cost, path) in best.items():
            for role in AFTER[state]:
                improve(new, role, cost + RELABEL * (given != role), path, ("turn", role))
        best = new
    insert(best)
    cost, path = best["assistant"]
    steps = []
    while path is not None:
        path, step = path
        steps.append(step)
    return cost, steps[::-1]


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, int, int]:
    """The repaired conversation as text, its cost and its number of turns.

    Role marks within a text are written ``<\\|role|>``, so that no text can
    pass for another turn.
    """
    known = [None if role is None else SAME_ROLE.get(role.strip().lower(), role.strip().lower()) for role, _ in turns]
    cost, steps = repair(known)
    texts = iter(_ROLE_MARK.sub(r"<\1\\|", text or "") for _, text in turns)
    said: list[tuple[str, list[str]]] = []
    for kind, role in steps:
        if kind == "merge":
            said[-1][1].append(next(texts))
        else:
            said.append((role, [next(texts)] if kind == "turn" else []))
    return "".join(f"<|{role}|>\n{'\n'.join(filter(None, parts))}\n" for role, parts in said), cost, len(said)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render each conversation as one training text with legal roles.

    Returns conv_id, text, cost (0 if nothing was repaired), n_turns and
    n_given (turns before the repair).  Exact repetitions of a row count once;
    different rows with the same turn number follow each other by role and
    text.  Turns without a number come last, and rows without a conv_id form no
    conversation.  A conversation is one output value, so its turns are
    gathered in one task; different conversations are spread evenly.
    """
    turns = F.array_sort(F.collect_set(F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")))
    gathered = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))

    def make():
        def step(part):
            done = [render([(turn["role"], turn["text"]) for turn in turns]) for turns in part.column("turns").to_pylist()]
            texts, costs, counts = zip(*done) if done else ((), (), ())
            return {"conv_id": part.column("conv_id"), "text": texts, "cost": costs, "n_turns": counts,
                    "n_given": [len(turns) for turns in part.column("turns").to_pylist()]}

        return step

    return map_slices(gathered, None, "conv_id long, text string, cost int, n_turns int, n_given int", make)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of the conversations of ``folder``."""
    return format_conversations(read_table(spark, folder, "conversations"))
