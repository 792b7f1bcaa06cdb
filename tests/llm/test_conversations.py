"""Tries of shared beginnings and tight repairs, against plain versions.  All turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

from comptoir.llm.contraction import subtree_totals
from comptoir.llm.prefix_trie import conversation_trie, hashed_turns, prefix_trie, share_beginnings
from comptoir.llm.turn_repair import damage_turns, repair_turns, repaired_conversations, tight_edits
from comptoir.tables import read_table
from tests.helpers import sf_folder

TURNS = "conv_id long, turn long, role string, text string"


def ordered(rows):
    """The turns of each conversation as (role, text), by turn, null first."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}


def plain_trie(rows):
    own = ordered(rows)
    rebuilt = {}
    for c, turns in own.items():
        head = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = own.get(c - c % 100, [])[:head] + turns[head:]
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for prefix in members:
        children[prefix[:-1]] += bool(prefix)
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted((ids[0], len(p), members[p[:-1]][0] if p else -1, len(ids), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in ids if len(rebuilt[c]) == len(p)).encode()).hexdigest())
                  for p, ids in members.items())


def trie_rows(frame):
    return sorted(tuple(-1 if value is None else value for value in row) for row in frame.collect())


def test_trie_equals_a_plain_one(spark):
    pick = random.Random(1)
    rows = [(c, turn or pick.choice([0, None]), pick.choice(["user", "assistant", None]), pick.choice(["a", "b", "é€", "", None]))
            for c in [0, 1, 2, 3, 4, 5, 6, 7, 100, 101, 102, 205, 206, 207, None] for turn in range(pick.choice([1, 2, 4, 40]))]
    rows += rows[:9]  # repeated rows
    turns = share_beginnings(hashed_turns(spark.createDataFrame(rows, TURNS)))
    assert trie_rows(prefix_trie(turns)) == plain_trie(rows)


def test_trie_of_the_tables(spark):
    folder = sf_folder("sf0.001")
    rows = [tuple(row) for row in read_table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert trie_rows(conversation_trie(spark, folder)) == plain_trie(rows)


def test_no_conversations_give_no_trie(spark):
    assert prefix_trie(share_beginnings(hashed_turns(spark.createDataFrame([], TURNS)))).collect() == []


def test_subtree_totals_of_any_shape(spark):
    pick, above = random.Random(3), []
    for parent in (lambda i: i - 1, lambda i: 0, lambda i: i - 1 if i % 2 else max(0, i - 2), lambda i: pick.randrange(i)):
        root = len(above)  # a chain, a star, a comb and a random tree
        above += [None, *(root + parent(i) for i in range(1, 90))]
    totals = [i * i for i in range(len(above))]
    for i in reversed(range(len(above))):
        if above[i] is not None:
            totals[above[i]] += totals[i]
    nodes = spark.createDataFrame([(i, p, i * i) for i, p in enumerate(above)], "node long, parent long, size long")
    assert sorted(map(tuple, subtree_totals(nodes, ["size"]).collect())) == list(enumerate(totals))


def plain_edits(turns):
    """All ways to mend (role initial, fault) turns, tried one by one: the cheapest, then the first in ASCII order."""
    best = [(3 * len(turns), "D" * len(turns), ())]

    def go(i, said, cost, edits, out):
        if (cost, edits) > best[0][:2]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            best[0] = min(best[0], (cost, edits, out))
        if len(said) <= len(turns) + 2:
            for role in "ua":
                go(i, said + role, cost + 2, edits + "I", (*out, (role, None)))
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, said, cost + 3, edits + "D", out)
            if fault not in ("blank", "duplicate") and not re.search("as|us|ss|uu|aa", said):
                extra = fault == "truncated"
                go(i + 1, said + initial, cost + extra, edits + "K", (*out, (None, i)))
                for role in "ua":
                    go(i + 1, said + role, cost + 2 + extra, edits + "R", (*out, (role, i)))

    go(0, "", 0, "", ())
    return best[0]


def plain_repair(rows):
    """What :func:`repair_turns` returns for one conversation's (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.findall("[^\\x20\\x09-\\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit, out = plain_edits([(role[:1], fault) for (_, role, _), fault in zip(rows, faults)])
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names[role] if role else rows[i][1]}:{'' if i is None else rows[i][2]}" for role, i in out]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(5)
    faults = ["", "blank", "duplicate", "truncated"]
    for size in [0, 1, 2, 3, 4, 5] * 40:
        turns = [(pick.choice("suaau "), pick.choice(["", "", *faults])) for _ in range(size)]
        codes = bytes(" sua".index(role) * 4 + faults.index(fault) for role, fault in turns)
        assert tight_edits(codes) == plain_edits(turns)[:2]


def test_edits_of_long_conversations_stay_in_order():
    cost, edits = tight_edits(bytes([8, 12] * 50_000 + [8, 8, 12]))
    assert cost == 2 and len(edits) == 100_004 and set(edits) == {"K", "I"}


def test_repair_equals_a_plain_one(spark):
    pick = random.Random(6)
    rows = [(c, turn, pick.choice(["system", "user", "assistant", "user", "assistant", " "]), pick.choice(["Yes.", "No", "What?", " \t", f"Well {turn}!"]))
            for c in range(60) for turn in sorted(pick.sample(range(9), pick.randrange(1, 5)))]
    got = {row[0]: tuple(row[1:]) for row in repair_turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {c: plain_repair([row[1:] for row in rows if row[0] == c]) for c in {row[0] for row in rows}}


def test_damage_follows_the_checksum(spark):
    rows = [(c, turn, "assistant", "So. Is it?") for c in range(40) for turn in (0, 1, None)] + [(40, 3, None, None), (None, 1, "user", "x")]
    damaged = []
    for c, turn, role, text in rows[:-1]:
        way = zlib.crc32(f"{c}:{' ' if turn is None else turn}".encode()) % 20
        row = (c, turn, "user" if way == 4 else role or " ", "" if way == 1 else "So Is it" if way == 2 and text else text or " ")
        damaged += [row] * (0 if way == 0 else 2 if way == 3 else 1)
    got = [tuple(row) for row in damage_turns(spark.createDataFrame(rows, TURNS)).collect()]
    assert sorted(got, key=str) == sorted(damaged, key=str)


def test_every_conversation_gets_a_repair(spark):
    for data in ("sf0.001", "odd"):
        conversations = read_table(spark, sf_folder(data), "conversations").where("conv_id IS NOT NULL")
        result = repaired_conversations(spark, sf_folder(data)).collect()
        assert len(result) == conversations.select("conv_id").distinct().count()
        assert all(value is not None for row in result for value in row)


def test_no_turns_give_no_repairs(spark):
    assert repair_turns(damage_turns(spark.createDataFrame([], TURNS))).collect() == []
