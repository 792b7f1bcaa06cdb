"""Passages of word sequences that occur more than once, found by recompression.

Rounds of recompression give names to doubled words and to pairs of
neighbours, then to pairs of these, and so on.  A name depends on nothing but
the words it stands for, so every task gives equal passages equal names, and
the borders between the longest-lived symbols fall on the same places in all
copies of a passage.  Each window of text is known by the strongest border
well inside it.  Borders with equal surroundings are met by a join; only where
they are shared can a window be repeated, and only there are windows compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.batches import EXACT_BYTES, NOT_SPACE, map_slices, mix, word_hashes
from comptoir.tables import read_table, written

#: Words of a window: the shortest passage that counts as repeated.
WINDOW = 35
#: Longest symbols, in words, that each round of pairs still joins.
PAIR_ROUNDS = (1, 1, 2, 2)
#: Words on each side that decide how a border fares: two for doubled words, then as many as a round may join.
CONTEXT = 2 + sum(PAIR_ROUNDS)
#: Factor that puts hashes in order.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A document: its id, or a hash of its text without one, and a short hash that tells apart documents with the same id.
DOC = ("doc", "check")


def border_ranks(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each word, how good a landmark the border before it is (less is better).

    ``words`` are hashes and ``firsts`` says where a text begins.  Borders that
    survive more rounds rank first, then the words beside them decide.  Away
    from the ends of a passage by CONTEXT words, ranks are the same in all of
    its copies.
    """
    at, names, size = np.arange(len(words)), words, np.ones(len(words), np.int8)
    lived = np.full(len(words), len(PAIR_ROUNDS) + 1, np.uint64)
    for turn, limit in enumerate((0, *PAIR_ROUNDS)):
        apart = firsts[at[1:]]
        if not turn:
            same = (names[1:] == names[:-1]) & ~apart
            join = same.copy()
            join[1:] &= ~same[:-1]
            join[:-1] &= ~same[1:]
        else:
            left = mix(names + np.uint64(turn)) & np.uint64(1) == 1
            small = size <= limit
            join = left[:-1] & ~left[1:] & small[:-1] & small[1:] & ~apart
        taken = np.flatnonzero(join) + 1
        lived[at[taken]] = turn
        names, size = names.copy(), size.copy()
        names[taken - 1] = mix(names[taken - 1] * BASE + names[taken])
        size[taken - 1] += size[taken]
        keep = np.ones(len(at), bool)
        keep[taken] = False
        at, names, size = at[keep], names[keep], size[keep]
    beside = mix(np.concatenate([words[:1], words[:-1]]) * BASE + words)
    return ((np.uint64(len(PAIR_ROUNDS) + 1) - lived) << np.uint64(56)) | (beside >> np.uint64(8))


def _least(ranks: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive ranks, the first if there are several."""
    places, reach = np.arange(len(ranks)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = places[:-step], places[step:]
        places = np.where(ranks[a] <= ranks[b], a, b)
        reach += step
    return places


def _joined(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash of ``n`` words from each start."""
    total = np.full(len(starts), n, np.uint64)
    for i in range(n):
        total = total * BASE + words[starts + i]
    return mix(total)


def landmarks(words: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The borders that stand for the windows of the texts, in order.

    Returns text (its number), start and count (the consecutive windows that a
    border stands for), name (of the words around it) and whole (of all words
    of these windows).
    """
    firsts = np.zeros(len(words) + 1, bool)
    firsts[bounds] = True
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[WINDOW - 1:] == text[:len(text) - WINDOW + 1]) if len(words) >= WINDOW else np.zeros(0, np.int64)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "count", "name", "whole")}
    border = _least(border_ranks(words, firsts[:-1]), WINDOW - 2 * CONTEXT + 1)[starts + CONTEXT]
    new = np.flatnonzero(np.diff(border, prepend=-1) | (np.diff(text[starts], prepend=-1) != 0))
    count = np.diff(new, append=len(starts))
    start, border = starts[new], border[new]
    ends = _joined(words, start, WINDOW) * BASE + _joined(words, start + count - 1, WINDOW)
    whole = mix((ends * BASE + (border - start).astype(np.uint64)) * BASE + count.astype(np.uint64))
    return {"text": text[start], "start": start - bounds[text[start]], "count": count,
            "name": _joined(words, border - CONTEXT, 2 * CONTEXT).view(np.int64), "whole": whole.view(np.int64)}


def _find_landmarks():
    def step(part):
        found = landmarks(*word_hashes(part.column("text"), NOT_SPACE, EXACT_BYTES))
        text = found.pop("text")
        # Start and count in one number: a border stands for fewer than 64 windows.
        return {**{name: part.column(name).take(text) for name in DOC}, "windows": found["start"] * 64 + found["count"], **found}

    return step


def _pack_texts():
    pack = zstandard.ZstdCompressor().compress

    def step(part):
        texts = [(text or "").encode() for text in part.column("text").to_pylist()]
        words = [text.split() for text in texts]
        return {**{name: part.column(name) for name in ("doc_id", *DOC)}, "n_words": list(map(len, words)),
                "sha256": [hashlib.sha256(b" ".join(some)).hexdigest() for some in words], "packed": list(map(pack, texts))}

    return step


def _texts(part) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(packed) for packed in part.column("packed").to_pylist()]


def _compare_windows():
    def step(part):
        words, bounds = word_hashes(pa.array(_texts(part), pa.string()), NOT_SPACE, EXACT_BYTES)
        rows, starts, alone = [], [], []
        for row, spans in enumerate(zip(part.column("open").to_pylist(), part.column("shown").to_pylist())):
            for kind, some in zip((True, False), spans):
                for span in some:
                    starts += range(span // 64, span // 64 + span % 64)
                    alone += [kind] * (span % 64)
                    rows += [row] * (span % 64)
        at = bounds[rows] + np.array(starts, np.int64)
        return {**{name: part.column(name).take(pa.array(rows, pa.int64())) for name in DOC}, "start": starts, "alone": alone,
                "hash_a": _joined(words, at, WINDOW).view(np.int64), "hash_b": _joined(mix(words), at, WINDOW).view(np.int64)}

    return step


def _remove_windows():
    def step(part):
        removed, digests = [], []
        for text, full, starts in zip(_texts(part), part.column("full").to_pylist(), part.column("starts").to_pylist()):
            words = text.split()
            change = np.zeros(len(words) + 1, np.int64)
            spans = [(span // 64, span // 64 + span % 64 - 1 + WINDOW) for span in full or ()]
            for start, end in spans + [(start, start + WINDOW) for start in starts or ()]:
                change[start] += 1
                change[end] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
            removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join([words[i] for i in kept])).hexdigest())
        return {**{name: part.column(name) for name in DOC}, "n_removed": removed, "kept_sha256": digests}

    return step


def without_repeats(documents: DataFrame) -> DataFrame:
    """Remove from each document all words in windows of 35 that also start anywhere else.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the words that stay,
    joined by one space).  Words are runs of anything but white space, as they
    are.  All copies go, the first one too, and so do both places of a window
    that a text repeats within itself.  Repeated rows are copies of each other.
    A null text has no words.
    """
    key = "doc long, check int"
    docs = documents.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("doc"), F.hash("text").alias("check"), "text")
    marks = written(map_slices(docs.select(*DOC, "text"), "text", f"{key}, windows long, name long, whole long", _find_landmarks), "marks")
    names = marks.groupBy("name").count().where("count > 1").select("name")
    shared = written(marks.join(names, "name", "left_semi"), "landmarks")

    # Windows around a border are repeated if all of their words are; if only the name is, they are compared one by one.
    wholes = written(shared.groupBy("name", "whole").agg(F.count("*").alias("copies"), F.min("doc").alias("first")), "wholes")
    various = wholes.groupBy("name").count().where("count > 1").select("name", F.lit(True).alias("various"))
    wholes = wholes.join(various, "name", "left").where("copies > 1 OR various")
    spans = shared.join(wholes, ["name", "whole"]).groupBy(*DOC).agg(
        F.collect_list(F.when(F.col("copies") > 1, F.col("windows"))).alias("full"),
        F.collect_list(F.when(F.col("copies") == 1, F.col("windows"))).alias("open"),
        F.collect_list(F.when((F.col("copies") > 1) & F.col("various") & (F.col("doc") == F.col("first")), F.col("windows"))).alias("shown"))

    packed = map_slices(docs, "text", f"doc_id long, {key}, n_words long, sha256 string, packed binary", _pack_texts)
    held = packed.join(spans, [*DOC], "left")
    held = written(held.withColumn("packed", F.when(F.col("full").isNotNull(), F.col("packed"))), "repeats")
    some = held.where("full IS NOT NULL")
    windows = map_slices(some.where("size(open) + size(shown) > 0").select(*DOC, "packed", "open", "shown"), "packed",
                         f"{key}, start long, alone boolean, hash_a long, hash_b long", _compare_windows)
    windows = written(windows, "windows")
    twice = windows.groupBy("hash_a", "hash_b").count().where("count > 1").drop("count")
    starts = windows.where("alone").join(twice, ["hash_a", "hash_b"], "left_semi").groupBy(*DOC).agg(F.collect_list("start").alias("starts"))
    cut = map_slices(some.select(*DOC, "packed", "full").join(starts, [*DOC], "left"), "packed",
                     f"{key}, n_removed long, kept_sha256 string", _remove_windows)
    return held.select("doc_id", *DOC, "n_words", "sha256").join(cut.dropDuplicates([*DOC]), [*DOC], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` without passages of 35 words or more that occur elsewhere."""
    return without_repeats(read_table(spark, folder, "documents"))
