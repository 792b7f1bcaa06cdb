"""Search of documents for passages of benchmark items, by the Wu-Manber method over words.

All windows of 13 words of the items are patterns.  A table tells for each
block of two words how far the search may jump on; most blocks of a text occur
in no pattern, so it looks at about every twelfth word.  Where a block ends a
pattern, the last words select the patterns to compare word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.config import run_dir
from comptoir.llm.batches import ALNUM, gram_hashes, map_slices, rows_schema, with_rows, word_hashes
from comptoir.tables import read_table

WINDOW = 13
#: Words of benchmark items that one search holds; more items take more searches.
SEARCH_WORDS = 300_000
_BLOCK, _SUFFIX = 2, 4


class Search:
    """Patterns of one length, all runs of that many words in the given items."""

    def __init__(self, length: int, items: list[tuple[str, np.ndarray]]):
        self.length = length
        self.block, self.suffix = min(_BLOCK, length), min(_SUFFIX, length)
        self.far = length - self.block + 1
        self.jumps: dict[int, int] = {}
        self.patterns: dict[int, list[tuple[str, list[int]]]] = defaultdict(list)
        for item, words in items:
            ends = gram_hashes(words, self.suffix).tolist()
            blocks = gram_hashes(words, self.block).tolist()
            words = words.tolist()
            for start in range(len(words) - length + 1):
                self.patterns[ends[start + length - self.suffix]].append((item, words[start:start + length]))
                for place, block in enumerate(blocks[start:start + self.far]):
                    jump = self.far - 1 - place
                    if jump < self.jumps.get(block, self.far):
                        self.jumps[block] = jump

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[int, str]]:
        """Start and item of every pattern that occurs in the hashed words."""
        if len(words) < self.length:
            return
        blocks = gram_hashes(words, self.block).tolist()
        jump_of, far, ends = self.jumps.get, self.far, None
        at = far - 1
        while at < len(blocks):
            if jump := jump_of(blocks[at], far):
                at += jump
                continue
            if ends is None:
                ends, listed = gram_hashes(words, self.suffix).tolist(), words.tolist()
            start = at - far + 1
            for item, pattern in self.patterns.get(ends[start + self.length - self.suffix], ()):
                if listed[start:start + self.length] == pattern:
                    yield start, item
            at += 1


def _searches(benchmark: DataFrame) -> Iterator[list[Search]]:
    """Searches for all items, a bounded number of words at a time."""
    waiting: dict[int, list[tuple[str, np.ndarray]]] = defaultdict(list)
    held = 0
    for row in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").selectExpr("string(item_id) item", "text").toLocalIterator():
        words, _ = word_hashes(pa.array([row.text]), ALNUM)
        if len(words):
            waiting[min(WINDOW, len(words))].append((row.item, words))
            held += len(words)
        if held >= SEARCH_WORDS:
            yield [Search(length, items) for length, items in waiting.items()]
            waiting, held = defaultdict(list), 0
    yield [Search(length, items) for length, items in waiting.items()]


def find_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search whole documents for all windows of the benchmark items.

    An item of fewer than 13 words is one window; an item without words is
    none.  Returns ``row`` (the document's columns), n_words, n_hit (words
    inside any occurrence) and items (the sorted ids whose windows occur).
    Null texts have no words.  Empty tables give no rows or no hits.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "decontamination")
    found = with_rows(documents, "text").withColumns({
        "ranges": F.lit(None).cast("array<int>"), "items": F.lit(None).cast("array<string>"), "n_words": F.lit(0).cast("long")})
    schema = rows_schema(documents, "text string, ranges array<int>, items array<string>, n_words long")
    searches = _searches(benchmark)
    now, turn = next(searches), 0
    while now is not None:
        after = next(searches, None)
        found = map_slices(found, "text", schema, _search_step(now, after is not None))
        if after is not None:
            found.write.parquet(f"{folder}/{turn}")
            found = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        now, turn = after, turn + 1
    lengths = F.expr("aggregate(sequence(0, size(ranges) - 2, 2), 0L, (n, i) -> n + ranges[i + 1] - ranges[i])")
    return found.select("row", "n_words", F.when(F.size("ranges") > 0, lengths).otherwise(0).alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def _search_step(searches: list[Search], more: bool):
    """``ranges`` are the hit words so far, as merged starts and ends."""

    def make():
        def step(part):
            words, bounds = word_hashes(part.column("text"), ALNUM)
            ranges, items = [], []
            for start, end, old, known in zip(bounds[:-1], bounds[1:], part.column("ranges").to_pylist(), part.column("items").to_pylist()):
                old, known = old or [], set(known or [])
                hits = list(zip(old[::2], old[1::2]))
                for search in searches:
                    for at, item in search.occurrences(words[start:end]):
                        known.add(item)
                        if hits and hits[-1][0] <= at <= hits[-1][1]:
                            hits[-1] = (hits[-1][0], max(hits[-1][1], at + search.length))
                        else:
                            hits.append((at, at + search.length))
                ranges.append(_merged(hits))
                items.append(list(known))
            return {"row": part.column("row"), "text": part.column("text") if more else pa.nulls(part.num_rows, pa.string()),
                    "ranges": ranges, "items": items, "n_words": np.diff(bounds)}

        return step

    return make


def _merged(hits: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(hits):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document comes from benchmark items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the ids, sorted
    as strings and joined by commas), contaminated (a twentieth of the words or
    more are hit) and items.
    """
    found = find_items(documents.select("doc_id", "text"), benchmark)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        _contaminated().alias("contaminated"), "items")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return find_items(documents, benchmark).where(~_contaminated()).select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the documents of ``folder`` with its benchmark."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
