"""Document fingerprints by I-Match with several randomised lexicons.

Only terms in a band of document frequency count: neither those of every text
nor those of a few.  A fingerprint hashes the sorted distinct terms of a
document within each of 48 random subsets of that lexicon.  The subsets are of
eight sizes, so that those of some size hold a few terms of any document and
survive edits elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.batches import ALNUM, map_slices, mix, slices, word_hashes
from comptoir.tables import read_table

#: Band of document frequency, as shares of all documents.  With t distinct terms a document on average, the lower one
#: bounds the lexicon to t / 0.001 terms, however many documents there are.
BAND = (0.001, 0.2)
SUBSETS, SIZES = 48, 8
_SEEDS = np.random.default_rng(11).integers(1 << 62, size=SUBSETS, dtype=np.uint64)
#: Subsets hold a half, an eighth, a 16th ... a 512th of the lexicon.
_LIMITS = np.uint64(1) << np.array([63, 61, 60, 59, 58, 57, 56, 55], np.uint64)[np.arange(SUBSETS) % SIZES]
_EMPTY = "-" * 8
#: Bytes of text that one range of documents holds about, until there are ``MOST_RANGES``; then ranges grow instead.
RANGE_BYTES = 16 << 20
#: Bounds the table of ranges, which passes through the driver, to a few megabytes.
MOST_RANGES = 100_000


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose document frequency lies in the band."""

    def make():
        def step(part):
            words, bounds = word_hashes(part.column("text"), ALNUM)
            own = [np.unique(words[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
            terms, counts = np.unique(np.concatenate(own), return_counts=True)
            return {"term": terms.view(np.int64), "n": counts}

        return step

    total = documents.count()
    counts = map_slices(documents.select("text"), "text", "term long, n long", make).groupBy("term").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n").between(band[0] * total, band[1] * total)).select("term").toPandas()
    return np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: list[str], terms: np.ndarray) -> list[str]:
    """For each text 48 hashes of 8 hex digits, one for each subset; dashes where it has no term of the text.

    A text without any term of the lexicon is known by all its terms.
    """
    words, bounds = word_hashes(pa.array(texts, pa.large_string()), ALNUM)
    return [_fingerprint(np.unique(words[start:end]), terms) for start, end in zip(bounds[:-1], bounds[1:])]


def _fingerprint(words: np.ndarray, terms: np.ndarray) -> str:
    """The fingerprint of a text from the sorted hashes of its distinct words."""
    if len(terms):
        at = np.searchsorted(terms, words)
        known = words[terms[np.minimum(at, len(terms) - 1)] == words]
        words = known if len(known) else words
    if not len(words):
        return _EMPTY * SUBSETS
    inside = mix(words[None, :] ^ _SEEDS[:, None]) < _LIMITS[:, None]
    return "".join(hashlib.blake2b(words[row].tobytes(), digest_size=4).hexdigest() if row.any() else _EMPTY for row in inside)


def likeness(one: str, other: str) -> float:
    """Share of equal hashes among the subsets of one size, of the size where it is largest.

    Subsets in which neither text has a term don't count, but at least three
    do.  Equal fingerprints with any term have likeness 1, empty ones 0.
    """
    if one == other:
        return float(one != _EMPTY * SUBSETS)
    pairs = [(one[i:i + 8], other[i:i + 8]) for i in range(0, len(one), 8)]
    best = 0.0
    for size in range(SIZES):
        used = [a == b for a, b in pairs[size::SIZES] if a != _EMPTY or b != _EMPTY]
        best = max(best, sum(used) / max(len(used), 3))
    return best


def _in_ranges(documents: DataFrame) -> DataFrame:
    """Documents in ranges of descending id, each with a copy of the document after it.

    ``range`` counts from 0; copies have ``copy`` set.  The last range gets the
    very first document.  There is one copied document a range, and the number
    of ranges is bounded.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Different texts with the same id are spread over the numbers up to the next id, and those without an id over all from 2^63 on.
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    order = F.coalesce(spread - F.col("doc_id").cast("double"), (spread + 1) * 2.0 ** 63)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = min(int(size // RANGE_BYTES) + 1, MOST_RANGES)
    bounds = rows.select(order.alias("order")).approxQuantile("order", [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    splits = [-float("inf"), *sorted({0.0, *bounds}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="order", outputCol="range")
    placed = bucketizer.transform(rows.withColumn("order", order)).withColumn("range", F.col("range").cast("int"))

    firsts = placed.groupBy("range").agg(F.min("order").alias("order")).orderBy("range").collect()
    before = documents.sparkSession.createDataFrame(
        [(row.order, firsts[i - 1].range) for i, row in enumerate(firsts)], "order double, before int")
    copies = placed.join(F.broadcast(before), "order").select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("copy"), "order").distinct()
    return placed.select("doc_id", "text", "range", F.lit(False).alias("copy"), "order").union(copies)


def edited_fingerprints(documents: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint every document, and see how the fingerprint takes an edit.

    The edited text is the document with its last third replaced by as much of
    the start of the next document, in descending order of id (after the last
    comes the first).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the fingerprint
    of the edited text and of the next document).  Null texts count as empty.
    Rows with the same id follow each other by a hash of their text, those
    without an id come last, and a single document is its own next one.
    """
    terms = lexicon(documents, band)
    placed = _in_ranges(documents)
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [column.split()[0] for column in schema.split(", ")]

    def compare(pairs: list[tuple[tuple, tuple]]) -> list[tuple]:
        """Results for pairs of a document (id, text, fingerprint) and the one after it."""
        thirds = [len(text) // 3 for (_, text, _), _ in pairs]
        edited = [text[:len(text) - third] + after[:third] for ((_, text, _), (_, after, _)), third in zip(pairs, thirds)]
        return [(doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, print_, likeness(own, print_), likeness(own, after))
                for ((doc_id, text, own), (_, _, after)), changed, print_ in zip(pairs, edited, fingerprints(edited, terms))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last_range = None, None
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = []
                doc_ids, texts, ranges, copies = (part.column(i).to_pylist() for i in range(4))
                for doc_id, text, own, range_, copy in zip(doc_ids, texts, fingerprints(texts, terms), ranges, copies):
                    now = (doc_id, text, own)
                    if waiting is not None and range_ == last_range:
                        pairs.append((waiting, now))
                    # Of several copies only the first is next to a document.
                    waiting, last_range = (None if copy else now), range_
                columns = list(zip(*compare(pairs))) or [[] for _ in names]
                yield pa.RecordBatch.from_pydict({name: pa.array(column, kind) for name, column, kind in zip(
                    names, columns, [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()])})

    order = ["range", "copy", "order", F.desc_nulls_last("doc_id"), "text"]
    return placed.repartition("range").sortWithinPartitions(*order).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents of ``folder`` and of their edited texts."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
