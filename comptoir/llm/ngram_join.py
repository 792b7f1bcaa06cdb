"""Similarity join of documents on their word shingles (Jaccard similarity).

Signatures follow PartEnum.  The domain of hashed shingles is cut into equal
parts, and the smallest shingle of a document in a part stands for the part.
Parts come in groups of four; each two parts of a group, together with a band
of set sizes, make one signature.  Two sets of similarity 0.75 whose sizes lie in
the same or neighbouring bands agree on two parts of at least one of the eight
groups but for about one case in 10^10.  Documents that share a signature are
candidates.  Short bit strings rule out most near misses: two sets can't differ
in fewer shingles than in parity bits.  The whole sets decide the rest.

Candidates aren't spelled out as all pairs.  Equal sets are one candidate.  In
each group of candidates all are first compared with its earliest document; a
second comparison is only between documents that the links found so far leave
in different components.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.config import run_dir
from comptoir.llm.batches import NOT_SPACE, gram_hashes, map_slices, mix, with_rows, word_hashes
from comptoir.llm.components import components
from comptoir.tables import read_table

WORDS = 5
#: Links need this share of common shingles, in percent.
PERCENT = 75

_PARTS = 256
_SIGNING, _GROUP, _CHOSEN = 32, 4, 2
_BOUNDS = np.arange(_PARTS, dtype=np.uint64) << np.uint64(56)
#: For each part, a random order in which other parts stand in while it is empty.
_STAND_IN = np.argsort(np.random.default_rng(7).random((_PARTS, _PARTS)), axis=1)
_PAIRS = np.array([(start + i, start + j) for start in range(0, _SIGNING, _GROUP)
                   for i, j in combinations(range(_GROUP), _CHOSEN)])
#: Two bits for each part tell whether it differs.  Sets of similarity 0.75 differ in 48 parts on average; as many more as
#: are allowed here are over 5.5 standard deviations.  The deviation is larger for small sets, so that they get an allowance.
MOST_DIFFERENT_PARTS, SMALL_SETS = 84, 300
LOW_BITS, HIGH_BITS = ([f"{kind}_bits{i}" for i in range(_PARTS // 64)] for kind in ("low", "high"))
#: For each of so many classes of shingles, whether a set holds an odd number of them.
PARITIES = 1024
PARITY_BITS = [f"parity_bits{i}" for i in range(PARITIES // 64)]
BITS = LOW_BITS + HIGH_BITS + PARITY_BITS
#: Size of the bitmap that tells which documents have candidates, in bits.
BITMAP_BITS = 1 << 23


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of hashed words; fewer than five words are one shingle."""
    return np.unique(gram_hashes(words, min(WORDS, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _places(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle in each part of the domain; empty parts take another's."""
    at = np.searchsorted(shingles, _BOUNDS)
    filled = np.diff(at, append=len(shingles)) > 0
    source = np.arange(_PARTS)
    empty = np.flatnonzero(~filled)
    step = 0
    while len(empty):
        source[empty] = _STAND_IN[empty, step]
        empty = empty[~filled[source[empty]]]
        step += 1
    return shingles[at[source]]


def part_bits(places: np.ndarray) -> np.ndarray:
    """Two bits of each part, as eight numbers."""
    mixed = mix(places)
    return np.packbits([mixed & np.uint64(1), mixed >> np.uint64(1) & np.uint64(1)]).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit of each class, as numbers.  Two sets differ in at most as many bits as they differ in shingles."""
    counts = np.bincount((shingles & np.uint64(PARITIES - 1)).astype(np.int64), minlength=PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def shingle_sketches(documents: DataFrame) -> DataFrame:
    """One row per document: n_shingles, a digest of its set, the places that sign, and bits that tell sets apart."""

    def make():
        def step(part):
            words, bounds = word_hashes(part.column("text"), NOT_SPACE)
            sizes, contents, signing, bits = [], [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                shingles = shingle_set(words[start:end])
                sizes.append(len(shingles))
                if not len(shingles):
                    contents.append(None)
                    signing.append(None)
                    bits.append(np.zeros(len(BITS), np.int64))
                    continue
                places = _places(shingles)
                contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signing.append(places[:_SIGNING].tobytes())
                bits.append(np.concatenate([part_bits(places), parity_bits(shingles)]))
            columns = np.array(bits).T
            return {"doc_id": part.column("doc_id"), "n_shingles": sizes, "content": contents, "signing": signing,
                    **{name: pa.array(column) for name, column in zip(BITS, columns)}}

        return step

    bits = ", ".join(f"{name} long" for name in BITS)
    return map_slices(documents.select("doc_id", "text"), "text",
                      f"doc_id long, n_shingles long, content binary, signing binary, {bits}", make)


def signatures(sets: DataFrame) -> DataFrame:
    """All signatures of each set: 48 for its own size band and 48 for the next."""

    def make():
        def step(part):
            places = np.frombuffer(b"".join(part.column("signing").to_pylist()), np.uint64).reshape(-1, _SIGNING)
            band = np.floor(np.log(part.column("n_shingles").to_numpy()) / np.log(100 / PERCENT)).astype(np.uint64)
            which = np.arange(len(_PAIRS), dtype=np.uint64)
            pairs = mix(mix(places[:, _PAIRS[:, 0]] + which) + places[:, _PAIRS[:, 1]])
            out = np.concatenate([mix(pairs + (band + np.uint64(more))[:, None]) for more in (0, 1)], axis=1)
            return {"signature": pa.array(out.view(np.int64).ravel()),
                    "id": pa.array(np.repeat(part.column("id").to_numpy(), out.shape[1]))}

        return step

    return map_slices(sets.select("id", "n_shingles", "signing"), "signing", "signature long, id long", make)


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hashed ids set."""
    place = F.pmod(F.xxhash64("id"), F.lit(BITMAP_BITS)) + 1
    rows = (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows:
        start = (row.bucket - 1) * 4096
        bits[start:start + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _shingles_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents in ``ids``.

    The bitmap keeps most other texts from being read into sets; the join
    removes those that it lets through.
    """
    bitmap = _bitmap(ids)

    def make():
        def step(part):
            place = part.column("place").to_numpy()
            part = part.filter(pa.array((bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            words, bounds = word_hashes(part.column("text"), NOT_SPACE)
            sets = [shingle_set(words[start:end]).view(np.int64) for start, end in zip(bounds[:-1], bounds[1:])]
            return {"id": part.column("doc_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))}

        return step

    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)).alias("place")
    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text", place)
    return map_slices(rows, "text", "id long, shingles array<long>", make).join(ids, "id", "left_semi")


def _verified(pairs: DataFrame, documents: DataFrame, path: str) -> DataFrame:
    """The pairs a, b whose whole sets are similar enough."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    _shingles_of(documents, ids).write.parquet(f"{path}-sets")
    sets = spark.read.parquet(f"{path}-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
             .where(100 * common >= PERCENT * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))
    links.write.parquet(f"{path}-links")
    return spark.read.parquet(f"{path}-links")


def _alike(one: str, other: str):
    """Whether the sizes and bits of two sets allow the similarity asked for."""
    size_a, size_b = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    low, high = ([F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}")) for name in names] for names in (LOW_BITS, HIGH_BITS))
    differing = sum(F.bit_count(a.bitwiseOR(b)) for a, b in zip(low, high))
    odd = sum(F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}"))) for name in PARITY_BITS)
    return ((100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b))
            & ((100 + PERCENT) * odd <= (100 - PERCENT) * (size_a + size_b))
            & (differing <= MOST_DIFFERENT_PARTS + SMALL_SETS / F.least(size_a, size_b)))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least 0.75.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased, and
    sets consist of distinct 5-word shingles.  A text of fewer words is one
    shingle; a null, empty or blank text has none and links with nothing.  Rows
    with the same id count as one document; a row without an id links through
    its exact copies only.  Other columns than doc_id and text are ignored.

    Returns one row per row: doc_id, n_shingles and component_id, the smallest
    id that links lead to.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "ngram_join")
    shingle_sketches(documents).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    sets = (rows.where("content IS NOT NULL").groupBy("content", "n_shingles", "signing", *BITS)
            .agg(F.min("doc_id").alias("id")))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sizes = sets.where("id IS NOT NULL").select("id", "n_shingles", *BITS)

    shared = Window.partitionBy("signature")
    (signatures(sets.where("id IS NOT NULL"))
     .select("signature", "id", F.min("id").over(shared).alias("first"), F.max("id").over(shared).alias("last"))
     .where("first < last").drop("last").write.parquet(f"{folder}/candidates"))
    candidates = spark.read.parquet(f"{folder}/candidates")

    # Everyone against the earliest document with the same signature.
    stars = candidates.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    stars = (stars.join(sizes.alias("x"), F.col("a") == F.col("x.id")).join(sizes.alias("y"), F.col("b") == F.col("y.id"))
             .where(_alike("x", "y")).select("a", "b").distinct())
    links = _verified(stars, documents, f"{folder}/stars")

    # Then those that are still apart from it against all others that are in another component.
    found = components(links)
    placed = (sizes.join(found, F.col("id") == F.col("node"), "left")
              .select(*sizes.columns, F.coalesce("component", "id").alias("component")))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    firsts = placed.select(F.col("id").alias("first"), F.col("component").alias("first_component"))
    members = (candidates.join(placed.select("id", "component"), "id").join(firsts, "first")
               .select("signature", "id", F.expr("component <> first_component").alias("apart"))
               .withColumn("any_apart", F.max("apart").over(shared)).where("any_apart").drop("any_apart"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members").join(placed, "id")
    apart = members.where("apart").alias("x").join(
        members.alias("y"), (F.col("x.signature") == F.col("y.signature"))
        & (F.col("x.component") != F.col("y.component")) & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
        & _alike("x", "y"))
    apart = apart.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = _verified(apart, documents, f"{folder}/apart")

    found = components(links.union(more)) if not more.isEmpty() else found
    known = (sets.select("content", "id").join(found, F.col("id") == F.col("node"), "left")
             .select("content", F.coalesce("component", "id").alias("component")))
    return (rows.join(known, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: the smallest id of each component stays, with all columns.

    Of rows with the same id, and of exact copies without one, one stays.
    """
    found = similar_documents(documents)
    repeated = found.where("component_id < doc_id").select("doc_id").distinct()
    left = with_rows(documents, "doc_id", "text").join(repeated, "doc_id", "left_anti")
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    return left.withColumn("number", F.row_number().over(same)).where("number = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of ``folder``."""
    return similar_documents(read_table(spark, folder, "documents"))
