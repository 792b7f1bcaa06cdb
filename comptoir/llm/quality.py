"""Quality of documents, by regularised quadratic discriminant analysis of text statistics.

Each class of labelled documents is a normal distribution over transformed
statistics.  Its covariance is shrunk towards the common one, and the
difference of the two log densities (Mahalanobis distances by way of stored
Cholesky factors) is the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.config import run_dir
from comptoir.llm.batches import ALNUM, byte_set, bytes_of, map_slices, rows_schema, with_rows, word_hashes
from comptoir.tables import read_table

#: Kinds of bytes whose shares of a text count.
_SHARES = [
    byte_set((0x41, 0x5A)),  # capitals
    byte_set((0x61, 0x7A), (0x80, 0xFF)),  # small letters, and all outside ASCII
    byte_set((0x30, 0x39)),
    byte_set((0x21, 0x21), (0x3F, 0x3F)),  # ! and ?
    byte_set((0x2C, 0x2C), (0x2E, 0x2E)),  # comma and full stop
    byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),  # signs rare in prose
    byte_set((0x0A, 0x0A)),
]
#: Shares in usual prose.  A text counts as if it had this many more such bytes, so that short ones aren't extreme.
_PROSE, _PROSE_BYTES = np.array([0.02, 0.80, 0.0, 0.0, 0.02, 0.0, 0.005]), 40
STATISTICS = len(_SHARES) + 5
#: Weight of the common covariance in that of a class, and of its diagonal in the sum.
SHRINKAGE = (0.1, 0.02)


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; all of a null or empty text come from zero counts.

    Shares of kinds of bytes, of distinct words, of words that repeat the last
    one or the last but one, the mean length of words and the number of words.
    Square roots and logarithms make them closer to normal.
    """
    data, ends = bytes_of(column)
    shares = [(np.diff(np.concatenate([[0], np.cumsum(kind[data])])[ends]) + usual * _PROSE_BYTES) / (np.diff(ends) + _PROSE_BYTES)
              for kind, usual in zip(_SHARES, _PROSE)]
    words, bounds = word_hashes(column, ALNUM)
    count = np.diff(bounds)
    some = np.maximum(count, 1)
    distinct = np.array([len(np.unique(words[start:end])) for start, end in zip(bounds[:-1], bounds[1:])])
    repeats = []
    for far in (1, 2):
        same = np.concatenate([np.zeros(min(far, len(words)), bool), words[far:] == words[:-far]])
        total = np.concatenate([[0], np.cumsum(same)])
        repeats.append((total[bounds[1:]] - total[np.minimum(bounds[:-1] + far, bounds[1:])]) / some)
    letters = np.diff(np.concatenate([[0], np.cumsum(ALNUM[data])])[ends])
    # Longer texts repeat more words; the power takes that out.
    rows = [*np.sqrt(shares), distinct / some ** 0.9, *np.sqrt(repeats), np.log1p((letters + _PROSE_BYTES) / (count + _PROSE_BYTES / 5)), np.log1p(count)]
    return np.stack(rows, axis=1)


@dataclass
class Discriminant:
    """Two normal distributions over statistics."""

    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors of the covariances
    offsets: np.ndarray  # log priors less half the log determinants

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From the number, sum and summed outer products of the rows of each class."""
        means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.einsum("c,cij->ij", counts, covariances) / counts.sum()
        to_common, to_diagonal = SHRINKAGE
        covariances = (1 - to_common) * covariances + to_common * common
        covariances += to_diagonal * np.diag(np.diag(common)) + 1e-9 * np.eye(len(common))
        factors = np.linalg.cholesky(covariances)
        logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - logs)

    @classmethod
    def undecided(cls) -> Discriminant:
        """Two equal classes: every text scores 0.5."""
        return cls(np.zeros((2, STATISTICS)), np.zeros((2, STATISTICS, STATISTICS)), np.zeros(2))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Score from 0 to 1: over 0.5 where the second class is likelier.

        The log density difference is spread over the statistics, so that
        scores stay apart at both ends.
        """
        away = [((rows - mean) @ factor.T) for mean, factor in zip(self.means, self.factors)]
        logs = [offset - 0.5 * (x ** 2).sum(axis=1) for x, offset in zip(away, self.offsets)]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / STATISTICS, -500, 500)))


def held_out() -> Column:
    """A third of the ids, by checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text."""

    def make():
        return lambda part: {"doc_id": part.column("doc_id"), "x": list(text_statistics(part.column("text")))}

    return map_slices(documents.select("doc_id", "text"), "text", "doc_id long, x array<double>", make)


def learn(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit the classes of ``labels.quality`` on all labelled documents but the held-out ones.

    Each task sends sums only.  Labels other than 0 and 1 are left out.  Unless
    both classes occur, nothing tells them apart and every text scores 0.5.
    """
    labelled = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    rows = statistics.where(~held_out()).join(labelled, "doc_id").select("quality", "x")
    width = 1 + STATISTICS + STATISTICS ** 2

    def make():
        def step(part):
            quality = part.column("quality").to_numpy()
            x = np.array(part.column("x").to_pylist()).reshape(-1, STATISTICS)
            totals = []
            for value in (0, 1):
                own = x[quality == value]
                totals.append(np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()]))
            return {"place": np.arange(2 * width), "total": np.concatenate(totals)}

        return step

    sums = map_slices(rows, None, "place int, total double", make).groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(2 * width)
    for row in sums.collect():
        totals[row.place] = row.total
    totals = totals.reshape(2, width)
    if not totals[:, 0].all():
        return Discriminant.undecided()
    return Discriminant.fit(totals[:, 0], totals[:, 1:1 + STATISTICS],
                            totals[:, 1 + STATISTICS:].reshape(2, STATISTICS, STATISTICS))


def _stored_statistics(documents: DataFrame) -> DataFrame:
    path = run_dir(documents.sparkSession, "quality")
    document_statistics(documents).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels and score every document.

    Returns per row doc_id, held_out, score (0 to 1, higher is better) and
    predicted (1 from 0.5 on).  Null and empty texts are scored as texts
    without words.  Only the text decides; other columns are ignored.  Without
    labels of both qualities every score is 0.5; no documents give no rows.
    """
    statistics = _stored_statistics(documents)
    model = learn(statistics, labels)

    def make():
        return lambda part: {"doc_id": part.column("doc_id"), "score": model.score(np.array(part.column("x").to_pylist()).reshape(-1, STATISTICS))}

    scored = map_slices(statistics, None, "doc_id long, score double", make)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are predicted to be of good quality, with all their columns.

    Without labels of both qualities, all documents stay.
    """
    model = learn(_stored_statistics(documents), labels)

    def make():
        def step(part):
            kept = part.filter(pa.array(model.score(text_statistics(part.column("text"))) >= 0.5))
            return {"row": kept.column("row")}

        return step

    return map_slices(with_rows(documents, "text"), "text", rows_schema(documents), make).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the documents of ``folder``, learned from its labels."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
