"""Running totals of a file stream, kept as a log of per-batch partial aggregates.

Each micro-batch is aggregated on its own (``foreachBatch``) and its partial
totals are written under ``batch_id=<n>``.  The current totals are the sum of
all partials, read with one hash aggregation; :func:`compact_partials`
folds the batches so far into a snapshot so reads stay short.  Nothing is kept in streaming
state, so late rows of any age still count and state never grows with the
number of keys.  A batch replayed after a failure reads the same files
(offsets are logged before a batch runs) and overwrites its own partition,
so no row is counted twice; the checkpoint's offsets let a restarted query
continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from comptoir.config import shared_dir

BATCH_COLUMN = "batch_id"


def write_partials(path: str, aggregate: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``aggregate(batch)`` under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (aggregate(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN)
         .parquet(path))

    return write


def start_partial_totals(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], log_path: str,
                         checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start writing each micro-batch's partial totals to ``log_path``."""
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_partials(log_path, aggregate)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The log, or None while no batch has left a row in it."""
    try:
        return spark.read.parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _snapshot_id(through_batch: int) -> int:
    # Snapshots live in the log under negative batch ids: -(B + 1) holds the
    # totals of every batch up to B (B = 0 stays distinct from batch 0).
    return -(through_batch + 1)


def latest_snapshot(spark: SparkSession, log_path: str) -> int | None:
    """The last batch covered by the newest snapshot of the log, or None."""
    log = _read_log(spark, log_path)
    if log is None:
        return None
    lowest = log.where(F.col(BATCH_COLUMN) < 0).agg(F.min(BATCH_COLUMN)).first()[0]
    return None if lowest is None else -lowest - 1


def current_partials(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The partial totals that make up the current totals, without ``batch_id``.

    The newest snapshot plus the batches written after it; both are
    partition filters, so older batches and snapshots are not read.  An empty
    log gives no rows, with the columns of ``schema``.
    """
    log = _read_log(spark, log_path)
    if log is None:
        return spark.createDataFrame([], schema)
    through = latest_snapshot(spark, log_path)
    if through is not None:
        log = log.where((F.col(BATCH_COLUMN) == _snapshot_id(through)) | (F.col(BATCH_COLUMN) > through))
    return log.drop(BATCH_COLUMN)


def compact_partials(spark: SparkSession, log_path: str, keys: Sequence[str],
                     values: Sequence[str], checkpoint: str | None = None) -> int | None:
    """Sum the current partials per ``keys`` into a snapshot covering the latest complete batch.

    ``checkpoint`` is that of the stream; only batches committed there are
    covered.  It may be left out if the stream isn't running and stopped well.

    Readers then read the snapshot and later batches only.  Nothing is
    deleted: superseded batches stay in the log and are simply no longer
    read.  Safe to run while the stream writes new batches (they go to other
    partitions) and to repeat (the snapshot partition is replaced).  Returns
    the last batch covered, or None for an empty log.
    """
    log = _read_log(spark, log_path)
    if log is None:
        return None
    through = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if checkpoint is not None and through is not None:
        commits = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*").load(f"{checkpoint}/commits")
        committed = commits.agg(F.max(F.regexp_extract("path", "([0-9]+)$", 1).cast("bigint"))).first()[0]
        through = -1 if committed is None else min(through, committed)
    if through is None or through < 0:
        return latest_snapshot(spark, log_path)
    previous = latest_snapshot(spark, log_path)
    batch = F.col(BATCH_COLUMN)
    if previous is None:
        covered = (batch >= 0) & (batch <= through)
    else:
        covered = (batch == _snapshot_id(previous)) | ((batch > previous) & (batch <= through))
    # The snapshot is written into the folder it is read from, so its rows
    # are materialised in the checkpoint folder first.
    shared_dir(spark)
    snapshot = (log.where(covered).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
                .withColumn(BATCH_COLUMN, F.lit(_snapshot_id(through)).cast("bigint"))
                .checkpoint(eager=True))
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(log_path))
    return through
