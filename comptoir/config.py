"""Session-level settings shared by the jobs.

Jobs that write (exports, saved datasets, streaming sinks and checkpoints)
place their output under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder is set by the platform and lives on shared storage;
the library only reads it.  A local session without it gets a fresh folder
of its own, so that nothing is ever written to a machine-local path on a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment is expected to carry; listed for documentation and
# used by the local session helpers of the tests and the timing script.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Scan splits and post-shuffle partitions of about 256 MB: adaptive
    # execution coalesces small shuffle partitions and splits skewed ones
    # around this size, so ``spark.sql.shuffle.partitions`` can be set high
    # (thousands) on a large cluster without producing tiny tasks.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def _context(spark: SparkSession):
    # Sessions connected to a remote server (Spark Connect) have no context.
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session (``spark.checkpoint.dir``).

    The folder is read from the session.  Only a local session without the
    setting gets one of its own, created once and registered as the
    checkpoint folder; a cluster session without it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if configured:
        if context is not None and not context.getCheckpointDir():
            # Set as a runtime setting only: register it so checkpoint() works.
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir() if context is not None else None
    if current:
        parent, last = current.rstrip("/").rsplit("/", 1)
        return parent if _is_uuid(last) else current.rstrip("/")
    if context is None or not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) visible to every executor")
    folder = tempfile.mkdtemp(prefix="comptoir-")
    context.setCheckpointDir(folder)
    return folder


def _is_uuid(name: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the
    # directory it is given; the shared folder is its parent.
    try:
        uuid.UUID(name)
        return True
    except ValueError:
        return False


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/comptoir/{job}/{uuid.uuid4().hex}"
