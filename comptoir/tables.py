"""Access to the landed tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.config import run_dir
from comptoir.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its fixed schema.

    Reading with the declared schema (rather than whatever the files carry)
    keeps types stable across landings and lets Parquet prune columns and
    push filters into the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def written(frame: DataFrame, job: str) -> DataFrame:
    """The same rows, read from a new table in the shared work folder.

    Cuts the lineage of a result that is used more than once: it is computed
    once, and a lost executor costs no more than reading it again.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
