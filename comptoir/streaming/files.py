"""File-folder stream sources and the run helper."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Bytes of new files that one micro-batch takes by default.
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_bytes_per_trigger: int | None = BATCH_BYTES,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Stream the files arriving in ``path`` (any order), read with a fixed schema.

    Each file is read exactly once; ``max_bytes_per_trigger`` bounds the size
    of a micro-batch, which holds at least one file.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
