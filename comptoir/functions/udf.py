"""User functions: the slow path, for logic no built-in expression covers.

A Python function runs outside the JVM's generated code; Arrow batches
rows between the two sides, which is far cheaper than row-at-a-time
pickling.  Prefer the built-in functions of this package where they exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_udf(df: DataFrame, column: str, fn: Callable, return_type: T.DataType | str,
              output: str) -> DataFrame:
    """Add ``output`` = ``fn(column)`` computed by an Arrow-batched Python function.

    ``fn`` receives one value (``None`` for NULL) and returns one value of
    ``return_type``.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(F.col(column)))
