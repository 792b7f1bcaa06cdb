"""Copies and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task compares in memory: some hundred MB of usual rows.
ROWS_PER_TASK = 1_000_000


def equal_rows_together(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt out by ``columns`` to tasks of about ``ROWS_PER_TASK`` rows.

    Grouping by these columns then needs no other shuffle.  Without this, each
    reading task first groups its whole split in memory, which for well
    compressed files holds tens of millions of rows.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-df.count() // ROWS_PER_TASK)), *columns)


def drop_copies(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each set of equal rows (NULL equals NULL).

    Without ``identity`` every column is a grouping key, which Spark runs as
    a hash aggregation over a bounded number of rows per task.  With
    ``identity`` (key columns that determine the rest of the row) only those
    are compared, but the other columns are then carried through ``first()``,
    which forces a sort-based aggregation when they include text.
    """
    return df.dropDuplicates(list(identity)) if identity else equal_rows_together(df, *df.columns).dropDuplicates()


def copies_report(df: DataFrame, ignore: Sequence[str] = (), out: str = "copies") -> DataFrame:
    """Groups of rows equal in every column but ``ignore``, with their size, when above one."""
    cols = [c for c in df.columns if c not in set(ignore)]
    return (equal_rows_together(df.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) > 1))
