"""Groups of rows that pass through a task in order, without being held."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comptoir.llm.batches import slices

#: Rows that are handed back at a time.
ROWS_OUT = 1024


def reduce_groups(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], schema: str,
                  reduce: Callable[[Iterator[tuple]], tuple], sized: str | None = None) -> DataFrame:
    """One row for each group of equal ``keys``: the keys and what ``reduce`` returns.

    ``reduce`` gets the rows of a group as tuples, in ``order``, one after the
    other; a group of any size takes no more memory than what it keeps.
    ``schema`` names the keys and the results.  ``sized`` is the column whose
    texts may be long.
    """
    kind = StructType.fromDDL(schema)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kind)
        parts = (part for batch in batches for part in (slices(batch, sized) if sized else [batch]))
        each = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        done = ((*key, *reduce(group)) for key, group in groupby(each, key=lambda row: row[:n]))
        while some := list(islice(done, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*some), arrow)], schema=arrow)

    rest = [name for name in rows.columns if name not in keys]
    return rows.select(*keys, *rest).repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, kind)
