"""Arrow batches of documents: bounded slices, and words as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at a time; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch that hold about ``limit`` bytes of ``column`` each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def map_slices(frame: DataFrame, column: str | None, schema: str | StructType, make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Apply a function to bounded slices of ``frame`` and return the rows it gives.

    ``make`` runs once per task and returns the function, which maps a slice
    to a dict of equally long columns named as in ``schema`` (a type or a DDL string).
    ``column`` is the one whose size is bounded; without it, batches stay whole.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(kind)
        step = make()
        for batch in batches:
            for part in slices(batch, column) if column else [batch]:
                columns = step(part)
                yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, kind)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def with_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole rows as a column ``row``, so that no name can clash."""
    return frame.select(F.struct(*(frame[f"`{name}`"] for name in frame.columns)).alias("row"), *columns)


def rows_schema(frame: DataFrame, more: str = "") -> StructType:
    """Schema of a column ``row`` with the rows of ``frame``, and of more columns."""
    return StructType([StructField("row", frame.schema), *(StructType.fromDDL(more) if more else [])])


def texts(part: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a slice as Python strings, null as empty."""
    return ["" if text is None else text for text in part.column(column).to_pylist()]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that says for each byte value whether it lies in one of the ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes of words: letters, digits and every character outside ASCII ...
ALNUM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: ... or everything but a space, tab, line break, vertical tab and form feed.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random odd number for each byte value; A-Z count as a-z.
_BYTES = np.random.default_rng(20240229).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z told from a-z.
EXACT_BYTES = _BYTES.copy()
_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts and ends in them."""
    column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def word_hashes(column: pa.Array, word_bytes: np.ndarray, byte_values: np.ndarray = _BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts, A-Z lower-cased unless ``byte_values`` tells them apart.

    A word is a longest run of ``word_bytes``.  Returns the hashes of all words
    in order and, as n + 1 bounds, which of them belong to each text.  Equal
    words have equal hashes in every task and session.
    """
    data, ends = bytes_of(column)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    hashes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(starts), 1 << 16):
        some = starts[low:low + (1 << 16)]
        end = starts[low + len(some)] if low + len(some) < len(starts) else len(data)
        lengths = np.diff(some, append=end)
        place = np.arange(some[0], end) - np.repeat(some, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE))
        terms = byte_values[data[some[0]:end]] * powers[place]
        terms[~inside[some[0]:end]] = 0
        hashes[low:low + len(some)] = np.add.reduceat(terms, some - some[0])
    return mix(hashes), np.searchsorted(starts, ends)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive word hashes (none if there are fewer words)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * _BASE + words[i:i + count]
    return mix(total)
