"""File writers.

Writes are parallel by default: one file per task.  Generic writers fail
if the target exists unless the caller passes ``mode="overwrite"``; only
jobs whose purpose is to replace their target do so.  The single-file option
funnels only the final write through one task (``repartition(1)`` keeps the
upstream work parallel, unlike ``coalesce(1)``), so it is meant for reports,
not bulk data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.sources.files import csv_read_options


# Files with quoted line breaks are read back by one task each, which bounds
# the rows that parallel exports put in one.
MAX_ROWS_PER_FILE = 1_000_000


def csv_write_options(sep: str = ",", header: bool = True) -> dict:
    """Writer options that keep values as they are (spaces, empty strings)."""
    return {"sep": sep, "header": str(header).lower(),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "escapeQuotes": "true"}


def sink_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
             single_file: bool = False) -> None:
    """Write a CSV dataset with a header (``mode="overwrite"`` replaces the target)."""
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).option("maxRecordsPerFile", 0 if single_file else MAX_ROWS_PER_FILE)
     .options(**csv_write_options(sep)).csv(path))


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a CSV dataset written by this module with its declared schema."""
    return spark.read.schema(schema).options(**csv_read_options(sep=sep)).csv(path)


def keyed_for_export(df: DataFrame, key: str, partition_column: str = "dept") -> DataFrame:
    """Rows with a non-NULL ``key``, the key copied to ``partition_column``, rebalanced on it."""
    return (df.where(F.col(key).isNotNull())
            .withColumn(partition_column, F.col(key))
            .hint("rebalance", partition_column))


def sink_csv_by_key(df: DataFrame, key: str, path: str, sep: str = ";",
                    partition_column: str = "dept") -> None:
    """One CSV set per non-NULL ``key`` value under ``path/<partition_column>=<value>/``.

    The input is read once and written in a single job.  The key is copied
    to ``partition_column`` so the files still hold every column.  Only the
    partitions present in this run are replaced (dynamic overwrite): other
    keys already at the destination are left untouched, and a rerun rewrites
    exactly the keys it exports.  A rebalance on the key lets adaptive
    execution split a hot key over several files instead of one task.
    """
    keyed = keyed_for_export(df, key, partition_column)
    (keyed.write.mode("overwrite").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .option("partitionOverwriteMode", "dynamic")
     .options(**csv_write_options(sep))
     .partitionBy(partition_column)
     .csv(path))


def read_csv_by_key(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                    partition_column: str = "dept") -> DataFrame:
    """Read a per-key CSV export back; the partition value is read as text (leading zeros kept)."""
    full = T.StructType(schema.fields + [T.StructField(partition_column, T.StringType())])
    df = spark.read.schema(full).options(**csv_read_options(sep=sep)).csv(path)
    return df.select(*[f.name for f in schema.fields])


def sink_text_pairs(df: DataFrame, key: str, count: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``(key,count)`` text lines; by default fails if ``path`` exists."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value")
    df.select(line).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_pairs(spark: SparkSession, path: str, key: str = "word", count: str = "count") -> DataFrame:
    """Parse ``(key,count)`` lines back; the key may itself hold commas or parentheses."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)$"
    return lines.select(F.regexp_extract("value", pattern, 1).alias(key),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias(count))


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Typed columnar copy (``mode="overwrite"`` replaces the target)."""
    df.write.mode(mode).parquet(path)


def sink_orc(df: DataFrame, path: str, bloom_filter_columns: Sequence[str] = (),
             dictionary_key_threshold: float | None = None,
             direct_encoding_columns: Sequence[str] = (), bloom_filter_fpp: float | None = None,
             mode: str = "errorifexists") -> None:
    """ORC dataset with bloom filters, a dictionary threshold (0 to 1) and direct-encoded columns."""
    opts: dict[str, str] = {}
    if bloom_filter_columns:
        opts["orc.bloom.filter.columns"] = ",".join(bloom_filter_columns)
    if bloom_filter_fpp is not None:
        opts["orc.bloom.filter.fpp"] = str(bloom_filter_fpp)
    if dictionary_key_threshold is not None:
        if not 0 <= dictionary_key_threshold <= 1:
            raise ValueError("dictionary_key_threshold must lie between 0 and 1")
        opts["orc.dictionary.key.threshold"] = str(dictionary_key_threshold)
    if direct_encoding_columns:
        opts["orc.column.encoding.direct"] = ",".join(direct_encoding_columns)
    df.write.mode(mode).options(**opts).orc(path)


def publish_dataset(spark: SparkSession, src: str, dest: str, fmt: str = "parquet",
                    schema: T.StructType | None = None, mode: str = "errorifexists",
                    options: Mapping[str, str] | None = None, partition_by: Sequence[str] = ()) -> None:
    """Copy a dataset from a staging folder to the lake, row by row, in parallel.

    ``partition_by`` names the columns whose ``<name>=<value>`` folders the
    copy keeps; declare them as text in ``schema``, or codes lose leading
    zeros.  With ``mode="overwrite"`` only folders in the staged data are
    replaced.

    Rows are re-read and re-written (not bytes), so the copy can change
    format and is committed atomically by the output committer.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    writer = reader.load(src).write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if options:
        writer = writer.options(**options)
    writer.save(dest)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              mode: str = "append", batch_size: int = 10_000) -> None:
    """Write rows into a database table, one connection per partition."""
    (df.write.format("jdbc").mode(mode)
     .options(url=url, dbtable=table, batchsize=str(batch_size),
              **{k: str(v) for k, v in (properties or {}).items()})
     .save())
