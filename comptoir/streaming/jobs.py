"""Streaming jobs: landing, per-department export and running totals.

Each ``start_*`` function starts one query over a folder of arriving files
and returns it; each ``read_*`` function reads the job's current result.
With ``available_now`` (the default) a query processes what has arrived and
stops, which suits scheduled runs; restarting it with the same checkpoint
continues from the saved offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from comptoir.functions.amounts import line_amount
from comptoir.plans.addresses import ADDRESS_EXPORT_SCHEMA, label_addresses
from comptoir.schemas import (
    ADDRESS_SCHEMA, INVOICE_FILE_SCHEMA, INVOICE_SCHEMA, ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA,
    TEXT_LINE_SCHEMA)
from comptoir.sinks.files import csv_write_options, read_csv_by_key
from comptoir.sources.files import csv_read_options
from comptoir.streaming.files import BATCH_BYTES, file_stream
from comptoir.streaming.running_totals import current_partials, start_partial_totals
from comptoir.operators.tokens import explode_tokens, word_counts
from comptoir.operators.windows import tumbling_bucket

# Plain text files: one line per row.
TEXT_FILE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Partial totals that the running-total jobs keep.
REVENUE_PARTIALS = "InvoiceDate date, InvoiceNo bigint, lines bigint, revenue decimal(38,2)"
STATE_PARTIALS = "state string, ventes_par_departement decimal(38,3)"
WINDOW_PARTIALS = "window_start timestamp_ntz, window_end timestamp_ntz, orders bigint"
WORD_PARTIALS = "word string, count bigint"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


# ------------------------------------------------------------ invoice landing

def invoice_landing_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int | None = BATCH_BYTES,
                           sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Daily invoice CSV files as they arrive, with the fixed schema and their source file.

    A landing folder laid out as ``source_file=<name>/`` directories keeps the
    name; otherwise ``source_file`` is the file's path.
    """
    stream = file_stream(spark, landing, INVOICE_SCHEMA, fmt="csv",
                         max_bytes_per_trigger=max_bytes_per_trigger,
                         options=csv_read_options(sep=sep, multi_line=multi_line))
    named = F.coalesce(F.col("source_file"), F.col("_metadata.file_path"))
    return stream.select(*[f.name for f in INVOICE_FILE_SCHEMA.fields], named.alias("source_file"))


def start_invoice_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_bytes_per_trigger: int | None = BATCH_BYTES) -> StreamingQuery:
    """Append newly arrived daily files to a Parquet table, exactly once per file.

    The file sink commits each batch in its own log, and the checkpoint
    records which files were read, so a restart neither skips nor repeats a
    file.
    """
    rows = invoice_landing_stream(spark, landing, max_bytes_per_trigger)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _trigger(writer, available_now, processing_time).start()


def read_ingested_invoices(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table (only committed files are read)."""
    return spark.read.schema(INVOICE_SCHEMA).parquet(table)


# -------------------------------------------------------- invoice revenue

def daily_revenue_partials(invoices: DataFrame) -> DataFrame:
    """Lines and exact revenue per (invoice day, invoice number) of one batch.

    Keeping the invoice number in the key lets the reader count distinct
    invoices per day exactly.
    """
    amount = line_amount("Quantity", "UnitPrice", 2).cast("decimal(38,2)")
    return invoices.groupBy("InvoiceDate", "InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("revenue"))


def start_daily_revenue(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                        fmt: str = "csv", max_bytes_per_trigger: int | None = BATCH_BYTES,
                        available_now: bool = True) -> StreamingQuery:
    """Keep revenue per invoice day current as daily invoice files arrive (late lines included).

    ``fmt`` "csv" reads daily export files (see :func:`invoice_landing_stream`);
    "parquet" reads files of typed invoice rows.
    """
    if fmt == "csv":
        stream = invoice_landing_stream(spark, source, max_bytes_per_trigger)
    else:
        stream = file_stream(spark, source, INVOICE_SCHEMA, fmt=fmt,
                             max_bytes_per_trigger=max_bytes_per_trigger)
    return start_partial_totals(stream, daily_revenue_partials, log_path, checkpoint, available_now)


def read_daily_revenue(spark: SparkSession, log_path: str) -> DataFrame:
    """Current lines, distinct invoices and revenue per invoice day."""
    return current_partials(spark, log_path, REVENUE_PARTIALS).groupBy("InvoiceDate").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.sum("revenue").cast("double").alias("revenue"))


# ----------------------------------------------------------- state sales

def prepare_static_headers(spark: SparkSession, headers: DataFrame, partitions: int | None = None,
                           level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """The order headers as a streamed join needs them: ``(orderid, state)``, hash-partitioned
    on ``orderid`` and persisted.

    A stream-static join otherwise re-reads and re-shuffles the whole static
    side in every micro-batch.  With the headers kept partitioned on the join
    key, a batch only shuffles its own per-order sums into the same
    partitions.  The caller unpersists the result when the stream stops.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return headers.select("orderid", "state").repartition(n, "orderid").persist(level)


def start_state_sales(spark: SparkSession, source: str, headers: DataFrame, products: DataFrame,
                      log_path: str, checkpoint: str, max_bytes_per_trigger: int | None = BATCH_BYTES,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-state sales current while order-line files arrive.

    Each batch of lines is summed per order, then joined to the static headers
    and catalogue (:func:`comptoir.plans.orders.header_rollup`), so a batch
    ships one row per order through its shuffles.  Pass headers prepared by
    :func:`prepare_static_headers` to avoid re-shuffling them every batch.
    """
    from comptoir.plans.orders import header_rollup

    stream = file_stream(spark, source, ORDER_LINE_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger)

    def aggregate(batch: DataFrame) -> DataFrame:
        return header_rollup(batch, headers, products, ["state"], sales="ventes_par_departement",
                             exact=True)

    return start_partial_totals(stream, aggregate, log_path, checkpoint, available_now)


def read_state_sales(spark: SparkSession, log_path: str) -> DataFrame:
    """Current exact sales per header state (NULL states form one group)."""
    return current_partials(spark, log_path, STATE_PARTIALS).groupBy("state").agg(
        F.sum("ventes_par_departement").cast("double").alias("ventes_par_departement"))


# ------------------------------------------------------ five-second counts

def start_window_counts(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                        duration: str = "5 seconds", max_bytes_per_trigger: int | None = BATCH_BYTES,
                        available_now: bool = True) -> StreamingQuery:
    """Count orders per event-time window as header files arrive; no row is dropped as late."""
    stream = file_stream(spark, source, ORDER_HEADER_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger)

    def aggregate(batch: DataFrame) -> DataFrame:
        buckets = tumbling_bucket(batch.select("orderdate"), "orderdate", duration)
        return buckets.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("orders"))

    return start_partial_totals(stream, aggregate, log_path, checkpoint, available_now)


def read_window_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current order count per event-time window."""
    return current_partials(spark, log_path, WINDOW_PARTIALS).groupBy("window_start", "window_end") \
        .agg(F.sum("orders").alias("orders"))


# ------------------------------------------------------------ word counts

def start_word_counts(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                      max_bytes_per_trigger: int | None = BATCH_BYTES, available_now: bool = True,
                      fmt: str = "text") -> StreamingQuery:
    """Keep word counts current while text files arrive.

    ``fmt`` "text" reads plain text files (lines split at "\\n" only);
    "parquet" reads files of text-line rows (a ``value`` column).
    """
    if fmt == "text":
        stream = file_stream(spark, source, TEXT_FILE_SCHEMA, fmt="text",
                             max_bytes_per_trigger=max_bytes_per_trigger, options={"lineSep": "\n"})
    else:
        stream = file_stream(spark, source, TEXT_LINE_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger)
    return start_partial_totals(stream, lambda batch: word_counts(explode_tokens(batch, "value")),
                                log_path, checkpoint, available_now)


def read_word_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current occurrences of every token."""
    return current_partials(spark, log_path, WORD_PARTIALS).groupBy("word").agg(F.sum("count").alias("count"))


# ------------------------------------------------------ address export

def start_address_export(spark: SparkSession, source: str, path: str, checkpoint: str,
                         max_bytes_per_trigger: int | None = BATCH_BYTES, available_now: bool = True,
                         partition_column: str = "dept") -> StreamingQuery:
    """Append each batch of arriving addresses to its department's CSV folder.

    Same columns and layout as the batch export; the file sink's commit log
    makes every batch land exactly once.
    """
    stream = file_stream(spark, source, ADDRESS_SCHEMA, max_bytes_per_trigger=max_bytes_per_trigger)
    # One shuffle per (bounded) micro-batch gathers each department into a few
    # tasks, so a batch adds few files per department and no task gets all of
    # a large one.
    labelled = (label_addresses(stream).where(F.col("code_departement").isNotNull())
                .withColumn(partition_column, F.col("code_departement"))
                .repartition(partition_column, F.pmod(F.xxhash64("id_bano"), F.lit(4))))
    writer = (labelled.writeStream.format("csv").outputMode("append")
              .options(**csv_write_options(";"))
              .option("checkpointLocation", checkpoint).option("path", path)
              .partitionBy(partition_column))
    return _trigger(writer, available_now, None).start()


def read_address_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported addresses (committed files only), ten columns."""
    return read_csv_by_key(spark, path, ADDRESS_EXPORT_SCHEMA, sep=";")
