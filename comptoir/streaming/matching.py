"""Order lines matched with their headers while both arrive.

Either side of a match may come first, at any distance: both streams are
joined without a watermark, so neither a late row nor one without a date is
dropped.  The join therefore keeps all rows in its state; for large histories
set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider, which holds state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from comptoir.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA
from comptoir.streaming.files import file_stream

LINE_COLUMNS = ["orderlineid", "productid", "numunits", "totalprice"]
HEADER_COLUMNS = ["customerid", "orderdate", "state"]
MATCH_SCHEMA = T.StructType([
    ORDER_LINE_SCHEMA["orderid"], *(ORDER_LINE_SCHEMA[c] for c in LINE_COLUMNS), *(ORDER_HEADER_SCHEMA[c] for c in HEADER_COLUMNS)])


def start_order_matching(spark: SparkSession, lines: str, headers: str, matches: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write a row to ``matches`` for each pair of a line and a header of one order, as soon as both are there.

    ``lines`` and ``headers`` are the folders in which their files arrive.
    Repeated rows on either side multiply.  A restart with the same checkpoint
    goes on where the last run stopped; each pair is written once.
    """
    arriving = file_stream(spark, lines, ORDER_LINE_SCHEMA).select("orderid", *LINE_COLUMNS)
    joined = arriving.join(file_stream(spark, headers, ORDER_HEADER_SCHEMA).select("orderid", *HEADER_COLUMNS), "orderid")
    writer = joined.select(*MATCH_SCHEMA.names).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(matches)


def read_order_matching(spark: SparkSession, lines: str, headers: str, matches: str) -> DataFrame:
    """The matches so far, and the lines and headers that have no partner among all that arrived.

    status is matched, line_only or header_only; the missing side is NULL.  A
    pair whose second half has arrived but isn't processed yet shows with the
    stream's next run.
    """
    all_lines = spark.read.schema(ORDER_LINE_SCHEMA).parquet(lines).select("orderid", *LINE_COLUMNS)
    all_headers = spark.read.schema(ORDER_HEADER_SCHEMA).parquet(headers).select("orderid", *HEADER_COLUMNS)
    parts = {"matched": spark.read.schema(MATCH_SCHEMA).parquet(matches),
             "line_only": all_lines.join(all_headers, "orderid", "left_anti"),
             "header_only": all_headers.join(all_lines, "orderid", "left_anti")}
    matched, *single = (part.select(F.lit(status).alias("status"), "*") for status, part in parts.items())
    for part in single:
        matched = matched.unionByName(part, allowMissingColumns=True)
    return matched
