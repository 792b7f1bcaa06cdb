"""Repeatable load of order lines into a sales table, with a quarantine for lines that don't resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.config import run_dir
from comptoir.operators.dedup import drop_copies
from comptoir.plans.orders import load_orders, sales_amount
from comptoir.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA, PRODUCT_SCHEMA

HEADER_COLUMNS = ["customerid", "campaignid", "orderdate", "city", "state"]
ACCEPTED = "accepted"
SALES_SCHEMA = T.StructType([
    *(ORDER_LINE_SCHEMA[c] for c in ("orderlineid", "orderid", "productid", "numunits")), T.StructField("amount", T.DoubleType()),
    *(ORDER_HEADER_SCHEMA[c] for c in HEADER_COLUMNS), PRODUCT_SCHEMA["PRODUCTGROUPNAME"], T.StructField("status", T.StringType())])
#: The tables also keep which load a line came with.
KEPT_SCHEMA = T.StructType([*SALES_SCHEMA, T.StructField("load", T.StringType())])


def resolve_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line once, with its order and product, or why it has none.

    status is no_header, conflicting_headers (differing rows for one order),
    unknown_product or accepted, the first that applies.  Columns of the header
    and product are NULL unless the line is accepted.
    """
    orders = drop_copies(headers).groupBy("orderid").agg(F.count("*").alias("versions"), F.first(F.struct(*HEADER_COLUMNS)).alias("header"))
    catalogue = products.select(F.col("PRODUCTID").alias("productid"), F.struct("PRODUCTGROUPNAME").alias("product"))
    status = (F.when(F.col("versions").isNull(), "no_header").when(F.col("versions") > 1, "conflicting_headers")
              .when(F.col("product").isNull(), "unknown_product").otherwise(ACCEPTED))
    found = (drop_copies(lines, ["orderlineid"]).join(orders, "orderid", "left").join(catalogue, "productid", "left")
             .withColumn("status", status))
    taken = [F.when(F.col("status") == ACCEPTED, F.col(f"header.{c}")).alias(c) for c in HEADER_COLUMNS]
    group = F.when(F.col("status") == ACCEPTED, F.col("product.PRODUCTGROUPNAME")).alias("PRODUCTGROUPNAME")
    return found.select("orderlineid", "orderid", "productid", "numunits", sales_amount().alias("amount"), *taken, group, "status")


def load_sales(spark: SparkSession, resolved: DataFrame, sales: str, quarantine: str, load: str) -> None:
    """Append what is new in ``resolved`` to the tables at ``sales`` and ``quarantine``.

    An accepted line is loaded once, whatever the number of loads.  Any other
    line is set aside, and again only if its status changes; once its order or
    product resolves, a later load accepts it.  ``load`` names the load; later
    loads must sort after earlier ones.  Repeating a load, also one that
    broke off halfway, adds only what is missing.
    """
    for path in (sales, quarantine):
        spark.createDataFrame([], KEPT_SCHEMA).write.mode("ignore").parquet(path)
    resolved = resolved.withColumn("load", F.lit(load))
    loaded = spark.read.schema(KEPT_SCHEMA).parquet(sales).select("orderlineid")
    resolved.where(F.col("status") == ACCEPTED).join(loaded, "orderlineid", "left_anti").select(KEPT_SCHEMA.names).write.mode("append").parquet(sales)
    aside = waiting_lines(spark, sales, quarantine).select("orderlineid", "status")
    (resolved.where(F.col("status") != ACCEPTED).join(aside, ["orderlineid", "status"], "left_anti").select(KEPT_SCHEMA.names)
     .write.mode("append").parquet(quarantine))


def waiting_lines(spark: SparkSession, sales: str, quarantine: str) -> DataFrame:
    """The lines in quarantine that no load has accepted yet, with their latest status."""
    aside = spark.read.schema(KEPT_SCHEMA).parquet(quarantine)
    latest = aside.groupBy("orderlineid").agg(F.max("load").alias("load"))
    loaded = spark.read.schema(KEPT_SCHEMA).parquet(sales).select("orderlineid")
    return aside.join(latest, ["orderlineid", "load"], "left_semi").join(loaded, "orderlineid", "left_anti").select(SALES_SCHEMA.names)


def order_sales_load(spark: SparkSession, folder: str, tables: str | None = None, load: str = "1") -> DataFrame:
    """Load the order lines of ``folder`` into sales and quarantine tables under ``tables``; return both together."""
    target = tables or run_dir(spark, "order_sales_load")
    sales, quarantine = f"{target}/sales", f"{target}/quarantine"
    load_sales(spark, resolve_lines(*load_orders(spark, folder)), sales, quarantine, load)
    return spark.read.schema(SALES_SCHEMA).parquet(sales).union(waiting_lines(spark, sales, quarantine))


ORDER_SALES_LOAD_SQL = """
WITH h AS (
  SELECT orderid, count(*) AS versions, any_value(d) AS d FROM (SELECT DISTINCT orderid, d FROM (SELECT orderid, h AS d FROM order_headers h))
  GROUP BY orderid
), l AS (
  SELECT DISTINCT ON (l.orderlineid) l.*, d, PRODUCTGROUPNAME AS g,
         CASE WHEN h.orderid IS NULL THEN 'no_header' WHEN versions > 1 THEN 'conflicting_headers'
              WHEN p.PRODUCTID IS NULL THEN 'unknown_product' ELSE 'accepted' END AS status
  FROM order_lines l LEFT JOIN h ON l.orderid = h.orderid LEFT JOIN products p ON l.productid = p.PRODUCTID
)
SELECT orderlineid, orderid, productid, numunits, round(numunits * totalprice, 3) AS amount,
       CASE WHEN status = 'accepted' THEN d.customerid END AS customerid, CASE WHEN status = 'accepted' THEN d.campaignid END AS campaignid,
       CASE WHEN status = 'accepted' THEN d.orderdate END AS orderdate, CASE WHEN status = 'accepted' THEN d.city END AS city,
       CASE WHEN status = 'accepted' THEN d.state END AS state, CASE WHEN status = 'accepted' THEN g END AS PRODUCTGROUPNAME, status
FROM l
"""
