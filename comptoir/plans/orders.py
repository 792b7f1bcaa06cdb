"""Order analytics: line/header/product joins, sales totals, reconciliation and buckets.

Order lines and headers are both large; they meet in one shuffle on
``orderid``.  Sales totals keyed by header columns sum the lines per order
first (:func:`header_rollup`), so that shuffle carries about one row per
order.  The per-state total placed on every line is a grouped total joined
back (:func:`state_sales_rows`) instead of a window, because one state holds
about a quarter of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.config import run_dir
from comptoir.functions.amounts import exact_sum, line_amount
from comptoir.operators.arrays import sorted_value_list
from comptoir.operators.joins import (
    ORDER_LINE_COLUMNS, join_lines_orders, join_order_details, rows_without_match)
from comptoir.operators.windows import tumbling_bucket
from comptoir.sinks.files import read_csv_back, sink_csv
from comptoir.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA, PRODUCT_SCHEMA
from comptoir.sources.files import scan_tsv_typed
from comptoir.tables import read_table

STATE_SALES_COLUMNS = ["orderlineid", "zipcode", "state", "PRODUCTGROUPNAME", "ventes_par_departement"]


def sales_amount(units: str = "numunits", price: str = "totalprice") -> Column:
    """Line sales: line units times line amount, rounded half up to 3 places.

    These are the line measures; the header's own are ``numunits_order`` and
    ``totalprice_order`` after the join.
    """
    return line_amount(units, price, 3)


def load_orders(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order lines, order headers and products of ``folder``."""
    return (read_table(spark, folder, "order_lines"), read_table(spark, folder, "order_headers"),
            read_table(spark, folder, "products"))


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their headers and to the product catalogue (23 columns)."""
    return join_order_details(*load_orders(spark, folder))


def order_line_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their headers, header measures renamed."""
    lines, headers, _ = load_orders(spark, folder)
    return join_lines_orders(lines, headers)


ORDER_LINE_JOIN_SQL = """
SELECT l.orderlineid, l.orderid, l.productid, l.shipdate, l.billdate, l.unitprice,
       l.numunits, l.totalprice, h.customerid, h.campaignid, h.orderdate, h.city,
       h.state, h.zipcode, h.paymenttype, h.totalprice AS totalprice_order,
       h.numorderlines, h.numunits AS numunits_order
FROM order_lines l JOIN order_headers h ON l.orderid = h.orderid
"""

ORDER_DETAILS_SQL = """
SELECT l.orderlineid, l.orderid, l.productid, l.shipdate, l.billdate, l.unitprice,
       l.numunits, l.totalprice, h.customerid, h.campaignid, h.orderdate, h.city,
       h.state, h.zipcode, h.paymenttype, h.totalprice AS totalprice_order,
       h.numorderlines, h.numunits AS numunits_order,
       p.PRODUCTNAME, p.PRODUCTGROUPCODE, p.PRODUCTGROUPNAME, p.INSTOCKFLAG, p.FULLPRICE
FROM order_lines l JOIN order_headers h ON l.orderid = h.orderid
JOIN products p ON l.productid = p.PRODUCTID
"""

# Joined order details with the rounded line sales, for the rollups below.
_DETAIL_AMOUNTS_CTE = """
WITH d AS (
  SELECT l.orderid, l.numunits, h.customerid, h.campaignid, h.orderdate, h.city, h.state,
         p.PRODUCTGROUPNAME, round(l.numunits * l.totalprice, 3) AS amount
  FROM order_lines l JOIN order_headers h ON l.orderid = h.orderid
  JOIN products p ON l.productid = p.PRODUCTID
)
"""

# ------------------------------------------------------ per-order sales

def sales_per_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Exact sales, joined lines and units of each order, over lines with a known product.

    Reports keyed by header columns (state, city, campaign, month, customer)
    only need these per-order figures: aggregating the lines before they
    meet the headers ships about one row per order through the shuffle
    instead of every line.  Every header row of an order then contributes the
    order's figures once, which is what joining each line to each header row
    and summing gives.  The catalogue join happens map-side when Spark's size
    check broadcasts it.
    """
    catalogue = products.select(F.col("PRODUCTID").alias("__product"))
    known = lines.join(catalogue, lines["productid"] == catalogue["__product"], "inner")
    return known.groupBy("orderid").agg(
        F.sum(sales_amount().cast("decimal(38,3)")).alias("order_sales"),
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(F.col("numunits").cast("bigint")).alias("order_units"),
    )


def header_rollup(lines: DataFrame, headers: DataFrame, products: DataFrame, keys: list,
                  sales: str = "sales", lines_out: str | None = None,
                  orders_out: str | None = None, exact: bool = False) -> DataFrame:
    """Exact sales (and optionally joined lines and distinct orders) per header ``keys``.

    Equal to grouping the inner join of lines, headers and products by
    ``keys``; NULL keys form their own groups.  ``keys`` are columns or
    expressions over header columns.  Sales are returned as doubles, or as
    the exact decimal with ``exact`` (for partial totals summed later).
    """
    joined = sales_per_order(lines, products).join(headers, "orderid", "inner")
    total = F.sum("order_sales")
    aggs = [(total if exact else total.cast("double")).alias(sales)]
    if lines_out:
        aggs.append(F.sum("order_lines").alias(lines_out))
    if orders_out:
        aggs.append(F.countDistinct("orderid").alias(orders_out))
    return joined.groupBy(*keys).agg(*aggs)


# --------------------------------------------------------------- state sales

def state_sales_rows(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each joined order line with its state's total sales.

    The state totals come from per-order sales (:func:`header_rollup`), so
    their branch shuffles one row per order rather than every line.  Adaptive
    execution picks the join with the totals from their real size.
    """
    details = join_order_details(lines, headers, products)
    totals = header_rollup(lines, headers, products, ["state"], sales="ventes_par_departement")
    totals = totals.withColumnRenamed("state", "__state")
    joined = details.join(totals, details["state"].eqNullSafe(totals["__state"]), "inner")
    return joined.select(*STATE_SALES_COLUMNS)


def state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The state sales rows of :func:`order_state_sales_export`, without writing them."""
    return state_sales_rows(*load_orders(spark, folder))


STATE_SALES_SCHEMA = T.StructType([
    T.StructField("orderlineid", T.LongType()), T.StructField("zipcode", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("PRODUCTGROUPNAME", T.StringType()),
    T.StructField("ventes_par_departement", T.DoubleType()),
])


def export_state_sales(spark: SparkSession, rows: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write the state sales rows as CSV with a header, replacing ``path``; return them read back.

    With ``single_file`` (one file for downstream tools) only the final write
    runs in one task; the joins and totals upstream stay parallel.  For large
    volumes pass ``single_file=False`` to write one file per task.
    """
    if single_file:
        # Rows that resemble their neighbours compress well on their way to the one writing task.
        rows = rows.sortWithinPartitions("state", "PRODUCTGROUPNAME", "zipcode", "orderlineid")
    sink_csv(rows, path, sep=",", mode="overwrite", single_file=single_file)
    return read_csv_back(spark, path, STATE_SALES_SCHEMA, sep=",")


def order_state_sales_export(spark: SparkSession, folder: str, path: str | None = None,
                             single_file: bool = True) -> DataFrame:
    """Order analytics entry point: state totals on every joined line, exported as one CSV file."""
    target = path or run_dir(spark, "order_state_sales_export")
    return export_state_sales(spark, state_sales(spark, folder), target, single_file)


def order_state_sales_parallel_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The same rows as a CSV set that every task writes its own file of, for large volumes."""
    return order_state_sales_export(spark, folder, path or run_dir(spark, "order_state_sales_parallel_export"), single_file=False)


STATE_SALES_SQL = """
SELECT l.orderlineid, h.zipcode, h.state, p.PRODUCTGROUPNAME,
       CAST(sum(CAST(round(l.numunits * l.totalprice, 3) AS DECIMAL(38,3)))
            OVER (PARTITION BY h.state) AS DOUBLE) AS ventes_par_departement
FROM order_lines l JOIN order_headers h ON l.orderid = h.orderid
JOIN products p ON l.productid = p.PRODUCTID
"""

# ------------------------------------------------------------------- landing

ORDER_FILE_SCHEMAS = {"orders": ORDER_HEADER_SCHEMA, "orderline": ORDER_LINE_SCHEMA, "product": PRODUCT_SCHEMA}


def land_order_files(spark: SparkSession, files: Mapping[str, Sequence[str]], tables: str) -> DataFrame:
    """Land tab-separated order, order-line and product files as typed tables under ``tables``.

    ``files`` lists the files of each table of ``ORDER_FILE_SCHEMAS``; no
    others are read.  A field that doesn't parse becomes NULL.  Returns the
    rows of the three tables, each with its name as ``dataset`` and NULL in
    the columns of the others.
    """
    landed = []
    for name, schema in ORDER_FILE_SCHEMAS.items():
        scan_tsv_typed(spark, files[name], schema).write.parquet(f"{tables}/{name}")
        rows = spark.read.schema(schema).parquet(f"{tables}/{name}")
        landed.append(rows.select(F.lit(name).alias("dataset"), "*"))
    orders, lines, products = landed
    products = products.withColumnRenamed("PRODUCTID", "productid")
    return orders.unionByName(lines, True).unionByName(products, True)


LANDED_ORDER_FILES_SQL = """
SELECT 'orders' AS dataset, * FROM order_headers
UNION ALL BY NAME SELECT 'orderline' AS dataset, * FROM order_lines
UNION ALL BY NAME SELECT 'product' AS dataset, * FROM products
"""

# ------------------------------------------------------------------- rollups

def _details_with_amount(spark: SparkSession, folder: str) -> DataFrame:
    return order_details(spark, folder).withColumn("amount", sales_amount())


def city_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sales per (state, city) as stored."""
    return header_rollup(*load_orders(spark, folder), ["state", "city"], sales="commandes_totales")


CITY_SALES_TOTALS_SQL = _DETAIL_AMOUNTS_CTE + """
SELECT state, city, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS commandes_totales
FROM d GROUP BY state, city
"""


def product_group_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and lines per product group name as stored."""
    return _details_with_amount(spark, folder).groupBy("PRODUCTGROUPNAME").agg(
        exact_sum("amount", 3).alias("sales"),
        F.sum(F.col("numunits").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


PRODUCT_GROUP_SALES_SQL = _DETAIL_AMOUNTS_CTE + """
SELECT PRODUCTGROUPNAME, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS sales,
       CAST(sum(numunits) AS BIGINT) AS units, count(*) AS lines
FROM d GROUP BY PRODUCTGROUPNAME
"""


def campaign_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and distinct orders per marketing campaign."""
    return header_rollup(*load_orders(spark, folder), ["campaignid"], orders_out="orders")


CAMPAIGN_SALES_SQL = _DETAIL_AMOUNTS_CTE + """
SELECT campaignid, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS sales,
       count(DISTINCT orderid) AS orders
FROM d GROUP BY campaignid
"""


def monthly_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and lines per calendar month of the order date."""
    keys = [F.year("orderdate").alias("order_year"), F.month("orderdate").alias("order_month")]
    return header_rollup(*load_orders(spark, folder), keys, lines_out="lines")


MONTHLY_ORDER_SALES_SQL = _DETAIL_AMOUNTS_CTE + """
SELECT CAST(year(orderdate) AS INTEGER) AS order_year, CAST(month(orderdate) AS INTEGER) AS order_month,
       CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS sales, count(*) AS lines
FROM d GROUP BY ALL
"""


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, joined lines and sales per customer.

    The distinct count is keyed first by (customer, order), so a customer
    with a large share of the rows is spread over many tasks.
    """
    rollup = header_rollup(*load_orders(spark, folder), ["customerid"], lines_out="lines",
                           orders_out="orders")
    return rollup.select("customerid", "orders", "lines", "sales")


CUSTOMER_ORDER_TOTALS_SQL = _DETAIL_AMOUNTS_CTE + """
SELECT customerid, count(DISTINCT orderid) AS orders, count(*) AS lines,
       CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS sales
FROM d GROUP BY customerid
"""


def product_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Units and lines per product id of the order lines, catalogue or not."""
    lines = read_table(spark, folder, "order_lines")
    return lines.groupBy("productid").agg(
        F.sum(F.col("numunits").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


PRODUCT_UNITS_SOLD_SQL = """
SELECT productid, CAST(sum(numunits) AS BIGINT) AS units, count(*) AS lines
FROM order_lines GROUP BY productid
"""


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows, distinct orders and declared value (2-place decimals) per payment type."""
    headers = read_table(spark, folder, "order_headers")
    return headers.groupBy("paymenttype").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.countDistinct("orderid").alias("orders"),
        exact_sum("totalprice", 2).alias("declared_total"),
    )


PAYMENT_TYPE_MIX_SQL = """
SELECT paymenttype, count(*) AS header_rows, count(DISTINCT orderid) AS orders,
       CAST(sum(CAST(totalprice AS DECIMAL(38,2))) AS DOUBLE) AS declared_total
FROM order_headers GROUP BY paymenttype
"""

#: Columns of each level of the sales report.
SUBTOTAL_LEVELS = (("state", "city", "order_month"), ("state", "city"), ("state", "order_month"), ("state",), ("order_month",), ())


def order_sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and lines by state, city and month, with all subtotals and the grand total.

    The orders are read and joined once, down to one row for each state, city
    and month; all levels are made of these rows.  level tells a subtotal from
    a NULL in the data.
    """
    keys = list(SUBTOTAL_LEVELS[0])
    month = F.trunc(F.col("orderdate").cast("date"), "month").alias("order_month")
    finest = header_rollup(*load_orders(spark, folder), ["state", "city", month], lines_out="lines", exact=True)
    marks = {sum((key not in level) << place for place, key in enumerate(reversed(keys))): level for level in SUBTOTAL_LEVELS}
    totals = finest.groupingSets(SUBTOTAL_LEVELS, *keys).agg(
        F.grouping_id().alias("mark"), F.sum("sales").cast("double").alias("sales"), F.sum("lines").alias("lines"))
    names = {mark: ",".join(level).replace("order_month", "month") or "total" for mark, level in marks.items()}
    level = F.element_at(F.create_map(*(F.lit(x).cast("long" if isinstance(x, int) else "string") for pair in names.items() for x in pair)), F.col("mark"))
    return totals.select(level.alias("level"), *keys, "sales", "lines")


ORDER_SALES_SUBTOTALS_SQL = _DETAIL_AMOUNTS_CTE + """, m AS (SELECT *, CAST(date_trunc('month', orderdate) AS DATE) AS order_month FROM d)
SELECT CASE grouping(state, city, order_month) WHEN 0 THEN 'state,city,month' WHEN 1 THEN 'state,city' WHEN 2 THEN 'state,month'
            WHEN 3 THEN 'state' WHEN 6 THEN 'month' ELSE 'total' END AS level,
       state, city, order_month, CAST(sum(CAST(amount AS DECIMAL(38,3))) AS DOUBLE) AS sales, count(*) AS lines
FROM m GROUP BY GROUPING SETS ((state, city, order_month), (state, city), (state, order_month), (state), (order_month), ())
HAVING count(*) > 0
"""

# ------------------------------------------------------------ line checks

def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order has no header (what the inner join drops)."""
    lines, headers, _ = load_orders(spark, folder)
    return rows_without_match(lines, headers, "orderid").select(*ORDER_LINE_COLUMNS)


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.orderid = l.orderid)
"""


def reconcile_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Declared line count and units of each order against the distinct lines present.

    Rows with the same ``orderlineid`` are copies, so lines are counted once
    per ``orderlineid``.  Both sides are reduced to one row per order before
    the join.
    """
    declared = headers.groupBy("orderid").agg(
        F.max("numorderlines").alias("declared_lines"),
        F.max("numunits").alias("declared_units"),
    )
    distinct_lines = lines.groupBy("orderid", "orderlineid").agg(F.first("numunits").alias("numunits"))
    found = distinct_lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("found_lines"),
        F.sum(F.col("numunits").cast("bigint")).alias("found_units"),
    )
    joined = declared.join(found, "orderid", "left")
    found_lines = F.coalesce(F.col("found_lines"), F.lit(0).cast("bigint"))
    return joined.select(
        "orderid", "declared_lines",
        found_lines.alias("found_lines"),
        F.coalesce(F.col("declared_lines").cast("bigint") == found_lines, F.lit(False)).alias("lines_match"),
        "declared_units", "found_units",
        F.coalesce(F.col("declared_units").cast("bigint") == F.col("found_units"), F.lit(False)).alias("units_match"),
    )


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per order header: declared versus found lines and units."""
    lines, headers, _ = load_orders(spark, folder)
    return reconcile_lines(lines, headers)


ORDER_LINE_RECONCILIATION_SQL = """
WITH h AS (SELECT orderid, max(numorderlines) AS declared_lines, max(numunits) AS declared_units
           FROM order_headers GROUP BY orderid),
dl AS (SELECT DISTINCT orderlineid, orderid, numunits FROM order_lines),
f AS (SELECT orderid, count(*) AS found_lines, CAST(sum(numunits) AS BIGINT) AS found_units
      FROM dl GROUP BY orderid)
SELECT h.orderid, h.declared_lines, coalesce(f.found_lines, 0) AS found_lines,
       coalesce(h.declared_lines = coalesce(f.found_lines, 0), false) AS lines_match,
       h.declared_units, f.found_units,
       coalesce(h.declared_units = f.found_units, false) AS units_match
FROM h LEFT JOIN f ON h.orderid = f.orderid
"""

# ----------------------------------------------------------------- buckets

def order_five_second_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its five-second event-time bucket (NULL times dropped)."""
    headers = read_table(spark, folder, "order_headers").select("orderid", "orderdate")
    return tumbling_bucket(headers, "orderdate", "5 seconds")


ORDER_FIVE_SECOND_BUCKETS_SQL = """
SELECT orderid, orderdate,
       time_bucket(INTERVAL 5 SECOND, orderdate) AS window_start,
       time_bucket(INTERVAL 5 SECOND, orderdate) + INTERVAL 5 SECOND AS window_end
FROM order_headers WHERE orderdate IS NOT NULL
"""


def doubled_unit_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: sorted line units, the units doubled, and the units above five."""
    lines = read_table(spark, folder, "order_lines")
    lists = sorted_value_list(lines, "orderid", "numunits", "units")
    above = F.filter("units", lambda u: u > 5)
    return lists.select(
        "orderid", "units",
        F.transform("units", lambda u: F.try_multiply(u, F.lit(2))).alias("doubled"),
        above.alias("above_five"),
        F.size(above).alias("above_count"),
    )


DOUBLED_UNIT_LISTS_SQL = """
WITH u AS (
  SELECT orderid, list_sort(list(numunits) FILTER (WHERE numunits IS NOT NULL)) AS units
  FROM order_lines GROUP BY orderid
)
SELECT orderid, coalesce(units, []) AS units,
       list_transform(coalesce(units, []), lambda x: x * 2) AS doubled,
       list_filter(coalesce(units, []), lambda x: x > 5) AS above_five,
       CAST(len(list_filter(coalesce(units, []), lambda x: x > 5)) AS INTEGER) AS above_count
FROM u
"""


# ------------------------------------------------------------ data quality

def order_header_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose header was exported more than once, with how the copies differ.

    Every header row of an order joins every one of its lines, so a repeated
    or corrected header multiplies the order's sales in the joined reports.
    One row per ``orderid`` with more than one header row: the number of
    rows, of distinct (declared amount, payment type) versions, and the
    smallest and largest declared amounts.
    """
    headers = read_table(spark, folder, "order_headers")
    return (headers.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.countDistinct(F.struct("totalprice", "paymenttype")).alias("versions"),
        F.min("totalprice").alias("min_totalprice"),
        F.max("totalprice").alias("max_totalprice"))
        .where(F.col("header_rows") > 1))


ORDER_HEADER_CORRECTIONS_SQL = """
SELECT orderid, count(*) AS header_rows,
       count(DISTINCT struct_pack(t := totalprice, p := paymenttype)) AS versions,
       min(totalprice) AS min_totalprice, max(totalprice) AS max_totalprice
FROM order_headers GROUP BY orderid HAVING count(*) > 1
"""
