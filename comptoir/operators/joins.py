"""Order joins.

Order lines and headers are both large and join on ``orderid`` with a
shuffle (sort-merge); neither side is forced into a broadcast.  The product
catalogue is joined without a hint: Spark broadcasts it only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (checked
again at run time by adaptive execution) and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ORDER_LINE_COLUMNS = [
    "orderlineid", "orderid", "productid", "shipdate", "billdate",
    "unitprice", "numunits", "totalprice",
]
HEADER_JOIN_COLUMNS = [
    "customerid", "campaignid", "orderdate", "city", "state", "zipcode",
    "paymenttype", "totalprice_order", "numorderlines", "numunits_order",
]
ORDER_LINE_JOIN_COLUMNS = ORDER_LINE_COLUMNS + HEADER_JOIN_COLUMNS
PRODUCT_DETAIL_COLUMNS = [
    "PRODUCTNAME", "PRODUCTGROUPCODE", "PRODUCTGROUPNAME", "INSTOCKFLAG", "FULLPRICE",
]
ORDER_DETAIL_COLUMNS = ORDER_LINE_JOIN_COLUMNS + PRODUCT_DETAIL_COLUMNS


def rename_order_measures(headers: DataFrame) -> DataFrame:
    """Suffix the header measures so they do not clash with the line measures."""
    return headers.withColumnsRenamed({"totalprice": "totalprice_order", "numunits": "numunits_order"})


def join_lines_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner equi-join of lines and headers on ``orderid`` (NULL keys never match).

    Every matching (line, header) pair gives one row, so repeated rows on
    either side multiply.  Header ``totalprice``/``numunits`` are renamed
    ``totalprice_order``/``numunits_order``; ``orderid`` appears once.
    """
    joined = lines.join(rename_order_measures(headers), on="orderid", how="inner")
    return joined.select(*ORDER_LINE_JOIN_COLUMNS)


def join_order_details(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to headers, then to products on ``productid = PRODUCTID``.

    Lines with an unknown product drop out; the product id is kept once, as
    ``productid``.
    """
    line_orders = join_lines_orders(lines, headers)
    detail = line_orders.join(products, line_orders["productid"] == products["PRODUCTID"], "inner")
    return detail.select(*[line_orders[c] for c in ORDER_LINE_JOIN_COLUMNS],
                         *[products[c] for c in PRODUCT_DETAIL_COLUMNS])


def rows_without_match(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``key`` of ``other`` (left anti join)."""
    return df.join(other.select(key), on=key, how="left_anti")
