"""Fixed input schemas of the source files.

Column names, order and types follow the export files the jobs land: daily
invoice files (comma-separated), order headers, order lines and products
(tab-separated) and the national address file (comma-separated, all text).
Ids that must stay unique at volume are 64-bit.
"""

from pyspark.sql import types as T

INVOICE_FILE_SCHEMA = T.StructType([
    T.StructField("_c0", T.StringType()),
    T.StructField("InvoiceNo", T.LongType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.DateType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("InvoiceTimestamp", T.TimestampNTZType()),
])

# The landed invoice table: the file columns plus the file each row came from.
INVOICE_SCHEMA = T.StructType(
    INVOICE_FILE_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

ORDER_HEADER_SCHEMA = T.StructType([
    T.StructField("orderid", T.LongType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("campaignid", T.IntegerType()),
    T.StructField("orderdate", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("paymenttype", T.StringType()),
    T.StructField("totalprice", T.DoubleType()),
    T.StructField("numorderlines", T.IntegerType()),
    T.StructField("numunits", T.IntegerType()),
])

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("orderlineid", T.LongType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("productid", T.IntegerType()),
    T.StructField("shipdate", T.TimestampNTZType()),
    T.StructField("billdate", T.TimestampNTZType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("numunits", T.IntegerType()),
    T.StructField("totalprice", T.DoubleType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("PRODUCTID", T.IntegerType()),
    T.StructField("PRODUCTNAME", T.StringType()),
    T.StructField("PRODUCTGROUPCODE", T.StringType()),
    T.StructField("PRODUCTGROUPNAME", T.StringType()),
    T.StructField("INSTOCKFLAG", T.StringType()),
    T.StructField("FULLPRICE", T.IntegerType()),
])

ADDRESS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "id_bano", "numero_voie", "nom_voie", "code_postal", "nom_commune",
        "code_source_bano", "latitude", "longitude")
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PHONE_BOOK_SCHEMA = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("kind", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_SCHEMA,
    "order_headers": ORDER_HEADER_SCHEMA,
    "order_lines": ORDER_LINE_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "addresses": ADDRESS_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "phone_book": PHONE_BOOK_SCHEMA,
    "events": EVENT_SCHEMA,
}
