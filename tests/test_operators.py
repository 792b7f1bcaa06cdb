"""Stamps, time buckets, ordering and calendar fields on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F

from comptoir.functions.audit import audit_stamp
from comptoir.operators.windows import tumbling_bucket
from comptoir.operators.ordering import sort_desc, top_k
from comptoir.plans.invoices import invoice_calendar_from_files


def test_audit_stamp(spark):
    at = dt.datetime(2011, 3, 4, 15, 6, 7)
    out = audit_stamp(spark.range(2), as_of=at, reading_columns=True).collect()
    assert {r.date_lecture for r in out} == {"04/March/2011 03:06:07"}
    assert len({r.created_dt for r in audit_stamp(spark.range(50)).collect()}) == 1


def test_tumbling_bucket_is_half_open(spark):
    rows = [(1, dt.datetime(2020, 1, 1, 0, 0, 7)), (2, dt.datetime(2020, 1, 1, 0, 0, 10)), (3, None)]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    got = {r.id: (r.window_start, r.window_end) for r in tumbling_bucket(df, "t").collect()}
    assert got == {1: (dt.datetime(2020, 1, 1, 0, 0, 5), dt.datetime(2020, 1, 1, 0, 0, 10)),
                   2: (dt.datetime(2020, 1, 1, 0, 0, 10), dt.datetime(2020, 1, 1, 0, 0, 15))}


def test_sort_and_top_k(spark):
    df = spark.createDataFrame([(None,), (3.0,), (1.0,), (2.0,)], "a double")
    assert [r.a for r in sort_desc(df, "a").collect()] == [3.0, 2.0, 1.0, None]
    assert [r.a for r in top_k(df, 2, [F.col("a").desc_nulls_last()]).collect()] == [3.0, 2.0]


def test_calendar_from_text_files(spark, tmp_out):
    header = "_c0,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,InvoiceTimestamp\n"
    for name, body in (("2011-02-28.csv", "0,536365,85123A,WHITE ,6,2011-02-28,2.55,17850.0,France,2011-02-28 08:26:00\n"),
                       ("2011-03-01.csv", "0,x,22,RED,bad,notadate,1.5,,USA,\n")):
        with open(os.path.join(tmp_out, name), "w") as f:
            f.write(header + body)
    out = {r._c0 + r.source_file[-14:]: r for r in invoice_calendar_from_files(spark, os.path.join(tmp_out, "*.csv")).collect()}
    good = out["02011-02-28.csv"]
    assert good.Invoice_add_2months == dt.date(2011, 4, 30) and good.Quantity == 6
    assert good.InvoiceTimestamp == dt.datetime(2011, 2, 28, 8, 26) and good.Invoice_date_format == "28/02/2011"
    bad = out["02011-03-01.csv"]
    assert bad.InvoiceNo is None and bad.Quantity is None and bad.InvoiceDate is None
    assert bad.Invoice_sub_date is None and bad.UnitPrice == 1.5
