"""Values with line breaks, zero-padded codes, published exports and listed files.  All values are made up for the tests."""

import datetime as dt

import pytest

from comptoir.plans import invoices, orders
from comptoir.schemas import INVOICE_SCHEMA
from comptoir.sinks.files import csv_write_options
from comptoir.streaming import jobs

BREAKS = ["a\nb", "a\rb", "a\r\nb", "plain", " padded ", "", None, 'quote " and, comma']


def invoice(number, code, text):
    day = dt.date(2011, 1, 2)
    return (str(number), 1, code, text, 2, day, 1.5, 7.0, "France", dt.datetime(2011, 1, 2, 3, 4, 5), "2011-01-02.csv")


@pytest.fixture()
def invoice_folder(spark, tmp_path):
    codes = ["00000000012", "+00000085123", "99999999999", "12A", "-0", "2147483648", "7", None]
    rows = [invoice(i, code, text) for i, (code, text) in enumerate(zip(codes, BREAKS))]
    spark.createDataFrame(rows, INVOICE_SCHEMA).write.parquet(str(tmp_path / "in" / "invoice_lines.parquet"))
    return str(tmp_path / "in")


def test_zero_padded_codes_are_whole_numbers(spark, invoice_folder):
    codes = [row.StockCode for row in invoices.invoice_enrichment(spark, invoice_folder).collect()]
    assert sorted(codes, key=str) == sorted([12, 85123, None, None, 0, None, 7, None], key=str)
    listed = {row.StockCode for row in invoices.non_numeric_stock_codes(spark, invoice_folder).collect()}
    assert listed == {"99999999999", "12A", "2147483648"}


def test_line_breaks_survive_landing_and_streaming(spark, invoice_folder, tmp_path):
    landing = str(tmp_path / "landing")
    (spark.read.parquet(f"{invoice_folder}/invoice_lines.parquet").coalesce(1).write.options(**csv_write_options(","))
     .partitionBy("source_file").csv(landing))
    landed = invoices.land_invoice_files(spark, landing, str(tmp_path / "table"))
    assert sorted((row.Description for row in landed.collect()), key=str) == sorted(BREAKS, key=str)
    jobs.start_invoice_ingest(spark, landing, str(tmp_path / "streamed"), str(tmp_path / "checkpoint")).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "streamed"))
    assert sorted((row.Description for row in streamed.collect()), key=str) == sorted(BREAKS, key=str)


def test_listed_tab_separated_files_are_landed(spark, tmp_path):
    orders_file, lines, products, other = (tmp_path / name for name in ("o.tsv", "l.tsv", "p.tsv", "other.tsv"))
    orders_file.write_text("h\n1\t2\tbad\t2010-01-02T03:04:05.250\tLyon \tNY\t01234\tVI\t1.5\t1\t1\n")
    lines.write_text("h\n5\t1\t9\tx\t2010-01-03T00:00:00\t2.5\t1\t2.5\n")
    products.write_text('h\n9\t"a\tb"\tAB\tGroup\tY\t3\n')
    other.write_text("h\n8\n")
    landed = orders.land_order_files(spark, {"orders": [str(orders_file)], "orderline": [str(lines)], "product": [str(products)]}, str(tmp_path / "tables"))
    found = {row.dataset: row for row in landed.collect()}
    assert len(found) == landed.count() == 3
    assert found["orders"].campaignid is None and found["orders"].zipcode == "01234" and found["orders"].orderdate.microsecond == 250_000
    assert found["orderline"].shipdate is None and found["orderline"].productid == 9
    assert found["product"].productid == 9 and found["product"].PRODUCTNAME == "a\tb" and found["product"].orderid is None
