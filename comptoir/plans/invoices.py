"""Retail invoice lines: enrichment, calendar fields, returns, copies and revenue.

``invoice_lines`` is the largest table.  Every report here is one scan with
column pruning and filter pushdown, a per-row projection, and at most one
grouped aggregation that combines map-side before its shuffle, so the hot
customer (a tenth of all rows) and the walk-in NULL customer never land in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.functions.amounts import exact_sum, flat_discount, line_amount, tiered_discount
from comptoir.functions.dates import (
    add_months_snapped, date_shift, days_since, epoch_seconds, format_day_month_year, parse_day,
    parse_time)
from comptoir.functions.text import composite_key
from comptoir.functions.validation import lenient_int
from comptoir.operators.dedup import copies_report, drop_copies
from comptoir.operators.ordering import sort_desc, top_k
from comptoir.schemas import INVOICE_FILE_SCHEMA, INVOICE_SCHEMA
from comptoir.tables import read_table, written

INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]
ENRICHED_COLUMNS = [
    "ID_client", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "InvoiceTimestamp", "source_file",
    "valeur_constante", "ID_commande", "total_amount", "created_dt", "Reduction",
    "reduction_test", "net_income",
]
# Countries whose undiscounted lines are reported (exact, case-sensitive match).
UNDISCOUNTED_COUNTRIES = ("United Kingdom", "France", "USA")
# Reference day of the calendar report's age column: the day after the
# invoice history ends, so the report is reproducible.
CALENDAR_AS_OF = dt.date(2012, 1, 1)


def invoice_total(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Line amount of an invoice line: quantity times unit price, 2 places."""
    return line_amount(quantity, price, 2)


# ---------------------------------------------------------------- enrichment

def enrich_invoices(invoices: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed ids, composite order id, line amount, load stamp, discounts and net income.

    ``_c0`` becomes ``ID_client``; ``InvoiceNo`` becomes text and
    ``StockCode`` an int (NULL unless a whole number).  ``created_dt`` is one
    timestamp for the whole run (``as_of`` if given).  ``Reduction`` is the
    flat discount (0 below 20, else 3, and 3 for a NULL amount),
    ``reduction_test`` the tiered one, ``net_income`` the amount minus the
    flat discount.  One projection, no shuffle.
    """
    total = invoice_total()
    reduction = flat_discount(total)
    invoice_no = F.col("InvoiceNo").cast("string")
    created = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return invoices.select(
        F.col("_c0").alias("ID_client"),
        invoice_no.alias("InvoiceNo"),
        lenient_int("StockCode").alias("StockCode"),
        "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
        "InvoiceTimestamp", "source_file",
        F.lit(50).alias("valeur_constante"),
        composite_key(invoice_no, F.col("_c0")).alias("ID_commande"),
        total.alias("total_amount"),
        created.alias("created_dt"),
        reduction.alias("Reduction"),
        tiered_discount(total).alias("reduction_test"),
        (total - reduction).alias("net_income"),
    )


def undiscounted_lines(enriched: DataFrame, countries=UNDISCOUNTED_COUNTRIES) -> DataFrame:
    """Enriched lines with no flat discount in the listed countries (exact match)."""
    return enriched.where((F.col("Reduction") == 0) & F.col("Country").isin(*countries))


def invoice_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched invoice lines, one per input row."""
    return enrich_invoices(read_table(spark, folder, "invoice_lines"))


def undiscounted_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines without flat discount for the United Kingdom, France and the USA."""
    return undiscounted_lines(invoice_enrichment(spark, folder))


def invoices_by_amount_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All enriched lines, largest amount first, NULL amounts last.

    Ties are ordered by file and row number: the order among equal amounts
    is free, and the extra keys let the range partitioner split a large group
    of equal amounts (NULLs included) over several tasks.
    """
    return sort_desc(invoice_enrichment(spark, folder), "total_amount",
                     tie_breakers=["source_file", "ID_client"])


def top_invoice_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` enriched lines with the largest amounts (ties broken by file, then row)."""
    order = [F.col("total_amount").desc_nulls_last(), F.col("source_file").asc(),
             F.col("ID_client").asc()]
    return top_k(invoice_enrichment(spark, folder), n, order)


# Enriched invoice lines without the run-time load stamp.
ENRICHED_INVOICES_SQL = """
WITH a AS (
  SELECT *, round(Quantity * UnitPrice, 2) AS t FROM invoice_lines
)
SELECT _c0 AS ID_client, CAST(InvoiceNo AS VARCHAR) AS InvoiceNo,
       CASE WHEN regexp_full_match(trim(StockCode), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(StockCode) AS INTEGER) END AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       InvoiceTimestamp, source_file, 50 AS valeur_constante,
       concat_ws('|', CAST(InvoiceNo AS VARCHAR), _c0) AS ID_commande,
       t AS total_amount,
       CASE WHEN t < 20 THEN 0 ELSE 3 END AS Reduction,
       CASE WHEN t < 15 THEN 0 WHEN t BETWEEN 15 AND 20 THEN 3 WHEN t > 20 THEN 4 END AS reduction_test,
       t - CASE WHEN t < 20 THEN 0 ELSE 3 END AS net_income
FROM a
"""

# ------------------------------------------------------------------ calendar

def add_calendar_fields(invoices: DataFrame, as_of: dt.date | None = CALENDAR_AS_OF,
                        snap_month_end: bool = True) -> DataFrame:
    """Parse the invoice day and time, then add six calendar columns.

    Input columns may be text (files read with every column as text) or
    already typed: ``InvoiceDate`` and ``InvoiceTimestamp`` are parsed
    leniently (bad text gives NULL) and the other columns cast to the invoice
    types.  Added: two months later (month ends map to month ends), 28 days
    earlier, days to ``as_of`` (today when None), quarter, epoch seconds of
    the day's midnight UTC and the day as ``dd/MM/yyyy``.  All are NULL for
    a NULL day.
    """
    typed = invoices.select(*[_parse_as(f.name, f.dataType, dict(invoices.dtypes)[f.name])
                              for f in INVOICE_SCHEMA.fields])
    day = F.col("InvoiceDate")
    return typed.select(
        *INVOICE_COLUMNS,
        add_months_snapped(day, 2, snap_month_end).alias("Invoice_add_2months"),
        date_shift(day, -28).alias("Invoice_sub_date"),
        days_since(day, as_of).alias("Invoice_diff_date"),
        F.quarter(day).alias("Invoice_date_quarters"),
        epoch_seconds(day).alias("Invoice_date_id"),
        format_day_month_year(day).alias("Invoice_date_format"),
    )


def _parse_as(name: str, dtype, source: str) -> Column:
    if source != "string" or isinstance(dtype, T.StringType):
        return F.col(name).cast(dtype).alias(name)
    if isinstance(dtype, T.DateType):
        return parse_day(name).alias(name)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_time(name).alias(name)
    if isinstance(dtype, T.IntegerType):
        return lenient_int(name).alias(name)
    return F.col(name).try_cast(dtype).alias(name)


def read_invoice_files_as_text(spark: SparkSession, paths, multi_line: bool = True) -> DataFrame:
    """Daily invoice files (a folder, glob or list) with every column as text, plus ``source_file``.

    All files are listed and scanned as one table (the union of the files by
    position, repeats kept) rather than one table per file.  A landing folder
    laid out as ``source_file=<name>/`` directories keeps the name; otherwise
    ``source_file`` is the file's path.  ``multi_line`` allows quoted line
    breaks in values (each file is then read by one task instead of split).
    """
    from comptoir.sources.files import scan_csv_strings

    df = scan_csv_strings(spark, paths, multi_line=multi_line, names=[f.name for f in INVOICE_FILE_SCHEMA.fields])
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def invoice_calendar_from_files(spark: SparkSession, paths, as_of: dt.date | None = CALENDAR_AS_OF) -> DataFrame:
    """Calendar fields of daily files read as text, parsed into the invoice types."""
    return add_calendar_fields(read_invoice_files_as_text(spark, paths), as_of)


def invoice_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line with its calendar fields, as of 2012-01-01."""
    return add_calendar_fields(read_table(spark, folder, "invoice_lines"))


INVOICE_CALENDAR_SQL = """
SELECT *,
  CAST(CASE WHEN InvoiceDate = last_day(InvoiceDate)
            THEN last_day(InvoiceDate + INTERVAL 2 MONTH)
            ELSE InvoiceDate + INTERVAL 2 MONTH END AS DATE) AS Invoice_add_2months,
  CAST(InvoiceDate - INTERVAL 28 DAY AS DATE) AS Invoice_sub_date,
  CAST(date_diff('day', InvoiceDate, DATE '2012-01-01') AS INTEGER) AS Invoice_diff_date,
  CAST(quarter(InvoiceDate) AS INTEGER) AS Invoice_date_quarters,
  CAST(epoch(CAST(InvoiceDate AS TIMESTAMP)) AS BIGINT) AS Invoice_date_id,
  strftime(InvoiceDate, '%d/%m/%Y') AS Invoice_date_format
FROM invoice_lines
"""

# ------------------------------------------------------------ row selections

def returned_lines(invoices: DataFrame) -> DataFrame:
    """Lines with a negative quantity, with their signed amount (filter pushed to the scan)."""
    return (invoices.where(F.col("Quantity") < 0)
            .select(*INVOICE_COLUMNS, invoice_total().alias("total_amount")))


def returned_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and cancellations: lines with a negative quantity."""
    return returned_lines(read_table(spark, folder, "invoice_lines"))


RETURNED_INVOICE_LINES_SQL = """
SELECT *, round(Quantity * UnitPrice, 2) AS total_amount
FROM invoice_lines WHERE Quantity < 0
"""


def file_day(source_file: str = "source_file") -> Column:
    """The day written as YYYY-MM-DD just before ``.csv`` at the end of the file name."""
    day = F.regexp_extract(F.col(source_file), r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1)
    return F.when(day != "", day.try_cast("date"))


def late_lines(invoices: DataFrame) -> DataFrame:
    """Lines delivered in a later day's file than their invoice day, with days late."""
    day = file_day()
    return (invoices.withColumn("file_day", day)
            .where(F.col("InvoiceDate").isNotNull() & (F.col("InvoiceDate") < F.col("file_day")))
            .withColumn("days_late", F.datediff("file_day", "InvoiceDate")))


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived in a later daily file than their invoice date."""
    return late_lines(read_table(spark, folder, "invoice_lines"))


LATE_INVOICE_LINES_SQL = """
WITH a AS (
  SELECT *, TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$', 1) AS DATE) AS file_day
  FROM invoice_lines
)
SELECT *, CAST(date_diff('day', InvoiceDate, file_day) AS INTEGER) AS days_late
FROM a WHERE InvoiceDate IS NOT NULL AND InvoiceDate < file_day
"""

# --------------------------------------------------------------------- copies

def invoice_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct invoice line, comparing all eleven columns.

    Grouping on every column keeps the aggregation hash-based (no sort).
    """
    return drop_copies(read_table(spark, folder, "invoice_lines"))


INVOICE_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_lines"


def duplicate_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines present more than once ignoring the file row number, with their number of copies."""
    return copies_report(read_table(spark, folder, "invoice_lines"), ignore=["_c0"])


DUPLICATE_INVOICE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       Country, InvoiceTimestamp, source_file, count(*) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) > 1
"""


def non_numeric_codes(invoices: DataFrame) -> DataFrame:
    """Stock codes that are not whole numbers (NULL once cast to int), with their line counts."""
    code = F.col("StockCode")
    return (invoices.where(code.isNotNull() & lenient_int(code).isNull())
            .groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines")))


def non_numeric_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Article codes that the int cast turns into NULL, with how often each occurs."""
    return non_numeric_codes(read_table(spark, folder, "invoice_lines"))


NON_NUMERIC_STOCK_CODES_SQL = """
SELECT StockCode, count(*) AS lines FROM invoice_lines
WHERE StockCode IS NOT NULL
  AND NOT coalesce(regexp_full_match(trim(StockCode), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(StockCode) AS INTEGER) IS NOT NULL, false)
GROUP BY StockCode
"""

# ------------------------------------------------------------------ rollups

def net_income_by_country(enriched: DataFrame) -> DataFrame:
    """Lines, gross amount, discounts and net income per country as stored."""
    return enriched.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("total_amount", 2).alias("total_amount"),
        F.sum(F.col("Reduction").cast("bigint")).alias("reductions"),
        exact_sum("net_income", 2).alias("net_income"),
    )


def invoice_net_income_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per-country totals over the enriched invoice lines."""
    return net_income_by_country(invoice_enrichment(spark, folder))


INVOICE_NET_INCOME_BY_COUNTRY_SQL = """
WITH a AS (SELECT Country, round(Quantity * UnitPrice, 2) AS t FROM invoice_lines),
b AS (SELECT Country, t, CASE WHEN t < 20 THEN 0 ELSE 3 END AS r FROM a)
SELECT Country, count(*) AS lines,
       CAST(sum(CAST(t AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
       CAST(sum(r) AS BIGINT) AS reductions,
       CAST(sum(CAST(t - r AS DECIMAL(38,2))) AS DOUBLE) AS net_income
FROM b GROUP BY Country
"""


def revenue_by_day(invoices: DataFrame) -> DataFrame:
    """Lines, distinct invoices and exact revenue per invoice day.

    The distinct count is planned as a two-level aggregation keyed first by
    (day, invoice), so a busy day is spread over many tasks.
    """
    return invoices.groupBy("InvoiceDate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        exact_sum(invoice_total(), 2).alias("revenue"),
    )


def daily_invoice_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, lines and distinct invoices per invoice day."""
    return revenue_by_day(read_table(spark, folder, "invoice_lines"))


DAILY_INVOICE_REVENUE_SQL = """
SELECT InvoiceDate, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(38,2))) AS DOUBLE) AS revenue
FROM invoice_lines GROUP BY InvoiceDate
"""


def quarterly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net income and lines per year, quarter and country."""
    enriched = invoice_enrichment(spark, folder)
    return enriched.groupBy(
        F.year("InvoiceDate").alias("invoice_year"),
        F.quarter("InvoiceDate").alias("invoice_quarter"),
        F.col("Country"),
    ).agg(F.count(F.lit(1)).alias("lines"), exact_sum("net_income", 2).alias("net_income")) \
     .select("invoice_year", "invoice_quarter", "Country", "lines", "net_income")


QUARTERLY_COUNTRY_REVENUE_SQL = """
WITH a AS (SELECT InvoiceDate, Country, round(Quantity * UnitPrice, 2) AS t FROM invoice_lines)
SELECT CAST(year(InvoiceDate) AS INTEGER) AS invoice_year,
       CAST(quarter(InvoiceDate) AS INTEGER) AS invoice_quarter, Country,
       count(*) AS lines,
       CAST(sum(CAST(t - CASE WHEN t < 20 THEN 0 ELSE 3 END AS DECIMAL(38,2))) AS DOUBLE) AS net_income
FROM a GROUP BY ALL
"""


def customer_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices, lines and amount per customer, NULL customer as one group.

    The distinct count is a two-level aggregation keyed first by
    (customer, invoice): the customer holding a tenth of the rows is spread
    over as many tasks as it has invoices.
    """
    inv = read_table(spark, folder, "invoice_lines")
    return inv.groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(invoice_total(), 2).alias("total_amount"),
    )


CUSTOMER_INVOICE_TOTALS_SQL = """
SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
FROM invoice_lines GROUP BY CustomerID
"""


def union_counts(union: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Rows per file and in the whole union, on every file's row.

    The files are read once: the union's total adds up the counts of the files.
    """
    per_file = written(union.groupBy(file_column).agg(F.count(F.lit(1)).alias("file_rows")), "file_counts")
    return per_file.withColumn("union_rows", per_file.agg(F.sum("file_rows")).scalar())


def invoice_file_union_counts(spark: SparkSession, paths) -> DataFrame:
    """Union the daily invoice files by position (repeats kept) and count rows per file and overall."""
    return union_counts(read_invoice_files_as_text(spark, paths))


def daily_invoice_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per daily file and in the union, over the landed table (the union of the files)."""
    return union_counts(read_table(spark, folder, "invoice_lines"))


DAILY_INVOICE_UNION_COUNTS_SQL = """
SELECT source_file, count(*) AS file_rows, sum(count(*)) OVER () AS union_rows
FROM invoice_lines GROUP BY source_file
"""

# --------------------------------------------------------------- sketches

def approx_distinct_customers_by_country(spark: SparkSession, folder: str,
                                         relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per country (HyperLogLog++), with exact line counts.

    Each task keeps a fixed-size sketch per country, so memory does not grow
    with the number of customers.
    """
    inv = read_table(spark, folder, "invoice_lines")
    return inv.groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd=relative_sd).alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_invoice_amount_quantiles(spark: SparkSession, folder: str,
                                    probabilities=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of line amounts (rank error about 1/``accuracy``).

    One pass with a mergeable quantile sketch per task; nothing is sorted.
    """
    inv = read_table(spark, folder, "invoice_lines")
    amounts = inv.select(invoice_total().alias("amount")).where(F.col("amount").isNotNull())
    probs = [float(p) for p in probabilities]
    sketch = amounts.agg(F.percentile_approx("amount", probs, accuracy).alias("q"))
    return sketch.select(F.posexplode(F.col("q")).alias("i", "amount")) \
        .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "amount")


# ------------------------------------------------------------------ landing

def land_invoice_files(spark: SparkSession, landing: str, table: str, multi_line: bool = True,
                       mode: str = "errorifexists") -> DataFrame:
    """Land daily invoice CSV files as one typed Parquet table and return it.

    Files are read with the fixed schema (header skipped, bad fields NULL,
    rows kept), each row records its source file, and the table is written
    in parallel (``mode="overwrite"`` replaces an existing ``table``).  Files
    are split across tasks unless ``multi_line`` allows quoted line breaks in
    values.
    """
    from comptoir.sources.files import read_invoice_landing

    read_invoice_landing(spark, landing, multi_line=multi_line).write.mode(mode).parquet(table)
    return spark.read.schema(INVOICE_SCHEMA).parquet(table)


def infer_invoice_files(spark: SparkSession, files: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """Daily invoice files of a folder pattern or an explicit list, with column types inferred from the text."""
    from comptoir.sources.files import scan_csv_inferred

    return scan_csv_inferred(spark, files, sampling_ratio=sampling_ratio)


# -------------------------------------------------------------- data quality

def country_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings that differ only by case or surrounding spaces, with their line counts.

    Reports group countries as stored, so ``"France"``, ``"france"`` and
    ``" France"`` are separate groups.  One row per stored spelling whose
    trimmed, lower-cased form has more than one spelling; ``country_key`` is
    that form.
    """
    inv = read_table(spark, folder, "invoice_lines").where(F.col("Country").isNotNull())
    counts = (inv.groupBy("Country").agg(F.count(F.lit(1)).alias("lines"))
              .withColumn("country_key", F.lower(F.trim("Country"))))
    # The spellings of one country are few, so a row can hold them; the lines are read once.
    spellings = counts.groupBy("country_key").agg(F.collect_list(F.struct("Country", "lines")).alias("found"))
    return spellings.where(F.size("found") > 1).select("country_key", F.inline("found"))


COUNTRY_SPELLING_VARIANTS_SQL = """
WITH c AS (SELECT Country, count(*) AS lines, lower(trim(Country)) AS country_key
           FROM invoice_lines WHERE Country IS NOT NULL GROUP BY Country)
SELECT country_key, Country, lines FROM c
WHERE country_key IN (SELECT country_key FROM c GROUP BY country_key HAVING count(*) > 1)
"""
