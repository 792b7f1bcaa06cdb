"""Invoice customers: scores, loyalty, and where their returns come from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import days_since
from comptoir.operators.asof import latest_earlier
from comptoir.operators.ranking import count_lower
from comptoir.plans.invoices import CALENDAR_AS_OF, invoice_total
from comptoir.tables import read_table, written

RETURN_COLUMNS = ["_c0", "source_file", "CustomerID", "StockCode", "Quantity", "UnitPrice", "InvoiceTimestamp"]


def match_returns(invoices: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the same article.

    Adds purchase_timestamp and days_since_purchase (calendar days), both NULL
    where no purchase is known.
    """
    keys = ["CustomerID", "StockCode"]
    returns = invoices.where("Quantity < 0").select(*RETURN_COLUMNS)
    matched = latest_earlier(returns, invoices.where("Quantity > 0"), keys, "InvoiceTimestamp", "purchase_timestamp")
    return matched.withColumn("days_since_purchase", F.datediff("InvoiceTimestamp", "purchase_timestamp"))


def return_purchase_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Returned invoice lines with the purchase they go back to."""
    return match_returns(read_table(spark, folder, "invoice_lines"))


RETURN_PURCHASE_MATCHES_SQL = """
WITH purchases AS (
  SELECT DISTINCT CustomerID, StockCode, InvoiceTimestamp AS purchase_timestamp FROM invoice_lines WHERE Quantity > 0
)
SELECT _c0, source_file, r.CustomerID, r.StockCode, Quantity, UnitPrice, InvoiceTimestamp, purchase_timestamp,
       CAST(date_diff('day', CAST(purchase_timestamp AS DATE), CAST(InvoiceTimestamp AS DATE)) AS INTEGER) AS days_since_purchase
FROM invoice_lines r ASOF LEFT JOIN purchases p
  ON r.CustomerID = p.CustomerID AND r.StockCode = p.StockCode AND r.InvoiceTimestamp > p.purchase_timestamp
WHERE Quantity < 0
"""


def score_customers(invoices: DataFrame, as_of: dt.date = CALENDAR_AS_OF) -> DataFrame:
    """Score each customer from 1 to 5 on how recently, how often and for how much it bought.

    A score is 1 plus the number of fifths of all customers that are strictly
    lower, so equal customers score alike.  A customer without a date or an
    amount ranks below all others there.
    """
    customers = invoices.where("CustomerID IS NOT NULL").groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_invoice"), F.countDistinct("InvoiceNo").alias("invoices"),
        F.sum(invoice_total().cast("decimal(38,2)")).alias("total"))
    customers = written(customers.withColumn("last_day", F.unix_date("last_invoice")), "customers")
    scores = {"recency_score": "last_day", "frequency_score": "invoices", "monetary_score": "total"}
    ranked = customers.join(count_lower(customers, "CustomerID", list(scores.values())), "CustomerID")
    return ranked.withColumn("everyone", customers.agg(F.count("*")).scalar()).select(
        "CustomerID", "last_invoice", days_since("last_invoice", as_of).alias("recency_days"), "invoices",
        F.col("total").cast("double").alias("total_amount"),
        *(F.expr(f"1 + 5 * {value}_lower div everyone").cast("int").alias(name) for name, value in scores.items()))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and amount scores of every invoice customer, as of 2012-01-01."""
    return score_customers(read_table(spark, folder, "invoice_lines"))


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT CustomerID, max(InvoiceDate) AS last_invoice, count(DISTINCT InvoiceNo) AS invoices,
         sum(CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(38,2))) AS total
  FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
)
SELECT CustomerID, last_invoice, CAST(date_diff('day', last_invoice, DATE '2012-01-01') AS INTEGER) AS recency_days,
       invoices, CAST(total AS DOUBLE) AS total_amount,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_invoice NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in that and later months."""
    bought = invoices.where("Quantity > 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL")
    active = bought.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    months = active.join(first, "CustomerID").groupBy("cohort_month", "month").agg(F.count("*").alias("customers"))
    sizes = months.where("month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_customers"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return months.join(sizes, "cohort_month").select(
        "cohort_month", since.alias("months_since"), "cohort_customers", "customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers per first-purchase month."""
    return cohort_retention(read_table(spark, folder, "invoice_lines"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m FROM invoice_lines
  WHERE Quantity > 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), f AS (SELECT *, min(m) OVER (PARTITION BY CustomerID) AS c FROM a),
s AS (SELECT c, count(DISTINCT CustomerID) AS n FROM f GROUP BY c)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(date_diff('month', f.c, m) AS INTEGER) AS months_since,
       any_value(n) AS cohort_customers, count(*) AS customers, count(*) / any_value(n) AS retention
FROM f JOIN s ON f.c = s.c GROUP BY f.c, m
"""
