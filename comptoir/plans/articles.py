"""Articles of the invoices: which sell together, and which carry the revenue."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.running import totals_before
from comptoir.plans.invoices import invoice_total
from comptoir.tables import read_table, written


def frequent_pairs(invoices: DataFrame, least_share: str = "0.01") -> DataFrame:
    """Pairs of articles that at least ``least_share`` of all invoices hold together.

    An invoice counts for an article if it has a line with a positive quantity
    of it.  Articles on fewer invoices than a pair needs are dropped before
    pairs are made; the number of those that stay has a bound that does not
    grow with the data (articles per invoice divided by the share).  Invoices
    with the same frequent articles are then counted together.  lift compares
    the pair with what chance would give.
    """
    bought = invoices.where("Quantity > 0 AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL")
    held = written(bought.select("InvoiceNo", "StockCode").distinct(), "baskets")
    everyone = held.select("InvoiceNo").distinct().count()
    share = Fraction(least_share)
    least = -(-everyone * share.numerator // share.denominator)
    counts = held.groupBy("StockCode").agg(F.count("*").alias("invoices")).where(F.col("invoices") >= least)
    baskets = held.join(counts, "StockCode").groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("articles"))
    baskets = baskets.where(F.size("articles") > 1).groupBy("articles").agg(F.count("*").alias("times"))
    first = baskets.select("articles", "times", F.posexplode("articles").alias("place", "article_a"))
    later = F.slice("articles", F.col("place") + 2, F.size("articles"))
    pairs = (first.select("article_a", "times", F.explode(later).alias("article_b")).groupBy("article_a", "article_b")
             .agg(F.sum("times").alias("invoices_together")).where(F.col("invoices_together") >= least))
    return (pairs.join(counts.toDF("article_a", "invoices_a"), "article_a").join(counts.toDF("article_b", "invoices_b"), "article_b")
            .select("article_a", "article_b", "invoices_together", "invoices_a", "invoices_b",
                    (F.col("invoices_together") * F.lit(everyone).cast("double") / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift")))


def articles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of articles on at least one invoice in a hundred."""
    return frequent_pairs(read_table(spark, folder, "invoice_lines"))


ARTICLES_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
  WHERE Quantity > 0 AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
), n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM b),
s AS (SELECT StockCode, count(*) AS c FROM b GROUP BY StockCode),
p AS (
  SELECT a.StockCode AS article_a, b.StockCode AS article_b, count(*) AS together
  FROM b a JOIN b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL
)
SELECT article_a, article_b, together AS invoices_together, x.c AS invoices_a, y.c AS invoices_b,
       together * CAST(n AS DOUBLE) / (x.c * y.c) AS lift
FROM p, n, s x, s y WHERE x.StockCode = article_a AND y.StockCode = article_b AND together * 100 >= n
"""


def revenue_classes(invoices: DataFrame, most: str = "0.80", nearly_all: str = "0.95") -> DataFrame:
    """Class A, B or C for each article by the revenue that better articles bring.

    A: articles that sell better bring less than ``most`` of all positive
    revenue; B: less than ``nearly_all``; C: the rest, and articles without
    positive revenue.
    """
    money = "decimal(38,2)"
    articles = invoices.where("StockCode IS NOT NULL").groupBy("StockCode").agg(F.sum(invoice_total().cast(money)).cast(money).alias("exact"))
    articles = written(articles, "articles")
    gains = articles.groupBy("exact").agg(F.sum(F.when(F.col("exact") > 0, F.col("exact"))).cast(money).alias("gain"))
    above = totals_before(gains.withColumn("of", F.lit("all")), ["of"], [F.col("exact").desc_nulls_last()], {"above": F.col("gain")})
    above = above.select(F.col("exact").alias("at"), F.col("above").cast(money).alias("above"))
    total = articles.where("exact > 0").agg(F.sum("exact").cast(money)).scalar()
    ranked = articles.join(above, F.col("exact").eqNullSafe(F.col("at")))
    below = lambda share: (F.col("exact") > 0) & (F.col("above") < total * F.lit(share).cast("decimal(4,2)"))
    return ranked.select("StockCode", F.col("exact").cast("double").alias("revenue"), F.col("above").cast("double").alias("revenue_above"),
                         F.when(below(most), "A").when(below(nearly_all), "B").otherwise("C").alias("class"))


def article_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue classes of all invoiced articles."""
    return revenue_classes(read_table(spark, folder, "invoice_lines"))


ARTICLE_REVENUE_CLASSES_SQL = """
WITH r AS (
  SELECT StockCode, sum(CAST(round(Quantity * UnitPrice, 2) AS DECIMAL(38,2))) AS r
  FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
), a AS (
  SELECT *, coalesce(sum(greatest(r, 0)) OVER (ORDER BY r DESC NULLS LAST RANGE UNBOUNDED PRECEDING)
                     - sum(greatest(r, 0)) OVER (PARTITION BY r), 0) AS above, sum(greatest(r, 0)) OVER () AS t FROM r
)
SELECT StockCode, CAST(r AS DOUBLE) AS revenue, CAST(CASE WHEN r IS NULL THEN coalesce(t, 0) ELSE above END AS DOUBLE) AS revenue_above,
       CASE WHEN r > 0 AND above * 100 < t * 80 THEN 'A' WHEN r > 0 AND above * 100 < t * 95 THEN 'B' ELSE 'C' END AS class
FROM a
"""
