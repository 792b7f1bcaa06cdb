"""Relational database reads over JDBC.

The caller supplies the URL (``jdbc:postgresql://host:5432/db``,
``jdbc:mysql://host:3306/db?zeroDateTimeBehavior=CONVERT_TO_NULL&serverTimezone=UTC``)
and credentials; nothing is hard-coded.  A plain JDBC read is one task; give
a numeric ``partition_column`` with bounds to read in parallel slices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, properties: Mapping[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10_000) -> dict:
    """Reader options for a JDBC source.

    With a partition column, Spark splits ``[lower_bound, upper_bound)`` into
    ``num_partitions`` strides; the first slice also takes every value below
    the range and NULLs, the last every value above it, so bounds only shape
    the split and never filter rows.
    """
    opts = {"url": url, "fetchsize": str(fetch_size)}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return opts


def scan_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None, **partitioning) -> DataFrame:
    """A whole table (the name may be schema-qualified), optionally read in parallel slices."""
    opts = jdbc_options(url, properties, **partitioning)
    return spark.read.format("jdbc").options(dbtable=table, **opts).load()


def scan_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: Mapping[str, str] | None = None, alias: str = "subquery",
                    **partitioning) -> DataFrame:
    """The result of ``sql``, run by the database (grouping and rounding stay remote).

    A partitioned read wraps the query as a derived table, which every JDBC
    database accepts; an unpartitioned one uses the ``query`` option.
    """
    opts = jdbc_options(url, properties, **partitioning)
    if "partitionColumn" in opts:
        return spark.read.format("jdbc").options(dbtable=f"({sql}) {alias}", **opts).load()
    return spark.read.format("jdbc").options(query=sql, **opts).load()


# Sales per state and city computed by the database from the order headers:
# units times the declared order amount, rounded to a whole number.  The
# amount is taken as a 2-place decimal so ROUND rounds ties away from zero
# (on a double, PostgreSQL and MySQL round ties to even).
CITY_SALES_SUBQUERY = (
    "SELECT state, city, "
    "SUM(ROUND(numunits * CAST(totalprice AS DECIMAL(18, 2)))) AS commandes_totales "
    "FROM {table} GROUP BY state, city"
)


def city_sales_from_database(spark: SparkSession, url: str, table: str = "orders",
                             properties: Mapping[str, str] | None = None) -> DataFrame:
    """Per (state, city) sales grouped and rounded inside the database."""
    df = scan_jdbc_query(spark, url, CITY_SALES_SUBQUERY.format(table=table), properties)
    return df.selectExpr("CAST(state AS STRING) AS state", "CAST(city AS STRING) AS city",
                         "CAST(commandes_totales AS DOUBLE) AS commandes_totales")
