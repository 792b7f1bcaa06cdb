"""Product catalogue: text features, id checks and per-group id maps.

The catalogue is small and fixed for a given scale, but nothing here
relies on that: every report is a projection, a filter or a sharded
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import code_slice, composite_key, text_length
from comptoir.functions.validation import has_digit_run, is_exact_digits
from comptoir.operators.arrays import map_rows
from comptoir.tables import read_table


def add_product_features(products: DataFrame) -> DataFrame:
    """Group-name slice and length, id-and-stock key, lower-case group code."""
    return products.withColumns({
        "productGP": code_slice("PRODUCTGROUPNAME", 3, 2),
        "productln": text_length("PRODUCTGROUPNAME"),
        "concatProduct": composite_key("PRODUCTID", "INSTOCKFLAG"),
        "PRODUCTGROUPCODEMIN": F.lower("PRODUCTGROUPCODE"),
    })


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with its text features."""
    return add_product_features(read_table(spark, folder, "products"))


PRODUCT_FEATURES_SQL = """
SELECT *, substring(PRODUCTGROUPNAME, 3, 2) AS productGP,
       CAST(length(PRODUCTGROUPNAME) AS INTEGER) AS productln,
       concat_ws('|', CAST(PRODUCTID AS VARCHAR), INSTOCKFLAG) AS concatProduct,
       lower(PRODUCTGROUPCODE) AS PRODUCTGROUPCODEMIN
FROM products
"""


def five_digit_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose id is exactly five digits."""
    return read_table(spark, folder, "products").where(is_exact_digits("PRODUCTID", 5))


FIVE_DIGIT_PRODUCT_IDS_SQL = """
SELECT * FROM products WHERE regexp_full_match(trim(CAST(PRODUCTID AS VARCHAR)), '[0-9]{5}')
"""


def products_without_five_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose id holds no run of five digits."""
    return read_table(spark, folder, "products").where(~has_digit_run("PRODUCTID", 5))


PRODUCTS_WITHOUT_FIVE_DIGITS_SQL = """
SELECT * FROM products WHERE NOT regexp_matches(CAST(PRODUCTID AS VARCHAR), '[0-9]{5}')
"""


def map_entry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Id-to-name maps per product group, turned back into one row per entry."""
    products = read_table(spark, folder, "products")
    return map_rows(products, "PRODUCTGROUPCODE", "PRODUCTID", "PRODUCTNAME")


MAP_ENTRY_ROWS_SQL = """
SELECT PRODUCTGROUPCODE, CAST(PRODUCTID AS VARCHAR) AS entry_key, PRODUCTNAME AS entry_value
FROM products WHERE PRODUCTGROUPCODE IS NOT NULL
"""
