"""Phone book checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import control_trim
from comptoir.functions.validation import valid_phone
from comptoir.tables import read_table


def flag_phones(phones: DataFrame) -> DataFrame:
    """Add ``test_phone``: the trimmed number is "0" and nine digits (NULL for NULL)."""
    return phones.withColumn("test_phone", valid_phone("phone_number"))


def phone_number_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every phone book row flagged as a valid national number or not."""
    return flag_phones(read_table(spark, folder, "phone_book"))


PHONE_NUMBER_CHECK_SQL = """
SELECT *, regexp_full_match(regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                            '0[0-9]{9}') AS test_phone
FROM phone_book
"""


def valid_phones_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, valid entries and distinct valid numbers per customer."""
    flagged = flag_phones(read_table(spark, folder, "phone_book"))
    valid = F.col("test_phone")
    return flagged.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(valid).alias("valid"),
        F.countDistinct(F.when(valid, control_trim("phone_number"))).alias("valid_numbers"),
    )


VALID_PHONES_BY_CUSTOMER_SQL = """
WITH t AS (
  SELECT customerid,
         regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed
  FROM phone_book
), f AS (SELECT customerid, trimmed, regexp_full_match(trimmed, '0[0-9]{9}') AS ok FROM t)
SELECT customerid, count(*) AS entries, count(*) FILTER (WHERE ok) AS valid,
       count(DISTINCT CASE WHEN ok THEN trimmed END) AS valid_numbers
FROM f GROUP BY customerid
"""


# Shapes of stored phone numbers, tested in order on the trimmed text (the
# first that matches names the shape).
PHONE_SHAPES = [
    ("national", r"\A0[0-9]{9}\z"),
    ("international_plus", r"\A\+[0-9]+\z"),
    ("international_00", r"\A00[0-9]+\z"),
    ("spaced", r"\A[0-9]+( [0-9]+)+\z"),
    ("too_short", r"\A[0-9]{1,9}\z"),
    ("too_long", r"\A[0-9]{11,}\z"),
    ("other_leading_digit", r"\A[1-9][0-9]{9}\z"),
]


def phone_shape(c: Column | str) -> Column:
    """Name of the first shape in :data:`PHONE_SHAPES` the trimmed number has.

    "empty" for blank text, "other" when no shape fits, NULL for NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = control_trim(col)
    expr = F.when(trimmed == "", F.lit("empty"))
    for name, pattern in PHONE_SHAPES:
        expr = expr.when(trimmed.rlike(pattern), F.lit(name))
    return F.when(col.isNotNull(), expr.otherwise(F.lit("other")))


def phone_number_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """How stored phone numbers are written: rows and customers per shape and kind.

    Shows why numbers fail the national check (international prefixes, spaced
    pairs, missing or extra digits, blanks).  NULL numbers form their own
    group.
    """
    phones = read_table(spark, folder, "phone_book")
    return phones.groupBy(phone_shape("phone_number").alias("shape"), "kind").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("customerid").alias("customers"))


PHONE_NUMBER_SHAPES_SQL = """
WITH t AS (
  SELECT customerid, kind, phone_number,
         regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS v
  FROM phone_book
)
SELECT CASE WHEN phone_number IS NULL THEN NULL
            WHEN v = '' THEN 'empty'
            WHEN regexp_full_match(v, '0[0-9]{9}') THEN 'national'
            WHEN regexp_full_match(v, '\\+[0-9]+') THEN 'international_plus'
            WHEN regexp_full_match(v, '00[0-9]+') THEN 'international_00'
            WHEN regexp_full_match(v, '[0-9]+( [0-9]+)+') THEN 'spaced'
            WHEN regexp_full_match(v, '[0-9]{1,9}') THEN 'too_short'
            WHEN regexp_full_match(v, '[0-9]{11,}') THEN 'too_long'
            WHEN regexp_full_match(v, '[1-9][0-9]{9}') THEN 'other_leading_digit'
            ELSE 'other' END AS shape,
       kind, count(*) AS entries, count(DISTINCT customerid) AS customers
FROM t GROUP BY ALL
"""
