"""Saving joined order details as typed columnar datasets and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comptoir.config import run_dir
from comptoir.plans.orders import order_details
from comptoir.sinks.files import sink_orc, sink_parquet

# ORC layout defaults: bloom filters on the join keys, a dictionary for
# columns whose distinct share stays under half, direct encoding for the
# free-text product name.
ORC_BLOOM_FILTER_COLUMNS = ("orderid", "productid")
ORC_DICTIONARY_KEY_THRESHOLD = 0.5
ORC_DIRECT_ENCODING_COLUMNS = ("PRODUCTNAME",)


def save_parquet_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` as Parquet and return the dataset read back."""
    sink_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)


def save_orc_and_reload(spark: SparkSession, df: DataFrame, path: str,
                        bloom_filter_columns: Sequence[str] = ORC_BLOOM_FILTER_COLUMNS,
                        dictionary_key_threshold: float = ORC_DICTIONARY_KEY_THRESHOLD,
                        direct_encoding_columns: Sequence[str] = ORC_DIRECT_ENCODING_COLUMNS) -> DataFrame:
    """Replace ``path`` with ``df`` as ORC (with layout options) and return it read back."""
    sink_orc(df, path, bloom_filter_columns=bloom_filter_columns,
             dictionary_key_threshold=dictionary_key_threshold,
             direct_encoding_columns=direct_encoding_columns, mode="overwrite")
    return spark.read.schema(df.schema).orc(path)


def order_details_parquet_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Order details saved as Parquet and read back."""
    target = path or run_dir(spark, "order_details_parquet_save")
    return save_parquet_and_reload(spark, order_details(spark, folder), target)


def order_details_orc_save(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Order details saved as ORC with bloom filters and encoding options, and read back."""
    target = path or run_dir(spark, "order_details_orc_save")
    return save_orc_and_reload(spark, order_details(spark, folder), target)
