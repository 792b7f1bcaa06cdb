"""Sources and sinks: round trips on small tables built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.functions.udf import apply_udf
from comptoir.functions.validation import valid_phone
from comptoir.plans.invoices import land_invoice_files
from comptoir.plans.text import export_word_counts
from comptoir.schemas import ADDRESS_SCHEMA, INVOICE_SCHEMA
from comptoir.sinks.files import (
    csv_write_options, publish_dataset, read_csv_back, sink_csv, sink_orc)
from comptoir.sources.jdbc import jdbc_options


def _files(path, suffix):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if n.endswith(suffix) and not n.startswith((".", "_"))]
    return out


def test_csv_round_trip_keeps_spaces_and_empty_strings(spark, tmp_out):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([(" x ", ""), (None, 'q;"r'), ("é,ß", "t")], schema)
    target = os.path.join(tmp_out, "out")
    sink_csv(df, target, sep=";", single_file=True)
    assert len(_files(target, ".csv")) == 1
    back = read_csv_back(spark, target, schema, sep=";")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        sink_csv(df.limit(1), target, sep=";")
    sink_csv(df.limit(1), target, sep=";", mode="overwrite")
    assert read_csv_back(spark, target, schema, sep=";").count() == 1


def _addresses(spark, rows):
    return spark.createDataFrame(rows, ADDRESS_SCHEMA)


def test_text_pairs_fail_if_target_exists(spark, tmp_out):
    lines = spark.createDataFrame([("f", 1, "a, b (a) a"), ("f", 2, "")], "file_path string, line_no int, value string")
    target = os.path.join(tmp_out, "counts")
    back = {r.word: r["count"] for r in export_word_counts(spark, lines, target).collect()}
    assert back == {"a,": 1, "b": 1, "(a)": 1, "a": 1, "": 1}
    raw = sorted(open(p).read() for p in _files(target, ".txt"))
    assert any("(a,,1)" in t for t in raw)
    with pytest.raises(Exception):
        export_word_counts(spark, lines, target)


@pytest.mark.parametrize("options", [
    {"bloom_filter_columns": ["orderid"]}, {"dictionary_key_threshold": 0.0}, {"direct_encoding_columns": ["PRODUCTNAME"]}])
def test_each_orc_option_takes_effect(spark, tmp_out, options):
    df = spark.range(20000).select(F.col("id").alias("orderid"), (F.col("id") % 7).alias("productid"),
                                   F.concat(F.lit("name-"), (F.col("id") % 13).cast("string")).alias("PRODUCTNAME")).coalesce(1)
    plain, tuned = os.path.join(tmp_out, "plain"), os.path.join(tmp_out, "tuned")
    sink_orc(df, plain)
    sink_orc(df, tuned, **options)
    assert sorted(spark.read.orc(tuned).collect()) == sorted(df.collect())
    size = lambda p: sum(os.path.getsize(f) for f in _files(p, ".orc"))
    assert size(tuned) != size(plain)


def test_landing_reads_files_by_source(spark, tmp_out):
    rows = [("0", 536365, "85123A", "WHITE ", 6, dt.date(2010, 12, 1), 2.55, 17850.0, "United Kingdom",
             dt.datetime(2010, 12, 1, 8, 26), "factures/2010-12-01.csv"),
            ("1", None, "PORT", "", -1, None, None, None, " France", None, "factures/2010-12-02.csv")]
    df = spark.createDataFrame(rows, INVOICE_SCHEMA)
    landing = os.path.join(tmp_out, "landing")
    df.write.options(**csv_write_options(",")).partitionBy("source_file").csv(landing)
    back = land_invoice_files(spark, landing, os.path.join(tmp_out, "table"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_published_copy_keeps_rows(spark, tmp_out):
    src, dest = os.path.join(tmp_out, "s"), os.path.join(tmp_out, "d")
    spark.range(5).write.parquet(src)
    publish_dataset(spark, src, dest)
    assert sorted(r.id for r in spark.read.parquet(dest).collect()) == list(range(5))


def test_udf_agrees_with_builtin_phone_check(spark):
    import re

    def check(v):
        if v is None:
            return None
        return re.fullmatch(r"0[0-9]{9}", v.strip("".join(chr(i) for i in range(33)))) is not None

    # Made-up numbers for the test.
    df = spark.createDataFrame([("0709789486",), ("+3307897025",), ("8794007834",), (" 0600000001\t",), (None,)],
                               "phone_number string")
    out = apply_udf(df, "phone_number", check, "boolean", "udf").withColumn("builtin", valid_phone("phone_number"))
    rows = out.collect()
    assert [r.udf for r in rows] == [True, False, False, True, None]
    assert all(r.udf == r.builtin for r in rows)


def test_jdbc_options_keep_rows_outside_bounds():
    opts = jdbc_options("jdbc:postgresql://db/shop", {"user": "u"}, partition_column="orderid",
                        lower_bound=1, upper_bound=1000, num_partitions=4)
    assert opts["partitionColumn"] == "orderid" and opts["numPartitions"] == "4"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://db/shop", partition_column="orderid")


def test_word_count_over_text_files(spark, tmp_out):
    from comptoir.plans.text import word_count_files

    for name, body in (("a.txt", "le chat\r\n le  chat  \n\n"), ("b.txt", "   \nchat\tnoir")):
        folder = os.path.join(tmp_out, "texts", f"file_path={name}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w") as f:
            f.write(body)
    got = {r.word: r["count"] for r in
           word_count_files(spark, os.path.join(tmp_out, "texts"), os.path.join(tmp_out, "out")).collect()}
    assert got == {"le": 2, "chat\r": 1, "": 3, "chat": 1, "chat\tnoir": 1}


def test_state_sales_export_is_one_csv_file(spark, tmp_out):
    from comptoir.plans.orders import order_state_sales_export
    from tests.helpers import sf_folder

    target = os.path.join(tmp_out, "state")
    rows = order_state_sales_export(spark, sf_folder("sf0.001"), target)
    files = _files(target, ".csv")
    assert len(files) == 1
    assert open(files[0]).readline().strip() == "orderlineid,zipcode,state,PRODUCTGROUPNAME,ventes_par_departement"
    assert rows.count() == sum(1 for _ in open(files[0])) - 1
    parallel = order_state_sales_export(spark, sf_folder("sf0.001"), os.path.join(tmp_out, "p"), single_file=False)
    assert parallel.count() == rows.count()


def test_rows_reach_the_single_file_in_order(spark, tmp_out):
    from comptoir.plans.orders import STATE_SALES_SCHEMA, export_state_sales

    rows = [(i, str(i * 7 % 5), "AB"[i % 2], "XYZ"[i % 3], 1.0) for i in range(30)]
    found = export_state_sales(spark, spark.createDataFrame(rows, STATE_SALES_SCHEMA).coalesce(1), os.path.join(tmp_out, "one"))
    assert [tuple(row) for row in found.collect()] == sorted(rows, key=lambda row: (row[2], row[3], row[1], row[0]))
