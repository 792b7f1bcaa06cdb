"""Physical plans: pruning, pushdown, no windows over hot keys, one scan per export."""

import pytest

from comptoir.plans import invoices, orders, text
from tests.helpers import sf_folder


@pytest.fixture(scope="module")
def folder():
    return sf_folder("sf0.01")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_totals_leave_the_join_to_spark(spark, folder):
    df = orders.state_sales(spark, folder)
    p = plan(df)
    assert "Window" not in p and p.count("order_headers.parquet") <= 2
    assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    expected = sorted(map(str, df.collect()))
    try:
        for key in keys:
            spark.conf.set(key, "-1")
        assert sorted(map(str, orders.state_sales(spark, folder).collect())) == expected
    finally:
        for key in keys:
            spark.conf.unset(key)


def test_returns_filter_reaches_the_scan(spark, folder):
    p = plan(invoices.returned_invoice_lines(spark, folder))
    assert "PushedFilters: [IsNotNull(Quantity), LessThan(Quantity,0)]" in p


def test_revenue_reads_only_needed_columns(spark, folder):
    p = plan(invoices.daily_invoice_revenue(spark, folder))
    assert "ReadSchema: struct<InvoiceNo:bigint,Quantity:int,InvoiceDate:date,UnitPrice:double>" in p


def test_word_counts_combine_before_the_shuffle(spark, folder):
    p = plan(text.word_count_by_file(spark, folder))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_shared_folder_comes_from_the_session(spark):
    from comptoir.config import run_dir, shared_dir

    folder = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert folder == configured.rstrip("/")
    assert run_dir(spark, "job").startswith(f"{folder}/comptoir/job/")
    assert run_dir(spark, "job") != run_dir(spark, "job")


@pytest.mark.parametrize("query", [invoices.invoice_dedup, invoices.duplicate_invoice_lines])
def test_copies_are_grouped_after_the_shuffle_only(spark, folder, query):
    p = plan(query(spark, folder))
    assert p.count("Exchange") == 1 and 0 < p.rindex("HashAggregate") < p.index("Exchange")
