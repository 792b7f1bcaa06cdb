"""Reports without a fixed reference statement: bounds, orders and properties."""

import math
import os

import pytest
from pyspark.sql import functions as F

from comptoir.plans import invoices, orders, text
from tests.helpers import compare, data_root, duck, rows_of_duck, rows_of_spark, sf_folder


def _datasets():
    # The small copy with NULLs, repeated rows and repeated keys, when present.
    return ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(data_root(), "odd")) else [])


@pytest.fixture(scope="module", params=_datasets())
def folder(request):
    return sf_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _enriched_without_stamp(con, extra=""):
    return f"SELECT * FROM ({invoices.ENRICHED_INVOICES_SQL}) {extra}"


def test_created_dt_is_one_value(spark, folder):
    df = invoices.invoice_enrichment(spark, folder)
    assert df.select(F.countDistinct("created_dt")).first()[0] == 1


def test_undiscounted_lines(spark, folder, con):
    df = invoices.undiscounted_invoice_lines(spark, folder)
    cols = [c for c in df.columns if c != "created_dt"]
    sql = _enriched_without_stamp(con, "WHERE Reduction = 0 AND Country IN ('United Kingdom', 'France', 'USA')")
    assert not compare(rows_of_spark(df, cols), rows_of_duck(con, sql, cols))


def test_amount_order_is_descending_nulls_last(spark, folder, con):
    df = invoices.invoices_by_amount_desc(spark, folder)
    amounts = [r[0] for r in df.select("total_amount").collect()]
    head = [a for a in amounts if a is not None]
    assert amounts[:len(head)] == head and all(a is None for a in amounts[len(head):])
    assert all(x >= y for x, y in zip(head, head[1:]))
    cols = [c for c in df.columns if c != "created_dt"]
    assert not compare(rows_of_spark(df, cols), rows_of_duck(con, _enriched_without_stamp(con), cols))


def test_top_invoice_lines(spark, folder, con):
    df = invoices.top_invoice_lines(spark, folder)
    cols = [c for c in df.columns if c != "created_dt"]
    sql = _enriched_without_stamp(con, "ORDER BY total_amount DESC NULLS LAST, source_file, ID_client LIMIT 10")
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert got == want


def test_approx_distinct_customers(spark, folder, con):
    df = invoices.approx_distinct_customers_by_country(spark, folder)
    exact = dict(rows_of_duck(con, "SELECT Country, count(DISTINCT CustomerID) FROM invoice_lines GROUP BY 1"))
    lines = dict(rows_of_duck(con, "SELECT Country, count(*) FROM invoice_lines GROUP BY 1"))
    rows = df.collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r.Country]
        assert r.lines == lines[r.Country]
        assert abs(r.customers - e) <= (2 if e <= 100 else 0.05 * e)


def test_approx_quantiles(spark, folder, con):
    amounts = sorted(a for (a,) in rows_of_duck(
        con, "SELECT round(Quantity * UnitPrice, 2) FROM invoice_lines "
             "WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL"))
    n = len(amounts)
    for r in invoices.approx_invoice_amount_quantiles(spark, folder).collect():
        lo = amounts[max(0, math.floor((r.p - 0.01) * n) - 1)]
        hi = amounts[min(n - 1, math.ceil((r.p + 0.01) * n))]
        assert lo <= r.amount <= hi, (r.p, r.amount, lo, hi)


def test_approx_words(spark, folder, con):
    exact = dict(rows_of_duck(con, text.WORD_COUNT_SQL))
    total = sum(exact.values())
    got = {r.word: r.approx_count for r in text.approx_frequent_words(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, c in got.items():
        assert exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0005 * total
    row = text.approx_distinct_words(spark, folder).first()
    assert row.tokens == total
    assert abs(row.distinct_words - len(exact)) <= 0.05 * len(exact)


def test_capitalised_tokens(spark, folder):
    df = text.capitalised_tokens(spark, folder)
    lines = {(r.file_path, r.line_no): r.value for r in spark.read.parquet(f"{folder}/text_lines.parquet").collect()}
    for r in df.collect():
        line = lines[(r.file_path, r.line_no)]
        stripped = line.rstrip(" ")
        tokens = [] if (stripped == "" and line != "") else stripped.split(" ")
        want = [t if t == "" or len(t[0].upper()) != 1 else t[0].upper() + t[1:] for t in tokens]
        assert r.capitalised == want


def test_state_totals_equal_grouped_totals(spark, folder):
    rows = orders.state_sales(spark, folder)
    grouped = {r.state: r.s for r in orders.city_sales_totals(spark, folder)
               .groupBy("state").agg(F.sum("commandes_totales").alias("s")).collect()}
    per_state = {r.state: r.v for r in rows.groupBy("state").agg(
        F.countDistinct("ventes_par_departement").alias("k"),
        F.first("ventes_par_departement").alias("v")).collect()}
    assert set(per_state) == set(grouped)
    for s, v in per_state.items():
        assert math.isclose(v, grouped[s], rel_tol=1e-9)


def test_word_counts_sum_to_tokens(spark, folder, con):
    counts = text.word_count_by_file(spark, folder)
    total = counts.agg(F.sum("count")).first()[0]
    assert total == sum(c for (_, c) in rows_of_duck(con, text.WORD_COUNT_SQL))
