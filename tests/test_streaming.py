"""Streaming jobs over files written here, stopped and restarted between arrivals."""

import datetime as dt
import os

from comptoir.schemas import INVOICE_SCHEMA, ORDER_HEADER_SCHEMA, TEXT_LINE_SCHEMA
from comptoir.sinks.files import csv_write_options
from comptoir.streaming import jobs
from comptoir.streaming.files import run_available


def test_word_counts_resume_without_recounting(spark, tmp_out):
    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))
    first = spark.createDataFrame([("a.txt", 1, " a  b  "), ("a.txt", 2, "")], TEXT_LINE_SCHEMA)
    second = spark.createDataFrame([("b.txt", 1, "a a\tb"), ("b.txt", 2, "   ")], TEXT_LINE_SCHEMA)
    first.write.mode("append").parquet(src)
    run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet"))
    # A restart with nothing new changes nothing.
    run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet"))
    assert {r.word: r["count"] for r in jobs.read_word_counts(spark, log).collect()} == {"": 3, "a": 1, "b": 1}
    second.write.mode("append").parquet(src)
    run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet"))
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, log).collect()}
    assert got == {"": 3, "a": 2, "b": 1, "a\tb": 1}


def test_window_counts_accept_late_rows(spark, tmp_out):
    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))

    def header(oid, t):
        return (oid, 1, None, t, None, None, None, None, None, None, None)

    t = dt.datetime(2020, 1, 1, 0, 0, 7)
    spark.createDataFrame([header(1, t), header(2, t + dt.timedelta(hours=5))], ORDER_HEADER_SCHEMA) \
        .write.mode("append").parquet(src)
    run_available(jobs.start_window_counts(spark, src, log, ck))
    late = [header(3, dt.datetime(2020, 1, 1, 0, 0, 5)), header(4, dt.datetime(2020, 1, 1, 0, 0, 10)),
            header(5, None)]
    spark.createDataFrame(late, ORDER_HEADER_SCHEMA).write.mode("append").parquet(src)
    run_available(jobs.start_window_counts(spark, src, log, ck))
    got = {r.window_start: (r.window_end, r.orders) for r in jobs.read_window_counts(spark, log).collect()}
    assert got[dt.datetime(2020, 1, 1, 0, 0, 5)] == (dt.datetime(2020, 1, 1, 0, 0, 10), 2)
    assert got[dt.datetime(2020, 1, 1, 0, 0, 10)][1] == 1
    assert len(got) == 3


def test_invoice_ingest_restart_writes_each_file_once(spark, tmp_out):
    landing, table, ck = (os.path.join(tmp_out, d) for d in ("landing", "table", "ck"))

    def rows(day, n):
        return [(str(i), 1000 + i, "C", "d ", 1, day, 1.25, None, "France", None,
                 f"factures/{day.isoformat()}.csv") for i in range(n)]

    def land(day, n):
        (spark.createDataFrame(rows(day, n), INVOICE_SCHEMA).write.mode("append")
         .options(**csv_write_options(",")).partitionBy("source_file").csv(landing))

    land(dt.date(2011, 1, 2), 3)
    run_available(jobs.start_invoice_ingest(spark, landing, table, ck))
    land(dt.date(2011, 1, 1), 2)  # an earlier day arriving later
    run_available(jobs.start_invoice_ingest(spark, landing, table, ck))
    run_available(jobs.start_invoice_ingest(spark, landing, table, ck))
    back = jobs.read_ingested_invoices(spark, table)
    assert back.count() == 5
    assert {r.source_file for r in back.collect()} == {"factures/2011-01-01.csv", "factures/2011-01-02.csv"}


def test_word_counts_over_arriving_text_files(spark, tmp_out):
    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))
    os.makedirs(os.path.join(src, "file_path=a.txt"))
    with open(os.path.join(src, "file_path=a.txt", "part-0.txt"), "w") as f:
        f.write("le chat\r\n\n")
    run_available(jobs.start_word_counts(spark, src, log, ck))
    os.makedirs(os.path.join(src, "file_path=b.txt"))
    with open(os.path.join(src, "file_path=b.txt", "part-0.txt"), "w") as f:
        f.write("  le\n   \n")
    run_available(jobs.start_word_counts(spark, src, log, ck))
    got = {r.word: r["count"] for r in jobs.read_word_counts(spark, log).collect()}
    assert got == {"le": 2, "chat\r": 1, "": 3}


def test_daily_revenue_counts_late_lines(spark, tmp_out):
    landing, log, ck = (os.path.join(tmp_out, d) for d in ("landing", "log", "ck"))

    def land(rows):
        (spark.createDataFrame(rows, INVOICE_SCHEMA).write.mode("append")
         .options(**csv_write_options(",")).partitionBy("source_file").csv(landing))

    d1, d2 = dt.date(2011, 1, 1), dt.date(2011, 1, 2)
    land([("0", 10, "A", "x", 2, d1, 1.25, None, "France", None, "f/2011-01-01.csv"),
          ("1", 10, "A", "x", 1, d1, None, None, "France", None, "f/2011-01-01.csv")])
    run_available(jobs.start_daily_revenue(spark, landing, log, ck))
    # The next day's file carries a late line of the first day.
    land([("0", 11, "B", "y", -1, d1, 3.0, None, "USA", None, "f/2011-01-02.csv"),
          ("1", None, "C", "z", 4, d2, 0.5, None, "USA", None, "f/2011-01-02.csv")])
    run_available(jobs.start_daily_revenue(spark, landing, log, ck))
    got = {r.InvoiceDate: (r.lines, r.invoices, r.revenue) for r in jobs.read_daily_revenue(spark, log).collect()}
    assert got == {d1: (3, 2, -0.5), d2: (1, 0, 2.0)}


def test_address_export_appends_each_batch_once(spark, tmp_out):
    from comptoir.schemas import ADDRESS_SCHEMA

    src, out, ck = (os.path.join(tmp_out, d) for d in ("in", "out", "ck"))
    # Made-up addresses for the test.
    first = [("A1", "1", "Rue ", "01000", "Bourg", "OSM", "46.2", "5.2"),
             ("A2", "2", "Rue", None, "Nulle", "CAD", None, None)]
    second = [("A3", "3 bis", "Allée; \"x\"", "97400", "Saint-Denis", "0+O", "", "1,5"),
              ("A4", "4", "Rue", "01500", "Ambérieu", "O+O", "1", "2")]
    spark.createDataFrame(first, ADDRESS_SCHEMA).write.mode("append").parquet(src)
    run_available(jobs.start_address_export(spark, src, out, ck))
    spark.createDataFrame(second, ADDRESS_SCHEMA).write.mode("append").parquet(src)
    run_available(jobs.start_address_export(spark, src, out, ck))
    run_available(jobs.start_address_export(spark, src, out, ck))
    got = {r.id_bano: r for r in jobs.read_address_export(spark, out).collect()}
    assert sorted(got) == ["A1", "A3", "A4"]
    assert got["A3"].code_departement == "97" and got["A3"].libelle_source == "OpenData enrichi par OSM"
    assert got["A3"].nom_voie == 'Allée; "x"' and got["A3"].latitude == ""
    assert got["A1"].nom_voie == "Rue " and got["A4"].libelle_source is None
    assert sorted(n for n in os.listdir(out) if n.startswith("dept=")) == ["dept=01", "dept=97"]


def test_state_sales_with_prepared_headers(spark, tmp_out):
    from pyspark.sql import functions as F

    from comptoir.schemas import ORDER_LINE_SCHEMA, PRODUCT_SCHEMA

    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))

    def header(oid, state):
        return (oid, 1, None, None, None, state, None, None, 10.0, 1, 1)

    headers = spark.createDataFrame([header(1, "NY"), header(1, "NY"), header(2, None), header(3, "CA")],
                                    ORDER_HEADER_SCHEMA)
    products = spark.createDataFrame([(7, "p", "AA", "g", "Y", 1)], PRODUCT_SCHEMA)
    prepared = jobs.prepare_static_headers(spark, headers, partitions=4)

    def line(lid, oid, pid, units, price):
        return (lid, oid, pid, None, None, None, units, price)

    spark.createDataFrame([line(1, 1, 7, 2, 1.25), line(2, 2, 7, None, 3.0)], ORDER_LINE_SCHEMA) \
        .write.mode("append").parquet(src)
    run_available(jobs.start_state_sales(spark, src, prepared, products, log, ck))
    spark.createDataFrame([line(3, 3, 7, 1, 0.5), line(4, 1, 8, 9, 9.0), line(5, 9, 7, 1, 1.0)],
                          ORDER_LINE_SCHEMA).write.mode("append").parquet(src)
    run_available(jobs.start_state_sales(spark, src, prepared, products, log, ck))
    prepared.unpersist()
    got = {r.state: r.ventes_par_departement for r in jobs.read_state_sales(spark, log).collect()}
    # Order 1 has two header rows, so its line counts twice; unknown products and orders drop out.
    assert got == {"NY": 5.0, None: None, "CA": 0.5}


def test_compaction_keeps_totals_and_later_batches(spark, tmp_out):
    from comptoir.streaming.running_totals import compact_partials, current_partials, latest_snapshot

    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))

    def arrive(lines):
        spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], TEXT_LINE_SCHEMA) \
            .write.mode("append").parquet(src)
        run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet"))

    def counts():
        return {r.word: r["count"] for r in jobs.read_word_counts(spark, log).collect()}

    arrive(["a b", "a"])
    arrive(["b c"])
    before = counts()
    through = compact_partials(spark, log, ["word"], ["count"])
    assert latest_snapshot(spark, log) == through and counts() == before
    assert compact_partials(spark, log, ["word"], ["count"]) == through and counts() == before
    arrive(["a", ""])
    assert counts() == {"a": 3, "b": 2, "c": 1, "": 1}
    compact_partials(spark, log, ["word"], ["count"])
    assert counts() == {"a": 3, "b": 2, "c": 1, "": 1}
    assert current_partials(spark, log, jobs.WORD_PARTIALS).count() == 4


def test_lost_commit_and_running_batch_do_not_change_totals(spark, tmp_out):
    from comptoir.streaming.running_totals import compact_partials

    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))
    lines = spark.createDataFrame([("f", i, "a b") for i in range(40)], TEXT_LINE_SCHEMA)
    lines.repartition(4).write.parquet(src)

    def count_on():
        # A limit of one byte makes each file a batch of its own.
        run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet", max_bytes_per_trigger=1))

    def counts():
        return {r.word: r["count"] for r in jobs.read_word_counts(spark, log).collect()}

    count_on()
    last = max(int(name) for name in os.listdir(f"{ck}/commits") if name.isdigit())
    assert last == 3 and counts() == {"a": 40, "b": 40}
    # As if the stream had stopped after it wrote the last batch, before it committed it.
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    assert compact_partials(spark, log, ["word"], ["count"], checkpoint=ck) == last - 1
    assert counts() == {"a": 40, "b": 40}
    count_on()
    assert counts() == {"a": 40, "b": 40}


def test_no_arrivals_give_empty_totals(spark, tmp_out):
    from comptoir.plans.invoices import invoice_calendar_from_files, invoice_file_union_counts
    from comptoir.streaming.running_totals import compact_partials

    src, log, ck = (os.path.join(tmp_out, d) for d in ("in", "log", "ck"))
    spark.createDataFrame([], TEXT_LINE_SCHEMA).write.parquet(src)
    run_available(jobs.start_word_counts(spark, src, log, ck, fmt="parquet"))
    assert compact_partials(spark, log, ["word"], ["count"], checkpoint=ck) is None
    for read in (jobs.read_word_counts, jobs.read_window_counts, jobs.read_state_sales, jobs.read_daily_revenue):
        assert read(spark, log).count() == read(spark, f"{log}-missing").count() == 0
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    assert invoice_calendar_from_files(spark, landing).count() == invoice_file_union_counts(spark, landing).count() == 0


def test_lines_and_headers_match_in_any_order_over_a_restart(spark, tmp_out):
    from comptoir.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA
    from comptoir.streaming.matching import read_order_matching, start_order_matching

    lines, headers, matches, checkpoint = (os.path.join(tmp_out, d) for d in ("lines", "headers", "matches", "checkpoint"))

    def arrive(line_rows, header_rows):
        line = lambda number, order: (number, order, 7, None, None, 1.0, 2, 3.0)
        header = lambda order, date: (order, 5, 6, date, "x", "NY", "1", "VI", 1.0, 1, 1)
        spark.createDataFrame([line(*row) for row in line_rows], ORDER_LINE_SCHEMA).write.mode("append").parquet(lines)
        spark.createDataFrame([header(*row) for row in header_rows], ORDER_HEADER_SCHEMA).write.mode("append").parquet(headers)
        run_available(start_order_matching(spark, lines, headers, matches, checkpoint))
        rows = read_order_matching(spark, lines, headers, matches).collect()
        return sorted((row["status"], row["orderid"], row["orderlineid"] or 0, row["customerid"] or 0) for row in rows)

    late = dt.datetime(1999, 1, 1)
    assert arrive([(1, 10), (2, 11)], [(10, dt.datetime(2024, 1, 1)), (12, None)]) == [
        ("header_only", 12, 0, 5), ("line_only", 11, 2, 0), ("matched", 10, 1, 5)]
    # The late header and the late line find partners that came before the restart; repeated rows multiply.
    assert arrive([(3, 12), (4, 13), (1, 10)], [(11, late)]) == [
        ("line_only", 13, 4, 0), ("matched", 10, 1, 5), ("matched", 10, 1, 5), ("matched", 11, 2, 5), ("matched", 12, 3, 5)]
    assert len(arrive([], [])) == 5
