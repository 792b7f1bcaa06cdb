"""The command-line runner."""

import os

from comptoir.run import available_reports, main


def test_reports_are_discovered():
    reports = available_reports()
    for name in ("orders.city_sales_totals", "invoices.invoice_enrichment", "text.word_count_export",
                 "addresses.address_department_export", "products.map_entry_rows"):
        assert name in reports
    assert "orders.load_orders" not in reports


def test_run_writes_a_report(spark, tmp_out):
    from tests.helpers import sf_folder

    out = os.path.join(tmp_out, "city")
    main(["orders.city_sales_totals", sf_folder("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0


def test_run_keeps_an_existing_output_unless_asked(spark, tmp_out):
    import pytest

    from tests.helpers import sf_folder

    out = os.path.join(tmp_out, "mix")
    main(["orders.payment_type_mix", sf_folder("sf0.001"), out])
    with pytest.raises(Exception):
        main(["orders.payment_type_mix", sf_folder("sf0.001"), out])
    main(["orders.payment_type_mix", sf_folder("sf0.001"), out, "--replace", "--format", "csv"])
    assert spark.read.option("header", "true").csv(out).count() > 0
