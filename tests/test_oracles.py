"""Every job with a reference statement gives the same rows as DuckDB at sf0.01."""

import os

import pytest

from comptoir.plans import customers, invoices, orders, text
from tests.helpers import compare, data_root, duck, rows_of_duck, rows_of_spark, sf_folder


def _folders():
    # The small copy with NULLs, repeated rows and repeated keys, when present.
    odd = os.path.join(data_root(), "odd")
    return ["sf0.01"] + (["odd"] if os.path.isdir(odd) else [])


@pytest.fixture(scope="module")
def folder():
    return sf_folder("sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


_CONNECTIONS = {}


def _con(name):
    if name not in _CONNECTIONS:
        _CONNECTIONS[name] = duck(sf_folder(name))
    return _CONNECTIONS[name]


def test_enriched_invoices_match_reference_sql(spark, folder, con):
    df = invoices.invoice_enrichment(spark, folder)
    cols = [c for c in df.columns if c != "created_dt"]
    problems = compare(rows_of_spark(df, cols), rows_of_duck(con, invoices.ENRICHED_INVOICES_SQL, cols))
    assert not problems, "\n".join(problems)
