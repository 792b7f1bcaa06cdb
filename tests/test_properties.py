"""Generated inputs checked against plain-Python versions of the same rules."""

import os
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.functions import capitalise_first, control_trim, tokenize, valid_phone
from comptoir.operators.arrays import map_rows, sorted_value_list

ALPHABET = " \t\x00\x1f aAbBnz,.;'\"éÉßœ0123456789"


def python_tokens(line):
    stripped = line.rstrip(" ")
    if stripped == "" and line != "":
        return []
    return stripped.split(" ")


def python_trim(line):
    return line.strip("".join(chr(i) for i in range(0x21)))


def python_capitalise(token):
    if token == "" or len(token[0].upper()) != 1:
        return token
    return token[0].upper() + token[1:]


FAST = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=300))
def test_text_rules_match_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    out = df.select("v", tokenize("v").alias("t"), control_trim("v").alias("c"),
                    F.transform(tokenize("v"), capitalise_first).alias("cap"),
                    valid_phone("v").alias("p")).collect()
    for r in out:
        assert r.t == python_tokens(r.v)
        assert r.c == python_trim(r.v)
        assert r.cap == [python_capitalise(t) for t in python_tokens(r.v)]
        trimmed = python_trim(r.v)
        assert r.p == (len(trimmed) == 10 and trimmed[0] == "0" and all(ch in string.digits for ch in trimmed))


@FAST
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 9))), min_size=1, max_size=400))
def test_sorted_value_list_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.units for r in sorted_value_list(df, "k", "v", "units").collect()}
    want = {}
    for k, v in rows:
        want.setdefault(k, [])
        if v is not None:
            want[k].append(v)
    assert got == {k: sorted(v) for k, v in want.items()}


@FAST
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("ABC")), st.text(alphabet="xyz", max_size=3)),
                min_size=1, max_size=200))
def test_map_rows_match_python(spark, rows):
    data = [(g, i, name) for i, (g, name) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, id int, name string")
    got = sorted((r.g, r.entry_key, r.entry_value) for r in map_rows(df, "g", "id", "name", shards=4).collect())
    assert got == sorted((g, str(i), n) for g, i, n in data if g is not None)


@FAST
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["NY", "CA", "ny"]))),
                min_size=1, max_size=15),
       st.lists(st.tuples(st.integers(1, 8), st.sampled_from([7, 8, 9]), st.one_of(st.none(), st.integers(0, 5)),
                          st.one_of(st.none(), st.sampled_from([1.25, 0.5, 19.99, 3.0]))),
                min_size=1, max_size=40))
def test_header_rollup_matches_join_then_group(spark, header_rows, line_rows):
    from decimal import Decimal

    from comptoir.plans.orders import header_rollup, state_sales_rows
    from comptoir.schemas import ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA, PRODUCT_SCHEMA

    headers = spark.createDataFrame(
        [(oid, 1, oid % 3, None, None, state, None, None, 1.0, 1, 1) for oid, state in header_rows],
        ORDER_HEADER_SCHEMA)
    lines = spark.createDataFrame(
        [(i, oid, pid, None, None, None, units, price) for i, (oid, pid, units, price) in enumerate(line_rows)],
        ORDER_LINE_SCHEMA)
    products = spark.createDataFrame([(7, "a", "AA", "g1", "Y", 1), (8, "b", "BB", "g2", "N", 2)], PRODUCT_SCHEMA)

    want = {}
    for oid, state in header_rows:
        for _, (loid, pid, units, price) in enumerate(line_rows):
            if loid != oid or pid not in (7, 8):
                continue
            entry = want.setdefault(state, [None, 0])
            entry[1] += 1
            if units is not None and price is not None:
                amount = Decimal(str(round(units * price, 3)))
                entry[0] = amount if entry[0] is None else entry[0] + amount
    got = {r.state: (None if r.sales is None else Decimal(str(r.sales)), r.lines)
           for r in header_rollup(lines, headers, products, ["state"], lines_out="lines").collect()}
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    rows = state_sales_rows(lines, headers, products).collect()
    assert len(rows) == sum(v[1] for v in want.values())
    for r in rows:
        total = want[r.state][0]
        assert (r.ventes_par_departement is None) == (total is None)
        if total is not None:
            assert Decimal(str(r.ventes_par_departement)) == total
