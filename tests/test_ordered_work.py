"""Work that depends on order, with keys too large for one task.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from comptoir.operators.asof import latest_earlier
from comptoir.operators.running import totals_before
from comptoir.plans import articles, customers, events, sales_load
from comptoir.schemas import EVENT_SCHEMA, ORDER_HEADER_SCHEMA, ORDER_LINE_SCHEMA, PRODUCT_SCHEMA

START = dt.datetime(2024, 3, 1)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_running_totals_go_on_over_ranges(spark):
    pick = random.Random(1)
    rows = [(pick.choice(["hot", "hot", "hot", "other", None]), i, pick.randrange(100)) for i in range(2000)]
    sums, expected = {}, {}
    for key, place, size in rows:
        expected[place] = sums.get(key, 0)
        sums[key] = expected[place] + size
    frame = spark.createDataFrame(pick.sample(rows, len(rows)), "name string, place int, size int")
    result = totals_before(frame, ["name"], [F.col("place")], {"before": F.col("size")})
    assert {row["place"]: row["before"] for row in result.collect()} == expected
    assert result.columns == ["name", "place", "size", "before"]
    assert totals_before(frame.limit(0), ["name"], [F.col("place")], {"before": F.col("size")}).collect() == []


def test_latest_earlier_match_of_a_hot_key(spark):
    pick = random.Random(2)
    time = lambda: START + dt.timedelta(minutes=pick.randrange(8000))
    seekers = [(pick.choice([1, 1, 1, 2, None]), time(), i) for i in range(400)] + [(1, None, 400), (1, START, 401)]
    offers = [(pick.choice([1, 1, 2, None]), time()) for _ in range(300)] + [(1, None), (1, START), (1, START)]
    expected = {i: max((t for k, t in offers if k == key and t and at and t < at), default=None) if key else None for key, at, i in seekers}
    result = latest_earlier(spark.createDataFrame(seekers, "key int, at timestamp_ntz, row int"),
                            spark.createDataFrame(offers, "key int, at timestamp_ntz"), ["key"], "at", "found")
    assert {row["row"]: row["found"] for row in result.collect()} == expected


def event_rows(seed, users=6, count=900):
    pick = random.Random(seed)
    hours = [pick.randrange(24 * 9) for _ in range(60)]
    rows = [(pick.randrange(300), START + dt.timedelta(hours=pick.choice(hours), minutes=pick.choice([0, 15, 30, 45]), microseconds=pick.choice([0, 0, 1])),
             pick.choice([0, 0, 0, *range(users), None]), pick.choice(["signup", "view", "click", "purchase", "error", None]), 1.0, None) for _ in range(count)]
    return rows + rows[:50] + [(1, None, 1, "view", 1.0, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_equal_a_plain_loop(spark, seed):
    expected, open_ = [], {}
    for _, at, user, kind, *_ in sorted((row for row in set(event_rows(seed)) if row[1] and row[2] is not None), key=lambda row: row[1]):
        visit = open_.get(user)
        if visit is None or at - visit[2] >= dt.timedelta(minutes=30):
            visit = open_[user] = [user, at, at, 0, 0]
            expected.append(visit)
        visit[2:] = at, visit[3] + 1, visit[4] + (kind == "purchase")
    result = events.sessions(spark.createDataFrame(event_rows(seed), EVENT_SCHEMA)).collect()
    assert sorted(map(list, result)) == sorted(expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_funnel_equals_a_plain_search(spark, seed):
    reached = {}
    rows = sorted({(at, kind, user) for _, at, user, kind, *_ in event_rows(seed) if at and kind and user is not None})
    for start, kind, user in rows:
        if kind != "signup":
            continue
        at = start
        for step, name in enumerate(events.FUNNEL_STEPS, 1):
            if step > 1:  # the earliest next step leaves the most time for the others
                at = min((t for t, k, u in rows if u == user and k == name and at < t <= start + dt.timedelta(hours=24)), default=None)
            if at is None:
                break
            reached[user] = min(reached.get(user, (0, at)), (-step, at))
    result = events.funnel(spark.createDataFrame(event_rows(seed), EVENT_SCHEMA)).collect()
    assert {row[0]: (-row[1], row[2]) for row in result} == reached


def invoice(row, number, article, quantity, minute, customer=1.0, price=2.0):
    at = START + dt.timedelta(minutes=minute)
    return (str(row), number, article, None, quantity, at.date(), price, customer, "France", at, "a.csv")


def invoices(spark, rows):
    from comptoir.schemas import INVOICE_SCHEMA

    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def test_returns_find_the_latest_purchase(spark):
    day = 24 * 60
    rows = [invoice(0, 1, "A", 3, 0), invoice(1, 2, "A", 1, 60), invoice(2, 3, "A", -1, 60), invoice(3, 4, "A", -1, 3 * day), invoice(4, 5, "a", -1, day),
            invoice(5, 6, "A", -1, day, customer=None), invoice(6, 7, "A", -1, day, customer=2.0), invoice(7, 8, "A", 0, day)]
    found = {row["_c0"]: (row["purchase_timestamp"], row["days_since_purchase"]) for row in customers.match_returns(invoices(spark, rows)).collect()}
    assert found == {"2": (START, 0), "3": (START + dt.timedelta(minutes=60), 3), "4": (None, None), "5": (None, None), "6": (None, None)}


def test_customers_are_scored_against_all_others(spark):
    rows = [invoice(i, i, "A", i + 1, i * 1440, customer=float(i)) for i in range(10)] + [invoice(10, 99, "A", 1, 0, customer=3.0), invoice(11, 7, "A", 1, 0, customer=None)]
    scores = {int(row["CustomerID"]): row[5:] for row in customers.score_customers(invoices(spark, rows)).collect()}
    assert [scores[i][0] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [scores[i][1] for i in range(10)] == [1, 1, 1, 5, 1, 1, 1, 1, 1, 1]
    assert scores[3][2] == scores[4][2] == 2  # the same amount, and three of ten customers below


def test_pairs_are_made_of_frequent_articles(spark):
    rows = [invoice(i, i % 100, article, 1, 0) for i, article in enumerate(["A"] * 100 + ["B"] * 50)] + [invoice(500, 1, "C", 5, 0), invoice(501, 1, "C", 5, 0)]
    pairs = {tuple(row) for row in articles.frequent_pairs(invoices(spark, rows), "0.02").collect()}
    assert pairs == {("A", "B", 50, 100, 50, 1.0)}
    assert len(articles.frequent_pairs(invoices(spark, rows), "0.01").collect()) == 3


def test_loading_sales_again_changes_nothing(spark, tmp_out):
    lines = [(1, 10, 7, None, None, 1.5, 2, 3.0), (1, 10, 7, None, None, 1.5, 2, 3.0), (2, 11, 7, None, None, 1.0, 1, 1.0), (3, 12, 7, None, None, 1.0, 1, 1.0), (4, 10, 8, None, None, 1.0, None, 1.0)]
    header = lambda order, city: (order, 5, 6, START, city, "NY", "1", "VI", 1.0, 1, 1)
    headers = [header(10, None), header(10, None), header(12, "a"), header(12, "b")]
    products = spark.createDataFrame([(7, "x", "g", "Games", "Y", 1)], PRODUCT_SCHEMA)
    sales, quarantine = f"{tmp_out}/sales", f"{tmp_out}/quarantine"

    def load(name, headers):
        resolved = sales_load.resolve_lines(spark.createDataFrame(lines, ORDER_LINE_SCHEMA), spark.createDataFrame(headers, ORDER_HEADER_SCHEMA), products)
        sales_load.load_sales(spark, resolved, sales, quarantine, name)
        return (sorted(row[0] for row in spark.read.parquet(sales).collect()), spark.read.parquet(quarantine).count(),
                {row["orderlineid"]: row["status"] for row in sales_load.waiting_lines(spark, sales, quarantine).collect()})

    waiting = {2: "no_header", 3: "conflicting_headers", 4: "unknown_product"}
    assert load("1", headers) == ([1], 3, waiting)
    assert load("1", headers) == load("2", headers) == ([1], 3, waiting)
    # The missing header arrives, the next load takes the line in.
    assert load("3", headers + [header(11, "c")]) == ([1, 2], 3, {3: "conflicting_headers", 4: "unknown_product"})
    row = spark.read.parquet(sales).where("orderlineid = 1").first()
    assert (row["amount"], row["customerid"], row["city"], row["PRODUCTGROUPNAME"]) == (6.0, 5, None, "Games")
