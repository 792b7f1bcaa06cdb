"""Visits and purchase funnels of users, from a table of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import clock_micros
from comptoir.operators.dedup import drop_copies
from comptoir.tables import read_table

MINUTE = 60_000_000
#: Steps from sign-up to purchase, in order.
FUNNEL_STEPS = ("signup", "view", "click", "purchase")


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: series of events with less than ``gap_minutes`` between neighbours.

    Events in the same slot of ``gap_minutes`` always belong together, so they
    are summed up per slot before the shuffle; only slots are put in order.  A
    user has at most one row for each slot of the history, however many events.
    Repeated rows count once; events without a user or time are left out.
    """
    gap = gap_minutes * MINUTE
    known = drop_copies(events.where("user_id IS NOT NULL AND ts IS NOT NULL")).withColumn("at", clock_micros("ts"))
    slots = known.groupBy("user_id", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.count("*").alias("events"), F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first_at") - F.lag("last_at").over(in_order)
    visits = slots.withColumn("new", (pause >= gap).cast("int")).withColumn("visit", F.sum(F.coalesce("new", F.lit(0))).over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits separated by half an hour without events."""
    return sessions(read_table(spark, folder, "events"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS new FROM e
), v AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, within_hours: int = 24) -> DataFrame:
    """How many of ``steps`` each user took in order, and when the longest series ended first.

    A series starts with the first step, and each later event is strictly
    later and at most ``within_hours`` after that start.  Of all series that
    reach a step, the one that started last can go on for longest, so one time
    per step says all about a user so far.  A series spans at most two
    neighbouring periods of ``within_hours``; every period is handled with the
    one after it, which splits a user's history over many tasks.  Returns the
    users with at least one first step.
    """
    limit = within_hours * 60 * MINUTE
    known = events.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    known = known.select("user_id", "event_type", "ts").distinct().withColumn("at", clock_micros("ts"))
    own = F.floor(F.col("at") / limit)
    spans = known.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("period"))
    earlier = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # start_k: when the latest series that reaches step k with this event began.
    reached = spans.withColumn("start_1", F.when((F.col("event_type") == steps[0]) & (F.col("own") == F.col("period")), F.col("at")))
    for k, step in enumerate(steps[1:], 2):
        start = F.max(f"start_{k - 1}").over(earlier)
        reached = reached.withColumn("start", start).withColumn(
            f"start_{k}", F.when((F.col("event_type") == step) & (F.col("at") - F.col("start") <= limit), F.col("start")))
    first = [F.min(F.when(F.col(f"start_{k}").isNotNull(), F.col("ts"))).alias(f"first_{k}") for k in range(1, len(steps) + 1)]
    users = reached.groupBy("user_id").agg(*first).where("first_1 IS NOT NULL")
    last_first = list(range(len(steps), 0, -1))
    return users.select("user_id", F.coalesce(*(F.when(F.col(f"first_{k}").isNotNull(), k) for k in last_first)).alias("steps_reached"),
                        F.coalesce(*(f"first_{k}" for k in last_first)).alias("reached_at"))


def user_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user gets from sign-up to purchase within a day."""
    return funnel(read_table(spark, folder, "events"))


USER_PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r1 AS (SELECT user_id, ts AS s, ts AS t FROM e WHERE event_type = 'signup'),
r2 AS (SELECT DISTINCT e.user_id, s, ts AS t FROM r1 r JOIN e ON e.user_id = r.user_id AND ts > t AND ts <= s + INTERVAL 24 HOUR WHERE event_type = 'view'),
r3 AS (SELECT DISTINCT e.user_id, s, ts AS t FROM r2 r JOIN e ON e.user_id = r.user_id AND ts > t AND ts <= s + INTERVAL 24 HOUR WHERE event_type = 'click'),
r4 AS (SELECT DISTINCT e.user_id, s, ts AS t FROM r3 r JOIN e ON e.user_id = r.user_id AND ts > t AND ts <= s + INTERVAL 24 HOUR WHERE event_type = 'purchase'),
a AS (SELECT user_id, 1 AS n, t FROM r1 UNION ALL SELECT user_id, 2, t FROM r2 UNION ALL SELECT user_id, 3, t FROM r3 UNION ALL SELECT user_id, 4, t FROM r4)
SELECT user_id, max(n) AS steps_reached, arg_min(t, struct_pack(a := -n, b := t)) AS reached_at FROM a GROUP BY user_id
"""
