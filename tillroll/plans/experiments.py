"""Experiments (A/B tests) and storefront funnels.

Funnel events can be re-sent as identical rows; they are collapsed on event_id
first. Per-session orderings use `keyed_scan` over one row per
(session, instant), so a single enormous session is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import AS_OF, conform, lit_date, pct
from tillroll.operators.ordering import keyed_scan
from tillroll.sources.tables import RetailTables

# Funnel steps in order; other event types (search, error) are not steps.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout_start", "payment_info", "purchase")


def step_number(event_type: str = "event_type"):
    """1-based funnel step of an event type, null for non-step events (exact match)."""
    expr = None
    for i, name in enumerate(FUNNEL_STEPS, start=1):
        cond = F.col(event_type) == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def distinct_events(t: RetailTables) -> DataFrame:
    return t.funnel_events.dropDuplicates(["event_id"])


AB_SUMMARY_COLUMNS = (
    "test_name string, variant string, users long, conversions long, conversion_pct double, "
    "total_revenue decimal(22,2), avg_revenue double, avg_revenue_converted double"
)


def ab_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and variant: exposures, conversions, rate and revenue figures."""
    t = RetailTables(spark, root)
    conv = F.coalesce(F.col("converted"), F.lit(False))
    rev = F.col("revenue").cast("double")
    out = (
        t.ab_test_results.groupBy("test_name", "variant")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(conv).alias("conversions"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(22,2)")).alias("total_revenue"),
            F.round(F.avg(rev), 2).alias("avg_revenue"),
            F.round(F.avg(F.when(conv, rev)), 2).alias("avg_revenue_converted"),
        )
        .withColumn("conversion_pct", pct(F.col("conversions"), F.col("users"), 2))
    )
    return conform(out, AB_SUMMARY_COLUMNS)


AB_SUMMARY_SQL = """
SELECT test_name, variant, count(*) AS users, count(*) FILTER (WHERE converted) AS conversions,
       round(100.0 * count(*) FILTER (WHERE converted) / count(*), 2) AS conversion_pct,
       coalesce(sum(revenue), 0) AS total_revenue, round(avg(revenue::DOUBLE), 2) AS avg_revenue,
       round(avg(revenue::DOUBLE) FILTER (WHERE converted), 2) AS avg_revenue_converted
FROM ab_test_results GROUP BY 1, 2
"""

AB_SIGNIFICANCE_COLUMNS = (
    "test_name string, control_pct double, treatment_pct double, lift_pp double, z double, significance string"
)


def ab_significance(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion z test of treatment against control conversion per experiment."""
    t = RetailTables(spark, root)
    conv = F.coalesce(F.col("converted"), F.lit(False))
    per = t.ab_test_results.groupBy("test_name").agg(
        F.count_if(F.col("variant") == "control").alias("n_c"),
        F.count_if((F.col("variant") == "control") & conv).alias("x_c"),
        F.count_if(F.col("variant") == "treatment").alias("n_t"),
        F.count_if((F.col("variant") == "treatment") & conv).alias("x_t"),
    ).filter((F.col("n_c") > 0) & (F.col("n_t") > 0))
    pc = F.col("x_c") / F.col("n_c").cast("double")
    pt = F.col("x_t") / F.col("n_t").cast("double")
    se = F.sqrt(pc * (1 - pc) / F.col("n_c") + pt * (1 - pt) / F.col("n_t"))
    raw_z = F.when(se != 0, (pt - pc) / se)
    out = per.select(
        "test_name",
        F.round(pc * 100, 2).alias("control_pct"),
        F.round(pt * 100, 2).alias("treatment_pct"),
        F.round((pt - pc) * 100, 2).alias("lift_pp"),
        F.round(raw_z, 3).alias("z"),
        F.when(F.abs(raw_z) > 1.96, "Significant (95%)").otherwise("Not Significant").alias("significance"),
    )
    return conform(out, AB_SIGNIFICANCE_COLUMNS)


AB_SIGNIFICANCE_SQL = """
WITH a AS (SELECT test_name, count(*) FILTER (WHERE variant = 'control') AS n_c,
                  count(*) FILTER (WHERE variant = 'control' AND converted) AS x_c,
                  count(*) FILTER (WHERE variant = 'treatment') AS n_t,
                  count(*) FILTER (WHERE variant = 'treatment' AND converted) AS x_t FROM ab_test_results GROUP BY 1),
b AS (SELECT test_name, x_c::DOUBLE / n_c AS pc, x_t::DOUBLE / n_t AS pt, n_c, n_t FROM a WHERE n_c > 0 AND n_t > 0),
c AS (SELECT *, sqrt(pc * (1 - pc) / n_c + pt * (1 - pt) / n_t) AS se FROM b)
SELECT test_name, round(100 * pc, 2), round(100 * pt, 2), round(100 * (pt - pc), 2),
       CASE WHEN se <> 0 THEN round((pt - pc) / se, 3) END,
       CASE WHEN se <> 0 AND abs((pt - pc) / se) > 1.96 THEN 'Significant (95%)' ELSE 'Not Significant' END
FROM c
"""

FUNNEL_CONVERSION_COLUMNS = (
    "step string, step_order int, sessions long, from_top_pct double, prev_sessions long, step_pct double"
)


def funnel_conversion(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Sessions reaching each funnel step in the window, against the first and the previous step."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    ev = distinct_events(t).filter(
        (F.col("created_at") >= F.date_sub(end, days).cast("timestamp_ntz")) & (F.col("created_at") < end.cast("timestamp_ntz"))
    )
    per = (
        ev.withColumn("step_order", step_number())
        .filter(F.col("step_order").isNotNull())
        .groupBy("step_order")
        .agg(F.countDistinct("session_id").alias("sessions"))
        .filter(F.col("sessions") > 0)
    )
    names = F.array(*[F.lit(s) for s in FUNNEL_STEPS])
    # At most six rows: one per funnel step.
    w = Window.orderBy("step_order")
    out = (
        per.withColumn("step", F.element_at(names, F.col("step_order")))
        .withColumn("top", F.first("sessions").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("from_top_pct", pct(F.col("sessions"), F.col("top"), 2))
        .withColumn("prev_sessions", F.lag("sessions").over(w))
        .withColumn("step_pct", pct(F.col("sessions"), F.col("prev_sessions"), 2))
    )
    return conform(out, FUNNEL_CONVERSION_COLUMNS)


FUNNEL_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT * FROM funnel_events WHERE created_at >= TIMESTAMP '2024-12-02' AND created_at < TIMESTAMP '2025-01-01'),
s AS (SELECT CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3
             WHEN 'checkout_start' THEN 4 WHEN 'payment_info' THEN 5 WHEN 'purchase' THEN 6 END AS step_order, session_id FROM e),
a AS (SELECT step_order, count(DISTINCT session_id) AS sessions FROM s WHERE step_order IS NOT NULL GROUP BY 1 HAVING count(DISTINCT session_id) > 0),
b AS (SELECT *, first_value(sessions) OVER (ORDER BY step_order) AS top, lag(sessions) OVER (ORDER BY step_order) AS prev FROM a)
SELECT ['page_view','product_view','add_to_cart','checkout_start','payment_info','purchase'][step_order] AS step, step_order, sessions,
       round(100.0 * sessions / top, 2), prev, round(100.0 * sessions / prev, 2) FROM b
"""

FUNNEL_DROPOFF_COLUMNS = "step string, dropoffs long, continued long, dropoff_pct double"


def funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """Per step: events with nothing later in their session against later next-step or non-step events.

    Events are folded into one row per (session, instant) with counts by type. A scan of
    each session from its latest instant back gives the counts strictly later than each
    instant, which with the instant's own counts are all that both figures need.
    """
    t = RetailTables(spark, root)
    ev = distinct_events(t).withColumn("_step", step_number())
    steps = range(1, len(FUNNEL_STEPS) + 1)
    inst = ev.groupBy("session_id", "created_at").agg(
        F.count_if(F.col("_step").isNull()).alias("c_other"), *[F.count_if(F.col("_step") == i).alias(f"c{i}") for i in steps]
    )
    sums = ["c_other"] + [f"c{i}" for i in steps[1:]]
    # Events without a time come last in this order, so they are later than no event.
    scanned = keyed_scan(inst, ["session_id"], [F.col("created_at").desc()], sums=sums, size_col=None)
    later = {c: F.col(f"_run_{c}") - F.col(c) for c in sums}
    # An event without a session (or time) has no later events in "its session".
    followed = F.col("session_id").isNotNull() & F.col("created_at").isNotNull() & (F.col("_pos") > 1)
    per_step = scanned.agg(
        *[F.sum(F.when(followed, 0).otherwise(F.col(f"c{i}"))).alias(f"drop{i}") for i in steps],
        *[
            F.sum(F.when(followed, F.col(f"c{i}") * (later["c_other"] + later.get(f"c{i + 1}", F.lit(0)))).otherwise(0)).alias(f"cont{i}")
            for i in steps
        ],
    )
    rows = [
        F.struct(F.lit(name).alias("step"), F.col(f"drop{i}").alias("dropoffs"), F.col(f"cont{i}").alias("continued"))
        for i, name in enumerate(FUNNEL_STEPS, start=1)
    ]
    out = (
        per_step.select(F.inline(F.array(*rows)))
        .filter(F.col("dropoffs") + F.col("continued") > 0)
        .withColumn("dropoff_pct", pct(F.col("dropoffs"), F.col("dropoffs") + F.col("continued"), 2))
    )
    return conform(out, FUNNEL_DROPOFF_COLUMNS)


FUNNEL_DROPOFF_SQL = """
WITH e AS (SELECT DISTINCT * FROM funnel_events),
s AS (SELECT *, CASE event_type WHEN 'page_view' THEN 1 WHEN 'product_view' THEN 2 WHEN 'add_to_cart' THEN 3
             WHEN 'checkout_start' THEN 4 WHEN 'payment_info' THEN 5 WHEN 'purchase' THEN 6 END AS st FROM e),
p AS (SELECT a.event_id, a.st,
             (SELECT count(*) FROM s b WHERE b.session_id = a.session_id AND b.created_at > a.created_at) AS later,
             (SELECT count(*) FROM s b WHERE b.session_id = a.session_id AND b.created_at > a.created_at
                AND (b.st IS NULL OR b.st = a.st + 1)) AS cont
      FROM s a WHERE a.st IS NOT NULL),
g AS (SELECT st, count(*) FILTER (WHERE later = 0) AS dropoffs, sum(CASE WHEN later > 0 THEN cont ELSE 0 END) AS continued FROM p GROUP BY 1)
SELECT ['page_view','product_view','add_to_cart','checkout_start','payment_info','purchase'][st], dropoffs, continued,
       round(100.0 * dropoffs / (dropoffs + continued), 2) FROM g WHERE dropoffs + continued > 0
"""

FUNNEL_TIME_TO_CONVERT_COLUMNS = "sessions long, avg_minutes double, min_minutes long, max_minutes long"


def funnel_time_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Whole minutes from each converting session's first event to its last purchase."""
    t = RetailTables(spark, root)
    per = (
        distinct_events(t)
        .filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max(F.when(F.col("event_type") == "purchase", F.col("created_at"))).alias("purchase_at"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .filter(F.col("purchases") > 0)
        .withColumn("minutes", F.timestamp_diff("MINUTE", F.col("first_at"), F.col("purchase_at")))
    )
    out = per.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.round(F.avg("minutes"), 2).alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    return conform(out, FUNNEL_TIME_TO_CONVERT_COLUMNS)


FUNNEL_TIME_TO_CONVERT_SQL = """
WITH e AS (SELECT DISTINCT * FROM funnel_events),
p AS (SELECT session_id, min(created_at) AS f, max(created_at) FILTER (WHERE event_type = 'purchase') AS l
      FROM e WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE event_type = 'purchase') > 0),
m AS (SELECT session_id, floor(epoch(l - f) / 60)::BIGINT AS minutes FROM p)
SELECT count(*), round(avg(minutes), 2), min(minutes), max(minutes) FROM m
"""
