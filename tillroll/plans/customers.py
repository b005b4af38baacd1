"""Customer analytics: lifetime value, RFM, churn, cohorts, order sequences.

Per-customer figures come from one partial-plus-final aggregate of the sales,
so the shared walk-in account is combined map-side. Orderings across all
customers or all sales (quintiles, running totals, percent ranks) and
per-customer sequences use `keyed_scan`, which splits hot keys and never
gathers a whole table or a whole customer into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import (
    AS_OF,
    conform,
    days_between,
    lit_date,
    month_index,
    pct,
    year_month,
)
from tillroll.operators.ordering import keyed_scan, next_row, ntile_of, previous_row
from tillroll.operators.sales import completed_sales, lines_with_sales, tier_for_spend
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables


def _per_customer(sales: DataFrame, as_of: str) -> DataFrame:
    """orders, spend, mean order, first and last sale, days since last sale, per customer."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    ).withColumn("days_since", days_between(lit_date(as_of), "last_sale"))



def _zero():
    return F.lit(0).cast("decimal(22,2)")


CUSTOMER_ANALYTICS_COLUMNS = (
    "customer_id long, tier_name string, orders long, lifetime_value decimal(22,2), avg_order double, "
    "first_purchase timestamp_ntz, last_purchase timestamp_ntz, days_since_last int, days_as_customer int, "
    "engagement string"
)


def customer_analytics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per active customer: completed orders, lifetime value, purchase span, tenure and engagement."""
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), as_of)
    out = (
        t.customers.filter(F.col("is_active"))
        .select("customer_id", "tier_id", "registration_date")
        .join(t.customer_tiers.select("tier_id", "tier_name"), "tier_id", "left")
        .join(agg, "customer_id", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)))
        .withColumn("lifetime_value", F.coalesce("spend", _zero()))
        .withColumn("avg_order", F.coalesce("avg_order", F.lit(0.0)))
        .withColumn("first_purchase", F.col("first_sale"))
        .withColumn("last_purchase", F.col("last_sale"))
        .withColumn("days_since_last", F.col("days_since"))
        .withColumn("days_as_customer", days_between(lit_date(as_of), "registration_date"))
        .withColumn(
            "engagement",
            F.when(F.col("last_sale").isNull(), "Never Purchased")
            .when(F.col("days_since") <= 30, "Active")
            .when(F.col("days_since") <= 60, "At Risk")
            .when(F.col("days_since") <= 90, "Dormant")
            .otherwise("Churned"),
        )
    )
    return conform(out, CUSTOMER_ANALYTICS_COLUMNS)


CUSTOMER_ANALYTICS_SQL = """
WITH a AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS ltv, avg(total_amount::DOUBLE) AS avg_order,
                  min(sale_date) AS f, max(sale_date) AS l FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT c.customer_id, t.tier_name, coalesce(a.orders, 0) AS orders, coalesce(a.ltv, 0) AS lifetime_value,
       coalesce(a.avg_order, 0) AS avg_order, a.f AS first_purchase, a.l AS last_purchase,
       date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') AS days_since_last,
       date_diff('day', c.registration_date, DATE '2025-01-01') AS days_as_customer,
       CASE WHEN a.l IS NULL THEN 'Never Purchased'
            WHEN date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') <= 30 THEN 'Active'
            WHEN date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') <= 60 THEN 'At Risk'
            WHEN date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') <= 90 THEN 'Dormant' ELSE 'Churned' END AS engagement
FROM customers c LEFT JOIN customer_tiers t ON t.tier_id = c.tier_id LEFT JOIN a ON a.customer_id = c.customer_id
WHERE c.is_active
"""

CUSTOMER_SEGMENTS_COLUMNS = (
    "customer_id long, lifetime_value decimal(22,2), orders long, value_segment string, frequency_segment string"
)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Value and frequency segments of each active customer from completed sales."""
    t = RetailTables(spark, root)
    agg = completed_sales(t).groupBy("customer_id").agg(
        F.sum("total_amount").alias("ltv"), F.count(F.lit(1)).alias("n")
    )
    ltv, n = F.col("lifetime_value"), F.col("orders")
    out = (
        t.customers.filter(F.col("is_active"))
        .select("customer_id")
        .join(agg, "customer_id", "left")
        .withColumn("lifetime_value", F.coalesce("ltv", _zero()))
        .withColumn("orders", F.coalesce("n", F.lit(0)))
        .withColumn(
            "value_segment",
            F.when(ltv >= 100000, "VIP")
            .when(ltv >= 50000, "Premium")
            .when(ltv >= 20000, "Regular")
            .when(ltv > 0, "Occasional")
            .otherwise("Prospect"),
        )
        .withColumn(
            "frequency_segment",
            F.when(n >= 10, "Loyal").when(n >= 5, "Repeat").when(n >= 2, "Returning").when(n == 1, "New").otherwise("Prospect"),
        )
    )
    return conform(out, CUSTOMER_SEGMENTS_COLUMNS)


CUSTOMER_SEGMENTS_SQL = """
WITH a AS (SELECT customer_id, sum(total_amount) AS ltv, count(*) AS n FROM sale_headers
           WHERE lower(status) = 'completed' GROUP BY 1),
b AS (SELECT c.customer_id, coalesce(a.ltv, 0) AS lifetime_value, coalesce(a.n, 0) AS orders
      FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id WHERE c.is_active)
SELECT *, CASE WHEN lifetime_value >= 100000 THEN 'VIP' WHEN lifetime_value >= 50000 THEN 'Premium'
               WHEN lifetime_value >= 20000 THEN 'Regular' WHEN lifetime_value > 0 THEN 'Occasional' ELSE 'Prospect' END,
          CASE WHEN orders >= 10 THEN 'Loyal' WHEN orders >= 5 THEN 'Repeat' WHEN orders >= 2 THEN 'Returning'
               WHEN orders = 1 THEN 'New' ELSE 'Prospect' END
FROM b
"""

BEHAVIOR_SEGMENTS_COLUMNS = (
    "customer_id long, frequency long, total_spent decimal(22,2), days_since int, active_months long, "
    "segment string, action string"
)


def behavior_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Behaviour segment and campaign action per customer from recency, frequency and active months."""
    t = RetailTables(spark, root)
    agg = t.sale_headers.groupBy("customer_id").agg(
        F.countDistinct("sale_id").alias("frequency"),
        F.sum("total_amount").alias("total_spent"),
        F.max("sale_date").alias("last_sale"),
        F.countDistinct(year_month("sale_date")).alias("active_months"),
    )
    d, f = F.col("days_since"), F.col("frequency")
    out = (
        t.customers.select("customer_id")
        .join(agg, "customer_id", "left")
        .withColumn("frequency", F.coalesce("frequency", F.lit(0)))
        .withColumn("active_months", F.coalesce("active_months", F.lit(0)))
        .withColumn("days_since", days_between(lit_date(as_of), "last_sale"))
        .withColumn(
            "segment",
            F.when((d <= 30) & (f >= 5), "Loyal Active")
            .when(d <= 30, "New Active")
            .when(d.between(31, 90) & (f >= 3), "At Risk")
            .when(d > 90, "Lost")
            .otherwise("One-time Buyer"),
        )
        .withColumn(
            "action",
            F.when(d <= 30, "Send loyalty reward")
            .when(d.between(31, 90), "Send re-engagement offer")
            .when(d > 90, "Send win-back campaign")
            .otherwise("Send welcome series"),
        )
    )
    return conform(out, BEHAVIOR_SEGMENTS_COLUMNS)


BEHAVIOR_SEGMENTS_SQL = """
WITH a AS (SELECT customer_id, count(DISTINCT sale_id) AS frequency, sum(total_amount) AS total_spent,
                  date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS days_since,
                  count(DISTINCT strftime(sale_date, '%Y-%m')) AS active_months FROM sale_headers GROUP BY 1),
b AS (SELECT c.customer_id, coalesce(a.frequency, 0) AS frequency, a.total_spent, a.days_since,
             coalesce(a.active_months, 0) AS active_months FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id)
SELECT *, CASE WHEN days_since <= 30 AND frequency >= 5 THEN 'Loyal Active' WHEN days_since <= 30 THEN 'New Active'
               WHEN days_since BETWEEN 31 AND 90 AND frequency >= 3 THEN 'At Risk' WHEN days_since > 90 THEN 'Lost'
               ELSE 'One-time Buyer' END AS segment,
          CASE WHEN days_since <= 30 THEN 'Send loyalty reward' WHEN days_since BETWEEN 31 AND 90 THEN 'Send re-engagement offer'
               WHEN days_since > 90 THEN 'Send win-back campaign' ELSE 'Send welcome series' END AS action
FROM b
"""


def _ntile_score(df: DataFrame, order, name: str, buckets: int = 5) -> DataFrame:
    """Add NTILE(buckets) over the whole frame in `order` (customer_id breaks ties)."""
    scanned = keyed_scan(df, [], [*order, F.col("customer_id").asc()], pos_col="_p", size_col="_size")
    return scanned.withColumn(name, ntile_of(F.col("_p"), F.col("_size"), buckets)).drop("_p", "_size")


RFM_SCORES_COLUMNS = (
    "customer_id long, days_since int, orders long, spend decimal(22,2), recency_score int, frequency_score int, "
    "monetary_score int, rfm_cell string, rfm_total int, segment string"
)


def rfm_scores(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best), RFM cell, total and segment."""
    t = RetailTables(spark, root)
    base = _per_customer(completed_sales(t), as_of).select("customer_id", "days_since", "orders", "spend")
    scored = _ntile_score(base, [F.col("days_since").desc()], "recency_score")
    scored = _ntile_score(scored, [F.col("orders").asc()], "frequency_score")
    scored = _ntile_score(scored, [F.col("spend").asc()], "monetary_score")
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    out = (
        scored.withColumn(
            "rfm_cell",
            F.concat(
                F.col("recency_score").cast("string"),
                F.col("frequency_score").cast("string"),
                F.col("monetary_score").cast("string"),
            ),
        )
        .withColumn("rfm_total", total)
        .withColumn(
            "segment",
            F.when(total >= 13, "Champions")
            .when(total >= 10, "Loyal Customers")
            .when(total >= 7, "Potential Loyalists")
            .when(total >= 4, "At Risk")
            .otherwise("Lost"),
        )
    )
    return conform(out, RFM_SCORES_COLUMNS)


RFM_SCORES_SQL = """
WITH b AS (SELECT customer_id, date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS days_since,
                  count(*) AS orders, sum(total_amount) AS spend FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1),
s AS (SELECT *, ntile(5) OVER (ORDER BY days_since DESC, customer_id) AS r,
             ntile(5) OVER (ORDER BY orders, customer_id) AS f, ntile(5) OVER (ORDER BY spend NULLS FIRST, customer_id) AS m FROM b)
SELECT customer_id, days_since, orders, spend, r AS recency_score, f AS frequency_score, m AS monetary_score,
       r::VARCHAR || f::VARCHAR || m::VARCHAR AS rfm_cell, r + f + m AS rfm_total,
       CASE WHEN r + f + m >= 13 THEN 'Champions' WHEN r + f + m >= 10 THEN 'Loyal Customers'
            WHEN r + f + m >= 7 THEN 'Potential Loyalists' WHEN r + f + m >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM s
"""

RFM_RULE_SEGMENTS_COLUMNS = (
    "customer_id long, recency_days int, frequency long, monetary decimal(22,2), r_score int, f_score int, "
    "m_score int, segment string"
)


def rfm_rule_segments(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rule-based RFM segments over all customers and all sale statuses."""
    t = RetailTables(spark, root)
    agg = _per_customer(t.sale_headers, as_of)
    base = (
        t.customers.select("customer_id")
        .join(agg, "customer_id", "left")
        .select(
            "customer_id",
            F.col("days_since").alias("recency_days"),
            F.coalesce("orders", F.lit(0)).alias("frequency"),
            F.col("spend").alias("monetary"),
        )
    )
    s = _ntile_score(base, [F.col("recency_days").desc_nulls_first()], "r_score")
    s = _ntile_score(s, [F.col("frequency").asc()], "f_score")
    s = _ntile_score(s, [F.col("monetary").asc_nulls_first()], "m_score")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    out = s.withColumn(
        "segment",
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost Customers")
        .otherwise("Potential"),
    )
    return conform(out, RFM_RULE_SEGMENTS_COLUMNS)


RFM_RULE_SEGMENTS_SQL = """
WITH a AS (SELECT customer_id, date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS recency_days,
                  count(*) AS frequency, sum(total_amount) AS monetary FROM sale_headers GROUP BY 1),
b AS (SELECT c.customer_id, a.recency_days, coalesce(a.frequency, 0) AS frequency, a.monetary
      FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS r,
             ntile(5) OVER (ORDER BY frequency, customer_id) AS f,
             ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS m FROM b)
SELECT customer_id, recency_days, frequency, monetary, r, f, m,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Lost Customers' ELSE 'Potential' END AS segment
FROM s
"""

CLV_HISTORICAL_COLUMNS = (
    "customer_id long, orders long, revenue decimal(22,2), avg_order double, relationship_days int, "
    "days_as_customer int, annualized_revenue double"
)


def clv_historical(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Historical lifetime value per buying customer, with relationship span and annualized revenue."""
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), as_of)
    out = (
        t.customers.select("customer_id", "registration_date")
        .join(agg, "customer_id", "inner")
        .withColumn("revenue", F.col("spend"))
        .withColumn("relationship_days", days_between("last_sale", "first_sale"))
        .withColumn("days_as_customer", days_between(lit_date(as_of), "registration_date"))
        .withColumn(
            "annualized_revenue",
            F.when(F.col("relationship_days") == 0, F.lit(None)).otherwise(
                F.lit(365.0) * F.col("revenue").cast("double") / F.col("relationship_days")
            ),
        )
    )
    return conform(out, CLV_HISTORICAL_COLUMNS)


CLV_HISTORICAL_SQL = """
WITH a AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue, avg(total_amount::DOUBLE) AS avg_order,
                  date_diff('day', CAST(min(sale_date) AS DATE), CAST(max(sale_date) AS DATE)) AS rd
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT c.customer_id, a.orders, a.revenue, a.avg_order, a.rd AS relationship_days,
       date_diff('day', c.registration_date, DATE '2025-01-01') AS days_as_customer,
       CASE WHEN a.rd = 0 THEN NULL ELSE 365.0 * a.revenue::DOUBLE / a.rd END AS annualized_revenue
FROM customers c JOIN a ON a.customer_id = c.customer_id
"""

CLV_PREDICTED_COLUMNS = (
    "customer_id long, orders long, revenue decimal(22,2), avg_order double, span_days int, annual_orders double, "
    "clv_1yr double, clv_3yr double, clv_tier string"
)


def clv_predicted(spark: SparkSession, root: str) -> DataFrame:
    """One- and three-year value forecasts for repeat buyers from order rate and mean order."""
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), AS_OF).filter(F.col("orders") >= 2)
    span = days_between("last_sale", "first_sale")
    raw_1yr = F.col("avg_order") * F.col("orders") / F.col("span_days") * F.lit(365.0)
    out = (
        agg.withColumn("revenue", F.col("spend"))
        .withColumn("span_days", span)
        .withColumn(
            "annual_orders",
            F.when(F.col("span_days") == 0, None).otherwise(F.round(F.col("orders") / F.col("span_days") * 365.0, 2)),
        )
        .withColumn("clv_1yr", F.when(F.col("span_days") == 0, None).otherwise(F.round(raw_1yr, 2)))
        .withColumn("clv_3yr", F.when(F.col("span_days") == 0, None).otherwise(F.round(raw_1yr * 2.71, 2)))
        .withColumn(
            "clv_tier",
            F.when(F.col("clv_3yr") >= 500000, "Platinum")
            .when(F.col("clv_3yr") >= 200000, "Gold")
            .when(F.col("clv_3yr") >= 50000, "Silver")
            .otherwise("Bronze"),
        )
    )
    return conform(out, CLV_PREDICTED_COLUMNS)


CLV_PREDICTED_SQL = """
WITH a AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue, avg(total_amount::DOUBLE) AS avg_order,
                  date_diff('day', CAST(min(sale_date) AS DATE), CAST(max(sale_date) AS DATE)) AS span_days
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1 HAVING count(*) >= 2),
b AS (SELECT *, CASE WHEN span_days = 0 THEN NULL ELSE round(orders / span_days * 365.0, 2) END AS annual_orders,
             CASE WHEN span_days = 0 THEN NULL ELSE avg_order * orders / span_days * 365.0 END AS raw FROM a)
SELECT customer_id, orders, revenue, avg_order, span_days, annual_orders, round(raw, 2) AS clv_1yr,
       round(raw * 2.71, 2) AS clv_3yr,
       CASE WHEN round(raw * 2.71, 2) >= 500000 THEN 'Platinum' WHEN round(raw * 2.71, 2) >= 200000 THEN 'Gold'
            WHEN round(raw * 2.71, 2) >= 50000 THEN 'Silver' ELSE 'Bronze' END AS clv_tier
FROM b
"""

CHURN_STATUS_COLUMNS = (
    "customer_id long, orders long, avg_order double, days_since int, churn_status string, risk_category string"
)


def churn_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Churn status and risk category per customer from completed-sales recency and value."""
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), as_of)
    d, n, avg = F.col("days_since"), F.col("orders"), F.col("avg_order")
    out = (
        t.customers.select("customer_id")
        .join(agg.select("customer_id", "orders", "avg_order", "days_since"), "customer_id", "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0)))
        .withColumn(
            "churn_status",
            F.when(d.isNull(), "Never Purchased")
            .when(d <= 30, "Active")
            .when(d <= 60, "At Risk")
            .when(d <= 90, "Likely Churned")
            .otherwise("Churned"),
        )
        .withColumn(
            "risk_category",
            F.when((n == 1) & (d > 60), "One-time Buyer")
            .when((n >= 5) & (d > 90), "Lost Loyal")
            .when((avg > 50000) & (d > 60), "High-Value At Risk")
            .otherwise("Standard"),
        )
    )
    return conform(out, CHURN_STATUS_COLUMNS)


CHURN_STATUS_SQL = """
WITH a AS (SELECT customer_id, count(*) AS orders, avg(total_amount::DOUBLE) AS avg_order,
                  date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS days_since
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1),
b AS (SELECT c.customer_id, coalesce(a.orders, 0) AS orders, a.avg_order, a.days_since FROM customers c
      LEFT JOIN a ON a.customer_id = c.customer_id)
SELECT *, CASE WHEN days_since IS NULL THEN 'Never Purchased' WHEN days_since <= 30 THEN 'Active'
               WHEN days_since <= 60 THEN 'At Risk' WHEN days_since <= 90 THEN 'Likely Churned' ELSE 'Churned' END,
          CASE WHEN orders = 1 AND days_since > 60 THEN 'One-time Buyer' WHEN orders >= 5 AND days_since > 90 THEN 'Lost Loyal'
               WHEN avg_order > 50000 AND days_since > 60 THEN 'High-Value At Risk' ELSE 'Standard' END
FROM b
"""

CHURN_BY_COHORT_COLUMNS = "cohort_month string, customers long, churned long, churn_rate_pct double"


def churn_by_cohort(spark: SparkSession, root: str, as_of: str = AS_OF, idle_days: int = 90) -> DataFrame:
    """Share of each registration-month cohort idle over `idle_days` or never buying."""
    t = RetailTables(spark, root)
    last = completed_sales(t).groupBy("customer_id").agg(F.max("sale_date").alias("last_sale"))
    idle = days_between(lit_date(as_of), "last_sale")
    out = (
        t.customers.select("customer_id", "registration_date")
        .join(last, "customer_id", "left")
        .groupBy(year_month("registration_date").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("last_sale").isNull() | (idle > idle_days)).alias("churned"),
        )
        .withColumn("churn_rate_pct", pct(F.col("churned"), F.col("customers"), 2))
    )
    return conform(out, CHURN_BY_COHORT_COLUMNS)


CHURN_BY_COHORT_SQL = """
WITH a AS (SELECT customer_id, max(sale_date) AS l FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT strftime(c.registration_date, '%Y-%m') AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE a.l IS NULL OR date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') > 90) AS churned,
       round(100.0 * count(*) FILTER (WHERE a.l IS NULL OR date_diff('day', CAST(a.l AS DATE), DATE '2025-01-01') > 90) / count(*), 2) AS churn_rate_pct
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id GROUP BY 1
"""

CHURN_SCORE_COLUMNS = "customer_id long, orders long, days_inactive int, avg_gap double, score int"


def churn_score(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rule-based churn score 0-100 per buying customer from inactivity, orders and overdue cadence.

    The mean gap between consecutive orders telescopes to (last - first) / (orders - 1),
    so no per-customer window is needed.
    """
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), as_of)
    d, n, gap = F.col("days_inactive"), F.col("orders"), F.col("avg_gap")
    base = F.when(d <= 30, 0).when(d <= 60, 20).when(d <= 90, 50).otherwise(80)
    freq = F.when(n == 1, 20).when(n <= 3, 10).otherwise(0)
    overdue = F.when(gap.isNotNull() & (d > gap * 2), 20).otherwise(0)
    out = (
        agg.withColumn("days_inactive", F.col("days_since"))
        .withColumn(
            "avg_gap",
            F.when(n == 1, F.lit(None)).otherwise(days_between("last_sale", "first_sale") / (n - 1).cast("double")),
        )
        .withColumn("score", F.least(F.lit(100), base + freq + overdue))
    )
    return conform(out, CHURN_SCORE_COLUMNS)


CHURN_SCORE_SQL = """
WITH a AS (SELECT customer_id, count(*) AS orders,
                  date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS days_inactive,
                  CASE WHEN count(*) = 1 THEN NULL ELSE date_diff('day', CAST(min(sale_date) AS DATE), CAST(max(sale_date) AS DATE))::DOUBLE / (count(*) - 1) END AS avg_gap
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT *, least(100, CASE WHEN days_inactive <= 30 THEN 0 WHEN days_inactive <= 60 THEN 20 WHEN days_inactive <= 90 THEN 50 ELSE 80 END
               + CASE WHEN orders = 1 THEN 20 WHEN orders <= 3 THEN 10 ELSE 0 END
               + CASE WHEN avg_gap IS NOT NULL AND days_inactive > 2 * avg_gap THEN 20 ELSE 0 END) AS score
FROM a
"""

CUSTOMER_HEALTH_COLUMNS = "customer_id long, score int, segment string"


def customer_health(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Health score from recency, frequency and spend points, with its segment, for every customer."""
    t = RetailTables(spark, root)
    agg = _per_customer(completed_sales(t), as_of)
    d = F.col("days_since")
    spend = F.col("spend")
    n = F.coalesce(F.col("orders"), F.lit(0))
    rec = (
        F.when(d.isNull(), 0).when(d <= 7, 35).when(d <= 14, 30).when(d <= 30, 25).when(d <= 60, 15)
        .when(d <= 90, 10).otherwise(5)
    )
    freq = F.least(n * 5, F.lit(35))
    money_pts = (
        F.when(spend >= 200000, 30).when(spend >= 100000, 25).when(spend >= 50000, 20).when(spend >= 20000, 15)
        .when(spend >= 10000, 10).when(spend > 0, 5).otherwise(0)
    )
    score = rec + freq + money_pts
    out = (
        t.customers.select("customer_id")
        .join(agg, "customer_id", "left")
        .withColumn("score", score)
        .withColumn(
            "segment",
            F.when(F.col("score") >= 80, "Champion")
            .when(F.col("score") >= 60, "Loyal")
            .when(F.col("score") >= 40, "Potential")
            .when(F.col("score") >= 20, "At Risk")
            .when(F.col("score") > 0, "Hibernating")
            .otherwise("Lost"),
        )
    )
    return conform(out, CUSTOMER_HEALTH_COLUMNS)


CUSTOMER_HEALTH_SQL = """
WITH a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS spend,
                  date_diff('day', CAST(max(sale_date) AS DATE), DATE '2025-01-01') AS d
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1),
b AS (SELECT c.customer_id,
        (CASE WHEN a.d IS NULL THEN 0 WHEN a.d <= 7 THEN 35 WHEN a.d <= 14 THEN 30 WHEN a.d <= 30 THEN 25
              WHEN a.d <= 60 THEN 15 WHEN a.d <= 90 THEN 10 ELSE 5 END
         + least(5 * coalesce(a.n, 0), 35)
         + CASE WHEN a.spend >= 200000 THEN 30 WHEN a.spend >= 100000 THEN 25 WHEN a.spend >= 50000 THEN 20
                WHEN a.spend >= 20000 THEN 15 WHEN a.spend >= 10000 THEN 10 WHEN a.spend > 0 THEN 5 ELSE 0 END) AS score
      FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id)
SELECT customer_id, score, CASE WHEN score >= 80 THEN 'Champion' WHEN score >= 60 THEN 'Loyal' WHEN score >= 40 THEN 'Potential'
                                WHEN score >= 20 THEN 'At Risk' WHEN score > 0 THEN 'Hibernating' ELSE 'Lost' END AS segment
FROM b
"""

COHORT_FIRST_PURCHASE_COLUMNS = "cohort_month string, month_0 long, month_1 long, month_2 long, month_3 long"


def cohort_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per first-purchase month cohort in each of its first four months."""
    t = RetailTables(spark, root)
    # One row per (customer, month): even the walk-in account has only one row per month.
    months = completed_sales(t).select("customer_id", month_index("sale_date").alias("m")).distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("m0"))
    j = months.join(first, "customer_id").withColumn("k", F.col("m") - F.col("m0"))
    cohort = F.format_string("%04d-%02d", F.floor((F.col("m0") - 1) / 12), ((F.col("m0") - 1) % 12) + 1)
    agg = j.filter(F.col("k").between(0, 3)).groupBy(cohort.alias("cohort_month")).agg(
        *[F.count(F.when(F.col("k") == i, 1)).alias(f"c{i}") for i in range(4)]
    )
    out = agg.select(
        "cohort_month", *[F.when(F.col(f"c{i}") > 0, F.col(f"c{i}")).alias(f"month_{i}") for i in range(4)]
    )
    return conform(out, COHORT_FIRST_PURCHASE_COLUMNS)


COHORT_FIRST_PURCHASE_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) AS m FROM sale_headers
           WHERE lower(status) = 'completed' AND sale_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS m0 FROM m GROUP BY 1),
j AS (SELECT m.customer_id, f.m0, m.m - f.m0 AS k FROM m JOIN f USING (customer_id))
SELECT printf('%04d-%02d', (m0 - 1) // 12, (m0 - 1) % 12 + 1) AS cohort_month,
       nullif(count(*) FILTER (WHERE k = 0), 0) AS month_0, nullif(count(*) FILTER (WHERE k = 1), 0) AS month_1,
       nullif(count(*) FILTER (WHERE k = 2), 0) AS month_2, nullif(count(*) FILTER (WHERE k = 3), 0) AS month_3
FROM j GROUP BY m0
"""

COHORT_REGISTRATION_COLUMNS = (
    "cohort_month string, cohort_size long, month_0 long, month_1 long, month_2 long, month_3 long"
)


def cohort_registration(spark: SparkSession, root: str) -> DataFrame:
    """Registration-month cohort sizes and buyers in their first four calendar months, any status."""
    t = RetailTables(spark, root)
    months = t.sale_headers.select("customer_id", month_index("sale_date").alias("m")).distinct()
    cust = t.customers.select("customer_id", "registration_date", month_index("registration_date").alias("r"))
    active = (
        cust.join(months, "customer_id", "inner")
        .withColumn("k", F.col("m") - F.col("r"))
        .filter(F.col("k").between(0, 3))
        .groupBy(year_month("registration_date").alias("cohort_month"))
        .agg(*[F.count(F.when(F.col("k") == i, 1)).alias(f"month_{i}") for i in range(4)])
    )
    sizes = cust.groupBy(year_month("registration_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    out = sizes.join(active, "cohort_month", "left").fillna(0, subset=[f"month_{i}" for i in range(4)])
    return conform(out, COHORT_REGISTRATION_COLUMNS)


COHORT_REGISTRATION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) AS m FROM sale_headers),
c AS (SELECT customer_id, strftime(registration_date, '%Y-%m') AS cohort_month,
             year(registration_date) * 12 + month(registration_date) AS r FROM customers),
a AS (SELECT c.cohort_month, count(*) FILTER (WHERE m.m - c.r = 0) AS m0, count(*) FILTER (WHERE m.m - c.r = 1) AS m1,
             count(*) FILTER (WHERE m.m - c.r = 2) AS m2, count(*) FILTER (WHERE m.m - c.r = 3) AS m3
      FROM c JOIN m USING (customer_id) GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT s.cohort_month, s.cohort_size, coalesce(m0, 0), coalesce(m1, 0), coalesce(m2, 0), coalesce(m3, 0)
FROM s LEFT JOIN a USING (cohort_month)
"""

ORDER_SEQUENCE_COLUMNS = (
    "sale_id long, customer_id long, order_number int, order_kind string, days_since_previous int, days_since_first int"
)


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Number each customer's completed orders in time, with days since the previous and first order."""
    t = RetailTables(spark, root)
    s = completed_sales(t).select("sale_id", "customer_id", "sale_date")
    scanned = keyed_scan(s, ["customer_id"], [F.col("sale_date"), F.col("sale_id")])
    withprev = previous_row(scanned, ["customer_id"], ["sale_date"])
    first = s.groupBy("customer_id").agg(F.min("sale_date").alias("first_date"))
    out = (
        withprev.join(first, "customer_id")
        .withColumn("order_number", F.col("_pos"))
        .withColumn("order_kind", F.when(F.col("_pos") == 1, "First Order").otherwise("Repeat Order"))
        .withColumn("days_since_previous", days_between("sale_date", "prev_sale_date"))
        .withColumn("days_since_first", days_between("sale_date", "first_date"))
    )
    return conform(out, ORDER_SEQUENCE_COLUMNS)


ORDER_SEQUENCE_SQL = """
WITH s AS (SELECT sale_id, customer_id, sale_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id) AS n,
                  lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id) AS p,
                  min(sale_date) OVER (PARTITION BY customer_id) AS f
           FROM sale_headers WHERE lower(status) = 'completed')
SELECT sale_id, customer_id, n::INT AS order_number, CASE WHEN n = 1 THEN 'First Order' ELSE 'Repeat Order' END,
       date_diff('day', CAST(p AS DATE), CAST(sale_date AS DATE)), date_diff('day', CAST(f AS DATE), CAST(sale_date AS DATE))
FROM s
"""

RETENTION_BY_ORDER_COLUMNS = (
    "order_number int, customers long, returned long, retention_pct double, avg_days_to_next double"
)


def retention_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order position: customers reaching it, those ordering again, and mean days until they did.

    A next order without a date counts as a return, but not in the mean.
    """
    t = RetailTables(spark, root)
    s = t.sale_headers.select("sale_id", "customer_id", "sale_date")
    scanned = keyed_scan(s, ["customer_id"], [F.col("sale_date"), F.col("sale_id")])
    j = next_row(scanned, ["customer_id"], ["sale_date"])
    out = (
        j.groupBy(F.col("_pos").alias("order_number"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_pos") < F.col("_n")).alias("returned"),
            F.avg(days_between("next_sale_date", "sale_date").cast("double")).alias("avg_days_to_next"),
        )
        .withColumn("retention_pct", pct(F.col("returned"), F.col("customers"), 2))
    )
    return conform(out, RETENTION_BY_ORDER_COLUMNS)


RETENTION_BY_ORDER_SQL = """
WITH s AS (SELECT row_number() OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id) AS n, sale_date,
                  lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id) AS nx,
                  lead(sale_id) OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id) AS ns FROM sale_headers)
SELECT n::INT AS order_number, count(*) AS customers, count(ns) AS returned, round(100.0 * count(ns) / count(*), 2),
       avg(date_diff('day', CAST(sale_date AS DATE), CAST(nx AS DATE))) AS avg_days_to_next
FROM s GROUP BY 1
"""

REPEAT_PURCHASE_RATE_COLUMNS = "buyers long, repeat_buyers long, repeat_rate_pct double, avg_repeat_orders double"


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers who buy again strictly after their first completed purchase."""
    t = RetailTables(spark, root)
    per_instant = completed_sales(t).groupBy("customer_id", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    dated = F.when(F.col("sale_date").isNotNull(), F.col("n"))
    per_cust = per_instant.groupBy("customer_id").agg(
        F.coalesce(F.sum(dated) - F.min_by("n", "sale_date"), F.lit(0)).alias("repeats")
    )
    out = per_cust.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("repeats") > 0).alias("repeat_buyers"),
        F.avg(F.when(F.col("repeats") > 0, F.col("repeats").cast("double"))).alias("avg_repeat_orders"),
    ).withColumn("repeat_rate_pct", pct(F.col("repeat_buyers"), F.col("buyers"), 2))
    return conform(out, REPEAT_PURCHASE_RATE_COLUMNS)


REPEAT_PURCHASE_RATE_SQL = """
WITH s AS (SELECT customer_id, sale_date FROM sale_headers WHERE lower(status) = 'completed'),
f AS (SELECT customer_id, min(sale_date) AS f FROM s GROUP BY 1),
r AS (SELECT f.customer_id, count(s.sale_date) FILTER (WHERE s.sale_date > f.f) AS repeats FROM f JOIN s USING (customer_id) GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE repeats > 0) AS repeat_buyers,
       round(100.0 * count(*) FILTER (WHERE repeats > 0) / count(*), 2) AS repeat_rate_pct,
       avg(repeats) FILTER (WHERE repeats > 0) AS avg_repeat_orders
FROM r
"""

PURCHASE_FREQUENCY_COLUMNS = "bucket string, customers long, pct double"


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Buyers by completed-order count bucket, with shares of all buyers."""
    t = RetailTables(spark, root)
    n = F.col("n")
    per = completed_sales(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    bucket = (
        F.when(n == 1, "1 order").when(n <= 3, "2-3 orders").when(n <= 6, "4-6 orders").when(n <= 10, "7-10 orders")
        .otherwise("10+ orders")
    )
    agg = per.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))
    total = per.agg(F.count(F.lit(1))).scalar()
    out = agg.withColumn("pct", pct(F.col("customers"), total, 2))
    return conform(out, PURCHASE_FREQUENCY_COLUMNS)


PURCHASE_FREQUENCY_SQL = """
WITH p AS (SELECT customer_id, count(*) AS n FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT CASE WHEN n = 1 THEN '1 order' WHEN n <= 3 THEN '2-3 orders' WHEN n <= 6 THEN '4-6 orders'
            WHEN n <= 10 THEN '7-10 orders' ELSE '10+ orders' END AS bucket, count(*) AS customers,
       round(100.0 * count(*) / (SELECT count(*) FROM p), 2) AS pct
FROM p GROUP BY 1
"""

PREVIOUS_PURCHASE_AMOUNT_COLUMNS = (
    "sale_id long, customer_id long, sale_date timestamp_ntz, prev_sale_date timestamp_ntz, prev_amount decimal(12,2)"
)


def previous_purchase_amount(spark: SparkSession, root: str) -> DataFrame:
    """For each sale, the amount of the same customer's latest strictly earlier sale.

    Sales sharing an instant are first folded into one row per (customer, instant)
    holding the amount of the largest sale id; the previous instant of each customer
    is then found with a skew-safe ordered scan, and joined back.
    """
    t = RetailTables(spark, root)
    s = t.sale_headers.select("sale_id", "customer_id", "sale_date", "total_amount")
    instants = (
        s.filter(F.col("sale_date").isNotNull())
        .groupBy("customer_id", "sale_date")
        .agg(F.max_by("total_amount", "sale_id").alias("amount"))
    )
    scanned = keyed_scan(instants, ["customer_id"], [F.col("sale_date")])
    prev = previous_row(scanned, ["customer_id"], ["sale_date", "amount"]).select(
        "customer_id", "sale_date", "prev_sale_date", F.col("prev_amount")
    )
    out = s.join(prev, ["customer_id", "sale_date"], "left")
    return conform(out, PREVIOUS_PURCHASE_AMOUNT_COLUMNS)


PREVIOUS_PURCHASE_AMOUNT_SQL = """
SELECT s.sale_id, s.customer_id, s.sale_date, p.sale_date AS prev_sale_date, p.total_amount AS prev_amount
FROM sale_headers s LEFT JOIN LATERAL (
  SELECT x.sale_date, x.total_amount FROM sale_headers x WHERE x.customer_id = s.customer_id AND x.sale_date < s.sale_date
  ORDER BY x.sale_date DESC, x.sale_id DESC LIMIT 1) p ON TRUE
"""

SECOND_HIGHEST_PURCHASE_COLUMNS = "customer_id long, highest decimal(12,2), second decimal(12,2)"


def second_highest_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each buying customer's highest and second-highest completed order amount.

    The row-number filter lets Spark keep only the top two rows per customer in each
    map task before the shuffle, so a hot customer ships two rows per task.
    """
    t = RetailTables(spark, root)
    w = Window.partitionBy("customer_id").orderBy(F.col("total_amount").desc(), F.col("sale_id").asc())
    top = completed_sales(t).withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    out = top.groupBy("customer_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("total_amount"))).alias("highest"),
        F.max(F.when(F.col("rn") == 2, F.col("total_amount"))).alias("second"),
    )
    return conform(out, SECOND_HIGHEST_PURCHASE_COLUMNS)


SECOND_HIGHEST_PURCHASE_SQL = """
WITH r AS (SELECT customer_id, total_amount, row_number() OVER (PARTITION BY customer_id ORDER BY total_amount DESC, sale_id) AS rn
           FROM sale_headers WHERE lower(status) = 'completed')
SELECT customer_id, max(total_amount) FILTER (WHERE rn = 1) AS highest, max(total_amount) FILTER (WHERE rn = 2) AS second
FROM r GROUP BY 1
"""

SPEND_DISTRIBUTION_COLUMNS = "customer_id long, spend decimal(22,2), pct_rank double, cume_dist double, quartile int"


def spend_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank, cumulative distribution and quartile of buying customers by completed spend."""
    t = RetailTables(spark, root)
    spend = completed_sales(t).groupBy("customer_id").agg(F.sum("total_amount").alias("spend"))
    scanned = keyed_scan(spend, [], [F.col("spend").asc_nulls_first(), F.col("customer_id")])
    ties = scanned.groupBy("spend").agg(F.min("_pos").alias("_rank"), F.max("_pos").alias("_le"))
    out = (
        scanned.join(ties, scanned["spend"].eqNullSafe(ties["spend"]), "inner")
        .drop(ties["spend"])
        .withColumn(
            "pct_rank",
            F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1).cast("double")),
        )
        .withColumn("cume_dist", F.col("_le") / F.col("_n").cast("double"))
        .withColumn("quartile", ntile_of(F.col("_pos"), F.col("_n"), 4))
    )
    return conform(out, SPEND_DISTRIBUTION_COLUMNS)


SPEND_DISTRIBUTION_SQL = """
WITH s AS (SELECT customer_id, sum(total_amount) AS spend FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT customer_id, spend, percent_rank() OVER (ORDER BY spend NULLS FIRST) AS pct_rank,
       cume_dist() OVER (ORDER BY spend NULLS FIRST) AS cume_dist, ntile(4) OVER (ORDER BY spend NULLS FIRST, customer_id) AS quartile
FROM s
"""

RUNNING_REVENUE_COLUMNS = "sale_id long, position long, running_revenue decimal(32,2), running_avg double"


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running completed revenue and order count over all completed sales in time order."""
    t = RetailTables(spark, root)
    s = completed_sales(t).select("sale_id", "sale_date", "total_amount")
    scanned = keyed_scan(s, [], [F.col("sale_date"), F.col("sale_id")], sums=["total_amount"])
    out = (
        scanned.withColumn("position", F.col("_pos"))
        .withColumn("running_revenue", F.col("_run_total_amount"))
        .withColumn("running_avg", F.col("running_revenue").cast("double") / F.col("position"))
    )
    return conform(out, RUNNING_REVENUE_COLUMNS)


RUNNING_REVENUE_SQL = """
SELECT sale_id, row_number() OVER w AS position, sum(total_amount) OVER w AS running_revenue,
       sum(total_amount) OVER w / row_number() OVER w AS running_avg
FROM sale_headers WHERE lower(status) = 'completed'
WINDOW w AS (ORDER BY sale_date NULLS FIRST, sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TRAILING_TWO_DAY_REVENUE_COLUMNS = "sale_id long, window_revenue decimal(32,2), window_orders long"


def trailing_two_day_revenue(spark: SparkSession, root: str, window_days: int = 2) -> DataFrame:
    """Completed revenue and orders in [sale time - window_days, sale time] for each completed sale.

    Computed as a difference of prefix sums over one global time order: each sale
    contributes a data row, plus two probe rows at the window's ends. Probes at the
    lower end sort before data at the same instant and probes at the upper end after
    it, so the window is closed on both ends. The ordered scan is range-partitioned,
    so a busy day is split across tasks.
    """
    t = RetailTables(spark, root)
    s = completed_sales(t).select("sale_id", "sale_date", "total_amount")
    zero = F.lit(0).cast("decimal(12,2)")
    data = s.select(
        "sale_id",
        F.col("sale_date").alias("ts"),
        F.lit(1).alias("kind"),
        F.coalesce("total_amount", zero).alias("total_amount"),
        F.lit(1).alias("cnt"),
        F.when(F.col("total_amount").isNotNull(), 1).otherwise(0).alias("valued"),
    )
    lo = s.select(
        "sale_id",
        (F.col("sale_date") - F.expr(f"INTERVAL {int(window_days)} DAYS")).alias("ts"),
        F.lit(0).alias("kind"),
        zero.alias("total_amount"),
        F.lit(0).alias("cnt"),
        F.lit(0).alias("valued"),
    )
    hi = s.select(
        "sale_id", F.col("sale_date").alias("ts"), F.lit(2).alias("kind"), zero.alias("total_amount"),
        F.lit(0).alias("cnt"), F.lit(0).alias("valued"),
    )
    scanned = keyed_scan(
        data.unionByName(lo).unionByName(hi),
        [],
        [F.col("ts"), F.col("kind"), F.col("sale_id")],
        sums=["total_amount", "cnt", "valued"],
    )

    def probe(kind: int, tag: str):
        return scanned.filter(F.col("kind") == kind).select(
            "sale_id",
            F.col("_run_total_amount").alias(f"{tag}_rev"),
            F.col("_run_cnt").alias(f"{tag}_n"),
            F.col("_run_valued").alias(f"{tag}_v"),
        )

    out = (
        probe(2, "hi")
        .join(probe(0, "lo"), "sale_id")
        .withColumn(
            "window_revenue",
            F.when(F.col("hi_v") - F.col("lo_v") > 0, F.col("hi_rev") - F.col("lo_rev")),
        )
        .withColumn("window_orders", F.col("hi_n") - F.col("lo_n"))
    )
    return conform(out, TRAILING_TWO_DAY_REVENUE_COLUMNS)


TRAILING_TWO_DAY_REVENUE_SQL = """
SELECT sale_id, sum(total_amount) OVER w AS window_revenue, count(*) OVER w AS window_orders
FROM sale_headers WHERE lower(status) = 'completed'
WINDOW w AS (ORDER BY sale_date RANGE BETWEEN INTERVAL 2 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_PRODUCTS_PER_CATEGORY_COLUMNS = "category_id long, product_id long, revenue decimal(22,2), rank int"


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best-selling products by completed line revenue in each category."""
    t = RetailTables(spark, root)
    rev = (
        lines_with_sales(t, completed_only=True, sale_cols=())
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    prods = t.products.filter(F.col("category_id").isNotNull()).select("product_id", "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("product_id"))
    out = rev.join(prods, "product_id").withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return conform(out, TOP_PRODUCTS_PER_CATEGORY_COLUMNS)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers s ON s.sale_id = d.sale_id WHERE lower(s.status) = 'completed'),
r AS (SELECT product_id, sum(line_total) AS revenue FROM l GROUP BY 1 HAVING sum(line_total) IS NOT NULL),
k AS (SELECT p.category_id, r.product_id, r.revenue,
             row_number() OVER (PARTITION BY p.category_id ORDER BY r.revenue DESC, r.product_id) AS rank
      FROM r JOIN products p ON p.product_id = r.product_id WHERE p.category_id IS NOT NULL)
SELECT * FROM k WHERE rank <= 3
"""

ABOVE_CATEGORY_AVERAGE_COLUMNS = "product_id long, category_id long, price decimal(10,2), category_avg double"


def above_category_average(spark: SparkSession, root: str) -> DataFrame:
    """Products priced strictly above the mean price of their category."""
    t = RetailTables(spark, root)
    p = t.products.filter(F.col("category_id").isNotNull())
    # One row per category id present in the catalogue: a small side, broadcast.
    means = p.groupBy("category_id").agg(F.avg("price").alias("_avg"))
    out = (
        p.join(means, "category_id")
        .filter(F.col("price") > F.col("_avg"))
        .withColumn("category_avg", F.col("_avg").cast("double"))
    )
    return conform(out, ABOVE_CATEGORY_AVERAGE_COLUMNS)


ABOVE_CATEGORY_AVERAGE_SQL = """
WITH m AS (SELECT category_id, avg(price) AS a FROM products WHERE category_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.category_id, p.price, m.a::DOUBLE AS category_avg FROM products p JOIN m USING (category_id)
WHERE p.price > m.a
"""

CUSTOMERS_WITHOUT_SALES_COLUMNS = "customer_id long, name string, registration_date date, is_active boolean"


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers who never placed a sale of any status."""
    t = RetailTables(spark, root)
    out = t.customers.join(t.sale_headers.select("customer_id"), "customer_id", "left_anti")
    return conform(out, CUSTOMERS_WITHOUT_SALES_COLUMNS)


CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT customer_id, name, registration_date, is_active FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sale_headers s WHERE s.customer_id = c.customer_id)
"""

TIER_QUALIFICATION_COLUMNS = "customer_id long, tier_id long, tier_name string, is_highest boolean"


def tier_qualification(spark: SparkSession, root: str) -> DataFrame:
    """Every tier each customer qualifies for by stored spend, flagging the highest.

    A range join against the fixed tier lookup (a handful of rows, broadcast):
    each customer yields at most one row per tier.
    """
    t = RetailTables(spark, root)
    c = t.customers.select("customer_id", "total_spent").filter(F.col("total_spent").isNotNull())
    tiers = F.broadcast(t.customer_tiers.select("tier_id", "tier_name", "min_purchases"))
    q = c.join(tiers, c["total_spent"] >= tiers["min_purchases"], "inner")
    best = tier_for_spend(c, "total_spent", t.customer_tiers, out_col="_best")
    out = q.join(best.select("customer_id", "_best"), "customer_id").withColumn(
        "is_highest", F.col("tier_id") == F.col("_best")
    )
    return conform(out, TIER_QUALIFICATION_COLUMNS)


TIER_QUALIFICATION_SQL = """
WITH q AS (SELECT c.customer_id, t.tier_id, t.tier_name, t.min_purchases FROM customers c JOIN customer_tiers t
           ON c.total_spent >= t.min_purchases)
SELECT customer_id, tier_id, tier_name, min_purchases = max(min_purchases) OVER (PARTITION BY customer_id) AS is_highest FROM q
"""

REASSIGN_TIERS_COLUMNS = "customer_id long, spend decimal(22,2), old_tier_id long, new_tier_id long, changed boolean"


def reassign_tiers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set every customer's tier from completed-sales spend and write the updated customers table.

    The joined result is checkpointed once; both the written customers table and the
    returned change list are read from it, so the sales are aggregated only once.
    """
    t = RetailTables(spark, root)
    spend = completed_sales(t).groupBy("customer_id").agg(F.sum("total_amount").alias("_spend"))
    lowest = t.customer_tiers.agg(F.min_by("tier_id", "min_purchases")).scalar()
    joined = (
        t.customers.join(spend, "customer_id", "left")
        .withColumn("spend", F.coalesce("_spend", _zero()))
        .withColumn("old_tier_id", F.col("tier_id"))
    )
    joined = tier_for_spend(joined, "spend", t.customer_tiers)
    joined = joined.withColumn("new_tier_id", F.coalesce("new_tier_id", lowest)).withColumn(
        "changed", ~F.col("new_tier_id").eqNullSafe(F.col("old_tier_id"))
    )
    staged = joined.checkpoint()
    target = out_dir or new_run_path(spark, "reassign_tiers")
    customer_cols = [c for c in t.customers.columns]
    staged.withColumn("tier_id", F.col("new_tier_id")).select(*customer_cols).write.mode("overwrite").parquet(
        f"{target}/customers"
    )
    return conform(staged, REASSIGN_TIERS_COLUMNS)


REASSIGN_TIERS_SQL = """
WITH s AS (SELECT customer_id, sum(total_amount) AS spend FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1),
b AS (SELECT c.customer_id, coalesce(s.spend, 0) AS spend, c.tier_id AS old_tier_id FROM customers c LEFT JOIN s USING (customer_id)),
n AS (SELECT b.*, coalesce((SELECT t.tier_id FROM customer_tiers t WHERE t.min_purchases <= b.spend ORDER BY t.min_purchases DESC LIMIT 1),
                          (SELECT tier_id FROM customer_tiers ORDER BY min_purchases LIMIT 1)) AS new_tier_id FROM b)
SELECT *, new_tier_id IS DISTINCT FROM old_tier_id AS changed FROM n
"""
