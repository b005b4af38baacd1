"""Model-ready feature tables and a churn classifier.

Customer and product features are single aggregates over completed sales and
their distinct lines, joined to the entity tables. The churn model is trained
with Spark ML on the cluster; it never collects the training set.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import AS_OF, conform, day_of, lit_date, sunday_week, whole_months
from tillroll.operators.ordering import keyed_scan
from tillroll.operators.sales import completed_sales, dated_sales, distinct_lines
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables

CUSTOMER_FEATURES_COLUMNS = (
    "customer_id long, months_as_customer int, tier_id long, total_spent decimal(12,2), avg_order_value double, "
    "max_order_value decimal(12,2), min_order_value decimal(12,2), std_order_value double, total_orders long, "
    "avg_days_between_orders double, days_since_last_order int, days_since_first_order int, unique_products long, "
    "unique_categories long, total_items long, avg_items_per_line double, orders_last_90_days long, "
    "spending_last_90_days decimal(22,2), is_churned int, monthly_revenue double"
)


def customer_feature_frame(t: RetailTables, as_of: str = AS_OF, sales: DataFrame | None = None) -> DataFrame:
    """One feature row per customer as of `as_of`, from the given (default: all) completed sales."""
    end = lit_date(as_of)
    s = sales if sales is not None else completed_sales(t)
    recent = F.col("sale_date") >= F.date_sub(end, 90).cast("timestamp_ntz")
    order_stats = s.groupBy("customer_id").agg(
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.max("total_amount").alias("max_order_value"),
        F.min("total_amount").alias("min_order_value"),
        F.stddev_pop(F.col("total_amount").cast("double")).alias("std_order_value"),
        F.count(F.lit(1)).alias("total_orders"),
        F.min(day_of("sale_date")).alias("_first"),
        F.max(day_of("sale_date")).alias("_last"),
        F.count_if(recent).alias("orders_last_90_days"),
        F.sum(F.when(recent, F.col("total_amount"))).alias("spending_last_90_days"),
    )
    lines = (
        distinct_lines(t)
        .join(s.select("sale_id", "customer_id"), "sale_id")
        .join(t.products.select("product_id", "category_id"), "product_id")
    )
    line_stats = lines.groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("unique_products"),
        F.countDistinct("category_id").alias("unique_categories"),
        F.sum("quantity").alias("total_items"),
        F.avg(F.col("quantity").cast("double")).alias("avg_items_per_line"),
    )
    n = F.col("total_orders")
    has_sale = F.col("_last").isNotNull()
    # The mean gap between consecutive orders telescopes to (last - first) / (orders - 1).
    gap = F.when(n > 1, F.datediff("_last", "_first") / (n - 1).cast("double"))
    zero_dec = F.lit(0).cast("decimal(22,2)")
    c = t.customers.select("customer_id", "registration_date", "tier_id", "total_spent")
    out = (
        c.join(order_stats, "customer_id", "left")
        .join(line_stats, "customer_id", "left")
        .withColumn("months_as_customer", whole_months("registration_date", end))
        .withColumn("avg_days_between_orders", F.coalesce(gap, F.lit(0.0)))
        .withColumn("days_since_last_order", F.coalesce(F.datediff(end, "_last"), F.lit(9999)))
        .withColumn("days_since_first_order", F.coalesce(F.datediff(end, "_first"), F.lit(0)))
        .withColumn("is_churned", F.when(has_sale & (F.col("days_since_last_order") > 180), 1).otherwise(0))
        .withColumn(
            "monthly_revenue",
            F.when(F.col("months_as_customer") != 0, F.col("total_spent").cast("double") / F.col("months_as_customer")),
        )
        .fillna(0, subset=["total_orders", "orders_last_90_days", "unique_products", "unique_categories", "total_items"])
        .fillna(0.0, subset=["avg_order_value", "std_order_value", "avg_items_per_line"])
        .withColumn("max_order_value", F.coalesce("max_order_value", zero_dec))
        .withColumn("min_order_value", F.coalesce("min_order_value", zero_dec))
        .withColumn("spending_last_90_days", F.coalesce("spending_last_90_days", zero_dec))
    )
    return conform(out, CUSTOMER_FEATURES_COLUMNS)


def customer_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One model-ready feature row per customer."""
    return customer_feature_frame(RetailTables(spark, root), as_of)


CUSTOMER_FEATURES_SQL = """
WITH s AS (SELECT * FROM sale_headers WHERE lower(status) = 'completed'),
o AS (SELECT customer_id, avg(total_amount::DOUBLE) AS avg_v, max(total_amount) AS max_v, min(total_amount) AS min_v,
             stddev_pop(total_amount::DOUBLE) AS std_v, count(*) AS n, min(CAST(sale_date AS DATE)) AS f, max(CAST(sale_date AS DATE)) AS l,
             count(*) FILTER (WHERE sale_date >= TIMESTAMP '2024-10-03') AS o90,
             sum(total_amount) FILTER (WHERE sale_date >= TIMESTAMP '2024-10-03') AS s90 FROM s GROUP BY 1),
l AS (SELECT s.customer_id, count(DISTINCT d.product_id) AS up, count(DISTINCT p.category_id) AS uc, sum(d.quantity) AS ti,
             avg(d.quantity::DOUBLE) AS aq
      FROM (SELECT DISTINCT * FROM sale_details) d JOIN s ON s.sale_id = d.sale_id JOIN products p ON p.product_id = d.product_id GROUP BY 1),
c AS (SELECT customer_id, registration_date, tier_id, total_spent,
             (2025 * 12 + 1) - (year(registration_date) * 12 + month(registration_date)) - CASE WHEN day(registration_date) > 1 THEN 1 ELSE 0 END AS mac
      FROM customers)
SELECT c.customer_id, c.mac, c.tier_id, c.total_spent, coalesce(avg_v, 0), coalesce(max_v, 0), coalesce(min_v, 0), coalesce(std_v, 0),
       coalesce(n, 0), coalesce(CASE WHEN n > 1 THEN date_diff('day', f, l)::DOUBLE / (n - 1) END, 0),
       coalesce(date_diff('day', l, DATE '2025-01-01'), 9999), coalesce(date_diff('day', f, DATE '2025-01-01'), 0),
       coalesce(up, 0), coalesce(uc, 0), coalesce(ti, 0), coalesce(aq, 0), coalesce(o90, 0), coalesce(s90, 0),
       CASE WHEN l IS NOT NULL AND date_diff('day', l, DATE '2025-01-01') > 180 THEN 1 ELSE 0 END,
       CASE WHEN c.mac <> 0 THEN c.total_spent::DOUBLE / c.mac END
FROM c LEFT JOIN o USING (customer_id) LEFT JOIN l USING (customer_id)
"""

PRODUCT_FEATURES_COLUMNS = (
    "product_id long, margin decimal(11,2), margin_pct double, stock_ratio double, out_of_stock int, units long, "
    "revenue decimal(22,2), orders long, buyers long, avg_quantity double, days_since_first_sale int, "
    "days_since_last_sale int, velocity double, units_30d long, revenue_30d decimal(22,2), category_rank int"
)


def product_feature_frame(t: RetailTables, as_of: str = AS_OF) -> DataFrame:
    end = lit_date(as_of)
    lines = distinct_lines(t).join(completed_sales(t).select("sale_id", "customer_id", "sale_date"), "sale_id")
    recent = F.col("sale_date") >= F.date_sub(end, 30).cast("timestamp_ntz")
    agg = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.countDistinct("sale_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
        F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
        F.min(day_of("sale_date")).alias("_first"),
        F.max(day_of("sale_date")).alias("_last"),
        F.sum(F.when(recent, F.col("quantity"))).alias("units_30d"),
        F.sum(F.when(recent, F.col("line_total"))).alias("revenue_30d"),
    )
    zero_dec = F.lit(0).cast("decimal(22,2)")
    p = t.products.select("product_id", "category_id", "price", "cost_price", "stock", "reorder_level")
    base = (
        p.join(agg, "product_id", "left")
        .withColumn("margin", F.col("price") - F.coalesce("cost_price", F.lit(0).cast("decimal(10,2)")))
        .withColumn("margin_pct", F.when(F.col("price") != 0, F.lit(100.0) * F.col("margin").cast("double") / F.col("price").cast("double")))
        .withColumn("stock_ratio", F.when(F.col("reorder_level") != 0, F.col("stock") / F.col("reorder_level").cast("double")))
        .withColumn("out_of_stock", F.when(F.col("stock") == 0, 1).otherwise(0))
        .withColumn("days_since_first_sale", F.coalesce(F.datediff(end, "_first"), F.lit(0)))
        .withColumn("days_since_last_sale", F.coalesce(F.datediff(end, "_last"), F.lit(9999)))
        .fillna(0, subset=["units", "orders", "buyers", "units_30d"])
        .fillna(0.0, subset=["avg_quantity"])
        .withColumn("revenue", F.coalesce("revenue", zero_dec))
        .withColumn("revenue_30d", F.coalesce("revenue_30d", zero_dec))
        .withColumn(
            "velocity",
            F.when(F.col("days_since_first_sale") != 0, F.col("units") / F.col("days_since_first_sale").cast("double")).otherwise(0.0),
        )
    )
    # Rank within category with ties sharing a rank: an ordered scan per category
    # (split when a category is large), then the first position of each tie group.
    scanned = keyed_scan(base, ["category_id"], [F.col("revenue").desc(), F.col("product_id")])
    ties = scanned.groupBy(F.col("category_id").alias("_c"), F.col("revenue").alias("_r")).agg(F.min("_pos").alias("category_rank"))
    ranked = scanned.join(ties, F.col("category_id").eqNullSafe(F.col("_c")) & F.col("revenue").eqNullSafe(F.col("_r")))
    return conform(ranked, PRODUCT_FEATURES_COLUMNS)


def product_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One model-ready feature row per product."""
    return product_feature_frame(RetailTables(spark, root), as_of)


PRODUCT_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT d.*, s.customer_id, s.sale_date FROM sale_details d JOIN sale_headers s ON s.sale_id = d.sale_id
           WHERE lower(s.status) = 'completed'),
a AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue, count(DISTINCT sale_id) AS orders,
             count(DISTINCT customer_id) AS buyers, avg(quantity::DOUBLE) AS aq, min(CAST(sale_date AS DATE)) AS f,
             max(CAST(sale_date AS DATE)) AS l, sum(quantity) FILTER (WHERE sale_date >= TIMESTAMP '2024-12-02') AS u30,
             sum(line_total) FILTER (WHERE sale_date >= TIMESTAMP '2024-12-02') AS r30 FROM l GROUP BY 1),
b AS (SELECT p.product_id, p.category_id, p.price - coalesce(p.cost_price, 0) AS margin,
             CASE WHEN p.price <> 0 THEN 100.0 * (p.price - coalesce(p.cost_price, 0))::DOUBLE / p.price::DOUBLE END AS margin_pct,
             CASE WHEN p.reorder_level <> 0 THEN p.stock::DOUBLE / p.reorder_level END AS stock_ratio,
             CASE WHEN p.stock = 0 THEN 1 ELSE 0 END AS oos, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue,
             coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers, coalesce(aq, 0) AS aq,
             coalesce(date_diff('day', f, DATE '2025-01-01'), 0) AS dfs, coalesce(date_diff('day', l, DATE '2025-01-01'), 9999) AS dls,
             coalesce(u30, 0) AS u30, coalesce(r30, 0) AS r30
      FROM products p LEFT JOIN a USING (product_id))
SELECT product_id, margin, margin_pct, stock_ratio, oos, units, revenue, orders, buyers, aq, dfs, dls,
       CASE WHEN dfs <> 0 THEN units::DOUBLE / dfs ELSE 0 END, u30, r30,
       rank() OVER (PARTITION BY category_id ORDER BY revenue DESC) AS category_rank
FROM b
"""

DAILY_FEATURES_COLUMNS = (
    "sale_day date, revenue decimal(22,2), orders long, day_of_week int, week int, is_weekend int, is_pay_day int, "
    "is_holiday int, lag_1 decimal(22,2), lag_7 decimal(22,2), lag_30 decimal(22,2), ma_7 double, ma_30 double, "
    "std_7 double, growth_pct double, mtd_revenue decimal(32,2)"
)


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per selling day: calendar flags, lags, moving means and deviation, growth, month to date.

    Windows run over daily rows, bounded by the calendar.
    """
    t = RetailTables(spark, root)
    d = dated_sales(t).groupBy(day_of("sale_date").alias("sale_day")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    w = Window.orderBy("sale_day")
    rev = F.col("revenue").cast("double")
    dow = F.dayofweek("sale_day")
    out = (
        d.withColumn("day_of_week", dow)
        .withColumn("week", sunday_week("sale_day"))
        .withColumn("is_weekend", F.when(dow.isin(1, 7), 1).otherwise(0))
        .withColumn("is_pay_day", F.when(F.dayofmonth("sale_day").isin(1, 15), 1).otherwise(0))
        .withColumn("is_holiday", F.when((F.month("sale_day") == 12) & (F.dayofmonth("sale_day") > 15), 1).otherwise(0))
        .withColumn("lag_1", F.lag("revenue", 1).over(w))
        .withColumn("lag_7", F.lag("revenue", 7).over(w))
        .withColumn("lag_30", F.lag("revenue", 30).over(w))
        .withColumn("ma_7", F.avg(rev).over(w.rowsBetween(-6, 0)))
        .withColumn("ma_30", F.avg(rev).over(w.rowsBetween(-29, 0)))
        .withColumn("std_7", F.stddev_pop(rev).over(w.rowsBetween(-6, 0)))
        .withColumn(
            "growth_pct",
            F.when(F.col("lag_1") != 0, F.lit(100.0) * (rev - F.col("lag_1").cast("double")) / F.col("lag_1").cast("double")),
        )
        .withColumn(
            "mtd_revenue",
            F.sum("revenue").over(
                Window.partitionBy(F.year("sale_day"), F.month("sale_day"))
                .orderBy("sale_day")
                .rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return conform(out, DAILY_FEATURES_COLUMNS)


DAILY_FEATURES_SQL = """
WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(total_amount) AS revenue, count(*) AS orders FROM sale_headers
           WHERE lower(status) = 'completed' AND sale_date IS NOT NULL GROUP BY 1)
SELECT sale_day, revenue, orders, dayofweek(sale_day) + 1,
       floor((dayofyear(sale_day) + 7 - (dayofweek(sale_day) + 1)) / 7)::INT,
       CASE WHEN dayofweek(sale_day) IN (0, 6) THEN 1 ELSE 0 END, CASE WHEN day(sale_day) IN (1, 15) THEN 1 ELSE 0 END,
       CASE WHEN month(sale_day) = 12 AND day(sale_day) > 15 THEN 1 ELSE 0 END,
       lag(revenue, 1) OVER w, lag(revenue, 7) OVER w, lag(revenue, 30) OVER w,
       avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       stddev_pop(revenue::DOUBLE) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       CASE WHEN lag(revenue, 1) OVER w <> 0 THEN 100.0 * (revenue - lag(revenue, 1) OVER w)::DOUBLE / (lag(revenue, 1) OVER w)::DOUBLE END,
       sum(revenue) OVER (PARTITION BY year(sale_day), month(sale_day) ORDER BY sale_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM d WINDOW w AS (ORDER BY sale_day NULLS FIRST)
"""

FEATURE_STATISTICS_COLUMNS = "feature_set string, records long, avg_1 double, avg_2 double, avg_3 double, rate_pct double"


def feature_statistics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Row counts, feature means, churn rate and out-of-stock rate of the two feature sets."""
    t = RetailTables(spark, root)
    cf = customer_feature_frame(t, as_of).agg(
        F.lit("Customer Features").alias("feature_set"),
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_1"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_2"),
        F.avg(F.col("days_since_last_order").cast("double")).alias("avg_3"),
        (F.lit(100.0) * F.sum("is_churned") / F.count(F.lit(1))).alias("rate_pct"),
    )
    pf = product_feature_frame(t, as_of).agg(
        F.lit("Product Features").alias("feature_set"),
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("units").cast("double")).alias("avg_1"),
        F.avg(F.col("revenue").cast("double")).alias("avg_2"),
        F.lit(None).cast("double").alias("avg_3"),
        (F.lit(100.0) * F.sum("out_of_stock") / F.count(F.lit(1))).alias("rate_pct"),
    )
    return conform(cf.unionByName(pf), FEATURE_STATISTICS_COLUMNS)


NORMALIZED_FEATURES_COLUMNS = "customer_id long, z_spent double, z_orders double, z_recency double, is_churned int"


def normalized_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Population z-scores of stored spend, order count and recency per customer."""
    cf = customer_feature_frame(RetailTables(spark, root), as_of)
    cols = {"z_spent": "total_spent", "z_orders": "total_orders", "z_recency": "days_since_last_order"}
    stats = cf.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols.values()],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols.values()],
    )
    out = cf
    for z, c in cols.items():
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        out = out.withColumn(z, F.when(sd != 0, (F.col(c).cast("double") - mean) / sd))
    return conform(out, NORMALIZED_FEATURES_COLUMNS)


def churn_training_set(spark: SparkSession, root: str, as_of: str = AS_OF, min_tenure_days: int = 90) -> DataFrame:
    """Customer feature rows for training, leaving out customers registered in the last `min_tenure_days`."""
    t = RetailTables(spark, root)
    cutoff = F.date_sub(lit_date(as_of), min_tenure_days)
    eligible = t.customers.filter(F.col("registration_date") <= cutoff).select("customer_id")
    out = customer_feature_frame(t, as_of).join(eligible, "customer_id", "left_semi")
    return conform(out, CUSTOMER_FEATURES_COLUMNS)


# The stored lifetime spend is left out: it includes purchases of the period to predict.
MODEL_FEATURES = (
    "months_as_customer",
    "avg_order_value",
    "std_order_value",
    "total_orders",
    "avg_days_between_orders",
    "days_since_last_order",
    "days_since_first_order",
    "unique_products",
    "unique_categories",
    "total_items",
    "orders_last_90_days",
    "spending_last_90_days",
    "is_churned",
)

CHURN_MODEL_COLUMNS = "customer_id long, churned int, churn_probability double"


def churn_model(
    spark: SparkSession,
    root: str,
    cutoff: str = "2024-07-01",
    horizon_end: str = AS_OF,
    holdout_mod: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a churn classifier on features as of `cutoff` and score every customer registered before it.

    Label: no completed sale in [cutoff, horizon_end). Customers whose id is a
    multiple of `holdout_mod` are held out; the fitted pipeline, its feature
    list and the held-out ROC AUC are written under the run folder.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t = RetailTables(spark, root)
    start, end = lit_date(cutoff).cast("timestamp_ntz"), lit_date(horizon_end).cast("timestamp_ntz")
    before = completed_sales(t).filter(F.col("sale_date") < start)
    feats = customer_feature_frame(t, cutoff, sales=before)
    active = completed_sales(t).filter((F.col("sale_date") >= start) & (F.col("sale_date") < end)).select("customer_id").distinct()
    registered = t.customers.filter(F.col("registration_date") < lit_date(cutoff)).select("customer_id")
    data = (
        feats.join(registered, "customer_id", "left_semi")
        .join(active.withColumn("_bought", F.lit(1)), "customer_id", "left")
        .withColumn("churned", F.when(F.col("_bought").isNull(), 1).otherwise(0))
        .select("customer_id", "churned", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES])
    )
    data = data.checkpoint()
    train = data.filter(F.col("customer_id") % holdout_mod != 0)
    held = data.filter(F.col("customer_id") % holdout_mod == 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"),
            GBTClassifier(labelCol="churned", featuresCol="features", maxDepth=4, maxIter=40, seed=7),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(model.transform(held))
    target = out_dir or new_run_path(spark, "churn_model")
    model.write().overwrite().save(f"{target}/model")
    spark.createDataFrame([(json.dumps({"features": list(MODEL_FEATURES), "heldout_auc": auc}),)], "report string").coalesce(
        1
    ).write.mode("overwrite").text(f"{target}/report")
    scored = model.transform(data).withColumn("churn_probability", vector_to_array("probability")[1])
    return conform(scored, CHURN_MODEL_COLUMNS)
