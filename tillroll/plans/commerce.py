"""Reports by payment, refund, stock and price, and running customer spend."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import conform, sunday_week, year_month
from tillroll.operators.graphs import ancestors
from tillroll.operators.ordering import keyed_scan
from tillroll.operators.sales import completed_sales, dated_sales, distinct_lines
from tillroll.sources.tables import RetailTables

SALES_BY_PAYMENT_METHOD_COLUMNS = (
    "payment_method_id long, month string, method_name string, orders long, revenue decimal(22,2), avg_order double, fees decimal(22,2)"
)


def sales_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue, mean order and processing fees per payment method and month."""
    t = RetailTables(spark, root)
    sums = dated_sales(t).groupBy("payment_method_id", year_month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
    )
    methods = t.payment_methods.select("payment_method_id", "method_name", "processing_fee_percentage")
    percent = F.coalesce("processing_fee_percentage", F.lit(0).cast("decimal(5,2)"))
    out = sums.join(methods, "payment_method_id", "left").withColumn("fees", F.round(F.col("revenue") * percent * F.lit(Decimal("0.01")), 2))
    return conform(out, SALES_BY_PAYMENT_METHOD_COLUMNS)


SALES_BY_PAYMENT_METHOD_SQL = """
WITH s AS (SELECT payment_method_id, strftime(sale_date, '%Y-%m') AS month, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue,
                  avg(total_amount::DOUBLE) AS avg_order
           FROM sale_headers WHERE lower(status) = 'completed' AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT s.payment_method_id, month, method_name, orders, revenue, avg_order,
       round(revenue::DECIMAL(22,2) * coalesce(processing_fee_percentage, 0)::DECIMAL(5,2) * 0.01, 2) AS fees
FROM s LEFT JOIN payment_methods USING (payment_method_id)
"""

REFUND_RATE_BY_PRODUCT_COLUMNS = (
    "product_id long, month string, completed_units long, refunded_units long, completed_revenue decimal(22,2), "
    "refunded_revenue decimal(22,2), unit_refund_pct double, revenue_refund_pct double"
)


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Refunded against completed units and revenue per product and month of the sale."""
    t = RetailTables(spark, root)
    status = F.lower("status")
    sales = t.sale_headers.filter(status.isin("completed", "refunded") & F.col("sale_date").isNotNull()).select(
        "sale_id", year_month("sale_date").alias("month"), (status == "refunded").alias("refunded")
    )
    total = lambda column, refunded: F.coalesce(F.sum(F.when(F.col("refunded") == refunded, F.col(column))), F.lit(0))
    out = distinct_lines(t).join(sales, "sale_id").groupBy("product_id", "month").agg(
        total("quantity", False).alias("completed_units"),
        total("quantity", True).alias("refunded_units"),
        total("line_total", False).alias("completed_revenue"),
        total("line_total", True).alias("refunded_revenue"),
    )
    for kind, column in (("units", "unit_refund_pct"), ("revenue", "revenue_refund_pct")):
        back, kept = F.col(f"refunded_{kind}").cast("double"), F.col(f"completed_{kind}").cast("double")
        out = out.withColumn(column, F.when(back + kept != 0, 100 * back / (back + kept)))
    return conform(out, REFUND_RATE_BY_PRODUCT_COLUMNS)


REFUND_RATE_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details),
s AS (SELECT l.product_id, strftime(h.sale_date, '%Y-%m') AS month,
             coalesce(sum(quantity) FILTER (WHERE lower(status) = 'completed'), 0) AS cu,
             coalesce(sum(quantity) FILTER (WHERE lower(status) = 'refunded'), 0) AS ru,
             coalesce(sum(line_total) FILTER (WHERE lower(status) = 'completed'), 0) AS cr,
             coalesce(sum(line_total) FILTER (WHERE lower(status) = 'refunded'), 0) AS rr
      FROM l JOIN sale_headers h USING (sale_id)
      WHERE lower(status) IN ('completed', 'refunded') AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT *, 100.0 * ru / nullif(cu + ru, 0) AS unit_refund_pct, 100.0 * rr::DOUBLE / nullif(cr + rr, 0)::DOUBLE AS revenue_refund_pct FROM s
"""

INVENTORY_RECONCILIATION_COLUMNS = "product_id long, stock int, net_movement long, difference long, last_movement timestamp_ntz"


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stored stock against the net movement of its stock ledger."""
    t = RetailTables(spark, root)
    moved = t.inventory_transactions.groupBy("product_id").agg(F.sum("quantity").alias("net"), F.max("transaction_date").alias("last_movement"))
    out = (
        t.products.select("product_id", "stock")
        .join(moved, "product_id", "full")
        .withColumn("net_movement", F.coalesce("net", F.lit(0)))
        .withColumn("difference", F.col("stock") - F.col("net_movement"))
    )
    return conform(out, INVENTORY_RECONCILIATION_COLUMNS)


INVENTORY_RECONCILIATION_SQL = """
WITH m AS (SELECT product_id, sum(quantity) AS net, max(transaction_date) AS last_movement FROM inventory_transactions GROUP BY 1)
SELECT product_id, stock, coalesce(net, 0) AS net_movement, stock - coalesce(net, 0) AS difference, last_movement
FROM products FULL JOIN m USING (product_id)
"""

CUSTOMER_RUNNING_SPEND_COLUMNS = "sale_id long, customer_id long, running_spend decimal(22,2), tier_id long"


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's completed spend after each order, and the loyalty tier reached by then."""
    t = RetailTables(spark, root)
    sales = completed_sales(t).select("sale_id", "customer_id", "sale_date", F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)").alias("spend"))
    run = keyed_scan(sales, ["customer_id"], [F.col("sale_date"), F.col("sale_id")], sums=["spend"]).withColumn("running_spend", F.col("_run_spend"))
    # One row per tier, highest first: the first that the spend reaches.
    tiers = t.customer_tiers.agg(
        F.array_sort(F.collect_list(F.struct((-F.col("min_purchases")).alias("below"), "tier_id"))).alias("tiers")
    ).scalar()
    reached = F.filter("tiers", lambda tier: tier["below"] >= -F.col("running_spend"))
    return conform(run.withColumn("tiers", tiers).withColumn("tier_id", F.get(reached, F.lit(0))["tier_id"]), CUSTOMER_RUNNING_SPEND_COLUMNS)


CUSTOMER_RUNNING_SPEND_SQL = """
WITH r AS (SELECT sale_id, customer_id, sum(coalesce(total_amount, 0)) OVER (
             PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, sale_id ROWS UNBOUNDED PRECEDING) AS running_spend
           FROM sale_headers WHERE lower(status) = 'completed')
SELECT *, (SELECT tier_id FROM customer_tiers WHERE min_purchases <= running_spend ORDER BY min_purchases DESC, tier_id LIMIT 1) AS tier_id FROM r
"""

CATEGORY_PRICE_LEADERS_COLUMNS = "product_id long, category_id long, price decimal(10,2), above_any boolean, above_all boolean"


def category_price_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Products at their category's highest price, ties kept, against the mean prices of the
    other categories: above any of them, above all of them."""
    products = RetailTables(spark, root).products.filter(F.col("category_id").isNotNull()).select("product_id", "category_id", "price")
    # One row per category, so a single ordered window is cheap.
    means = products.groupBy("category_id").agg(F.max("price").alias("highest"), F.avg(F.col("price").cast("double")).alias("mean"))
    order = Window.orderBy("category_id")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    means = means.select(
        "category_id",
        "highest",
        F.least(F.min("mean").over(before), F.min("mean").over(after)).alias("lowest_other"),
        F.greatest(F.max("mean").over(before), F.max("mean").over(after)).alias("highest_other"),
    )
    price = F.col("price").cast("double")
    out = (
        products.join(means, "category_id")
        .filter(F.col("price") == F.col("highest"))
        .withColumn("above_any", F.coalesce(price > F.col("lowest_other"), F.lit(False)))
        .withColumn("above_all", F.coalesce(price > F.col("highest_other"), F.lit(True)))
    )
    return conform(out, CATEGORY_PRICE_LEADERS_COLUMNS)


CATEGORY_PRICE_LEADERS_SQL = """
WITH p AS (SELECT product_id, category_id, price FROM products WHERE category_id IS NOT NULL),
m AS (SELECT category_id, avg(price::DOUBLE) AS mean FROM p GROUP BY 1)
SELECT product_id, category_id, price,
       EXISTS (SELECT 1 FROM m WHERE m.category_id <> p.category_id AND p.price::DOUBLE > mean) AS above_any,
       NOT EXISTS (SELECT 1 FROM m WHERE m.category_id <> p.category_id AND p.price::DOUBLE <= mean) AS above_all
FROM p WHERE (category_id, price) IN (SELECT category_id, max(price) FROM p GROUP BY 1)
"""

SALES_REPORT_COLUMNS = (
    "report_type string, period string, orders long, customers long, revenue decimal(22,2), avg_order double, "
    "discount decimal(20,2), tax decimal(20,2), periods_back int"
)


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales by day, Sunday-first week, month and quarter, each period with its place
    counted back from the latest."""
    d, year = F.col("sale_date"), F.year("sale_date").cast("string")
    periods = {
        "daily": F.date_format(d, "yyyy-MM-dd"),
        "weekly": F.concat(year, F.lit("-W"), F.lpad(sunday_week("sale_date").cast("string"), 2, "0")),
        "monthly": year_month("sale_date"),
        "quarterly": F.concat(year, F.lit("-Q"), F.quarter(d).cast("string")),
    }
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("report_type"), period.alias("period")) for kind, period in periods.items()]))
    sales = dated_sales(RetailTables(spark, root)).select("customer_id", "total_amount", "discount_amount", "tax_amount", kinds.alias("k"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    out = sales.groupBy("k.report_type", "k.period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        total("total_amount").alias("revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
        total("discount_amount").alias("discount"),
        total("tax_amount").alias("tax"),
    )
    latest = Window.partitionBy("report_type").orderBy(F.desc("period"))
    return conform(out.withColumn("periods_back", F.row_number().over(latest)), SALES_REPORT_COLUMNS)


SALES_REPORT_SQL = """
WITH s AS (SELECT * FROM sale_headers WHERE lower(status) = 'completed' AND sale_date IS NOT NULL),
k AS (SELECT 'daily' AS report_type, strftime(sale_date, '%Y-%m-%d') AS period, * FROM s
      UNION ALL SELECT 'weekly', year(sale_date)::VARCHAR || '-W' || lpad(((dayofyear(sale_date) + 6 - dayofweek(sale_date)) // 7)::VARCHAR, 2, '0'), * FROM s
      UNION ALL SELECT 'monthly', strftime(sale_date, '%Y-%m'), * FROM s
      UNION ALL SELECT 'quarterly', year(sale_date)::VARCHAR || '-Q' || quarter(sale_date)::VARCHAR, * FROM s),
a AS (SELECT report_type, period, count(*) AS orders, count(DISTINCT customer_id) AS customers, coalesce(sum(total_amount), 0) AS revenue,
             avg(total_amount::DOUBLE) AS avg_order, coalesce(sum(discount_amount), 0) AS discount, coalesce(sum(tax_amount), 0) AS tax
      FROM k GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY report_type ORDER BY period DESC) AS periods_back FROM a
"""

CATEGORY_ROLLUP_REVENUE_COLUMNS = (
    "category_id long, category_name string, parent_category_id long, own_revenue decimal(22,2), "
    "total_revenue decimal(22,2), total_units long, total_orders long"
)


def category_rollup_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, units and sales of every category with all categories below it.

    Lines are summed per category and sale before they are handed to the categories above,
    in each of which a sale counts once. Parents that form a cycle count each
    other's categories once.
    """
    t = RetailTables(spark, root)
    above = ancestors(t.categories, "category_id", "parent_category_id")
    lines = distinct_lines(t).join(completed_sales(t).select("sale_id"), "sale_id", "left_semi")
    products = t.products.select("product_id", "category_id").join(t.categories.select("category_id"), "category_id", "left_semi")
    sold = lines.join(products, "product_id").groupBy("category_id", "sale_id").agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    totals = sold.join(above, F.col("category_id") == F.col("node")).groupBy("ancestor").agg(
        F.sum(F.when(F.col("node") == F.col("ancestor"), F.col("revenue"))).alias("own_revenue"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units"),
        F.countDistinct("sale_id").alias("total_orders"),
    )
    sums = ["own_revenue", "total_revenue", "total_units", "total_orders"]
    out = t.categories.join(totals, F.col("category_id") == F.col("ancestor"), "left").fillna(0, sums)
    return conform(out, CATEGORY_ROLLUP_REVENUE_COLUMNS)


CATEGORY_ROLLUP_REVENUE_SQL = """
WITH RECURSIVE a AS (SELECT category_id AS node, category_id AS anc FROM categories
                     UNION SELECT a.node, c.parent_category_id FROM a JOIN categories c ON c.category_id = a.anc
                     WHERE c.parent_category_id IN (SELECT category_id FROM categories)),
l AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers s USING (sale_id) WHERE lower(s.status) = 'completed'),
p AS (SELECT l.*, category_id FROM l JOIN products USING (product_id)),
x AS (SELECT anc, sum(line_total) FILTER (node = anc) AS own, sum(line_total) AS total, sum(quantity) AS units, count(DISTINCT sale_id) AS orders
      FROM a JOIN p ON p.category_id = a.node GROUP BY 1)
SELECT c.category_id, category_name, parent_category_id, coalesce(own, 0), coalesce(total, 0), coalesce(units, 0), coalesce(orders, 0)
FROM categories c LEFT JOIN x ON x.anc = c.category_id
"""
