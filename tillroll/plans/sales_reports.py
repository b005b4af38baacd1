"""Sales, product, inventory and staff reports.

Each job takes a Spark session and the folder holding the retail tables and
returns a lazy DataFrame with exactly the published columns. Aggregations run
as partial plus final aggregates, so hot keys (the walk-in customer, the best
selling product) are combined map-side before any shuffle. Totals used for
shares are attached as scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import (
    AS_OF,
    conform,
    day_of,
    days_between,
    is_completed,
    lit_date,
    pct,
    safe_div,
    sunday_week,
    whole_years,
    year_month,
)
from tillroll.operators.sales import completed_sales, distinct_lines, lines_with_sales
from tillroll.sources.tables import RetailTables

# ---------------------------------------------------------------- sales views

SALES_SUMMARY_COLUMNS = (
    "sale_id long, sale_date timestamp_ntz, sale_year int, sale_month int, sale_day_of_week int, "
    "customer_id long, customer_name string, customer_email string, tier_name string, "
    "employee_name string, payment_method string, subtotal decimal(12,2), discount_amount decimal(10,2), "
    "tax_amount decimal(10,2), total_amount decimal(12,2), status string"
)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per sale of a known customer, every status, with lookup names."""
    t = RetailTables(spark, root)
    s = t.sale_headers
    cust = t.customers.select(
        "customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"), "tier_id"
    )
    tiers = t.customer_tiers.select("tier_id", "tier_name")
    emps = t.employees.select("employee_id", F.col("name").alias("employee_name"))
    pays = t.payment_methods.select("payment_method_id", F.col("method_name").alias("payment_method"))
    out = (
        s.join(cust, "customer_id", "inner")
        .join(tiers, "tier_id", "left")
        .join(emps, "employee_id", "left")
        .join(pays, "payment_method_id", "left")
        .withColumn("sale_year", F.year("sale_date"))
        .withColumn("sale_month", F.month("sale_date"))
        .withColumn("sale_day_of_week", F.dayofweek("sale_date"))
    )
    return conform(out, SALES_SUMMARY_COLUMNS)


SALES_SUMMARY_SQL = """
SELECT s.sale_id, s.sale_date, year(s.sale_date) AS sale_year, month(s.sale_date) AS sale_month,
       dayofweek(s.sale_date) + 1 AS sale_day_of_week, s.customer_id, c.name AS customer_name,
       c.email AS customer_email, t.tier_name, e.name AS employee_name, p.method_name AS payment_method,
       s.subtotal, s.discount_amount, s.tax_amount, s.total_amount, s.status
FROM sale_headers s JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN customer_tiers t ON t.tier_id = c.tier_id
LEFT JOIN employees e ON e.employee_id = s.employee_id
LEFT JOIN payment_methods p ON p.payment_method_id = s.payment_method_id
"""

SALES_LINES_PROFIT_COLUMNS = (
    "sale_detail_id long, sale_id long, sale_date timestamp_ntz, status string, customer_id long, "
    "product_id long, product_name string, category_name string, quantity int, unit_price decimal(10,2), "
    "line_total decimal(10,2), cost_price decimal(10,2), profit decimal(22,2)"
)


def sales_lines_profit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sale line of a known sale and product, with names and profit against cost."""
    t = RetailTables(spark, root)
    lines = lines_with_sales(t, completed_only=False, sale_cols=("sale_date", "status", "customer_id"))
    prods = t.products.select("product_id", F.col("name").alias("product_name"), "category_id", "cost_price")
    cats = t.categories.select("category_id", "category_name")
    out = (
        lines.join(prods, "product_id", "inner")
        .join(cats, "category_id", "left")
        .withColumn("profit", F.col("line_total") - F.col("cost_price") * F.col("quantity"))
    )
    return conform(out, SALES_LINES_PROFIT_COLUMNS)


SALES_LINES_PROFIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details)
SELECT l.sale_detail_id, l.sale_id, s.sale_date, s.status, s.customer_id, l.product_id, p.name AS product_name,
       c.category_name, l.quantity, l.unit_price, l.line_total, p.cost_price,
       l.line_total - p.cost_price * l.quantity AS profit
FROM l JOIN sale_headers s ON s.sale_id = l.sale_id JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""

DAILY_SALES_COLUMNS = (
    "sale_day date, orders long, customers long, revenue decimal(22,2), avg_order double, "
    "min_order decimal(12,2), max_order decimal(12,2)"
)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day with completed sales: orders, customers, revenue, mean, min and max order."""
    t = RetailTables(spark, root)
    out = (
        completed_sales(t)
        .groupBy(day_of("sale_date").alias("sale_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("revenue"),
            F.min("total_amount").alias("min_order"),
            F.max("total_amount").alias("max_order"),
        )
        .withColumn("avg_order", safe_div(F.col("revenue"), F.col("orders")))
    )
    return conform(out, DAILY_SALES_COLUMNS)


DAILY_SALES_SQL = """
SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue, sum(total_amount)::DOUBLE / count(*) AS avg_order,
       min(total_amount) AS min_order, max(total_amount) AS max_order
FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1
"""

MONTHLY_SALES_COLUMNS = (
    "sale_year int, sale_month int, orders long, customers long, revenue decimal(22,2), avg_order double"
)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month with completed sales: orders, distinct customers, revenue, mean order."""
    t = RetailTables(spark, root)
    out = (
        completed_sales(t)
        .groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn("avg_order", safe_div(F.col("revenue"), F.col("orders")))
    )
    return conform(out, MONTHLY_SALES_COLUMNS)


MONTHLY_SALES_SQL = """
SELECT year(sale_date) AS sale_year, month(sale_date) AS sale_month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order
FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1, 2
"""

WEEKLY_SALES_REPORT_COLUMNS = (
    "period string, orders long, customers long, revenue decimal(22,2), avg_order double, "
    "discount decimal(20,2), tax decimal(20,2)"
)


def weekly_sales_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Completed sales per Sunday-first week of one calendar year."""
    t = RetailTables(spark, root)
    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    s = completed_sales(t).filter(
        (F.col("sale_date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("sale_date") < F.lit(end).cast("timestamp_ntz"))
    )
    period = F.concat(
        F.year("sale_date").cast("string"), F.lit("-W"), F.lpad(sunday_week("sale_date").cast("string"), 2, "0")
    )
    out = (
        s.groupBy(period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("revenue"),
            F.coalesce(F.sum("discount_amount"), F.lit(0)).alias("discount"),
            F.sum("tax_amount").alias("tax"),
        )
        .withColumn("avg_order", safe_div(F.col("revenue"), F.col("orders")))
    )
    return conform(out, WEEKLY_SALES_REPORT_COLUMNS)


WEEKLY_SALES_REPORT_SQL = """
SELECT year(sale_date)::VARCHAR || '-W' || lpad(floor((dayofyear(sale_date) + 7 - (dayofweek(sale_date) + 1)) / 7)::INT::VARCHAR, 2, '0') AS period,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS avg_order, coalesce(sum(discount_amount), 0) AS discount,
       sum(tax_amount) AS tax
FROM sale_headers
WHERE lower(status) = 'completed' AND sale_date >= TIMESTAMP '2024-01-01' AND sale_date < TIMESTAMP '2025-01-01'
GROUP BY 1
"""

SALES_TREND_COLUMNS = "period string, orders long, revenue decimal(22,2)"


def sales_trend(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Orders and revenue of the most recent calendar months that have completed sales."""
    t = RetailTables(spark, root)
    monthly = completed_sales(t).groupBy(year_month("sale_date").alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    # A top-k over the monthly aggregate: one row per month, so bounded by the calendar.
    out = monthly.orderBy(F.col("period").desc()).limit(months)
    return conform(out, SALES_TREND_COLUMNS)


SALES_TREND_SQL = """
SELECT * FROM (
  SELECT strftime(sale_date, '%Y-%m') AS period, count(*) AS orders, sum(total_amount) AS revenue
  FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1 ORDER BY 1 DESC LIMIT 12)
"""

DASHBOARD_SUMMARY_COLUMNS = (
    "revenue decimal(22,2), orders long, avg_order double, top_products array<bigint>, "
    "total_customers long, new_customers long, active_customers long, out_of_stock long, low_stock long"
)


def dashboard_summary(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """One row of headline figures for the `days` before `as_of`."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    start = F.date_sub(end, days)
    in_window = (F.col("sale_date") >= start.cast("timestamp_ntz")) & (F.col("sale_date") < end.cast("timestamp_ntz"))
    window_sales = t.sale_headers.filter(in_window)
    done = window_sales.filter(is_completed("status"))
    top = (
        distinct_lines(t)
        .join(done.select("sale_id"), "sale_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("rev"))
        .filter(F.col("rev").isNotNull())
        .orderBy(F.col("rev").desc(), F.col("product_id"))
        .limit(5)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("rev")).alias("r"), F.col("product_id").alias("p")))).alias("top"))
        .select(F.transform("top", lambda x: x["p"]).alias("top_products"))
    )
    cust = t.customers
    stats = cust.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if((F.col("registration_date") >= start) & (F.col("registration_date") < end)).alias("new_customers"),
    )
    stock = t.products.agg(
        F.count_if(F.col("stock") == 0).alias("out_of_stock"),
        F.count_if((F.col("stock") > 0) & (F.col("stock") <= F.col("reorder_level"))).alias("low_stock"),
    )
    head = done.agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order"),
    )
    out = head.select(
        "*",
        top.scalar().alias("top_products"),
        stats.select("total_customers").scalar().alias("total_customers"),
        stats.select("new_customers").scalar().alias("new_customers"),
        window_sales.select(F.countDistinct("customer_id")).scalar().alias("active_customers"),
        stock.select("out_of_stock").scalar().alias("out_of_stock"),
        stock.select("low_stock").scalar().alias("low_stock"),
    )
    return conform(out, DASHBOARD_SUMMARY_COLUMNS)


# ---------------------------------------------------------------- products

def _stock_status(stock, reorder):
    return (
        F.when(stock == 0, "Out of Stock")
        .when(stock <= reorder, "Low Stock")
        .when(stock <= reorder * 2, "Adequate")
        .otherwise("Well Stocked")
    )


PRODUCT_PERFORMANCE_COLUMNS = (
    "product_id long, line_count long, order_count long, units long, revenue decimal(22,2), "
    "profit decimal(22,2), margin_pct double, stock_status string"
)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per product, sold or not: completed-sales lines, orders, units, revenue, profit, margin, stock status."""
    t = RetailTables(spark, root)
    agg = (
        lines_with_sales(t, completed_only=True, sale_cols=())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("sale_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    p = t.products.select("product_id", "cost_price", "stock", "reorder_level")
    out = (
        p.join(agg, "product_id", "left")
        .fillna(0, subset=["line_count", "order_count", "units"])
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")))
        .withColumn("profit", F.col("revenue") - F.col("cost_price") * F.col("units"))
        .withColumn(
            "margin_pct",
            F.when((F.col("revenue") == 0) | F.col("profit").isNull(), F.lit(None)).otherwise(
                pct(F.col("profit"), F.col("revenue"))
            ),
        )
        .withColumn("stock_status", _stock_status(F.col("stock"), F.col("reorder_level")))
    )
    return conform(out, PRODUCT_PERFORMANCE_COLUMNS)


PRODUCT_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers s ON s.sale_id = d.sale_id
           WHERE lower(s.status) = 'completed'),
a AS (SELECT product_id, count(*) AS line_count, count(DISTINCT sale_id) AS order_count,
             sum(quantity) AS units, sum(line_total) AS revenue FROM l GROUP BY 1)
SELECT p.product_id, coalesce(line_count, 0) AS line_count, coalesce(order_count, 0) AS order_count,
       coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - p.cost_price * coalesce(units, 0) AS profit,
       CASE WHEN coalesce(revenue, 0) = 0 OR p.cost_price IS NULL THEN NULL
            ELSE 100.0 * (coalesce(revenue, 0) - p.cost_price * coalesce(units, 0))::DOUBLE / coalesce(revenue, 0)::DOUBLE END AS margin_pct,
       CASE WHEN p.stock = 0 THEN 'Out of Stock' WHEN p.stock <= p.reorder_level THEN 'Low Stock'
            WHEN p.stock <= 2 * p.reorder_level THEN 'Adequate' ELSE 'Well Stocked' END AS stock_status
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

CATEGORY_PERFORMANCE_COLUMNS = (
    "category_id long, category_name string, products long, orders long, units long, revenue decimal(22,2), "
    "avg_line double, revenue_share_pct double"
)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per category: products, completed orders, units, revenue, mean line and share of all revenue."""
    t = RetailTables(spark, root)
    cats = t.categories.select("category_id", "category_name")
    lines = lines_with_sales(t, completed_only=True, sale_cols=()).join(
        t.products.select("product_id", "category_id"), "product_id", "inner"
    )
    agg = lines.groupBy("category_id").agg(
        F.countDistinct("sale_id").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.avg(F.col("line_total").cast("double")).alias("avg_line"),
    )
    nprod = t.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    # Both aggregates have at most one row per category, a fixed-size lookup.
    base = (
        cats.join(nprod, "category_id", "left")
        .join(agg, "category_id", "left")
        .fillna(0, subset=["products", "orders", "units"])
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")))
    )
    total = base.agg(F.sum("revenue"))
    out = base.withColumn("revenue_share_pct", pct(F.col("revenue"), total.scalar()))
    return conform(out, CATEGORY_PERFORMANCE_COLUMNS)


CATEGORY_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers s ON s.sale_id = d.sale_id
           WHERE lower(s.status) = 'completed'),
a AS (SELECT p.category_id, count(DISTINCT l.sale_id) AS orders, sum(l.quantity) AS units,
             sum(l.line_total) AS revenue, avg(l.line_total::DOUBLE) AS avg_line
      FROM l JOIN products p ON p.product_id = l.product_id GROUP BY 1),
n AS (SELECT category_id, count(*) AS products FROM products GROUP BY 1),
b AS (SELECT c.category_id, c.category_name, coalesce(n.products, 0) AS products, coalesce(a.orders, 0) AS orders,
             coalesce(a.units, 0) AS units, coalesce(a.revenue, 0) AS revenue, a.avg_line
      FROM categories c LEFT JOIN n ON n.category_id = c.category_id LEFT JOIN a ON a.category_id = c.category_id)
SELECT *, 100.0 * revenue::DOUBLE / nullif((SELECT sum(revenue) FROM b), 0)::DOUBLE AS revenue_share_pct FROM b
"""

PRODUCT_CATEGORY_SHARE_COLUMNS = (
    "product_id long, category_id long, revenue decimal(22,2), category_revenue decimal(22,2), share_pct double"
)


def product_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each categorized product's completed revenue as a percent of its category's revenue."""
    t = RetailTables(spark, root)
    rev = (
        lines_with_sales(t, completed_only=True, sale_cols=())
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    prods = (
        t.products.filter(F.col("category_id").isNotNull())
        .select("product_id", "category_id")
        .join(rev, "product_id", "left")
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")))
    )
    # One row per category id: bounded by the category lookup, so it is broadcast
    # instead of joining every product through a 40-key shuffle.
    per_cat = prods.groupBy("category_id").agg(F.sum("revenue").alias("category_revenue"))
    out = prods.join(per_cat, "category_id", "inner").withColumn(
        "share_pct",
        F.when(F.col("category_revenue") == 0, F.lit(0.0)).otherwise(pct(F.col("revenue"), F.col("category_revenue"))),
    )
    return conform(out, PRODUCT_CATEGORY_SHARE_COLUMNS)


PRODUCT_CATEGORY_SHARE_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers s ON s.sale_id = d.sale_id
           WHERE lower(s.status) = 'completed'),
r AS (SELECT product_id, sum(line_total) AS revenue FROM l GROUP BY 1),
p AS (SELECT p.product_id, p.category_id, coalesce(r.revenue, 0) AS revenue FROM products p
      LEFT JOIN r ON r.product_id = p.product_id WHERE p.category_id IS NOT NULL),
c AS (SELECT category_id, sum(revenue) AS category_revenue FROM p GROUP BY 1)
SELECT p.product_id, p.category_id, p.revenue, c.category_revenue,
       CASE WHEN c.category_revenue = 0 THEN 0.0 ELSE 100.0 * p.revenue::DOUBLE / c.category_revenue::DOUBLE END AS share_pct
FROM p JOIN c ON c.category_id = p.category_id
"""

PRODUCT_VS_CATEGORY_MEAN_COLUMNS = (
    "product_id long, category_id long, revenue decimal(22,2), category_mean decimal(22,2), difference decimal(23,2)"
)


def product_vs_category_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each product's line revenue, whatever the sale's status, beside its category's mean.

    Unsold products count as 0. The means come from one row per category, not from a
    window that would gather a category's products in one task.
    """
    t = RetailTables(spark, root)
    sold = distinct_lines(t).groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    products = t.products.select("product_id", "category_id").join(sold, "product_id", "left").fillna(0, ["revenue"])
    exact_mean = F.sum("revenue").cast("decimal(30,2)") / F.count(F.lit(1))
    means = products.groupBy(F.col("category_id").alias("_category")).agg(F.round(exact_mean, 2).alias("category_mean"))
    out = products.join(means, F.col("category_id").eqNullSafe(F.col("_category")))
    return conform(out.withColumn("difference", F.col("revenue") - F.col("category_mean")), PRODUCT_VS_CATEGORY_MEAN_COLUMNS)


PRODUCT_VS_CATEGORY_MEAN_SQL = """
WITH r AS (SELECT product_id, sum(line_total) AS revenue FROM (SELECT DISTINCT * FROM sale_details) GROUP BY 1),
p AS (SELECT product_id, category_id, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue FROM products LEFT JOIN r USING (product_id)),
c AS (SELECT category_id, round(sum(revenue)::DOUBLE / count(*), 2)::DECIMAL(22,2) AS category_mean FROM p GROUP BY 1)
SELECT product_id, p.category_id, revenue, category_mean, revenue - category_mean
FROM p JOIN c ON p.category_id IS NOT DISTINCT FROM c.category_id
"""

CUSTOMER_CATEGORY_SPEND_COLUMNS = "customer_id long, category_id long, spend decimal(22,2), units long, orders long"


def customer_category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Completed spend, units and orders per (customer, product category)."""
    t = RetailTables(spark, root)
    lines = lines_with_sales(t, completed_only=True, sale_cols=("customer_id",)).join(
        t.products.select("product_id", "category_id"), "product_id", "inner"
    )
    out = lines.groupBy("customer_id", "category_id").agg(
        F.sum("line_total").alias("spend"), F.sum("quantity").alias("units"), F.countDistinct("sale_id").alias("orders")
    )
    return conform(out, CUSTOMER_CATEGORY_SPEND_COLUMNS)


CUSTOMER_CATEGORY_SPEND_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d)
SELECT s.customer_id, p.category_id, sum(l.line_total) AS spend, sum(l.quantity) AS units,
       count(DISTINCT l.sale_id) AS orders
FROM l JOIN sale_headers s ON s.sale_id = l.sale_id JOIN products p ON p.product_id = l.product_id
WHERE lower(s.status) = 'completed' GROUP BY 1, 2
"""

# ---------------------------------------------------------------- inventory

REORDER_REPORT_COLUMNS = (
    "product_id long, name string, sku string, category_name string, stock int, reorder_level int, "
    "suggested_qty int, estimated_cost decimal(22,2), alert_status string"
)


def reorder_report(spark: SparkSession, root: str) -> DataFrame:
    """Active products at or under their reorder level, with a suggested order and its cost."""
    t = RetailTables(spark, root)
    p = t.products.filter(F.col("is_active") & (F.col("stock") <= F.col("reorder_level")))
    out = (
        p.join(t.categories.select("category_id", "category_name"), "category_id", "left")
        .withColumn("suggested_qty", F.col("reorder_level") * 3 - F.col("stock"))
        .withColumn(
            "estimated_cost",
            F.coalesce(F.col("suggested_qty") * F.col("cost_price"), F.lit(0).cast("decimal(22,2)")),
        )
        .withColumn(
            "alert_status", F.when(F.col("stock") == 0, "OUT OF STOCK - URGENT").otherwise("LOW STOCK - REORDER")
        )
    )
    return conform(out, REORDER_REPORT_COLUMNS)


REORDER_REPORT_SQL = """
SELECT p.product_id, p.name, p.sku, c.category_name, p.stock, p.reorder_level,
       3 * p.reorder_level - p.stock AS suggested_qty,
       coalesce((3 * p.reorder_level - p.stock) * p.cost_price, 0) AS estimated_cost,
       CASE WHEN p.stock = 0 THEN 'OUT OF STOCK - URGENT' ELSE 'LOW STOCK - REORDER' END AS alert_status
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND p.stock <= p.reorder_level
"""


def _units_in_window(t: RetailTables, start, end) -> DataFrame:
    """Units per product over distinct lines whose sale (any status) falls in [start, end)."""
    sales = t.sale_headers.filter(
        (F.col("sale_date") >= start.cast("timestamp_ntz")) & (F.col("sale_date") < end.cast("timestamp_ntz"))
    ).select("sale_id")
    return distinct_lines(t).join(sales, "sale_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )


STOCK_COVER_COLUMNS = (
    "product_id long, stock int, reorder_level int, sold_30d long, daily_rate double, days_left long, status string"
)


def stock_cover(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Days of stock left per product at the recent sales rate, for products needing attention."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    sold = _units_in_window(t, F.date_sub(end, days), end)
    out = (
        t.products.select("product_id", "stock", "reorder_level")
        .join(sold, "product_id", "left")
        .withColumn("sold_30d", F.coalesce(F.col("units"), F.lit(0)).cast("long"))
        .withColumn("daily_rate", F.col("sold_30d") / F.lit(float(days)))
        .withColumn(
            "days_left",
            F.when(F.col("daily_rate") > 0, F.round(F.col("stock") / F.col("daily_rate"), 0)).otherwise(F.lit(999)),
        )
        .withColumn(
            "status",
            F.when(F.col("stock") <= 0, "URGENT: Out of Stock")
            .when(F.col("stock") <= F.col("reorder_level"), "Reorder Now")
            .when(F.col("stock") <= F.col("reorder_level") * 1.5, "Monitor Closely")
            .otherwise("Stock OK"),
        )
        .filter(F.col("status") != "Stock OK")
    )
    return conform(out, STOCK_COVER_COLUMNS)


STOCK_COVER_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d),
u AS (SELECT l.product_id, sum(l.quantity) AS units FROM l JOIN sale_headers s ON s.sale_id = l.sale_id
      WHERE s.sale_date >= TIMESTAMP '2024-12-02' AND s.sale_date < TIMESTAMP '2025-01-01' GROUP BY 1),
x AS (SELECT p.product_id, p.stock, p.reorder_level, coalesce(u.units, 0) AS sold_30d,
             coalesce(u.units, 0) / 30.0 AS daily_rate FROM products p LEFT JOIN u ON u.product_id = p.product_id),
y AS (SELECT *, CASE WHEN daily_rate > 0 THEN round(stock / daily_rate)::BIGINT ELSE 999 END AS days_left,
             CASE WHEN stock <= 0 THEN 'URGENT: Out of Stock' WHEN stock <= reorder_level THEN 'Reorder Now'
                  WHEN stock <= 1.5 * reorder_level THEN 'Monitor Closely' ELSE 'Stock OK' END AS status FROM x)
SELECT product_id, stock, reorder_level, sold_30d, daily_rate, days_left, status FROM y WHERE status <> 'Stock OK'
"""

INVENTORY_TURNOVER_COLUMNS = (
    "product_id long, category_name string, stock int, units_90d long, avg_monthly double, "
    "turnover_pct double, inventory_value decimal(22,2)"
)


def inventory_turnover(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Monthly turnover per categorized product from recent unit sales, with stock value at cost."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    sold = _units_in_window(t, F.date_sub(end, days), end)
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    out = (
        t.products.select("product_id", "category_id", "stock", "cost_price")
        .join(t.categories.select("category_id", "category_name"), "category_id", "inner")
        .join(sold, "product_id", "left")
        .withColumn("units_90d", units)
        .withColumn("avg_monthly", F.round(F.col("units_90d") / F.lit(3.0), 2))
        .withColumn(
            "turnover_pct",
            F.when(
                (F.col("stock") > 0) & (F.col("units_90d") > 0),
                F.round(F.lit(100.0) * (F.col("units_90d") / F.lit(3.0)) / F.col("stock"), 2),
            ).otherwise(F.lit(0.0)),
        )
        .withColumn("inventory_value", F.col("stock") * F.col("cost_price"))
    )
    return conform(out, INVENTORY_TURNOVER_COLUMNS)


INVENTORY_TURNOVER_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d),
u AS (SELECT l.product_id, sum(l.quantity) AS units FROM l JOIN sale_headers s ON s.sale_id = l.sale_id
      WHERE s.sale_date >= TIMESTAMP '2024-10-03' AND s.sale_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT p.product_id, c.category_name, p.stock, coalesce(u.units, 0) AS units_90d,
       round(coalesce(u.units, 0) / 3.0, 2) AS avg_monthly,
       CASE WHEN p.stock > 0 AND coalesce(u.units, 0) > 0 THEN round(100.0 * (u.units / 3.0) / p.stock, 2) ELSE 0 END AS turnover_pct,
       p.stock * p.cost_price AS inventory_value
FROM products p JOIN categories c ON c.category_id = p.category_id LEFT JOIN u ON u.product_id = p.product_id
"""

INVENTORY_MOVEMENT_COLUMNS = (
    "product_id long, purchased long, sold long, returned long, adjusted long, transferred long, entries long, "
    "last_movement timestamp_ntz"
)


def inventory_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per product ledger summary by transaction type, entry count and last movement."""
    t = RetailTables(spark, root)
    led = t.inventory_transactions
    q, typ = F.col("quantity"), F.col("transaction_type")

    def typed_sum(name):
        return F.coalesce(F.sum(F.when(typ == name, q)), F.lit(0))

    agg = led.groupBy("product_id").agg(
        typed_sum("purchase").alias("purchased"),
        F.abs(typed_sum("sale")).alias("sold"),
        typed_sum("return").alias("returned"),
        typed_sum("adjustment").alias("adjusted"),
        typed_sum("transfer").alias("transferred"),
        F.count(F.lit(1)).alias("entries"),
        F.max("transaction_date").alias("last_movement"),
    )
    out = t.products.select("product_id").join(agg, "product_id", "left").fillna(
        0, subset=["purchased", "sold", "returned", "adjusted", "transferred", "entries"]
    )
    return conform(out, INVENTORY_MOVEMENT_COLUMNS)


INVENTORY_MOVEMENT_SQL = """
WITH a AS (SELECT product_id,
  coalesce(sum(quantity) FILTER (WHERE transaction_type = 'purchase'), 0) AS purchased,
  abs(coalesce(sum(quantity) FILTER (WHERE transaction_type = 'sale'), 0)) AS sold,
  coalesce(sum(quantity) FILTER (WHERE transaction_type = 'return'), 0) AS returned,
  coalesce(sum(quantity) FILTER (WHERE transaction_type = 'adjustment'), 0) AS adjusted,
  coalesce(sum(quantity) FILTER (WHERE transaction_type = 'transfer'), 0) AS transferred,
  count(*) AS entries, max(transaction_date) AS last_movement
  FROM inventory_transactions GROUP BY 1)
SELECT p.product_id, coalesce(purchased, 0) AS purchased, coalesce(sold, 0) AS sold, coalesce(returned, 0) AS returned,
       coalesce(adjusted, 0) AS adjusted, coalesce(transferred, 0) AS transferred, coalesce(entries, 0) AS entries,
       last_movement
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

OPERATIONAL_ALERTS_COLUMNS = "alert_type string, entity_id long, name string, detail long"


def operational_alerts(spark: SparkSession, root: str, as_of: str = AS_OF, idle_days: int = 90) -> DataFrame:
    """Low-stock active products and idle active customers in one alert feed."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    low = t.products.filter(F.col("is_active") & (F.col("stock") <= F.col("reorder_level"))).select(
        F.lit("LOW_STOCK").alias("alert_type"),
        F.col("product_id").alias("entity_id"),
        "name",
        F.col("stock").cast("long").alias("detail"),
    )
    idle = t.customers.filter(
        F.col("is_active") & (F.col("last_purchase_date") < F.date_sub(end, idle_days))
    ).select(
        F.lit("INACTIVE_CUSTOMER").alias("alert_type"),
        F.col("customer_id").alias("entity_id"),
        "name",
        days_between(end, "last_purchase_date").cast("long").alias("detail"),
    )
    return conform(low.unionByName(idle), OPERATIONAL_ALERTS_COLUMNS)


OPERATIONAL_ALERTS_SQL = """
SELECT 'LOW_STOCK' AS alert_type, product_id AS entity_id, name, stock::BIGINT AS detail FROM products
WHERE is_active AND stock <= reorder_level
UNION ALL
SELECT 'INACTIVE_CUSTOMER', customer_id, name, date_diff('day', last_purchase_date, DATE '2025-01-01')
FROM customers WHERE is_active AND last_purchase_date < DATE '2024-10-03'
"""

NEVER_SOLD_PRODUCTS_COLUMNS = "product_id long, name string, stock int, price decimal(10,2)"


def never_sold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that appear on no sale line at all."""
    t = RetailTables(spark, root)
    out = t.products.join(t.sale_details.select("product_id"), "product_id", "left_anti")
    return conform(out, NEVER_SOLD_PRODUCTS_COLUMNS)


NEVER_SOLD_PRODUCTS_SQL = """
SELECT product_id, name, stock, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM sale_details d WHERE d.product_id = p.product_id)
"""

# ---------------------------------------------------------------- staff

EMPLOYEE_PERFORMANCE_COLUMNS = (
    "employee_id long, name string, manager_name string, tenure_years int, sales long, revenue decimal(22,2), "
    "avg_sale double, commission decimal(22,2)"
)


def employee_performance(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per active employee: manager, tenure, completed sales, revenue, mean sale, commission."""
    t = RetailTables(spark, root)
    emp = t.employees
    mgr = t.employees.select(F.col("employee_id").alias("manager_id"), F.col("name").alias("manager_name"))
    agg = (
        completed_sales(t)
        .filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_amount").alias("revenue"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_sale"),
        )
    )
    out = (
        emp.filter(F.col("is_active"))
        .join(mgr, "manager_id", "left")
        .join(agg, "employee_id", "left")
        .withColumn("tenure_years", whole_years("hire_date", lit_date(as_of)))
        .fillna(0, subset=["sales"])
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")))
        .withColumn("commission", F.round(F.col("revenue") * F.col("commission_rate") / F.lit(100), 2))
    )
    return conform(out, EMPLOYEE_PERFORMANCE_COLUMNS)


EMPLOYEE_PERFORMANCE_SQL = """
WITH a AS (SELECT employee_id, count(*) AS sales, sum(total_amount) AS revenue, avg(total_amount::DOUBLE) AS avg_sale
           FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT e.employee_id, e.name, m.name AS manager_name,
       (year(DATE '2025-01-01') - year(e.hire_date) - CASE WHEN month(e.hire_date) > 1 OR (month(e.hire_date) = 1 AND day(e.hire_date) > 1) THEN 1 ELSE 0 END)::INT AS tenure_years,
       coalesce(a.sales, 0) AS sales, coalesce(a.revenue, 0) AS revenue, a.avg_sale,
       round(coalesce(a.revenue, 0) * e.commission_rate * 0.01, 2) AS commission
FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
LEFT JOIN a ON a.employee_id = e.employee_id WHERE e.is_active
"""

EMPLOYEE_LEADERBOARD_COLUMNS = (
    "employee_id long, sales long, revenue decimal(22,2), customers long, days_worked long, "
    "revenue_per_day double, revenue_rank int, sales_rank int"
)


def employee_leaderboard(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Staff ranked by revenue and by sale count over the recent window, every status."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    s = t.sale_headers.filter(
        (F.col("sale_date") >= F.date_sub(end, days).cast("timestamp_ntz")) & (F.col("sale_date") < end.cast("timestamp_ntz"))
    )
    agg = (
        s.join(t.employees.select("employee_id"), "employee_id", "inner")
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_amount").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct(day_of("sale_date")).alias("days_worked"),
        )
        .withColumn("revenue_per_day", safe_div(F.col("revenue"), F.col("days_worked")))
    )
    # One row per employee: the staff table is a fixed-size lookup, so a global rank is cheap.
    out = agg.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last()))).withColumn(
        "sales_rank", F.rank().over(Window.orderBy(F.col("sales").desc()))
    )
    return conform(out, EMPLOYEE_LEADERBOARD_COLUMNS)


EMPLOYEE_LEADERBOARD_SQL = """
WITH a AS (SELECT s.employee_id, count(*) AS sales, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS customers,
                  count(DISTINCT CAST(sale_date AS DATE)) AS days_worked
           FROM sale_headers s JOIN employees e ON e.employee_id = s.employee_id
           WHERE sale_date >= TIMESTAMP '2024-12-02' AND sale_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT employee_id, sales, revenue, customers, days_worked, revenue::DOUBLE / days_worked AS revenue_per_day,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank, rank() OVER (ORDER BY sales DESC) AS sales_rank
FROM a
"""

EMPLOYEE_COMPENSATION_COLUMNS = (
    "employee_id long, salary decimal(10,2), month_sales decimal(22,2), commission decimal(22,2), total_pay decimal(22,2)"
)


def employee_compensation(spark: SparkSession, root: str, month: str = "2024-12", rate: float = 0.02) -> DataFrame:
    """Salary plus a flat-rate commission on one calendar month of each employee's sales."""
    t = RetailTables(spark, root)
    start = F.to_date(F.lit(month + "-01"))
    end = F.add_months(start, 1)
    s = t.sale_headers.filter(
        (F.col("sale_date") >= start.cast("timestamp_ntz")) & (F.col("sale_date") < end.cast("timestamp_ntz"))
    )
    agg = s.groupBy("employee_id").agg(F.sum("total_amount").alias("month_sales"))
    rate_lit = F.lit(str(rate)).cast("decimal(10,4)")
    out = (
        t.employees.select("employee_id", "salary")
        .join(agg, "employee_id", "left")
        .withColumn("commission", F.round(rate_lit * F.col("month_sales"), 2))
        .withColumn("total_pay", F.col("salary") + F.col("commission"))
    )
    return conform(out, EMPLOYEE_COMPENSATION_COLUMNS)


EMPLOYEE_COMPENSATION_SQL = """
WITH a AS (SELECT employee_id, sum(total_amount) AS month_sales FROM sale_headers
           WHERE sale_date >= TIMESTAMP '2024-12-01' AND sale_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT e.employee_id, e.salary, a.month_sales, round(0.02 * a.month_sales, 2) AS commission,
       e.salary + round(0.02 * a.month_sales, 2) AS total_pay
FROM employees e LEFT JOIN a ON a.employee_id = e.employee_id
"""

# ---------------------------------------------------------------- trees

EMPLOYEE_HIERARCHY_COLUMNS = "employee_id long, manager_id long, level int, path string"


def employee_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Reporting tree walked from active top-level employees: level and name path per reached employee."""
    t = RetailTables(spark, root)
    emp = t.employees.filter(F.col("is_active")).select("employee_id", "manager_id", "name")
    out = spark.sql(
        """
        WITH RECURSIVE walk (employee_id, manager_id, level, path) AS (
          SELECT employee_id, manager_id, 1, name FROM {emp} WHERE manager_id IS NULL
          UNION ALL
          SELECT e.employee_id, e.manager_id, w.level + 1, concat(w.path, ' > ', e.name)
          FROM {emp} e JOIN walk w ON e.manager_id = w.employee_id
        )
        SELECT * FROM walk
        """,
        emp=emp,
    )
    return conform(out, EMPLOYEE_HIERARCHY_COLUMNS)


EMPLOYEE_HIERARCHY_SQL = """
WITH RECURSIVE e AS (SELECT * FROM employees WHERE is_active),
walk (employee_id, manager_id, level, path) AS (
  SELECT employee_id, manager_id, 1, name FROM e WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, w.level + 1, w.path || ' > ' || e.name FROM e JOIN walk w ON e.manager_id = w.employee_id)
SELECT employee_id, manager_id, level, path FROM walk
"""

CATEGORY_TREE_COLUMNS = "category_id long, root_id long, depth int, path string"


def category_tree(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """Category tree expanded from its roots to `max_depth`, with depth, name path and root."""
    t = RetailTables(spark, root)
    cats = t.categories.select("category_id", "parent_category_id", "category_name")
    out = spark.sql(
        f"""
        WITH RECURSIVE walk (category_id, root_id, depth, path) AS (
          SELECT category_id, category_id, 1, category_name FROM {{cats}} WHERE parent_category_id IS NULL
          UNION ALL
          SELECT c.category_id, w.root_id, w.depth + 1, concat(w.path, ' > ', c.category_name)
          FROM {{cats}} c JOIN walk w ON c.parent_category_id = w.category_id
          WHERE w.depth < {int(max_depth)}
        )
        SELECT * FROM walk
        """,
        cats=cats,
    )
    return conform(out, CATEGORY_TREE_COLUMNS)


CATEGORY_TREE_SQL = """
WITH RECURSIVE walk (category_id, root_id, depth, path) AS (
  SELECT category_id, category_id, 1, category_name FROM categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, w.root_id, w.depth + 1, w.path || ' > ' || c.category_name
  FROM categories c JOIN walk w ON c.parent_category_id = w.category_id WHERE w.depth < 5)
SELECT * FROM walk
"""
