"""Smaller retail listings built on single relational patterns.

Each is a job in its own right (a margin list, a calendar of daily revenue, a
"load more" page of recent sales) and shows one pattern in its Spark form:
unpivot, full outer join, HAVING against a subquery, a generated calendar,
limit-plus-one paging, the nth distinct value, and null-aware NOT IN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import conform, day_of
from tillroll.operators.sales import completed_sales
from tillroll.sources.tables import RetailTables

PRODUCT_MARGINS_COLUMNS = "product_id long, price decimal(10,2), cost_price decimal(10,2), margin_pct double"


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    """Profit margin per product: 100 x (price - cost) / price, 0 unless both price and cost are positive."""
    t = RetailTables(spark, root)
    ok = (F.col("price") > 0) & (F.col("cost_price") > 0)
    margin = F.when(ok, F.round(F.lit(100.0) * (F.col("price") - F.col("cost_price")).cast("double") / F.col("price").cast("double"), 2))
    out = t.products.withColumn("margin_pct", F.coalesce(margin, F.lit(0.0)))
    return conform(out, PRODUCT_MARGINS_COLUMNS)


PRODUCT_MARGINS_SQL = """
SELECT product_id, price, cost_price,
       CASE WHEN price > 0 AND cost_price > 0 THEN round(100.0 * (price - cost_price)::DOUBLE / price::DOUBLE, 2) ELSE 0 END
FROM products
"""

SALE_AMOUNT_COMPONENTS_COLUMNS = "sale_id long, component string, amount decimal(12,2)"


def sale_amount_components(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's subtotal, discount, tax, shipping and total as component rows (nulls kept), for stacked charts."""
    t = RetailTables(spark, root)
    cols = ["subtotal", "discount_amount", "tax_amount", "shipping_amount", "total_amount"]
    s = t.sale_headers.select("sale_id", *[F.col(c).cast("decimal(12,2)").alias(c) for c in cols])
    out = s.unpivot("sale_id", cols, "component", "amount")
    return conform(out, SALE_AMOUNT_COMPONENTS_COLUMNS)


SALE_AMOUNT_COMPONENTS_SQL = """
SELECT sale_id, 'subtotal', subtotal FROM sale_headers UNION ALL SELECT sale_id, 'discount_amount', discount_amount FROM sale_headers
UNION ALL SELECT sale_id, 'tax_amount', tax_amount FROM sale_headers UNION ALL SELECT sale_id, 'shipping_amount', shipping_amount FROM sale_headers
UNION ALL SELECT sale_id, 'total_amount', total_amount FROM sale_headers
"""

CITY_PRESENCE_COLUMNS = "city string, customers long, employees long"


def city_presence(spark: SparkSession, root: str) -> DataFrame:
    """Customers and staff per city, including cities with only one of them (zero-filled)."""
    t = RetailTables(spark, root)
    c = t.customers.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("customers"))
    e = t.employees.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("employees"))
    out = c.join(e, "city", "full_outer").fillna(0, subset=["customers", "employees"])
    return conform(out, CITY_PRESENCE_COLUMNS)


CITY_PRESENCE_SQL = """
WITH c AS (SELECT city, count(*) AS n FROM customers WHERE city IS NOT NULL GROUP BY 1),
e AS (SELECT city, count(*) AS n FROM employees WHERE city IS NOT NULL GROUP BY 1)
SELECT coalesce(c.city, e.city), coalesce(c.n, 0), coalesce(e.n, 0) FROM c FULL OUTER JOIN e ON c.city = e.city
"""

LARGE_CATEGORIES_COLUMNS = "category_id long, products long, mean_products double"


def large_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories holding more products than the mean category (over categories that hold any)."""
    t = RetailTables(spark, root)
    per = t.products.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    mean = per.agg(F.avg("products")).scalar()
    out = per.withColumn("mean_products", mean).filter(F.col("products") > F.col("mean_products"))
    return conform(out, LARGE_CATEGORIES_COLUMNS)


LARGE_CATEGORIES_SQL = """
WITH p AS (SELECT category_id, count(*) AS n FROM products WHERE category_id IS NOT NULL GROUP BY 1)
SELECT category_id, n, (SELECT avg(n) FROM p) FROM p WHERE n > (SELECT avg(n) FROM p)
"""

REVENUE_CALENDAR_COLUMNS = "sale_day date, orders long, revenue decimal(22,2)"


def revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue for every calendar day between the first and last sale, zero-filled.

    The calendar is generated from the data's own date range, so it is bounded
    by the number of days, and joined to the daily aggregate.
    """
    t = RetailTables(spark, root)
    daily = completed_sales(t).groupBy(day_of("sale_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    bounds = daily.agg(F.min("sale_day").alias("lo"), F.max("sale_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("sale_day"))
    out = days.join(daily, "sale_day", "left").fillna(0, subset=["orders"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(22,2)"))
    )
    return conform(out, REVENUE_CALENDAR_COLUMNS)


REVENUE_CALENDAR_SQL = """
WITH d AS (SELECT CAST(sale_date AS DATE) AS sale_day, count(*) AS n, sum(total_amount) AS r FROM sale_headers
           WHERE lower(status) = 'completed' AND sale_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM d)
SELECT c.sale_day, coalesce(d.n, 0), coalesce(d.r, 0) FROM c LEFT JOIN d USING (sale_day)
"""

RECENT_SALES_PAGE_COLUMNS = "sale_id long, sale_date timestamp_ntz, total_amount decimal(12,2), has_more boolean"


def recent_sales_page(spark: SparkSession, root: str, before: str = "2025-01-01 00:00:00", n: int = 20) -> DataFrame:
    """The newest `n` sales before a time, with a flag telling whether older sales remain ("load more").

    One extra row is fetched to decide the flag; only n + 1 rows are ever sorted.
    """
    t = RetailTables(spark, root)
    cut = F.to_timestamp_ntz(F.lit(before))
    top = t.sale_headers.filter(F.col("sale_date") < cut).orderBy(F.col("sale_date").desc(), F.col("sale_id").desc()).limit(n + 1)
    more = top.agg(F.count(F.lit(1)) > n).scalar()
    out = top.orderBy(F.col("sale_date").desc(), F.col("sale_id").desc()).limit(n).withColumn("has_more", more)
    return conform(out, RECENT_SALES_PAGE_COLUMNS)


RECENT_SALES_PAGE_SQL = """
WITH b AS (SELECT * FROM sale_headers WHERE sale_date < TIMESTAMP '2025-01-01 00:00:00')
SELECT sale_id, sale_date, total_amount, (SELECT count(*) FROM b) > 20 FROM b ORDER BY sale_date DESC, sale_id DESC LIMIT 20
"""

CUSTOMER_PAGES_BY_ID_COLUMNS = "direction string, customer_id long, position int, name string, first_id long, last_id long"


def customer_pages_by_id(spark: SparkSession, root: str, given: int = 30, size: int = 20) -> DataFrame:
    """The pages of customers before and after a given id, each in ascending order.

    Each page is a top-k read next to the id; the table is never sorted. `first_id` and
    `last_id` tell whether there is more on either side.
    """
    t = RetailTables(spark, root)
    ids = F.col("customer_id")
    after = t.customers.where(ids > given).orderBy(ids).limit(size).withColumn("direction", F.lit("next"))
    before = t.customers.where(ids < given).orderBy(ids.desc()).limit(size).withColumn("direction", F.lit("previous"))
    ends = t.customers.agg(F.struct(F.min(ids).alias("first_id"), F.max(ids).alias("last_id")))
    place = F.row_number().over(Window.partitionBy("direction").orderBy("customer_id"))
    out = after.union(before).withColumn("position", place).withColumn("ends", ends.scalar())
    return conform(out.select("*", "ends.*"), CUSTOMER_PAGES_BY_ID_COLUMNS)


CUSTOMER_PAGES_BY_ID_SQL = """
WITH p AS (SELECT 'next' AS direction, * FROM (SELECT * FROM customers WHERE customer_id > 30 ORDER BY customer_id LIMIT 20)
           UNION ALL SELECT 'previous', * FROM (SELECT * FROM customers WHERE customer_id < 30 ORDER BY customer_id DESC LIMIT 20))
SELECT direction, customer_id, row_number() OVER (PARTITION BY direction ORDER BY customer_id), name,
       (SELECT min(customer_id) FROM customers), (SELECT max(customer_id) FROM customers) FROM p
"""

NTH_PRICE_PRODUCTS_COLUMNS = "product_id long, price decimal(10,2)"


def nth_price_products(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """All products priced at the nth highest distinct price."""
    t = RetailTables(spark, root)
    prices = t.products.select("price").filter(F.col("price").isNotNull()).distinct()
    nth = prices.orderBy(F.col("price").desc()).offset(n - 1).limit(1)
    out = t.products.join(nth, "price", "left_semi")
    return conform(out, NTH_PRICE_PRODUCTS_COLUMNS)


NTH_PRICE_PRODUCTS_SQL = """
SELECT product_id, price FROM products
WHERE price = (SELECT price FROM (SELECT DISTINCT price FROM products WHERE price IS NOT NULL) ORDER BY price DESC LIMIT 1 OFFSET 2)
"""

PRODUCTS_OUTSIDE_LISTS_COLUMNS = "product_id long, category_id long"


def products_outside_category_list(spark: SparkSession, root: str, parent_id: int = 1) -> DataFrame:
    """Products whose category is NOT IN the children of a parent category, with SQL's null-aware meaning.

    If any child id is null the NOT IN test is unknown for every product and no
    row qualifies; a product with a null category never qualifies either.
    """
    t = RetailTables(spark, root)
    children = t.categories.filter(F.col("parent_category_id") == parent_id).select("category_id")
    out = spark.sql(
        "SELECT product_id, category_id FROM {p} WHERE category_id NOT IN (SELECT category_id FROM {c})",
        p=t.products,
        c=children,
    )
    return conform(out, PRODUCTS_OUTSIDE_LISTS_COLUMNS)


PRODUCTS_OUTSIDE_LISTS_SQL = """
SELECT product_id, category_id FROM products
WHERE category_id NOT IN (SELECT category_id FROM categories WHERE parent_category_id = 1)
"""
