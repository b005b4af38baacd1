"""OLAP over the sales fact: roll-ups, cube, slices, drill-downs, pivots and rankings.

All reports read the same fact rows (distinct lines of completed sales with a
known product and customer, amounts to cents). Multi-level subtotals use
Spark's grouping sets, which expand each row once and aggregate all levels in
a single shuffle instead of one scan per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import conform, month_index, pct
from tillroll.operators.ordering import keyed_scan
from tillroll.operators.sales import distinct_lines, lines_with_sales
from tillroll.plans.warehouse import SALES_FACT_SQL, fact_rows
from tillroll.sources.tables import RetailTables


FACT_ATTRIBUTES = "sale_date timestamp_ntz, category_id long, category_name string, state string, city string"


def fact_with_dims(t: RetailTables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Fact rows with sale date, product category and name, and customer state and city.

    Only sales in [start, end) are read, if given, so the scan skips other dates.
    """
    sales = t.sale_headers
    if start:
        sales = sales.where(F.col("sale_date") >= F.to_timestamp_ntz(F.lit(start)))
    if end:
        sales = sales.where(F.col("sale_date") < F.to_timestamp_ntz(F.lit(end)))
    products = t.products.select("product_id", "cost_price", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id", "left"
    )
    customers = t.customers.select("customer_id", "state", "city")
    return fact_rows(distinct_lines(t), sales, products, customers, FACT_ATTRIBUTES)


FACT_DIMS_SQL = (
    "WITH f0 AS (" + SALES_FACT_SQL + "), f AS (SELECT f0.*, s.sale_date, p.category_id, c.category_name, cu.state, cu.city "
    "FROM f0 JOIN sale_headers s ON s.sale_id = f0.sale_id JOIN products p ON p.product_id = f0.product_id "
    "LEFT JOIN categories c ON c.category_id = p.category_id JOIN customers cu ON cu.customer_id = f0.customer_id)"
)

OLAP_ROLLUP_COLUMNS = (
    "hierarchy string, level int, k1 string, k2 string, k3 string, revenue decimal(22,2), lines long, units long, customers long"
)


#: Hierarchies of the roll-up, from the coarsest key down.
HIERARCHIES = {"category_year": ["category", "year"], "state_city": ["state", "city"], "time": ["year", "quarter", "month"]}


def olap_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue subtotals along category-year, state-city and year-quarter-month hierarchies, with totals.

    The levels of all hierarchies are grouping sets of one aggregate over one fact.
    """
    keys = ["category", "year", "quarter", "month", "state", "city"]
    f = fact_with_dims(RetailTables(spark, root)).select(
        F.col("category_name").alias("category"),
        *[getattr(F, part)("sale_date").cast("string").alias(part) for part in ("year", "quarter", "month")],
        "state",
        "city",
        "line_total",
        "quantity",
        "customer_id",
    )
    levels = [(name, parts[:n]) for name, parts in HIERARCHIES.items() for n in range(len(parts) + 1)]
    sets = [list(chosen) for chosen in dict.fromkeys(tuple(parts) for _, parts in levels)]
    cells = f.groupingSets(sets, *keys).agg(
        F.sum("line_total").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.countDistinct("customer_id").alias("customers"),
        F.grouping_id().alias("_set"),
    )

    def place(name: str, parts: list[str]) -> Column:
        """Where a cell of these keys stands in a hierarchy; null for all other cells."""
        left_out = sum(2 ** (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in parts)
        columns = [F.col(part) for part in parts] + [F.lit(None).cast("string")] * (3 - len(parts))
        named = [column.alias(f"k{i + 1}") for i, column in enumerate(columns)]
        return F.when(F.col("_set") == left_out, F.struct(F.lit(name).alias("hierarchy"), F.lit(len(parts)).alias("level"), *named))

    # The grand total belongs to every hierarchy.
    places = F.filter(F.array(*[place(*level) for level in levels]), lambda p: p.isNotNull())
    out = cells.withColumn("_place", F.explode(places)).select("_place.*", "revenue", "lines", "units", "customers")
    return conform(out, OLAP_ROLLUP_COLUMNS)


OLAP_ROLLUP_SQL = (
    FACT_DIMS_SQL
    + """, g AS (SELECT category_name::VARCHAR AS c, year(sale_date)::VARCHAR AS y, quarter(sale_date)::VARCHAR AS q,
                  month(sale_date)::VARCHAR AS m, state, city, line_total, quantity, customer_id FROM f)
SELECT 'category_year', 2 - grouping(c) - grouping(y), c, y, NULL, sum(line_total), count(*), sum(quantity), count(DISTINCT customer_id)
FROM g GROUP BY ROLLUP (c, y)
UNION ALL
SELECT 'state_city', 2 - grouping(state) - grouping(city), state, city, NULL, sum(line_total), count(*), sum(quantity), count(DISTINCT customer_id)
FROM g GROUP BY ROLLUP (state, city)
UNION ALL
SELECT 'time', 3 - grouping(y) - grouping(q) - grouping(m), y, q, m, sum(line_total), count(*), sum(quantity), count(DISTINCT customer_id)
FROM g GROUP BY ROLLUP (y, q, m)
"""
)

OLAP_CUBE_COLUMNS = "grouping_id int, category_id long, year int, revenue decimal(22,2), units long, lines long"


def olap_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal of category by year: detail cells, per category, per year and the grand total."""
    f = fact_with_dims(RetailTables(spark, root)).withColumn("year", F.year("sale_date"))
    out = f.cube("category_id", "year").agg(
        F.grouping_id().alias("grouping_id"),
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return conform(out, OLAP_CUBE_COLUMNS)


OLAP_CUBE_SQL = (
    FACT_DIMS_SQL
    + """
SELECT grouping(category_id, year(sale_date)) AS gid, category_id, year(sale_date), sum(line_total), sum(quantity), count(*)
FROM f GROUP BY CUBE (category_id, year(sale_date))
"""
)

OLAP_SLICE_DICE_COLUMNS = "cut string, category_id long, state string, revenue decimal(22,2), profit decimal(22,2), lines long"


def olap_slice_dice(
    spark: SparkSession,
    root: str,
    year: int = 2024,
    states: tuple[str, ...] = ("North Province", "South Province"),
    categories: tuple[int, int] = (9, 20),
) -> DataFrame:
    """A slice (one year, by category) and a dice (year, states and category range, by category and state)."""
    in_year = fact_with_dims(RetailTables(spark, root), f"{year}-01-01", f"{year + 1}-01-01")
    cells = in_year.groupingSets([["category_id"], ["category_id", "state"]], "category_id", "state").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("profit_amount").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.when(F.grouping("state") == 1, "slice").otherwise("dice").alias("cut"),
    )
    # The dice is cut along its own keys, so whole cells can be dropped after the aggregate.
    diced = F.col("state").isin(*states) & F.col("category_id").between(*categories)
    return conform(cells.where((F.col("cut") == "slice") | diced), OLAP_SLICE_DICE_COLUMNS)


OLAP_SLICE_DICE_SQL = (
    FACT_DIMS_SQL
    + """
SELECT 'slice', category_id, NULL, sum(line_total), sum(profit_amount), count(*) FROM f WHERE year(sale_date) = 2024 GROUP BY 2
UNION ALL
SELECT 'dice', category_id, state, sum(line_total), sum(profit_amount), count(*) FROM f
WHERE year(sale_date) = 2024 AND state IN ('North Province', 'South Province') AND category_id BETWEEN 9 AND 20 GROUP BY 2, 3
"""
)

OLAP_DRILL_COLUMNS = "level string, k string, revenue decimal(22,2), units long, lines long"


def olap_drill(spark: SparkSession, root: str) -> DataFrame:
    """Revenue drilled down by year, month and day, and by category and product, in one pass."""
    f = fact_with_dims(RetailTables(spark, root)).select(
        F.date_format("sale_date", "yyyy").alias("year"),
        F.date_format("sale_date", "yyyy-MM").alias("month"),
        F.date_format("sale_date", "yyyy-MM-dd").alias("day"),
        F.col("category_id").cast("string").alias("category"),
        F.col("product_id").cast("string").alias("product"),
        "line_total",
        "quantity",
    )
    levels = ["year", "month", "day", "category", "product"]
    g = f.groupingSets([[lv] for lv in levels], *levels).agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        *[F.grouping(lv).alias(f"_g_{lv}") for lv in levels],
    )
    level = None
    key = None
    for lv in levels:
        cond = F.col(f"_g_{lv}") == 0
        level = F.when(cond, F.lit(lv)) if level is None else level.when(cond, F.lit(lv))
        key = F.when(cond, F.col(lv)) if key is None else key.when(cond, F.col(lv))
    out = g.select(level.alias("level"), key.alias("k"), "revenue", "units", "lines")
    return conform(out, OLAP_DRILL_COLUMNS)


OLAP_DRILL_SQL = (
    FACT_DIMS_SQL
    + """
SELECT 'year', strftime(sale_date, '%Y'), sum(line_total), sum(quantity), count(*) FROM f GROUP BY 2
UNION ALL SELECT 'month', strftime(sale_date, '%Y-%m'), sum(line_total), sum(quantity), count(*) FROM f GROUP BY 2
UNION ALL SELECT 'day', strftime(sale_date, '%Y-%m-%d'), sum(line_total), sum(quantity), count(*) FROM f GROUP BY 2
UNION ALL SELECT 'category', category_id::VARCHAR, sum(line_total), sum(quantity), count(*) FROM f GROUP BY 2
UNION ALL SELECT 'product', product_id::VARCHAR, sum(line_total), sum(quantity), count(*) FROM f GROUP BY 2
"""
)

OLAP_PIVOT_COLUMNS = (
    "axis string, category_name string, " + ", ".join(f"c{i} decimal(22,2)" for i in range(1, 13)) + ", total decimal(22,2)"
)


def olap_pivot(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Category-by-month revenue for one year, and category-by-weekday revenue over all years."""
    f = fact_with_dims(RetailTables(spark, root)).select(
        "category_name", "line_total", F.dayofweek("sale_date").alias("day"), F.when(F.year("sale_date") == year, F.month("sale_date")).alias("month")
    )

    def cells(part: str, n: int) -> list[Column]:
        """Conditional sums, so that a category's row is one partial-plus-final aggregate."""
        return [F.sum(F.when(F.col(part) == i, F.col("line_total"))).alias(f"{part}_{i}") for i in range(1, n + 1)]

    sums = f.groupBy("category_name").agg(
        *cells("month", 12),
        *cells("day", 7),
        F.sum(F.when(F.col("month").isNotNull(), F.col("line_total"))).alias("month_total"),
        F.sum("line_total").alias("day_total"),
        F.count("month").alias("in_year"),
    )

    def row(axis: str, part: str, n: int) -> Column:
        amount = lambda i: F.coalesce(F.col(f"{part}_{i}"), F.lit(0)) if i <= n else F.lit(None)
        columns = [amount(i).cast("decimal(22,2)").alias(f"c{i}") for i in range(1, 13)]
        return F.struct(F.lit(axis).alias("axis"), *columns, F.col(f"{part}_total").cast("decimal(22,2)").alias("total"))

    rows = F.array(F.when(F.col("in_year") > 0, row("month", "month", 12)), row("weekday", "day", 7))
    out = sums.select("category_name", F.explode(rows).alias("_row")).where("_row IS NOT NULL").select("category_name", "_row.*")
    return conform(out, OLAP_PIVOT_COLUMNS)


OLAP_PIVOT_SQL = (
    FACT_DIMS_SQL
    + """
SELECT 'month', category_name, """
    + ", ".join(f"coalesce(sum(line_total) FILTER (WHERE month(sale_date) = {i}), 0)" for i in range(1, 13))
    + """, sum(line_total) FROM f WHERE year(sale_date) = 2024 GROUP BY 2
UNION ALL
SELECT 'weekday', category_name, """
    + ", ".join(f"coalesce(sum(line_total) FILTER (WHERE dayofweek(sale_date) = {i - 1}), 0)" for i in range(1, 8))
    + ", NULL, NULL, NULL, NULL, NULL, sum(line_total) FROM f GROUP BY 2"
)

OLAP_YOY_CATEGORY_COLUMNS = (
    "category_id long, rev_2024 decimal(22,2), rev_2023 decimal(22,2), change decimal(23,2), change_pct double"
)


def olap_yoy_category(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Category revenue in `year` against the year before, with absolute and percent change."""
    f = fact_with_dims(RetailTables(spark, root), f"{year - 1}-01-01", f"{year + 1}-01-01").withColumn("_y", F.year("sale_date"))
    zero = F.lit(0).cast("decimal(22,2)")
    out = (
        f.groupBy("category_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_y") == year, F.col("line_total"))), zero).alias("rev_2024"),
            F.coalesce(F.sum(F.when(F.col("_y") == year - 1, F.col("line_total"))), zero).alias("rev_2023"),
        )
        .withColumn("change", F.col("rev_2024") - F.col("rev_2023"))
        .withColumn("change_pct", pct(F.col("change"), F.col("rev_2023"), 2))
    )
    return conform(out, OLAP_YOY_CATEGORY_COLUMNS)


OLAP_YOY_CATEGORY_SQL = (
    FACT_DIMS_SQL
    + """, a AS (SELECT category_id, coalesce(sum(line_total) FILTER (WHERE year(sale_date) = 2024), 0) AS r4,
                  coalesce(sum(line_total) FILTER (WHERE year(sale_date) = 2023), 0) AS r3 FROM f
           WHERE year(sale_date) IN (2023, 2024) GROUP BY 1)
SELECT category_id, r4, r3, r4 - r3, round(100.0 * (r4 - r3)::DOUBLE / nullif(r3, 0)::DOUBLE, 2) FROM a
"""
)

OLAP_QOQ_COLUMNS = "year int, quarter int, revenue decimal(22,2), prev_revenue decimal(22,2), change_pct double"


def olap_qoq(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly fact revenue against the calendar-previous quarter (across year ends)."""
    f = fact_with_dims(RetailTables(spark, root))
    q = f.filter("sale_date IS NOT NULL").groupBy(F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter")).agg(
        F.sum("line_total").alias("revenue")
    ).withColumn("_qi", F.col("year") * 4 + F.col("quarter"))
    prev = q.select((F.col("_qi") + 1).alias("_qi"), F.col("revenue").alias("prev_revenue"))
    out = q.join(prev, "_qi", "left").withColumn(
        "change_pct", pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), 2)
    )
    return conform(out, OLAP_QOQ_COLUMNS)


OLAP_QOQ_SQL = (
    FACT_DIMS_SQL
    + """, q AS (SELECT year(sale_date) AS y, quarter(sale_date) AS qt, sum(line_total) AS r FROM f WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT a.y, a.qt, a.r, b.r, round(100.0 * (a.r - b.r)::DOUBLE / nullif(b.r, 0)::DOUBLE, 2)
FROM q a LEFT JOIN q b ON b.y * 4 + b.qt = a.y * 4 + a.qt - 1
"""
)

OLAP_TOP_PRODUCTS_COLUMNS = (
    "rank int, product_id long, revenue decimal(22,2), running decimal(32,2), share_pct double, cumulative_pct double"
)


def olap_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top products by fact revenue with running total, share and cumulative share of all revenue."""
    f = fact_with_dims(RetailTables(spark, root))
    per = f.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    total = per.agg(F.sum("revenue")).scalar()
    # A top-k: only k rows reach the final window.
    top = per.orderBy(F.col("revenue").desc(), "product_id").limit(k)
    w = Window.orderBy(F.col("revenue").desc(), "product_id")
    out = (
        top.withColumn("rank", F.row_number().over(w))
        .withColumn("running", F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("share_pct", pct(F.col("revenue"), total))
        .withColumn("cumulative_pct", pct(F.col("running"), total))
    )
    return conform(out, OLAP_TOP_PRODUCTS_COLUMNS)


OLAP_TOP_PRODUCTS_SQL = (
    FACT_DIMS_SQL
    + """, p AS (SELECT product_id, sum(line_total) AS r FROM f GROUP BY 1),
t AS (SELECT sum(r)::DOUBLE AS tot FROM p),
k AS (SELECT row_number() OVER (ORDER BY r DESC, product_id) AS rank, product_id, r,
             sum(r) OVER (ORDER BY r DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM p)
SELECT rank, product_id, r, running, 100.0 * r / tot, 100.0 * running / tot FROM k, t WHERE rank <= 10
"""
)

OLAP_MOVING_AVERAGE_COLUMNS = "sale_day date, revenue decimal(22,2), ma7 double"


def olap_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row moving average of daily fact revenue (windows over daily rows)."""
    f = fact_with_dims(RetailTables(spark, root))
    d = f.filter("sale_date IS NOT NULL").groupBy(F.to_date("sale_date").alias("sale_day")).agg(F.sum("line_total").alias("revenue"))
    w = Window.orderBy("sale_day").rowsBetween(-6, 0)
    out = d.withColumn("ma7", F.avg(F.col("revenue").cast("double")).over(w))
    return conform(out, OLAP_MOVING_AVERAGE_COLUMNS)


OLAP_MOVING_AVERAGE_SQL = (
    FACT_DIMS_SQL
    + """, d AS (SELECT CAST(sale_date AS DATE) AS sale_day, sum(line_total) AS revenue FROM f WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT sale_day, revenue, avg(revenue::DOUBLE) OVER (ORDER BY sale_day NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) FROM d
"""
)

OLAP_MTD_COMPARE_COLUMNS = (
    "day_of_month int, current decimal(22,2), current_mtd decimal(32,2), previous decimal(22,2), previous_mtd decimal(32,2)"
)


def olap_mtd_compare(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Daily and month-to-date revenue of a month beside the previous month's on the same day numbers."""
    y, m = (int(x) for x in month.split("-"))
    first_of = lambda index: f"{(index - 1) // 12:04d}-{(index - 1) % 12 + 1:02d}-01"
    this = y * 12 + m
    f = fact_with_dims(RetailTables(spark, root), first_of(this - 1), first_of(this + 1))
    is_current = month_index("sale_date") == this
    days = f.groupBy(F.dayofmonth("sale_date").alias("day_of_month")).agg(
        F.sum(F.when(is_current, F.col("line_total"))).alias("current"),
        F.sum(F.when(~is_current, F.col("line_total"))).alias("previous"),
        F.count_if(is_current).alias("_lines"),
    )
    w = Window.orderBy("day_of_month").rowsBetween(Window.unboundedPreceding, 0)  # at most 31 rows
    out = (
        days.where("_lines > 0")
        .withColumn("current_mtd", F.sum("current").over(w))
        .withColumn("previous_mtd", F.sum("previous").over(w))
    )
    return conform(out, OLAP_MTD_COMPARE_COLUMNS)


OLAP_MTD_COMPARE_SQL = (
    FACT_DIMS_SQL
    + """, d AS (SELECT year(sale_date) * 12 + month(sale_date) AS mi, day(sale_date) AS dom, sum(line_total) AS r FROM f GROUP BY 1, 2),
c AS (SELECT dom, r FROM d WHERE mi = 2024 * 12 + 3), p AS (SELECT dom, r FROM d WHERE mi = 2024 * 12 + 2)
SELECT c.dom, c.r, sum(c.r) OVER w, p.r, sum(p.r) OVER w FROM c LEFT JOIN p USING (dom)
WINDOW w AS (ORDER BY c.dom ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

OLAP_CONTRIBUTION_COLUMNS = "category_name string, revenue decimal(22,2), profit decimal(22,2), revenue_pct double, profit_pct double"


def olap_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of total fact revenue and of total profit."""
    f = fact_with_dims(RetailTables(spark, root))
    per = f.groupBy("category_name").agg(F.sum("line_total").alias("revenue"), F.sum("profit_amount").alias("profit"))
    tot_r = per.agg(F.sum("revenue")).scalar()
    tot_p = per.agg(F.sum("profit")).scalar()
    out = per.withColumn("revenue_pct", pct(F.col("revenue"), tot_r, 2)).withColumn("profit_pct", pct(F.col("profit"), tot_p, 2))
    return conform(out, OLAP_CONTRIBUTION_COLUMNS)


OLAP_CONTRIBUTION_SQL = (
    FACT_DIMS_SQL
    + """, c AS (SELECT category_name, sum(line_total) AS r, sum(profit_amount) AS p FROM f GROUP BY 1)
SELECT category_name, r, p, round(100.0 * r::DOUBLE / (SELECT sum(r) FROM c)::DOUBLE, 2),
       round(100.0 * p::DOUBLE / nullif((SELECT sum(p) FROM c), 0)::DOUBLE, 2) FROM c
"""
)

OLAP_PARETO_COLUMNS = "product_id long, revenue decimal(22,2), rank long, cumulative_pct double, pareto_group string"


def olap_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Rank all products by fact revenue and label the top 80% of cumulative revenue.

    The cumulative sum over all products runs as a skew-safe ordered scan.
    """
    f = fact_with_dims(RetailTables(spark, root))
    per = f.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    total = per.agg(F.sum("revenue")).scalar()
    scanned = keyed_scan(per, [], [F.col("revenue").desc(), F.col("product_id")], sums=["revenue"])
    share = F.lit(100.0) * F.col("_run_revenue").cast("double") / total.cast("double")
    out = (
        scanned.withColumn("rank", F.col("_pos"))
        .withColumn("cumulative_pct", F.round(share, 2))
        .withColumn("pareto_group", F.when(share <= 80, "Top 80%").otherwise("Bottom 20%"))
    )
    return conform(out, OLAP_PARETO_COLUMNS)


OLAP_PARETO_SQL = (
    FACT_DIMS_SQL
    + """, p AS (SELECT product_id, sum(line_total) AS r FROM f GROUP BY 1),
k AS (SELECT product_id, r, row_number() OVER (ORDER BY r DESC, product_id) AS rank,
             100.0 * (sum(r) OVER (ORDER BY r DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
             / (SELECT sum(r) FROM p)::DOUBLE AS cp FROM p)
SELECT product_id, r, rank, round(cp, 2), CASE WHEN cp <= 80 THEN 'Top 80%' ELSE 'Bottom 20%' END FROM k
"""
)

CATEGORY_MONTH_SUBTOTALS_COLUMNS = "gset string, category_id long, month string, revenue decimal(22,2), units long"


def category_month_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Completed line revenue by (category, month), category, month and in total, as grouping sets."""
    t = RetailTables(spark, root)
    lines = lines_with_sales(t, completed_only=True, sale_cols=("sale_date",)).join(
        t.products.select("product_id", "category_id"), "product_id"
    ).withColumn("month", F.date_format("sale_date", "yyyy-MM"))
    g = lines.groupingSets([["category_id", "month"], ["category_id"], ["month"], []], "category_id", "month").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.grouping_id().alias("_gid"),
    )
    names = F.when(F.col("_gid") == 0, "category_month").when(F.col("_gid") == 1, "category").when(
        F.col("_gid") == 2, "month"
    ).otherwise("total")
    return conform(g.withColumn("gset", names), CATEGORY_MONTH_SUBTOTALS_COLUMNS)


CATEGORY_MONTH_SUBTOTALS_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d),
j AS (SELECT p.category_id, strftime(s.sale_date, '%Y-%m') AS month, l.line_total, l.quantity FROM l
      JOIN sale_headers s ON s.sale_id = l.sale_id JOIN products p ON p.product_id = l.product_id WHERE lower(s.status) = 'completed')
SELECT CASE grouping(category_id, month) WHEN 0 THEN 'category_month' WHEN 1 THEN 'category' WHEN 2 THEN 'month' ELSE 'total' END,
       category_id, month, sum(line_total), sum(quantity)
FROM j GROUP BY GROUPING SETS ((category_id, month), (category_id), (month), ())
"""
