"""Data-quality checks and validated loading of raw extracts.

Each check is a filter or an anti/semi join over whole tables, emitted as
(check_name, record_id) rows, so findings can be listed, counted or joined back
to the records. Reconciliations aggregate the child table once and join on the
parent key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import AS_OF, SALE_STATUSES, conform, day_of, is_blank, lit_date, lit_ts
from tillroll.operators.sales import completed_sales, distinct_lines, tier_for_spend
from tillroll.session import new_run_path
from tillroll.sources.schemas import TABLE_DDL, schema_of
from tillroll.sources.tables import RetailTables

# Accepted e-mail shape, matched against the whole value.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# A phone number is exactly ten ASCII digits.
PHONE_PATTERN = r"^[0-9]{10}\z"

FINDING_COLUMNS = "check_name string, record_id long"


def _finding(df: DataFrame, name: str, id_col: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.col(id_col).alias("record_id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _line_formula():
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,2)"))
    return F.col("unit_price") * F.col("quantity") * (F.lit(1) - disc / F.lit(100))


def _header_formula():
    return F.col("subtotal") - F.col("discount_amount") + F.col("tax_amount")


DQ_ORPHANS_COLUMNS = FINDING_COLUMNS


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Records whose foreign keys point at nothing (null keys pass)."""
    t = RetailTables(spark, root)
    lines = distinct_lines(t)

    def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
        keys = parent.select(F.col(pk).alias(fk))
        return child.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")

    out = _union(
        [
            _finding(orphans(t.sale_headers, "customer_id", t.customers, "customer_id"), "sale_missing_customer", "sale_id"),
            _finding(orphans(lines, "sale_id", t.sale_headers, "sale_id"), "line_missing_sale", "sale_detail_id"),
            _finding(orphans(lines, "product_id", t.products, "product_id"), "line_missing_product", "sale_detail_id"),
            _finding(orphans(t.products, "category_id", t.categories, "category_id"), "product_missing_category", "product_id"),
            _finding(orphans(t.customers, "tier_id", t.customer_tiers, "tier_id"), "customer_invalid_tier", "customer_id"),
            _finding(orphans(t.employees, "manager_id", t.employees, "employee_id"), "employee_invalid_manager", "employee_id"),
        ]
    )
    return conform(out, DQ_ORPHANS_COLUMNS)


DQ_ORPHANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details)
SELECT 'sale_missing_customer', sale_id FROM sale_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'line_missing_sale', sale_detail_id FROM l WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM sale_headers)
UNION ALL SELECT 'line_missing_product', sale_detail_id FROM l WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'product_missing_category', product_id FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'customer_invalid_tier', customer_id FROM customers WHERE tier_id IS NOT NULL AND tier_id NOT IN (SELECT tier_id FROM customer_tiers)
UNION ALL SELECT 'employee_invalid_manager', employee_id FROM employees WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees)
"""

DQ_ARITHMETIC_COLUMNS = "check_name string, record_id long, difference decimal(32,6)"


def dq_arithmetic(spark: SparkSession, root: str, tolerance: int = 1) -> DataFrame:
    """Sales and lines whose stored amounts disagree with the header and line formulas by more than a rupee."""
    t = RetailTables(spark, root)
    h = t.sale_headers.withColumn("difference", F.abs(_header_formula() - F.col("total_amount"))).filter(
        F.col("difference") > tolerance
    )
    lines = distinct_lines(t).withColumn("difference", F.abs(_line_formula() - F.col("line_total"))).filter(
        F.col("difference") > tolerance
    )
    out = h.select(F.lit("header_total").alias("check_name"), F.col("sale_id").alias("record_id"), "difference").unionByName(
        lines.select(F.lit("line_total").alias("check_name"), F.col("sale_detail_id").alias("record_id"), "difference")
    )
    return conform(out, DQ_ARITHMETIC_COLUMNS)


DQ_ARITHMETIC_SQL = """
SELECT 'header_total', sale_id, abs(subtotal - discount_amount + tax_amount - total_amount) FROM sale_headers
WHERE abs(subtotal - discount_amount + tax_amount - total_amount) > 1
UNION ALL
SELECT 'line_total', sale_detail_id, abs(unit_price * quantity * (1 - coalesce(discount, 0) * 0.01) - line_total)
FROM (SELECT DISTINCT * FROM sale_details) WHERE abs(unit_price * quantity * (1 - coalesce(discount, 0) * 0.01) - line_total) > 1
"""

DQ_RECONCILE_COLUMNS = "check_name string, record_id long, stored decimal(22,2), expected decimal(22,2)"


def dq_reconcile(spark: SparkSession, root: str, tolerance: int = 1) -> DataFrame:
    """Sale headers against their lines (before tax), and stored customer spend against completed sales."""
    t = RetailTables(spark, root)
    line_sums = distinct_lines(t).groupBy("sale_id").agg(F.sum("line_total").alias("_ls"))
    h = (
        t.sale_headers.join(line_sums, "sale_id", "left")
        .withColumn("expected", F.coalesce("_ls", F.lit(0).cast("decimal(20,2)")))
        .withColumn("stored", F.col("subtotal") - F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")))
        .filter(F.abs(F.col("stored") - F.col("expected")) > tolerance)
        .select(F.lit("header_vs_lines").alias("check_name"), F.col("sale_id").alias("record_id"), "stored", "expected")
    )
    spend = completed_sales(t).groupBy("customer_id").agg(F.sum("total_amount").alias("_s"))
    c = (
        t.customers.join(spend, "customer_id", "left")
        .withColumn("expected", F.coalesce("_s", F.lit(0).cast("decimal(22,2)")))
        .withColumn("stored", F.col("total_spent"))
        .filter(F.abs(F.col("stored") - F.col("expected")) > tolerance)
        .select(F.lit("stored_spend").alias("check_name"), F.col("customer_id").alias("record_id"), "stored", "expected")
    )
    return conform(h.unionByName(c), DQ_RECONCILE_COLUMNS)


DQ_RECONCILE_SQL = """
WITH ls AS (SELECT sale_id, sum(line_total) AS s FROM (SELECT DISTINCT * FROM sale_details) GROUP BY 1),
sp AS (SELECT customer_id, sum(total_amount) AS s FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT 'header_vs_lines', h.sale_id, h.subtotal - coalesce(h.discount_amount, 0), coalesce(ls.s, 0) FROM sale_headers h
LEFT JOIN ls USING (sale_id) WHERE abs(h.subtotal - coalesce(h.discount_amount, 0) - coalesce(ls.s, 0)) > 1
UNION ALL
SELECT 'stored_spend', c.customer_id, c.total_spent, coalesce(sp.s, 0) FROM customers c LEFT JOIN sp USING (customer_id)
WHERE abs(c.total_spent - coalesce(sp.s, 0)) > 1
"""

DQ_RANGES_COLUMNS = FINDING_COLUMNS


def dq_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Records with values out of range; null values do not offend."""
    t = RetailTables(spark, root)
    s, p, lines = t.sale_headers, t.products, distinct_lines(t)
    out = _union(
        [
            _finding(
                s.filter((F.col("total_amount") < 0) | (F.col("subtotal") < 0) | (F.col("tax_amount") < 0)),
                "sale_negative_amount",
                "sale_id",
            ),
            _finding(lines.filter(F.col("quantity") <= 0), "line_bad_quantity", "sale_detail_id"),
            _finding(p.filter((F.col("price") < 0) | (F.col("cost_price") < 0)), "product_negative_price", "product_id"),
            _finding(p.filter(F.col("stock") < 0), "product_negative_stock", "product_id"),
            _finding(p.filter((F.col("price") < 100) | (F.col("price") > 10000000)), "product_suspicious_price", "product_id"),
            _finding(lines.filter((F.col("discount") < 0) | (F.col("discount") > 100)), "line_bad_discount", "sale_detail_id"),
            _finding(
                s.filter(~F.lower(F.trim(F.col("status"))).isin(*SALE_STATUSES)), "sale_unknown_status", "sale_id"
            ),
        ]
    )
    return conform(out, DQ_RANGES_COLUMNS)


DQ_RANGES_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details)
SELECT 'sale_negative_amount', sale_id FROM sale_headers WHERE total_amount < 0 OR subtotal < 0 OR tax_amount < 0
UNION ALL SELECT 'line_bad_quantity', sale_detail_id FROM l WHERE quantity <= 0
UNION ALL SELECT 'product_negative_price', product_id FROM products WHERE price < 0 OR cost_price < 0
UNION ALL SELECT 'product_negative_stock', product_id FROM products WHERE stock < 0
UNION ALL SELECT 'product_suspicious_price', product_id FROM products WHERE price < 100 OR price > 10000000
UNION ALL SELECT 'line_bad_discount', sale_detail_id FROM l WHERE discount < 0 OR discount > 100
UNION ALL SELECT 'sale_unknown_status', sale_id FROM sale_headers
  WHERE lower(trim(status)) NOT IN ('pending', 'processing', 'completed', 'cancelled', 'refunded')
"""

DQ_DUPLICATES_COLUMNS = "check_name string, group_value string, duplicate_count long, ids string"


def _dup_groups(df: DataFrame, name: str, id_col: str, keys: list, shown) -> DataFrame:
    """Groups of two or more rows sharing `keys`, with their ids in ascending order.

    Listing the ids is the point of this report; a group holds repeated records,
    which the checks exist to keep rare.
    """
    g = df.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("duplicate_count"),
        F.array_join(F.sort_array(F.collect_list(F.col(id_col))).cast("array<string>"), ",").alias("ids"),
        F.first(shown, ignorenulls=False).alias("group_value"),
    )
    return g.filter(F.col("duplicate_count") >= 2).select(F.lit(name).alias("check_name"), "group_value", "duplicate_count", "ids")


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated customer and employee e-mails, repeated SKUs, and customers sharing name and city."""
    t = RetailTables(spark, root)
    norm_email = F.lower(F.trim(F.col("email")))
    c, e, p = t.customers, t.employees, t.products
    name_city = F.concat_ws("|", F.lower(F.trim(F.col("name"))), F.lower(F.trim(F.col("city"))))
    out = _union(
        [
            _dup_groups(c.filter(F.col("email").isNotNull()), "customer_email", "customer_id", [norm_email], norm_email),
            _dup_groups(e.filter(F.col("email").isNotNull()), "employee_email", "employee_id", [norm_email], norm_email),
            _dup_groups(p.filter(F.col("sku").isNotNull()), "product_sku", "product_id", [F.col("sku")], F.lower(F.trim(F.col("sku")))),
            _dup_groups(c, "customer_name_city", "customer_id", [F.lower(F.col("name")), F.lower(F.col("city"))], name_city),
        ]
    )
    return conform(out, DQ_DUPLICATES_COLUMNS)


DQ_DUPLICATES_SQL = """
SELECT 'customer_email', lower(trim(email)), count(*), string_agg(customer_id::VARCHAR, ',' ORDER BY customer_id) FROM customers
WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(*) >= 2
UNION ALL
SELECT 'employee_email', lower(trim(email)), count(*), string_agg(employee_id::VARCHAR, ',' ORDER BY employee_id) FROM employees
WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(*) >= 2
UNION ALL
SELECT 'product_sku', min(lower(trim(sku))), count(*), string_agg(product_id::VARCHAR, ',' ORDER BY product_id) FROM products
WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) >= 2
UNION ALL
SELECT 'customer_name_city', min(concat_ws('|', lower(trim(name)), lower(trim(city)))), count(*),
       string_agg(customer_id::VARCHAR, ',' ORDER BY customer_id) FROM customers GROUP BY lower(name), lower(city) HAVING count(*) >= 2
"""

DQ_REQUIRED_COLUMNS = FINDING_COLUMNS


def dq_required(spark: SparkSession, root: str) -> DataFrame:
    """Records missing required values: blank names and e-mails, null prices and sale totals."""
    t = RetailTables(spark, root)
    out = _union(
        [
            _finding(t.customers.filter(is_blank("name")), "customer_name_blank", "customer_id"),
            _finding(t.customers.filter(is_blank("email")), "customer_email_blank", "customer_id"),
            _finding(t.products.filter(is_blank("name")), "product_name_blank", "product_id"),
            _finding(t.products.filter(F.col("price").isNull()), "product_price_null", "product_id"),
            _finding(t.sale_headers.filter(F.col("total_amount").isNull()), "sale_total_null", "sale_id"),
        ]
    )
    return conform(out, DQ_REQUIRED_COLUMNS)


DQ_REQUIRED_SQL = """
SELECT 'customer_name_blank', customer_id FROM customers WHERE name IS NULL OR trim(name) = ''
UNION ALL SELECT 'customer_email_blank', customer_id FROM customers WHERE email IS NULL OR trim(email) = ''
UNION ALL SELECT 'product_name_blank', product_id FROM products WHERE name IS NULL OR trim(name) = ''
UNION ALL SELECT 'product_price_null', product_id FROM products WHERE price IS NULL
UNION ALL SELECT 'sale_total_null', sale_id FROM sale_headers WHERE total_amount IS NULL
"""

DQ_FORMATS_COLUMNS = FINDING_COLUMNS


def dq_formats(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose e-mail or phone, as stored, does not match the expected format."""
    t = RetailTables(spark, root)
    c = t.customers
    out = _finding(c.filter(F.col("email").isNotNull() & ~F.col("email").rlike(EMAIL_PATTERN)), "invalid_email", "customer_id").unionByName(
        _finding(c.filter(F.col("phone").isNotNull() & ~F.col("phone").rlike(PHONE_PATTERN)), "invalid_phone", "customer_id")
    )
    return conform(out, DQ_FORMATS_COLUMNS)


DQ_FORMATS_SQL = """
SELECT 'invalid_email', customer_id FROM customers
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')
UNION ALL SELECT 'invalid_phone', customer_id FROM customers WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}')
"""

DQ_TEMPORAL_COLUMNS = FINDING_COLUMNS


def dq_temporal(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Future-dated sales and registrations, first sales before registration, stale last-purchase dates."""
    t = RetailTables(spark, root)
    first = t.sale_headers.groupBy("customer_id").agg(F.min("sale_date").alias("_first"))
    last_done = completed_sales(t).groupBy("customer_id").agg(F.max("sale_date").alias("_last"))
    c = t.customers
    before = c.join(first, "customer_id").filter(day_of("_first") < F.col("registration_date"))
    stale = c.join(last_done, "customer_id").filter(
        F.col("_last").isNotNull()
        & (F.col("last_purchase_date").isNull() | (F.col("last_purchase_date") != day_of("_last")))
    )
    out = _union(
        [
            _finding(t.sale_headers.filter(F.col("sale_date") > lit_ts(f"{as_of} 00:00:00")), "sale_in_future", "sale_id"),
            _finding(c.filter(F.col("registration_date") > lit_date(as_of)), "registration_in_future", "customer_id"),
            _finding(before, "sale_before_registration", "customer_id"),
            _finding(stale, "stale_last_purchase", "customer_id"),
        ]
    )
    return conform(out, DQ_TEMPORAL_COLUMNS)


DQ_TEMPORAL_SQL = """
WITH f AS (SELECT customer_id, min(sale_date) AS f FROM sale_headers GROUP BY 1),
l AS (SELECT customer_id, max(sale_date) AS l FROM sale_headers WHERE lower(status) = 'completed' GROUP BY 1)
SELECT 'sale_in_future', sale_id FROM sale_headers WHERE sale_date > TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'registration_in_future', customer_id FROM customers WHERE registration_date > DATE '2025-01-01'
UNION ALL SELECT 'sale_before_registration', c.customer_id FROM customers c JOIN f USING (customer_id) WHERE CAST(f.f AS DATE) < c.registration_date
UNION ALL SELECT 'stale_last_purchase', c.customer_id FROM customers c JOIN l USING (customer_id)
  WHERE l.l IS NOT NULL AND (c.last_purchase_date IS NULL OR c.last_purchase_date <> CAST(l.l AS DATE))
"""

DQ_BUSINESS_RULES_COLUMNS = FINDING_COLUMNS


def dq_business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Products costing more than their price, over-discounted sales, customers on the wrong tier."""
    t = RetailTables(spark, root)
    c = tier_for_spend(t.customers, "total_spent", t.customer_tiers, out_col="_expected")
    c = c.join(t.customer_tiers.select("tier_id"), "tier_id", "left_semi")
    out = _union(
        [
            _finding(t.products.filter(F.col("cost_price") > F.col("price")), "cost_above_price", "product_id"),
            _finding(t.sale_headers.filter(F.col("discount_amount") > F.col("subtotal")), "discount_above_subtotal", "sale_id"),
            _finding(c.filter(F.col("tier_id") != F.col("_expected")), "tier_mismatch", "customer_id"),
        ]
    )
    return conform(out, DQ_BUSINESS_RULES_COLUMNS)


DQ_BUSINESS_RULES_SQL = """
WITH e AS (SELECT c.customer_id, c.tier_id,
                  (SELECT t.tier_id FROM customer_tiers t WHERE t.min_purchases <= c.total_spent ORDER BY t.min_purchases DESC LIMIT 1) AS x
           FROM customers c WHERE c.tier_id IN (SELECT tier_id FROM customer_tiers))
SELECT 'cost_above_price', product_id FROM products WHERE cost_price > price
UNION ALL SELECT 'discount_above_subtotal', sale_id FROM sale_headers WHERE discount_amount > subtotal
UNION ALL SELECT 'tier_mismatch', customer_id FROM e WHERE tier_id <> x
"""

DQ_TABLE_PROFILE_COLUMNS = "table_name string, rows long, c1 long, c2 long, c3 long"


def dq_table_profile(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Row counts with null, duplicate and negative counters for the main tables."""
    t = RetailTables(spark, root)

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    n = F.count(F.lit(1))
    c = t.customers.agg(
        F.lit("customers").alias("table_name"), n.alias("rows"), F.count_if(blank("name")).alias("c1"),
        F.count_if(blank("email")).alias("c2"), (n - F.countDistinct("email")).alias("c3"),
    )
    p = t.products.agg(
        F.lit("products").alias("table_name"), n.alias("rows"), F.count_if(blank("name")).alias("c1"),
        F.count_if(F.col("price").isNull()).alias("c2"), F.count_if(F.col("stock") < 0).alias("c3"),
    )
    s = t.sale_headers.agg(
        F.lit("sale_headers").alias("table_name"), n.alias("rows"), F.count_if(F.col("total_amount").isNull()).alias("c1"),
        F.count_if(F.col("total_amount") < 0).alias("c2"),
        F.count_if(F.col("sale_date") > lit_ts(f"{as_of} 00:00:00")).alias("c3"),
    )
    d = t.sale_details.agg(
        F.lit("sale_details").alias("table_name"), n.alias("rows"), (n - F.countDistinct("sale_detail_id")).alias("c1"),
        F.count_if(F.col("quantity") <= 0).alias("c2"), F.count_if(F.col("line_total").isNull()).alias("c3"),
    )
    return conform(_union([c, p, s, d]), DQ_TABLE_PROFILE_COLUMNS)


DQ_TABLE_PROFILE_SQL = """
SELECT 'customers', count(*), count(*) FILTER (WHERE name IS NULL OR name = ''), count(*) FILTER (WHERE email IS NULL OR email = ''),
       count(*) - count(DISTINCT email) FROM customers
UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE name IS NULL OR name = ''), count(*) FILTER (WHERE price IS NULL),
       count(*) FILTER (WHERE stock < 0) FROM products
UNION ALL SELECT 'sale_headers', count(*), count(*) FILTER (WHERE total_amount IS NULL), count(*) FILTER (WHERE total_amount < 0),
       count(*) FILTER (WHERE sale_date > TIMESTAMP '2025-01-01 00:00:00') FROM sale_headers
UNION ALL SELECT 'sale_details', count(*), count(*) - count(DISTINCT sale_detail_id), count(*) FILTER (WHERE quantity <= 0),
       count(*) FILTER (WHERE line_total IS NULL) FROM sale_details
"""

DQ_REPORT_COLUMNS = "check_name string, issue_count long, status string"


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts of every check with OK or CRITICAL status, and a TOTAL row.

    All checks of a table are counted in one aggregate over it.
    """
    t = RetailTables(spark, root)

    def with_parent(rows: DataFrame, key: str, parent: DataFrame) -> DataFrame:
        return rows.join(parent.select(key, F.lit(True).alias(f"_has_{key}")).distinct(), key, "left")

    def orphan(key: str) -> Column:
        return F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()

    def counted(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
        counts = rows.agg(*[F.count_if(failed).alias(name) for name, failed in checks.items()])
        pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("issue_count")) for name in checks])
        return counts.select(F.inline(pairs))

    sales = with_parent(t.sale_headers, "customer_id", t.customers)
    lines = with_parent(with_parent(distinct_lines(t), "sale_id", t.sale_headers), "product_id", t.products)
    products = with_parent(t.products, "category_id", t.categories)
    emails = t.customers.groupBy(F.lower(F.trim("email")).alias("email")).agg(
        F.count("email").alias("n"), F.count_if(~F.col("email").rlike(EMAIL_PATTERN)).alias("invalid")
    )
    shared = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    by_email = emails.agg(F.coalesce(shared, F.lit(0)).alias("shared"), F.coalesce(F.sum("invalid"), F.lit(0)).alias("invalid"))
    checks = [
        counted(
            sales,
            {"orphan_sale_customer": orphan("customer_id"), "header_arithmetic": F.abs(F.col("total_amount") - _header_formula()) > 1},
        ),
        counted(
            lines,
            {
                "orphan_line_sale": orphan("sale_id"),
                "orphan_line_product": orphan("product_id"),
                "line_arithmetic": F.abs(F.col("line_total") - _line_formula()) > 1,
                "nonpositive_quantity": F.col("quantity") <= 0,
            },
        ),
        counted(
            products,
            {
                "orphan_product_category": orphan("category_id"),
                "negative_stock": F.col("stock") < 0,
                "cost_above_price": F.col("cost_price") > F.col("price"),
            },
        ),
        by_email.selectExpr("stack(2, 'duplicate_email', shared, 'invalid_email', invalid) AS (check_name, issue_count)"),
    ]
    counts = _union(checks).rollup("check_name").agg(F.sum("issue_count").alias("issue_count"))
    out = counts.withColumn("check_name", F.coalesce("check_name", F.lit("TOTAL")))
    return conform(out.withColumn("status", F.when(F.col("issue_count") == 0, "OK").otherwise("CRITICAL")), DQ_REPORT_COLUMNS)


DQ_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details),
e AS (SELECT lower(trim(email)) AS e FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
r AS (
SELECT 'orphan_sale_customer' AS check_name, count(*) AS issue_count FROM sale_headers WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'orphan_line_sale', count(*) FROM l WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers)
UNION ALL SELECT 'orphan_line_product', count(*) FROM l WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'orphan_product_category', count(*) FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT 'header_arithmetic', count(*) FROM sale_headers WHERE abs(total_amount - (subtotal - discount_amount + tax_amount)) > 1
UNION ALL SELECT 'line_arithmetic', count(*) FROM l WHERE line_total IS NOT NULL AND abs(line_total - unit_price * quantity * (1 - coalesce(discount, 0) * 0.01)) > 1
UNION ALL SELECT 'negative_stock', count(*) FROM products WHERE stock < 0
UNION ALL SELECT 'nonpositive_quantity', count(*) FROM l WHERE quantity <= 0
UNION ALL SELECT 'duplicate_email', count(*) FROM customers WHERE lower(trim(email)) IN (SELECT e FROM e)
UNION ALL SELECT 'invalid_email', count(*) FROM customers WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')
UNION ALL SELECT 'cost_above_price', count(*) FROM products WHERE cost_price > price)
SELECT check_name, issue_count, CASE WHEN issue_count = 0 THEN 'OK' ELSE 'CRITICAL' END FROM r
UNION ALL SELECT 'TOTAL', sum(issue_count), CASE WHEN sum(issue_count) = 0 THEN 'OK' ELSE 'CRITICAL' END FROM r
"""

# ---------------------------------------------------------------- raw load validation

# Source NOT NULL columns beyond each table's first column.
REQUIRED_COLUMNS = {
    "categories": ("category_name",),
    "customer_tiers": ("tier_name",),
    "payment_methods": ("method_name",),
    "employees": ("name", "email"),
    "products": ("name", "price"),
    "customers": ("name", "email"),
    "sale_headers": ("customer_id",),
    "sale_details": ("sale_id", "product_id", "quantity", "unit_price"),
    "inventory_transactions": ("product_id", "transaction_type", "quantity"),
    "audit_log": ("table_name", "action_type"),
    "funnel_events": (),
    "ab_test_results": ("variant",),
}

# Unique business keys beyond the primary key: (table, column, normalize e-mail).
UNIQUE_COLUMNS = (("customers", "email", True), ("employees", "email", True), ("products", "sku", False))

# Foreign keys: child table, column, parent table, parent key.
FOREIGN_KEYS = (
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("customers", "tier_id", "customer_tiers", "tier_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("sale_headers", "customer_id", "customers", "customer_id"),
    ("sale_headers", "employee_id", "employees", "employee_id"),
    ("sale_headers", "payment_method_id", "payment_methods", "payment_method_id"),
    ("sale_details", "sale_id", "sale_headers", "sale_id"),
    ("sale_details", "product_id", "products", "product_id"),
    ("inventory_transactions", "product_id", "products", "product_id"),
    ("inventory_transactions", "created_by", "employees", "employee_id"),
    ("funnel_events", "customer_id", "customers", "customer_id"),
    ("ab_test_results", "customer_id", "customers", "customer_id"),
)

# Allowed values of enumerated columns, matched exactly.
ENUMS = {
    ("sale_headers", "status"): SALE_STATUSES,
    ("inventory_transactions", "transaction_type"): ("purchase", "sale", "adjustment", "return", "transfer"),
    ("audit_log", "action_type"): ("INSERT", "UPDATE", "DELETE"),
    ("ab_test_results", "variant"): ("control", "treatment"),
}

REASON_ORDER = ("null_required", "duplicate_key", "duplicate_unique", "orphan", "bad_enum")

RAW_LOAD_VALIDATE_COLUMNS = "table_name string, row_key long, reason string"


def _first_column(table: str) -> str:
    return schema_of(table).fieldNames()[0]


def _broken_links(raw: dict[str, DataFrame], table: str) -> DataFrame | None:
    """Keys of a table's rows that repeat another row's unique value or point at nothing, with
    the first such reason as its place in REASON_ORDER. None if the table has no such rule.

    Only keys and the checked column are read, so whole rows don't move for these rules.
    """
    df, key, broken = raw[table], _first_column(table), []

    def add(rows: DataFrame, reason: str) -> None:
        broken.append(rows.select(key, F.lit(REASON_ORDER.index(reason)).alias("_broken")))

    for u_table, col, is_email in UNIQUE_COLUMNS:
        if u_table == table:
            value = F.lower(F.trim(F.col(col))) if is_email else F.col(col)
            owners = df.filter(F.col(col).isNotNull()).select(key, value.alias("_value"))
            first_owner = owners.groupBy("_value").agg(F.min(key).alias("_owner"))
            add(owners.join(first_owner, "_value").filter(F.col("_owner") < F.col(key)), "duplicate_unique")
    for child, col, parent, pk in FOREIGN_KEYS:
        if child == table:
            links = df.filter(F.col(col).isNotNull()).select(key, F.col(col).alias("_link"))
            add(links.join(raw[parent].select(F.col(pk).alias("_link")), "_link", "left_anti"), "orphan")
    return _union(broken).groupBy(key).agg(F.min("_broken").alias("_broken")) if broken else None


def validate_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tag every distinct raw row with its first failing reason (null when it passes).

    Whole rows are shuffled once, by key: identical rows and rows that share a key meet there,
    and so do the keys that break a rule across rows or tables.
    """
    tagged = {}
    for table, df in raw.items():
        key = _first_column(table)
        # Rows without a key fail anyway. They are kept apart, as all of them would meet in one task.
        keyless = df.filter(F.col(key).isNull()).dropDuplicates().withColumn("_reason", F.lit("null_required"))
        # One sort by key and the other columns serves the two windows and the join below.
        copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(key))
        rows = df.filter(F.col(key).isNotNull()).repartition(key).withColumn("_copy", copy).filter("_copy = 1")
        rows = rows.withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(key)))
        broken = _broken_links(raw, table)
        rows = rows.withColumn("_broken", F.lit(None).cast("int")) if broken is None else rows.join(broken, key, "left")
        bad = F.lit(False)
        for (e_table, col), allowed in ENUMS.items():
            if e_table == table:
                bad = bad | (F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        reasons = {
            "null_required": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]], F.lit(False)),
            "duplicate_key": F.col("_same_key") > 1,
            "duplicate_unique": F.col("_broken") == REASON_ORDER.index("duplicate_unique"),
            "orphan": F.col("_broken") == REASON_ORDER.index("orphan"),
            "bad_enum": bad,
        }
        reason = F.coalesce(*[F.when(reasons[name], F.lit(name)) for name in REASON_ORDER])
        tagged[table] = rows.withColumn("_reason", reason).select(*df.columns, "_reason").unionByName(keyless)
    return tagged


def raw_load_validate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw extracts under declared schemas, quarantine failing rows, publish the accepted tables.

    Rows identical in every column collapse to one. Accepted rows of each table
    go to their own folder; rejected rows go to a quarantine table with their
    first failing reason. Every output is a pure function of the input, so a
    rerun writes identical tables.
    """
    t = RetailTables(spark, root)
    raw = {name: t.table(name) for name in TABLE_DDL if name != "customer_changes"}
    target = out_dir or new_run_path(spark, "raw_load_validate")
    rejects = []
    for table, tagged in validate_tables(raw).items():
        tagged = tagged.checkpoint()
        tagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(f"{target}/accepted/{table}")
        key = _first_column(table)
        rejects.append(
            tagged.filter(F.col("_reason").isNotNull()).select(
                F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), F.col("_reason").alias("reason")
            )
        )
    _union(rejects).write.mode("overwrite").parquet(f"{target}/quarantine")
    return conform(spark.read.parquet(f"{target}/quarantine"), RAW_LOAD_VALIDATE_COLUMNS)
