"""JSON documents: profiling and exploding customer preferences, document exports, search and paging.

Preferences are open-shaped JSON, so they are parsed into Spark's VARIANT type
and read field by field with type checks; broken or non-object values yield
no rows instead of failing. Document exports build nested structs and render
them with `to_json`, keeping null fields.
"""

from __future__ import annotations

import base64
import json

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.expr import conform
from tillroll.functions.json_text import nesting_depth, parse_strict, variant_kind
from tillroll.operators.ordering import keyed_scan
from tillroll.operators.sales import completed_sales, distinct_lines
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables

_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_KEEP_NULLS = {"ignoreNullFields": "false"}
_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _object_field(text: Column, field: str, as_type: str) -> Column:
    """Field of a JSON object text as `as_type`, null when the text is not a JSON object."""
    v = F.try_parse_json(text)
    return F.when(variant_kind(v).startswith("OBJECT"), F.try_variant_get(v, f"$.{field}", as_type))


# ---------------------------------------------------------------- preferences

PREFERENCES_PROFILE_COLUMNS = (
    "customer_id long, valid boolean, json_type string, depth int, length int, keys array<string>"
)

_PROFILE_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("json_type", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
    ]
)


def _json_profile(text: str) -> tuple:
    try:
        value = parse_strict(text)
    except (ValueError, TypeError, RecursionError):
        return (False, None, None, None, None)

    if isinstance(value, dict):
        return (True, "OBJECT", nesting_depth(value), len(value), sorted(value.keys()))
    if isinstance(value, list):
        return (True, "ARRAY", nesting_depth(value), len(value), None)
    if isinstance(value, bool):
        kind = "BOOLEAN"
    elif isinstance(value, (int, float)):
        kind = "NUMBER"
    elif isinstance(value, str):
        kind = "STRING"
    else:
        kind = "NULL"
    return (True, kind, 1, 1, None)


@F.pandas_udf(_PROFILE_TYPE)
def json_profile(texts: pd.Series) -> pd.DataFrame:
    """Validity, top-level type, nesting depth, member count and sorted keys of JSON texts."""
    rows = [_json_profile(t) for t in texts]
    return pd.DataFrame(rows, columns=["valid", "json_type", "depth", "length", "keys"])


def preferences_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every non-null preferences value: validity, type, depth, length and top-level keys."""
    t = RetailTables(spark, root)
    c = t.customers.filter(F.col("preferences").isNotNull()).select("customer_id", json_profile("preferences").alias("p"))
    return conform(c.select("customer_id", "p.*"), PREFERENCES_PROFILE_COLUMNS)


PREFERRED_CATEGORIES_COLUMNS = "customer_id long, position int, category_id long"


def preferred_categories(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per element of the preferred_categories array in customer preferences."""
    t = RetailTables(spark, root)
    arr = _object_field(F.col("preferences"), "preferred_categories", "array<variant>")
    rows = t.customers.select("customer_id", F.posexplode(arr).alias("position", "e"))
    integral = variant_kind(F.col("e")).isin(*_INTEGER_VARIANTS)
    out = rows.withColumn("category_id", F.when(integral, F.try_variant_get("e", "$", "bigint")))
    return conform(out, PREFERRED_CATEGORIES_COLUMNS)


ADDRESS_BOOK_ENTRIES_COLUMNS = "customer_id long, position int, label string, city string"


def address_book_entries(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per saved address object in the address_book array of customer preferences."""
    t = RetailTables(spark, root)
    arr = _object_field(F.col("preferences"), "address_book", "array<variant>")
    rows = t.customers.select("customer_id", F.posexplode(arr).alias("position", "e")).filter(
        variant_kind(F.col("e")).startswith("OBJECT")
    )

    def text_field(name: str) -> Column:
        f = F.try_variant_get("e", f"$.{name}", "variant")
        return F.when(variant_kind(f) == "STRING", F.try_variant_get("e", f"$.{name}", "string"))

    out = rows.select("customer_id", "position", text_field("label").alias("label"), text_field("city").alias("city"))
    return conform(out, ADDRESS_BOOK_ENTRIES_COLUMNS)


NEWSLETTER_AUDIENCE_COLUMNS = "customer_id long, email string, interests array<string>, likes_audio boolean"


def newsletter_audience(spark: SparkSession, root: str) -> DataFrame:
    """Active customers opted in to the newsletter (JSON true), with their string interests."""
    t = RetailTables(spark, root)
    flag = _object_field(F.col("preferences"), "newsletter", "variant")
    is_true = (variant_kind(flag) == "BOOLEAN") & F.coalesce(F.try_variant_get(flag, "$", "boolean"), F.lit(False))
    items = _object_field(F.col("preferences"), "interests", "array<variant>")
    strings = F.transform(
        F.filter(items, lambda e: F.schema_of_variant(e) == "STRING"), lambda e: F.try_variant_get(e, "$", "string")
    )
    out = (
        t.customers.filter(F.col("is_active") & is_true)
        .withColumn("interests", strings)
        .withColumn("likes_audio", F.coalesce(F.array_contains("interests", "headset"), F.lit(False)))
    )
    return conform(out, NEWSLETTER_AUDIENCE_COLUMNS)


# ---------------------------------------------------------------- document exports

CUSTOMER_DOCUMENTS_COLUMNS = "customer_id long, document string"


def customer_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested JSON document per customer: contact, address, tier and completed-purchase statistics."""
    t = RetailTables(spark, root)
    stats = completed_sales(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"), F.max("sale_date").alias("last")
    )
    tiers = t.customer_tiers.select("tier_id", "tier_name", "discount_percentage")
    c = t.customers.join(tiers, "tier_id", "left").join(stats, "customer_id", "left")
    doc = F.struct(
        "customer_id",
        "name",
        "email",
        "phone",
        F.struct(F.col("address").alias("street"), "city", "state", "zip_code", "country").alias("address"),
        F.struct(
            F.when(F.col("tier_name").isNotNull(), F.col("tier_id")).alias("tier_id"),
            "tier_name",
            "discount_percentage",
        ).alias("tier"),
        F.struct(
            F.coalesce("orders", F.lit(0)).alias("total_orders"),
            F.coalesce("spent", F.lit(0).cast("decimal(22,2)")).alias("total_spent"),
            F.date_format("last", _TS_FORMAT).alias("last_purchase"),
        ).alias("stats"),
    )
    return conform(c.select("customer_id", F.to_json(doc, _KEEP_NULLS).alias("document")), CUSTOMER_DOCUMENTS_COLUMNS)


PRODUCT_DOCUMENTS_COLUMNS = "product_id long, document string"


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested JSON document per product: category, pricing with margin, and stock state."""
    t = RetailTables(spark, root)
    cats = t.categories.select(F.col("category_id").alias("cat_id"), "category_name")
    p = t.products.join(cats, F.col("category_id") == F.col("cat_id"), "left")
    margin = F.when(
        F.col("cost_price").isNotNull() & (F.col("price") > 0),
        F.round(F.lit(100.0) * (F.col("price") - F.col("cost_price")).cast("double") / F.col("price").cast("double"), 2),
    )
    status = F.when(F.col("stock") <= 0, "out_of_stock").when(F.col("stock") <= F.col("reorder_level"), "low_stock").otherwise("in_stock")
    doc = F.struct(
        "product_id",
        "name",
        "sku",
        F.struct(F.col("cat_id").alias("category_id"), "category_name").alias("category"),
        F.struct("price", "cost_price", margin.alias("margin_pct")).alias("pricing"),
        F.struct("stock", "reorder_level", status.alias("status")).alias("inventory"),
    )
    return conform(p.select("product_id", F.to_json(doc, _KEEP_NULLS).alias("document")), PRODUCT_DOCUMENTS_COLUMNS)


SALE_DOCUMENTS_COLUMNS = "sale_id long, document string"


def sale_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per sale with customer, employee, payment method and its ordered line items.

    Lines are gathered per sale (a basket), never across sales.
    """
    t = RetailTables(spark, root)
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    items = (
        distinct_lines(t)
        .join(names, "product_id", "left")
        .groupBy("sale_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("sale_detail_id", "product_id", "product_name", "quantity", "unit_price", "discount", "line_total")
                )
            ).alias("items")
        )
    )
    cust = t.customers.select("customer_id", F.col("name").alias("customer_name"))
    emp = t.employees.select("employee_id", F.col("name").alias("employee_name"))
    pay = t.payment_methods.select("payment_method_id", F.col("method_name").alias("payment_method"))
    s = (
        t.sale_headers.join(cust, "customer_id", "left")
        .join(emp, "employee_id", "left")
        .join(pay, "payment_method_id", "left")
        .join(items, "sale_id", "left")
    )
    doc = F.struct(
        "sale_id",
        F.date_format("sale_date", _TS_FORMAT).alias("sale_date"),
        "status",
        F.struct("subtotal", "discount_amount", "tax_amount", "shipping_amount", "total_amount").alias("amounts"),
        F.struct("customer_id", F.col("customer_name").alias("name")).alias("customer"),
        F.when(F.col("employee_id").isNotNull(), F.struct("employee_id", F.col("employee_name").alias("name"))).alias("employee"),
        "payment_method",
        F.coalesce("items", F.array()).alias("items"),
    )
    return conform(s.select("sale_id", F.to_json(doc, _KEEP_NULLS).alias("document")), SALE_DOCUMENTS_COLUMNS)


PAGED_CUSTOMER_DOCUMENTS_COLUMNS = (
    "page int, total_items long, total_pages int, has_prev boolean, has_next boolean, ids array<bigint>"
)


def paged_customer_documents(spark: SparkSession, root: str, page_size: int = 10) -> DataFrame:
    """Active customers in id order, cut into numbered pages with totals and navigation flags."""
    t = RetailTables(spark, root)
    active = t.customers.filter(F.col("is_active")).select("customer_id")
    scanned = keyed_scan(active, [], [F.col("customer_id")])
    pages = scanned.withColumn("page", F.ceil(F.col("_pos") / page_size).cast("int")).groupBy("page").agg(
        F.sort_array(F.collect_list("customer_id")).alias("ids"), F.first("_n").alias("total_items")
    )
    out = (
        pages.withColumn("total_pages", F.ceil(F.col("total_items") / page_size).cast("int"))
        .withColumn("has_prev", F.col("page") > 1)
        .withColumn("has_next", F.col("page") < F.col("total_pages"))
    )
    return conform(out, PAGED_CUSTOMER_DOCUMENTS_COLUMNS)


PAGED_CUSTOMER_DOCUMENTS_SQL = """
WITH a AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pos, count(*) OVER () AS n FROM customers WHERE is_active),
p AS (SELECT CAST(ceil(pos / 10.0) AS INT) AS page, n, list(customer_id ORDER BY customer_id) AS ids FROM a GROUP BY 1, 2)
SELECT page, n, CAST(ceil(n / 10.0) AS INT), page > 1, page < CAST(ceil(n / 10.0) AS INT), ids FROM p
"""

# ---------------------------------------------------------------- search and paging

PRODUCT_TEXT_SEARCH_COLUMNS = "product_id long, terms int"

# Word characters: Unicode letters and digits; anything else separates words.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_SPLIT), "")


def product_text_search(spark: SparkSession, root: str, query: str = "smart speaker") -> DataFrame:
    """Products whose name or description contain query words as whole words, with the number matched."""
    t = RetailTables(spark, root)
    q = sorted({w for w in regex.split(WORD_SPLIT, query.strip().lower()) if w})
    q_arr = F.array(*[F.lit(w) for w in q]) if q else F.array().cast("array<string>")
    found = F.array_intersect(q_arr, F.array_union(words(F.col("name")), words(F.col("description"))))
    out = t.products.select("product_id", F.size(found).alias("terms")).filter(F.col("terms") >= 1)
    return conform(out, PRODUCT_TEXT_SEARCH_COLUMNS)


PRODUCT_TEXT_SEARCH_SQL = """
WITH w AS (SELECT product_id, list_distinct(list_filter(regexp_split_to_array(lower(coalesce(name, '') || ' ' || coalesce(description, '')),
                 '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS ws FROM products)
SELECT product_id, CAST(len(list_intersect(ws, ['smart', 'speaker'])) AS INT) FROM w WHERE len(list_intersect(ws, ['smart', 'speaker'])) >= 1
"""

CUSTOMER_SEARCH_COLUMNS = "customer_id long, name string, email string, match_type string"


def customer_search(spark: SparkSession, root: str, term: str = "mar", limit: int = 20) -> DataFrame:
    """Customers whose name, email or phone contains the term (case ignored), typed by where it matched."""
    t = RetailTables(spark, root)
    needle = F.lit(term.lower())

    def has(c: str) -> Column:
        return F.coalesce(F.contains(F.lower(F.col(c)), needle), F.lit(False))

    kind = F.when(has("name"), "name").when(has("email"), "email").otherwise("other")
    rank = F.when(has("name"), 1).when(has("email"), 2).otherwise(3)
    hits = t.customers.filter(has("name") | has("email") | has("phone")).withColumn("match_type", kind).withColumn("_r", rank)
    out = hits.orderBy("_r", "customer_id").limit(limit)
    return conform(out, CUSTOMER_SEARCH_COLUMNS)


CUSTOMER_SEARCH_SQL = """
SELECT customer_id, name, email, CASE WHEN contains(lower(name), 'mar') THEN 'name' WHEN contains(lower(email), 'mar') THEN 'email' ELSE 'other' END
FROM customers WHERE contains(lower(name), 'mar') OR contains(lower(email), 'mar') OR contains(lower(phone), 'mar')
ORDER BY CASE WHEN contains(lower(name), 'mar') THEN 1 WHEN contains(lower(email), 'mar') THEN 2 ELSE 3 END, customer_id LIMIT 20
"""

PRODUCT_SEARCH_PAGE_COLUMNS = "product_id long, name string, price decimal(10,2), stock int, total long"


def product_search_page(
    spark: SparkSession,
    root: str,
    term: str = "pro",
    category_id: int = 12,
    min_price: float = 1000,
    max_price: float = 50000,
    in_stock: bool = True,
    page: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """One page of a filtered product listing sorted by price, with the total number of matches.

    Only the rows up to the end of the page are ordered (a top-k), and the
    total is a separate count attached as a scalar subquery.
    """
    t = RetailTables(spark, root)
    cond = (
        F.col("is_active")
        & F.contains(F.lower(F.col("name")), F.lit(term.lower()))
        & (F.col("category_id") == category_id)
        & F.col("price").between(min_price, max_price)
    )
    if in_stock:
        cond = cond & (F.col("stock") > 0)
    hits = t.products.filter(cond)
    total = hits.agg(F.count(F.lit(1))).scalar()
    top = hits.orderBy("price", "product_id").limit(page * page_size)
    w = Window.orderBy("price", "product_id")
    out = top.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") > (page - 1) * page_size).withColumn("total", total)
    return conform(out, PRODUCT_SEARCH_PAGE_COLUMNS)


PRODUCT_SEARCH_PAGE_SQL = """
WITH h AS (SELECT * FROM products WHERE is_active AND contains(lower(name), 'pro') AND category_id = 12
           AND price BETWEEN 1000 AND 50000 AND stock > 0)
SELECT product_id, name, price, stock, (SELECT count(*) FROM h) FROM h ORDER BY price, product_id LIMIT 20 OFFSET 20
"""

KEYSET_SALE_EXPORT_COLUMNS = "slice int, rows long, first_sale_id long, last_sale_id long, last_sale_date timestamp_ntz"


def keyset_sale_export(spark: SparkSession, root: str, slice_size: int = 100000, out_dir: str | None = None) -> DataFrame:
    """Cut all sales into deterministic slices by (sale_date, sale_id) and summarize each slice.

    A slice is the next `slice_size` rows strictly after the previous slice's last
    key; positions come from a skew-safe ordered scan. The sales are written
    partitioned by slice, to `out_dir` or a fresh folder.
    """
    t = RetailTables(spark, root)
    scanned = keyed_scan(t.sale_headers, [], [F.col("sale_date"), F.col("sale_id")])
    sliced = scanned.withColumn("slice", F.ceil(F.col("_pos") / slice_size).cast("int"))
    sliced.drop("_pos", "_n").write.partitionBy("slice").parquet(out_dir or new_run_path(spark, "sale_export"))
    out = sliced.groupBy("slice").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("sale_id", "_pos").alias("first_sale_id"),
        F.max_by("sale_id", "_pos").alias("last_sale_id"),
        F.max_by("sale_date", "_pos").alias("last_sale_date"),
    )
    return conform(out, KEYSET_SALE_EXPORT_COLUMNS)


KEYSET_SALE_EXPORT_SQL = """
WITH a AS (SELECT sale_id, sale_date, row_number() OVER (ORDER BY sale_date NULLS FIRST, sale_id) AS pos FROM sale_headers)
SELECT CAST(ceil(pos / 100000.0) AS INT) AS slice, count(*), arg_min(sale_id, pos), arg_max(sale_id, pos), arg_max(sale_date, pos)
FROM a GROUP BY 1
"""


NEWSLETTER_OPT_OUT_COLUMNS = "customer_id long, old_preferences string, new_preferences string"


def set_json_field(text: Column, field: str, value_json: str) -> Column:
    """The JSON object `text` with one top-level field set (added or replaced); null when not an object."""
    v = F.try_parse_json(text)
    m = F.when(variant_kind(v).startswith("OBJECT"), F.try_variant_get(v, "$", "map<string,variant>"))
    updated = F.map_concat(F.map_filter(m, lambda k, _: k != field), F.create_map(F.lit(field), F.parse_json(F.lit(value_json))))
    return F.to_json(updated)


def newsletter_opt_out(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Switch the newsletter flag off in the preferences of inactive customers who had it on.

    Only that field changes; every other preference is kept. Writes the
    customers table with the edited preferences and returns the changed rows.
    """
    from tillroll.session import new_run_path

    t = RetailTables(spark, root)
    flag = _object_field(F.col("preferences"), "newsletter", "variant")
    opted_in = (variant_kind(flag) == "BOOLEAN") & F.coalesce(F.try_variant_get(flag, "$", "boolean"), F.lit(False))
    hit = (F.col("is_active") == F.lit(False)) & opted_in
    edited = (
        t.customers.withColumn("_old", F.col("preferences"))
        .withColumn("_hit", F.coalesce(hit, F.lit(False)))
        .withColumn(
            "preferences",
            F.when(F.col("_hit"), set_json_field(F.col("_old"), "newsletter", "false")).otherwise(F.col("_old")),
        )
    )
    staged = edited.checkpoint()
    target = out_dir or new_run_path(spark, "newsletter_opt_out")
    staged.select(*t.customers.columns).write.mode("overwrite").parquet(f"{target}/customers")
    out = staged.filter("_hit").select("customer_id", F.col("_old").alias("old_preferences"), F.col("preferences").alias("new_preferences"))
    return conform(out, NEWSLETTER_OPT_OUT_COLUMNS)


PRODUCT_SEARCH_RANKED_COLUMNS = "product_id long, terms int, score double"


def product_search_ranked(spark: SparkSession, root: str, query: str = "smart speaker") -> DataFrame:
    """Products matching any query word as a whole word, scored by TF-IDF over names and descriptions.

    score = sum over matched query words of (occurrences in the product's text)
    x ln(products / products containing the word). Only tokens equal to a query
    word are kept before the shuffle, and the catalogue size is a scalar subquery.
    """
    t = RetailTables(spark, root)
    q = sorted({w for w in regex.split(WORD_SPLIT, query.strip().lower()) if w})
    text = F.concat_ws(" ", F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))
    tokens = t.products.select("product_id", F.explode(words(text)).alias("term")).filter(F.col("term").isin(*q))
    tf = tokens.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_products = t.products.agg(F.count(F.lit(1))).scalar()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(F.broadcast(df), "term").withColumn("w", F.col("tf") * F.log(n_products.cast("double") / F.col("df")))
    out = scored.groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("terms"), F.sum("w").alias("score"))
    return conform(out, PRODUCT_SEARCH_RANKED_COLUMNS)


PRODUCT_SEARCH_RANKED_SQL = """
WITH w AS (SELECT product_id, unnest(list_filter(regexp_split_to_array(lower(coalesce(name, '') || ' ' || coalesce(description, '')),
                 '[^\\p{L}\\p{N}]+'), lambda x: x <> '')) AS term FROM products),
tf AS (SELECT product_id, term, count(*) AS tf FROM w WHERE term IN ('smart', 'speaker') GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)
SELECT product_id, CAST(count(*) AS INT), sum(tf * ln((SELECT count(*) FROM products)::DOUBLE / df)) FROM tf JOIN df USING (term) GROUP BY 1
"""


RESUME_SALE_EXPORT_COLUMNS = (
    "sale_id long, sale_date timestamp_ntz, customer_id long, status string, total_amount decimal(12,2), next_cursor string"
)


def sale_cursor(sale_id: int, sale_date: str) -> str:
    """The cursor of a sale, from its id and its date as 'YYYY-MM-DD HH:MM:SS.ffffff'."""
    return base64.b64encode(f"{sale_id}:{sale_date}".encode()).decode()


def resume_sale_export(
    spark: SparkSession, root: str, cursor: str = sale_cursor(0, "2024-07-01 00:00:00.000000"), out_dir: str | None = None
) -> DataFrame:
    """Export the dated sales that come after a cursor by (sale_date, sale_id), each with the
    cursor from which the export can go on after it.

    The sales are written with all their columns, to `out_dir` or a fresh folder.
    """
    last_id, last_date = base64.b64decode(cursor).decode().split(":", 1)
    date, since = F.col("sale_date"), F.to_timestamp_ntz(F.lit(last_date))
    later = (date >= since) & ((date > since) | (F.col("sale_id") > int(last_id)))
    text = F.concat_ws(":", F.col("sale_id"), F.date_format(date, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    sales = RetailTables(spark, root).sale_headers.filter(later).withColumn("next_cursor", F.base64(text.cast("binary")))
    folder = out_dir or new_run_path(spark, "sale_export")
    sales.write.parquet(folder)
    return conform(spark.read.parquet(folder), RESUME_SALE_EXPORT_COLUMNS)


RESUME_SALE_EXPORT_SQL = """
SELECT sale_id, sale_date, customer_id, status, total_amount,
       to_base64(encode(sale_id::VARCHAR || ':' || strftime(sale_date, '%Y-%m-%d %H:%M:%S.%f'))) AS next_cursor
FROM sale_headers WHERE (sale_date, sale_id) > (TIMESTAMP '2024-07-01', 0) AND sale_date IS NOT NULL
"""
