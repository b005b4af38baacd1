"""Privacy and audit: masking, entitlements, subject erasure and export, audit-log analysis.

Masks are built from built-in string functions, which count characters, not
bytes. Erasure and export take the list of requested customers as a DataFrame
and join it against the tables, so any number of requests runs as one job.
Audit JSON images are parsed with `try_parse_json`, so truncated or broken
images are skipped instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import conform, day_of
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables


def _stars(n: Column) -> Column:
    return F.repeat(F.lit("*"), F.greatest(n, F.lit(0)).cast("int"))


def mask_email(c: Column) -> Column:
    """Keep the first and last character of the local part; a short local part keeps one character."""
    at = F.instr(c, "@")
    local = F.substring_index(c, "@", 1)
    n = F.length(local)
    tail = c.substr(at + 1, F.length(c))
    short = F.concat(F.left(local, F.lit(1)), F.lit("*@"), tail)
    long_ = F.concat(F.left(local, F.lit(1)), _stars(n - 2), F.right(local, F.lit(1)), F.lit("@"), tail)
    return F.when(c.isNull(), F.lit(None)).when(at == 0, c).when(n <= 2, short).otherwise(long_)


def mask_phone(c: Column) -> Column:
    """Stars except the last four characters; fewer than four characters become all stars."""
    n = F.length(c)
    return F.when(c.isNull(), F.lit(None)).when(n < 4, _stars(n)).otherwise(F.concat(_stars(n - 4), F.right(c, F.lit(4))))


def mask_name(c: Column) -> Column:
    """Keep the first and last character; names of two characters or fewer become all stars."""
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(n <= 2, _stars(n))
        .otherwise(F.concat(F.left(c, F.lit(1)), _stars(n - 2), F.right(c, F.lit(1))))
    )


MASK_COLUMNS_COLUMNS = "person string, id long, name_masked string, email_masked string, phone_masked string"


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    """Masked names, e-mails and phones of customers and staff."""
    t = RetailTables(spark, root)

    def masked(df: DataFrame, person: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(person).alias("person"),
            F.col(id_col).alias("id"),
            mask_name(F.col("name")).alias("name_masked"),
            mask_email(F.col("email")).alias("email_masked"),
            mask_phone(F.col("phone")).alias("phone_masked"),
        )

    out = masked(t.customers, "customer", "customer_id").unionByName(masked(t.employees, "employee", "employee_id"))
    return conform(out, MASK_COLUMNS_COLUMNS)


MASK_COLUMNS_SQL = """
WITH p AS (SELECT 'customer' AS person, customer_id AS id, name, email, phone FROM customers
           UNION ALL SELECT 'employee', employee_id, name, email, phone FROM employees),
q AS (SELECT *, split_part(email, '@', 1) AS local, strpos(email, '@') AS at_pos FROM p)
SELECT person, id,
       CASE WHEN length(name) <= 2 THEN repeat('*', length(name)) ELSE left(name, 1) || repeat('*', length(name) - 2) || right(name, 1) END,
       CASE WHEN email IS NULL THEN NULL WHEN at_pos = 0 THEN email
            WHEN length(local) <= 2 THEN left(local, 1) || '*@' || substr(email, at_pos + 1)
            ELSE left(local, 1) || repeat('*', length(local) - 2) || right(local, 1) || '@' || substr(email, at_pos + 1) END,
       CASE WHEN length(phone) < 4 THEN repeat('*', length(phone)) ELSE repeat('*', length(phone) - 4) || right(phone, 4) END
FROM q
"""

MASKED_CUSTOMERS_COLUMNS = (
    "customer_id long, name_masked string, email_masked string, phone_masked string, city string, state string, "
    "tier_id long, registration_date date, total_spent decimal(12,2)"
)


def fixed_width_masks(df: DataFrame) -> DataFrame:
    """Fixed-width masks used in analyst views: name, e-mail and phone."""
    email = F.col("email")
    from_at = F.expr("substring(email, greatest(instr(email, '@'), 1))")
    return (
        df.withColumn("name_masked", F.concat(F.left(F.col("name"), F.lit(1)), F.lit("***"), F.right(F.col("name"), F.lit(1))))
        .withColumn("email_masked", F.concat(F.left(email, F.lit(2)), F.lit("***"), from_at))
        .withColumn("phone_masked", F.when(F.col("phone").isNotNull(), F.concat(F.lit("******"), F.right(F.col("phone"), F.lit(4)))))
    )


def masked_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer view with fixed-width masks for analysts without personal-data rights."""
    t = RetailTables(spark, root)
    return conform(fixed_width_masks(t.customers), MASKED_CUSTOMERS_COLUMNS)


MASKED_CUSTOMERS_SQL = """
SELECT customer_id, left(name, 1) || '***' || right(name, 1),
       left(email, 2) || '***' || substr(email, greatest(strpos(email, '@'), 1)),
       CASE WHEN phone IS NOT NULL THEN '******' || right(phone, 4) END, city, state, tier_id, registration_date, total_spent
FROM customers
"""

MASKED_SALES_COLUMNS = (
    "sale_id long, customer_id long, customer_initial string, sale_day date, amount_rounded decimal(13,0), status string"
)


def masked_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales with customer initial, date only and amounts rounded to thousands."""
    t = RetailTables(spark, root)
    c = t.customers.select("customer_id", F.concat(F.left(F.col("name"), F.lit(1)), F.lit("***")).alias("customer_initial"))
    out = (
        t.sale_headers.join(c, "customer_id")
        .withColumn("sale_day", day_of("sale_date"))
        .withColumn("amount_rounded", F.round(F.col("total_amount"), -3))
    )
    return conform(out, MASKED_SALES_COLUMNS)


MASKED_SALES_SQL = """
SELECT s.sale_id, s.customer_id, left(c.name, 1) || '***', CAST(s.sale_date AS DATE), round(s.total_amount, -3), s.status
FROM sale_headers s JOIN customers c USING (customer_id)
"""

ENTITLED_CUSTOMERS_COLUMNS = "user_name string, customer_id long, name string, email string, phone string, city string"


def entitled_customers_for(t: RetailTables, permissions: DataFrame) -> DataFrame:
    """Customers each user may see: exact city match, masked unless the user may view personal data.

    `permissions` has user_name, allowed_cities (array of string) and can_view_pii.
    """
    grants = permissions.select("user_name", F.explode("allowed_cities").alias("city"), "can_view_pii")
    masked = fixed_width_masks(t.customers)
    j = masked.join(grants, "city")
    out = j.select(
        "user_name",
        "customer_id",
        "name",
        F.when(F.col("can_view_pii"), F.col("email")).otherwise(F.col("email_masked")).alias("email"),
        F.when(F.col("can_view_pii"), F.col("phone")).otherwise(F.col("phone_masked")).alias("phone"),
        "city",
    )
    return conform(out, ENTITLED_CUSTOMERS_COLUMNS)


AUDIT_RECENT_COLUMNS = (
    "log_id long, table_name string, action_type string, record_id long, old_values string, new_values string, "
    "changed_by string, changed_at timestamp_ntz"
)


def audit_recent(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The latest audit entries (a top-n report)."""
    t = RetailTables(spark, root)
    out = t.audit_log.orderBy(F.col("changed_at").desc(), F.col("log_id").desc()).limit(n)
    return conform(out, AUDIT_RECENT_COLUMNS)


AUDIT_RECENT_SQL = """
SELECT log_id, table_name, action_type, record_id, old_values, new_values, changed_by, changed_at FROM audit_log
ORDER BY changed_at DESC NULLS LAST, log_id DESC LIMIT 20
"""

AUDIT_SUMMARY_COLUMNS = "table_name string, action_type string, changes long, first_change timestamp_ntz, last_change timestamp_ntz"


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Change counts with first and last change time per audited table and action."""
    t = RetailTables(spark, root)
    out = t.audit_log.groupBy("table_name", "action_type").agg(
        F.count(F.lit(1)).alias("changes"), F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change")
    )
    return conform(out, AUDIT_SUMMARY_COLUMNS)


AUDIT_SUMMARY_SQL = "SELECT table_name, action_type, count(*), min(changed_at), max(changed_at) FROM audit_log GROUP BY 1, 2"

AUDIT_BURSTS_COLUMNS = "changed_by string, hour timestamp_ntz, changes long, first_change timestamp_ntz, last_change timestamp_ntz"


def audit_bursts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Users with more than `threshold` changes within one clock hour."""
    t = RetailTables(spark, root)
    out = (
        t.audit_log.groupBy("changed_by", F.date_trunc("hour", F.col("changed_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("changes"), F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change"))
        .filter(F.col("changes") > threshold)
    )
    return conform(out, AUDIT_BURSTS_COLUMNS)


AUDIT_BURSTS_SQL = """
SELECT changed_by, date_trunc('hour', changed_at), count(*), min(changed_at), max(changed_at) FROM audit_log
GROUP BY 1, 2 HAVING count(*) > 10
"""

AUDIT_PRICE_CHANGES_COLUMNS = (
    "log_id long, product_id long, old_price decimal(12,2), new_price decimal(12,2), changed_by string, changed_at timestamp_ntz"
)

_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_number(text: Column, path: str) -> Column:
    """The number at `path` of a JSON text, null when the text is not JSON or the value is not a number."""
    v = F.try_parse_json(text)
    field = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.isin(*_NUMERIC_VARIANTS) | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "decimal(12,2)"))


def audit_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Product price updates in the audit log whose old and new prices differ."""
    t = RetailTables(spark, root)
    a = t.audit_log.filter((F.col("table_name") == "products") & (F.col("action_type") == "UPDATE"))
    out = (
        a.withColumn("old_price", _json_number(F.col("old_values"), "$.price"))
        .withColumn("new_price", _json_number(F.col("new_values"), "$.price"))
        .filter(F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
        .withColumn("product_id", F.col("record_id"))
    )
    return conform(out, AUDIT_PRICE_CHANGES_COLUMNS)


AUDIT_PRICE_CHANGES_SQL = """
WITH a AS (SELECT *, CASE WHEN json_valid(old_values) AND json_type(json_extract(old_values, '$.price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN CAST(json_extract(old_values, '$.price') AS DECIMAL(12,2)) END AS op,
                     CASE WHEN json_valid(new_values) AND json_type(json_extract(new_values, '$.price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN CAST(json_extract(new_values, '$.price') AS DECIMAL(12,2)) END AS np
           FROM audit_log WHERE table_name = 'products' AND action_type = 'UPDATE')
SELECT log_id, record_id, op, np, changed_by, changed_at FROM a WHERE op IS NOT NULL AND np IS NOT NULL AND op <> np
"""

AUDIT_CHANGES_COLUMNS = (
    "table_name string, action_type string, record_id long, old_values string, new_values string, "
    "price_changed boolean, status_changed boolean, changed_by string, changed_at timestamp_ntz"
)


def audit_changes_between(
    old_sales: DataFrame,
    new_sales: DataFrame,
    old_products: DataFrame,
    new_products: DataFrame,
    changed_by: str,
    changed_at: str,
) -> DataFrame:
    """Audit rows from two snapshots: INSERT, UPDATE (only when an audited field changed) and DELETE.

    Sales are audited on status and total_amount, products on price and cost_price;
    images are JSON objects with null fields kept.
    """

    def diff(old: DataFrame, new: DataFrame, table: str, key: str, fields: tuple[str, ...], flag: str, flag_field: str):
        o = old.select(F.col(key).alias("_k"), *[F.col(f).alias(f"o_{f}") for f in fields], F.lit(1).alias("_o"))
        n = new.select(F.col(key).alias("_k2"), *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(1).alias("_n"))
        j = o.join(n, F.col("_k") == F.col("_k2"), "full_outer")
        changed = F.lit(False)
        for f in fields:
            changed = changed | ~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}"))
        opts = {"ignoreNullFields": "false"}
        old_img = F.to_json(F.struct(*[F.col(f"o_{f}").alias(f) for f in fields]), opts)
        new_img = F.to_json(F.struct(*[F.col(f"n_{f}").alias(f) for f in fields]), opts)
        action = F.when(F.col("_o").isNull(), "INSERT").when(F.col("_n").isNull(), "DELETE").otherwise("UPDATE")
        return j.filter(F.col("_o").isNull() | F.col("_n").isNull() | changed).select(
            F.lit(table).alias("table_name"),
            action.alias("action_type"),
            F.coalesce("_k", "_k2").alias("record_id"),
            F.when(F.col("_o").isNotNull(), old_img).alias("old_values"),
            F.when(F.col("_n").isNotNull(), new_img).alias("new_values"),
            (F.col("_o").isNotNull() & F.col("_n").isNotNull() & ~F.col(f"o_{flag_field}").eqNullSafe(F.col(f"n_{flag_field}")))
            .alias(flag),
        )

    sales = diff(old_sales, new_sales, "sales", "sale_id", ("status", "total_amount"), "status_changed", "status").withColumn(
        "price_changed", F.lit(False)
    )
    prods = diff(old_products, new_products, "products", "product_id", ("price", "cost_price"), "price_changed", "price").withColumn(
        "status_changed", F.lit(False)
    )
    out = sales.unionByName(prods).withColumn("changed_by", F.lit(changed_by)).withColumn(
        "changed_at", F.to_timestamp_ntz(F.lit(changed_at))
    )
    return conform(out, AUDIT_CHANGES_COLUMNS)


ERASURE_COLUMNS = "customer_id long, name string, email string, phone string, address string, preferences string, is_active boolean"


def anonymize_customers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of requested customers anonymized in place; every other row and column unchanged.

    Works on any customer-keyed table: only the personal columns it has are replaced.
    """
    req = requests.select(F.col("customer_id").alias("_rid")).distinct().withColumn("_erase", F.lit(True))
    j = customers.join(req, F.col("customer_id") == F.col("_rid"), "left")
    erase = F.col("_erase").isNotNull()
    cid = F.col("customer_id").cast("string")
    replaced = {
        "name": F.when(erase, F.concat(F.lit("DELETED_"), cid)).otherwise(F.col("name")),
        "email": F.when(erase, F.concat(F.lit("deleted_"), cid, F.lit("@anonymized.local"))).otherwise(F.col("email")),
        "phone": F.when(erase, F.lit(None)).otherwise(F.col("phone")),
        "address": F.when(erase, F.lit(None)).otherwise(F.col("address")),
        "preferences": F.when(erase, F.lit(None)).otherwise(F.col("preferences")),
        "is_active": F.when(erase, F.lit(False)).otherwise(F.col("is_active")),
    }
    # Older versions (such as dimension history) may carry only some of these columns.
    return j.select(*[replaced[c].cast(customers.schema[c].dataType).alias(c) if c in replaced else F.col(c) for c in customers.columns])


def erase_subjects(
    spark: SparkSession,
    t: RetailTables,
    requests: DataFrame,
    out_dir: str,
    older_customer_versions: dict[str, DataFrame] | None = None,
    reason: str = "right to erasure",
) -> DataFrame:
    """Anonymize requested customers, drop their storefront events, keep their sales, log each erasure.

    Writes the new customers table, the funnel events without the requested
    customers, anonymized copies of any older customer versions given, and one
    access-log row per erased customer. Returns the new customers table.
    """
    customers = anonymize_customers(t.customers, requests)
    customers.write.mode("overwrite").parquet(f"{out_dir}/customers")
    ids = requests.select("customer_id").distinct()
    # An anti join keeps the events of anonymous visitors.
    events = t.funnel_events.join(ids, "customer_id", "left_anti")
    events.write.mode("overwrite").parquet(f"{out_dir}/funnel_events")
    for name, older in (older_customer_versions or {}).items():
        anonymize_customers(older, requests).write.mode("overwrite").parquet(f"{out_dir}/history/{name}")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    ids.select(
        "customer_id", F.lit("ERASURE").alias("access_type"), F.lit(reason).alias("reason"), F.to_timestamp_ntz(F.lit(stamp)).alias("logged_at")
    ).write.mode("append").parquet(f"{out_dir}/access_log")
    return conform(spark.read.parquet(f"{out_dir}/customers"), ERASURE_COLUMNS)


SUBJECT_EXPORT_COLUMNS = "data_type string, customer_id long, record_id long, payload string"


def export_subjects(spark: SparkSession, t: RetailTables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Everything held about the requested customers as tagged JSON records; records one access row each."""
    ids = requests.select("customer_id").distinct()
    opts = {"ignoreNullFields": "false"}

    def records(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("data_type"),
            F.col("customer_id"),
            F.col(id_col).alias("record_id"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")]), opts).alias("payload"),
        )

    cust = t.customers.join(ids, "customer_id", "left_semi")
    sales = t.sale_headers.join(ids, "customer_id", "left_semi")
    lines = (
        t.sale_details.dropDuplicates()
        .join(sales.select("sale_id", F.col("customer_id").alias("_owner")), "sale_id")
    )
    line_records = lines.select(
        F.lit("ORDER_DETAILS").alias("data_type"),
        F.col("_owner").alias("customer_id"),
        F.col("sale_detail_id").alias("record_id"),
        F.to_json(F.struct(*[F.col(c) for c in t.sale_details.columns]), opts).alias("payload"),
    )
    events = t.funnel_events.dropDuplicates().join(ids, "customer_id", "left_semi")
    out = (
        records(cust, "CUSTOMER_INFO", "customer_id")
        .unionByName(records(sales, "ORDER_HISTORY", "sale_id"))
        .unionByName(line_records)
        .unionByName(records(events, "ACTIVITY_LOG", "event_id"))
    )
    out.write.mode("overwrite").parquet(f"{out_dir}/export")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    ids.join(t.customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.lit("EXPORT").alias("access_type"), F.to_timestamp_ntz(F.lit(stamp)).alias("logged_at")
    ).write.mode("append").parquet(f"{out_dir}/access_log")
    return conform(spark.read.parquet(f"{out_dir}/export"), SUBJECT_EXPORT_COLUMNS)


def default_run_dir(spark: SparkSession, job: str) -> str:
    return new_run_path(spark, job)
