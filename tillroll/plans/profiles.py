"""Customer profiles over time: updates from the change feed, address history and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import conform, is_completed, lit_date, lit_ts, null_safe_differs, year_month
from tillroll.operators.graphs import linked_groups
from tillroll.operators.mutations import apply_latest
from tillroll.operators.ordering import keyed_scan, last_known, previous_row
from tillroll.operators.sales import dated_sales
from tillroll.session import new_run_path
from tillroll.sources.tables import RetailTables

PROFILE_FIELDS = ("name", "email", "phone", "address", "city", "state", "zip_code")

APPLY_CUSTOMER_CHANGES_COLUMNS = (
    "customer_id long, name string, email string, phone string, address string, city string, state string, zip_code string, "
    "tier_id long, total_spent decimal(12,2), is_active boolean, action string"
)


def apply_customer_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the customers table brought up to date from the profile change feed.

    Known customers take the profile of their latest change and keep everything else.
    Unknown ones are added as active customers of the lowest tier, created when the
    change was made. Returns every customer with what happened to it.
    """
    t = RetailTables(spark, root)
    made = F.col("_feed_changed_at")
    new = {"tier_id": F.lit(1), "total_spent": F.lit(0), "is_active": F.lit(True), "created_at": made, "updated_at": made}
    merged = apply_latest(t.customers, t.customer_changes, "customer_id", ["changed_at", "change_id"], PROFILE_FIELDS, new)
    target = out_dir or new_run_path(spark, "apply_customer_changes")
    # The action is written beside the table's own columns, so the merge runs once.
    merged.write.partitionBy("action").parquet(f"{target}/customers")
    return conform(spark.read.parquet(f"{target}/customers"), APPLY_CUSTOMER_CHANGES_COLUMNS)


APPLY_CUSTOMER_CHANGES_SQL = """
WITH latest AS (SELECT DISTINCT ON (customer_id) * FROM customer_changes ORDER BY customer_id, changed_at DESC NULLS LAST, change_id DESC)
SELECT coalesce(c.customer_id, n.customer_id),
       CASE WHEN n.customer_id IS NULL THEN c.name ELSE n.name END, CASE WHEN n.customer_id IS NULL THEN c.email ELSE n.email END,
       CASE WHEN n.customer_id IS NULL THEN c.phone ELSE n.phone END, CASE WHEN n.customer_id IS NULL THEN c.address ELSE n.address END,
       CASE WHEN n.customer_id IS NULL THEN c.city ELSE n.city END, CASE WHEN n.customer_id IS NULL THEN c.state ELSE n.state END,
       CASE WHEN n.customer_id IS NULL THEN c.zip_code ELSE n.zip_code END,
       CASE WHEN c.customer_id IS NULL THEN 1 ELSE c.tier_id END, CASE WHEN c.customer_id IS NULL THEN 0 ELSE c.total_spent END,
       CASE WHEN c.customer_id IS NULL THEN true ELSE c.is_active END,
       CASE WHEN c.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'unchanged'
            WHEN (c.name, c.email, c.phone, c.address, c.city, c.state, c.zip_code) IS DISTINCT FROM
                 (n.name, n.email, n.phone, n.address, n.city, n.state, n.zip_code) THEN 'updated' ELSE 'unchanged' END
FROM customers c FULL JOIN latest n ON c.customer_id = n.customer_id
"""

REVENUE_BY_STATE_AT_SALE_COLUMNS = "month string, state string, orders long, customers long, revenue decimal(22,2)"


def revenue_by_state_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per month and state in which the customer lived when buying.

    Sales and profile changes are put in one order per customer, and every sale takes
    the state of the latest change before it. Sales before a customer's first change, and
    those of unknown customers, have no state.
    """
    t = RetailTables(spark, root)
    changes = t.customer_changes.where("changed_at is not null").select(
        "customer_id", F.col("changed_at").alias("at"), F.col("change_id").alias("id"), F.lit(False).alias("is_sale"),
        F.lit(None).cast("decimal(12,2)").alias("total_amount"), F.struct("state").alias("home"),
    )
    sales = dated_sales(t).select(
        "customer_id", F.col("sale_date").alias("at"), F.col("sale_id").alias("id"), F.lit(True).alias("is_sale"), "total_amount", F.lit(None).alias("home")
    )
    placed = last_known(changes.union(sales), ["customer_id"], [F.col("at"), F.col("is_sale"), F.col("id")], "home").where("is_sale")
    out = placed.groupBy(year_month("at").alias("month"), F.col("home.state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"),
    )
    return conform(out, REVENUE_BY_STATE_AT_SALE_COLUMNS)


REVENUE_BY_STATE_AT_SALE_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_changes WHERE changed_at IS NOT NULL
           ORDER BY customer_id, changed_at, change_id DESC),
s AS (SELECT * FROM sale_headers WHERE lower(status) = 'completed' AND sale_date IS NOT NULL)
SELECT strftime(s.sale_date, '%Y-%m'), c.state, count(*), count(DISTINCT s.customer_id), coalesce(sum(s.total_amount), 0)
FROM s ASOF LEFT JOIN c ON s.customer_id = c.customer_id AND s.sale_date >= c.changed_at GROUP BY 1, 2
"""

CUSTOMER_ADDRESS_CHANGES_COLUMNS = (
    "customer_id long, effective_date date, expiry_date date, is_current boolean, days_current int, "
    "city string, state string, previous_city string, previous_state string"
)


def customer_address_changes(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Versions of the customer dimension in which the customer had moved, before `as_of`.

    The last change of a day counts. Days on which city and state stay the same, apart from
    case and surrounding spaces, belong to one version.
    """
    t = RetailTables(spark, root)
    dated = t.customer_changes.where(F.col("changed_at") < lit_ts(as_of))
    # At most one row per customer and calendar day reaches the windows below.
    days = dated.groupBy("customer_id", F.to_date("changed_at").alias("day")).agg(F.max(F.struct("changed_at", "change_id", "city", "state")).alias("last"))
    in_time = Window.partitionBy("customer_id").orderBy("day")
    place = lambda row: F.struct(*[F.lower(F.trim(row[c])).alias(c) for c in ("city", "state")])
    before = F.lag("last").over(in_time)
    starts = days.withColumn("first", before.isNull()).withColumn("moved", null_safe_differs(place(before), place(F.col("last"))))
    versions = starts.where("first or moved").withColumn("previous", F.lag("last").over(in_time)).withColumn("next", F.lead("day").over(in_time))
    out = versions.where("not first").select(
        "customer_id",
        F.col("day").alias("effective_date"),
        F.coalesce(F.date_sub("next", 1), lit_date("9999-12-31")).alias("expiry_date"),
        F.col("next").isNull().alias("is_current"),
        F.datediff(F.coalesce("next", lit_date(as_of)), "day").alias("days_current"),
        "last.city",
        "last.state",
        F.col("previous.city").alias("previous_city"),
        F.col("previous.state").alias("previous_state"),
    )
    return conform(out, CUSTOMER_ADDRESS_CHANGES_COLUMNS)


CUSTOMER_ADDRESS_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (customer_id, changed_at::DATE) customer_id, changed_at::DATE AS day, city, state,
                  lower(trim(city)) AS c, lower(trim(state)) AS s
           FROM customer_changes WHERE changed_at < TIMESTAMP '2025-01-01' ORDER BY customer_id, changed_at::DATE, changed_at DESC, change_id DESC),
m AS (SELECT *, lag(day) OVER w AS before, lag(c) OVER w AS pc, lag(s) OVER w AS ps FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
v AS (SELECT *, lag(city) OVER w AS previous_city, lag(state) OVER w AS previous_state, lead(day) OVER w AS next
      FROM m WHERE before IS NULL OR c IS DISTINCT FROM pc OR s IS DISTINCT FROM ps WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, day, coalesce(next - 1, DATE '9999-12-31'), next IS NULL, coalesce(next, DATE '2025-01-01') - day, city, state, previous_city, previous_state
FROM v WHERE before IS NOT NULL
"""

MERGE_DUPLICATE_CUSTOMERS_COLUMNS = "customer_id long, survivor_id long, records long, sales long, completed_spend decimal(22,2)"


def contact_keys(profiles: DataFrame) -> DataFrame:
    """(customer_id, contact) for every e-mail and phone that can identify a person: e-mails
    without case and surrounding spaces, phones by their last ten digits."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    found: list[Column] = [
        F.when(email != "", F.concat(F.lit("email "), email)),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))),
    ]
    return profiles.select("customer_id", F.explode(F.array_compact(F.array(*found))).alias("contact"))


def merge_duplicate_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the customer records of one person into the one with the smallest id.

    Records belong together if they ever shared an e-mail or phone, directly or through
    others. Writes `customers` with one row per person, `sale_headers` with merged ids
    replaced, and `merged_customers` with the survivor of every merged id. Returns each
    former record with its person's totals.
    """
    t = RetailTables(spark, root)
    ids = t.customers.select("customer_id")
    fields = ("customer_id", "email", "phone")
    history = t.customer_changes.select(*fields).join(ids, "customer_id", "left_semi")
    contacts = contact_keys(t.customers.select(*fields).union(history)).distinct()
    # All holders of a contact are linked to the smallest one, not to each other.
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last")).where("first < last")
    links = contacts.join(shared, "contact").select("customer_id", "first")
    merged = linked_groups(links, "customer_id", "first").toDF("customer_id", "survivor_id").where("customer_id <> survivor_id")

    target = out_dir or new_run_path(spark, "merge_duplicate_customers")
    merged.write.parquet(f"{target}/merged_customers")
    merged = spark.read.parquet(f"{target}/merged_customers")
    t.customers.join(merged, "customer_id", "left_anti").write.parquet(f"{target}/customers")
    moved = t.sale_headers.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
    moved.select(*t.sale_headers.columns).write.parquet(f"{target}/sale_headers")

    people = ids.join(merged, "customer_id", "left").withColumn("survivor_id", F.coalesce("survivor_id", "customer_id"))
    records = people.groupBy("survivor_id").agg(F.count(F.lit(1)).alias("records"))
    sales = spark.read.parquet(f"{target}/sale_headers").groupBy(F.col("customer_id").alias("survivor_id")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.when(is_completed(), F.col("total_amount"))).alias("completed_spend")
    )
    out = people.join(records, "survivor_id").join(sales, "survivor_id", "left").fillna(0, ["sales", "completed_spend"])
    return conform(out, MERGE_DUPLICATE_CUSTOMERS_COLUMNS)


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE p AS (SELECT customer_id, email, phone FROM customers
                     UNION ALL SELECT customer_id, email, phone FROM customer_changes WHERE customer_id IN (SELECT customer_id FROM customers)),
k AS (SELECT customer_id, 'e' || lower(trim(email)) AS contact FROM p WHERE trim(email) <> ''
      UNION SELECT customer_id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM p WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
l AS (SELECT DISTINCT a.customer_id AS u, b.customer_id AS v FROM k a JOIN k b USING (contact) WHERE a.customer_id <> b.customer_id),
r AS (SELECT customer_id AS u, customer_id AS v FROM customers UNION SELECT r.u, l.v FROM r JOIN l ON r.v = l.u),
s AS (SELECT u AS customer_id, min(v) AS survivor_id FROM r GROUP BY 1),
n AS (SELECT survivor_id, count(*) AS records FROM s GROUP BY 1),
h AS (SELECT survivor_id, count(*) AS sales, sum(total_amount) FILTER (lower(status) = 'completed') AS spend FROM sale_headers JOIN s USING (customer_id) GROUP BY 1)
SELECT customer_id, survivor_id, records, coalesce(sales, 0), coalesce(spend, 0) FROM s JOIN n USING (survivor_id) LEFT JOIN h USING (survivor_id)
"""

AUDIT_CONTACT_CHANGES_COLUMNS = "change_id long, customer_id long, changed_at timestamp_ntz, email_changed boolean, phone_changed boolean"


def audit_contact_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Log every change of a customer's e-mail or phone for the access audit.

    Each change is compared with the customer's one before, without case and surrounding
    spaces. The log says which of the two changed, never the values.
    """
    t = RetailTables(spark, root)
    clean = {c: F.lower(F.trim(c)) for c in ("email", "phone")}
    changes = t.customer_changes.select("change_id", "customer_id", "changed_at", *[v.alias(c) for c, v in clean.items()]).dropDuplicates(["change_id"])
    scanned = keyed_scan(changes, ["customer_id"], [F.col("changed_at"), F.col("change_id")])
    compared = previous_row(scanned, ["customer_id"], list(clean)).where("_pos > 1")
    compared = compared.withColumns({f"{c}_changed": null_safe_differs(F.col(c), F.col(f"prev_{c}")) for c in clean}).where("email_changed or phone_changed")
    target = out_dir or new_run_path(spark, "audit_contact_changes")
    log = compared.select(
        "customer_id", F.lit("CUSTOMER_PII").alias("access_type"), F.lit("Email or phone update").alias("reason"),
        F.col("changed_at").alias("logged_at"), "change_id", "email_changed", "phone_changed",
    )
    log.write.parquet(f"{target}/access_log")
    return conform(spark.read.parquet(f"{target}/access_log").withColumnRenamed("logged_at", "changed_at"), AUDIT_CONTACT_CHANGES_COLUMNS)


AUDIT_CONTACT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, customer_id, changed_at, lower(trim(email)) AS e, lower(trim(phone)) AS p FROM customer_changes),
b AS (SELECT *, row_number() OVER w AS n, lag(e) OVER w AS pe, lag(p) OVER w AS pp FROM c
      WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id))
SELECT change_id, customer_id, changed_at, e IS DISTINCT FROM pe, p IS DISTINCT FROM pp FROM b
WHERE n > 1 AND (e IS DISTINCT FROM pe OR p IS DISTINCT FROM pp)
"""
