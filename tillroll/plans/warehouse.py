"""Star-schema loads: dimensions with SCD type 2 history, the sales fact, and summaries.

Every write goes to a new version folder of the warehouse; a small manifest that
names the current version of each table is written last, so readers never see
a half-written load and a failed run leaves the previous version in place.
The load checkpoint (highest loaded sale id and time) advances only after all
writes of a run succeed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import AS_OF, TAX_RATE, conform, day_of, days_between, is_completed, lit_date, money, price_range
from tillroll.operators.sales import REGION_STATES, distinct_lines
from tillroll.session import new_run_path, work_path
from tillroll.sources.tables import RetailTables, read_if_written

OPEN_END = "9999-12-31"

SALES_FACT_COLUMNS = (
    "sale_detail_id long, sale_id long, date_key int, customer_id long, product_id long, quantity int, "
    "unit_price decimal(10,2), line_total decimal(12,2), discount_amount decimal(12,2), tax_amount decimal(12,2), "
    "cost_amount decimal(12,2), profit_amount decimal(12,2)"
)


def fact_rows(lines: DataFrame, sales: DataFrame, products: DataFrame, customers: DataFrame, attributes: str = "") -> DataFrame:
    """Fact rows from distinct lines: completed sales with a known product and customer, amounts to cents.

    `attributes` lists further columns with their types, which come from the sales, products or
    customers given, so that a report on them joins each table once.
    """
    names = [column.split()[0] for column in attributes.split(",") if column]
    of = lambda table, *own: table.select(*own, *[n for n in names if n in table.columns and n not in own])
    s = sales.filter(is_completed("status")).select("sale_id", "customer_id", "sale_date")
    of_customer = of(customers, "customer_id")
    s = s.join(of_customer, "customer_id", "inner" if len(of_customer.columns) > 1 else "left_semi")
    p = of(products, "product_id", "cost_price")
    j = lines.join(s, "sale_id").join(p, "product_id")
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(5,2)"))
    gross = F.col("unit_price") * F.col("quantity")
    computed = money(gross * (F.lit(1) - disc / F.lit(100)))
    line_total = F.when(F.col("line_total").isNull() | (F.col("line_total") == 0), computed).otherwise(F.col("line_total"))
    cost = money(F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)")) * F.col("quantity"))
    out = (
        j.withColumn("date_key", F.date_format("sale_date", "yyyyMMdd").cast("int"))
        .withColumn("line_total", line_total.cast("decimal(12,2)"))
        .withColumn("discount_amount", money(gross * disc / F.lit(100)))
        .withColumn("tax_amount", money(F.col("line_total") * F.lit(str(TAX_RATE)).cast("decimal(4,2)")))
        .withColumn("cost_amount", cost)
        .withColumn("profit_amount", money(F.col("line_total") - F.col("cost_amount")))
    )
    return conform(out, SALES_FACT_COLUMNS + (f", {attributes}" if attributes else ""))


def sales_fact_frame(t: RetailTables) -> DataFrame:
    return fact_rows(distinct_lines(t), t.sale_headers, t.products, t.customers)


SALES_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_details),
j AS (SELECT l.*, s.customer_id, s.sale_date, p.cost_price, coalesce(l.discount, 0) AS disc FROM l
      JOIN sale_headers s ON s.sale_id = l.sale_id JOIN products p ON p.product_id = l.product_id
      WHERE lower(s.status) = 'completed' AND s.customer_id IN (SELECT customer_id FROM customers)),
k AS (SELECT *, CASE WHEN line_total IS NULL OR line_total = 0 THEN round(unit_price * quantity * (1 - disc * 0.01), 2)
                     ELSE line_total END AS lt FROM j)
SELECT sale_detail_id, sale_id, CAST(strftime(sale_date, '%Y%m%d') AS INT) AS date_key, customer_id, product_id, quantity, unit_price,
       lt AS line_total, round(unit_price * quantity * disc * 0.01, 2) AS discount_amount, round(lt * 0.18, 2) AS tax_amount,
       round(coalesce(cost_price, 0) * quantity, 2) AS cost_amount, round(lt - round(coalesce(cost_price, 0) * quantity, 2), 2) AS profit_amount
FROM k
"""


def customer_segment(spent) -> F.Column:
    return (
        F.when(spent >= 100000, "VIP").when(spent >= 50000, "Premium").when(spent >= 10000, "Regular").otherwise("New")
    )


CUSTOMER_DIM_ATTRS = ("name", "email", "city", "tier_name")
PRODUCT_DIM_ATTRS = ("name", "price", "category_id")


def customer_versions(t: RetailTables) -> DataFrame:
    """Current attribute values of every customer, as the customer dimension tracks them."""
    return (
        t.customers.join(t.customer_tiers.select("tier_id", "tier_name"), "tier_id", "left")
        .select(
            "customer_id", "name", "email", "phone", "city", "state", "zip_code", "tier_name",
            customer_segment(F.col("total_spent")).alias("segment"), "updated_at",
        )
    )


def product_versions(t: RetailTables) -> DataFrame:
    """Current attribute values of every product, as the product dimension tracks them."""
    return (
        t.products.join(t.categories.select("category_id", "category_name"), "category_id", "left")
        .select(
            "product_id", "name", "sku", "category_id", "category_name", "price", "cost_price",
            price_range(F.col("price")).alias("price_range"),
        )
    )


def apply_scd2(prior: DataFrame, incoming: DataFrame, key: str, tracked: tuple[str, ...], as_of: str) -> DataFrame:
    """Apply one SCD type 2 load at `as_of` to a dimension.

    A current row whose tracked attributes differ from the incoming row (nulls
    compared as values) is closed the day before `as_of`; changed and new keys
    get a current version effective `as_of`. A current version already
    effective `as_of` is replaced in place, so a second load the same day
    changes nothing. Keys not delivered and non-current history pass through.
    Incoming rows carry a marker so their presence survives null attributes.
    """
    day = lit_date(as_of)
    cur = prior.filter(F.col("is_current"))
    hist = prior.filter(~F.col("is_current"))
    attrs = [c for c in prior.columns if c not in (key, "effective_date", "expiry_date", "is_current")]
    inc = incoming.select(F.col(key), F.lit(1).alias("_in_marker"), *[F.col(c).alias(f"_in_{c}") for c in attrs])
    j = cur.join(inc, key, "full_outer")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    present = F.col("_in_marker").isNotNull()
    has_cur = F.col("effective_date").isNotNull()
    changed = has_cur & present & differs
    same_day = F.col("effective_date") == day
    keep = j.filter(has_cur & ~changed).select(*prior.columns)
    closed = (
        j.filter(changed & ~same_day)
        .select(*prior.columns)
        .withColumn("expiry_date", F.date_sub(day, 1))
        .withColumn("is_current", F.lit(False))
    )
    fresh = j.filter(present & (~has_cur | changed)).select(
        F.col(key),
        day.alias("effective_date"),
        F.to_date(F.lit(OPEN_END)).alias("expiry_date"),
        F.lit(True).alias("is_current"),
        *[F.col(f"_in_{c}").alias(c) for c in attrs],
    )
    return hist.unionByName(keep).unionByName(closed).unionByName(fresh.select(*prior.columns))


SCD2_CUSTOMER_COLUMNS = (
    "customer_id long, effective_date date, expiry_date date, is_current boolean, name string, email string, "
    "city string, tier_name string, segment string"
)
SCD2_PRODUCT_COLUMNS = (
    "product_id long, effective_date date, expiry_date date, is_current boolean, name string, sku string, "
    "category_id long, category_name string, price decimal(10,2), cost_price decimal(10,2), price_range string"
)


def scd2_customer_load(t: RetailTables, prior: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Version the customer dimension on name, email, city or tier changes."""
    incoming = customer_versions(t).select("customer_id", "name", "email", "city", "tier_name", "segment")
    merged = apply_scd2(conform(prior, SCD2_CUSTOMER_COLUMNS), incoming, "customer_id", CUSTOMER_DIM_ATTRS, as_of)
    return conform(merged, SCD2_CUSTOMER_COLUMNS)


def scd2_product_load(t: RetailTables, prior: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Version the product dimension on name, price or category changes."""
    incoming = product_versions(t).select(
        "product_id", "name", "sku", "category_id", "category_name", "price", "cost_price", "price_range"
    )
    merged = apply_scd2(conform(prior, SCD2_PRODUCT_COLUMNS), incoming, "product_id", PRODUCT_DIM_ATTRS, as_of)
    return conform(merged, SCD2_PRODUCT_COLUMNS)


SCD2_CUSTOMER_FULL_COLUMNS = (
    "customer_id long, effective_date date, expiry_date date, is_current boolean, name string, email string, phone string, "
    "city string, state string, zip_code string, tier_name string, segment string"
)


def reload_versions(prior: DataFrame, incoming: DataFrame, as_of: str) -> DataFrame:
    """A full load of a dimension: every current version ends the day before `as_of`, changed or
    not, and every incoming row becomes a current version.

    Versions that already start `as_of` are replaced, so a second load on that day adds
    none. Closed versions stay as they are. No join is needed.
    """
    day = lit_date(as_of)
    ended = F.col("is_current")
    history = prior.where(F.col("effective_date") < day).withColumns(
        {"expiry_date": F.when(ended, F.date_sub(day, 1)).otherwise(F.col("expiry_date")), "is_current": F.lit(False)}
    )
    fresh = incoming.withColumns({"effective_date": day, "expiry_date": lit_date(OPEN_END), "is_current": F.lit(True)})
    return history.unionByName(fresh.select(*prior.columns))


def scd2_customer_reload(t: RetailTables, prior: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Close all current customer versions and add a fresh one for every customer."""
    incoming = customer_versions(t).withColumn("tier_name", F.coalesce("tier_name", F.lit("Unknown")))
    return conform(reload_versions(conform(prior, SCD2_CUSTOMER_FULL_COLUMNS), incoming, as_of), SCD2_CUSTOMER_FULL_COLUMNS)


def load_dimension(spark: SparkSession, load, prior: DataFrame, target: str) -> DataFrame:
    """Run an SCD2 `load` on `prior`, write the result as a new version under `target`, and return it.

    The prior version is written first, so the load reads stable input; the new
    version goes to its own folder and is read back from there.
    """
    prior.write.mode("overwrite").parquet(f"{target}/v0")
    new = load(spark.read.parquet(f"{target}/v0"))
    new.write.mode("overwrite").parquet(f"{target}/v1")
    return spark.read.parquet(f"{target}/v1")


def empty_like(spark: SparkSession, spec: str) -> DataFrame:
    return spark.createDataFrame([], spec.replace(" long", " bigint"))


def dim_date_frame(spark: SparkSession, start: str = "2022-01-01", end: str = "2024-12-31") -> DataFrame:
    """One row per calendar day in [start, end]."""
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS full_date")
    d = F.col("full_date")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


DAILY_SUMMARY_COLUMNS = (
    "date_key int, state string, transactions long, customers long, units long, gross decimal(22,2), "
    "discount decimal(22,2), net decimal(22,2), cost decimal(22,2), profit decimal(22,2), avg_line double"
)


def daily_summary_frame(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (date_key, customer state): transactions, customers, units, gross, discount, net, cost, profit, mean line."""
    j = fact.join(customers.select("customer_id", "state"), "customer_id", "left")
    out = j.groupBy("date_key", "state").agg(
        F.countDistinct("sale_id").alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("line_total") + F.col("discount_amount")).alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("line_total").alias("net"),
        F.sum("cost_amount").alias("cost"),
        F.sum("profit_amount").alias("profit"),
        F.avg(F.col("line_total").cast("double")).alias("avg_line"),
    )
    return conform(out, DAILY_SUMMARY_COLUMNS)


class Warehouse:
    """A warehouse folder: table folders, a manifest and a job log.

    A manifest row names the folders that make up each table and how far the sales have
    been loaded. Rows are only added, and the newest counts; so one write switches
    tables and checkpoint together, and a run that stops before it changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, columns: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # A partitioned table has no file to tell its columns while it is empty.
        self.columns = {"fact_sales": SALES_FACT_COLUMNS, "daily_summary": DAILY_SUMMARY_COLUMNS} | (columns or {})

    def _add_rows(self, name: str, rows: list[dict]) -> None:
        lines = self.spark.createDataFrame([(json.dumps(row, sort_keys=True),) for row in rows], "line string")
        lines.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def manifest(self) -> dict:
        """The newest manifest: its number, tables (folders by table name) and checkpoint."""
        rows = read_if_written(self.spark, f"{self.root}/_manifests")
        found = [json.loads(row.line) for row in rows.collect()] if rows is not None else []
        nothing = {"number": 0, "tables": {}, "checkpoint": {"last_sale_id": -1, "last_time": "1900-01-01 00:00:00"}}
        return max(found, key=lambda row: row["number"], default=nothing)

    def checkpoint(self) -> dict:
        """Highest loaded sale id and time; -1 and 1900-01-01 when nothing is loaded yet."""
        return self.manifest()["checkpoint"]

    def table(self, name: str) -> DataFrame | None:
        folders = self.manifest()["tables"].get(name)
        return self.read(name, folders) if folders else None

    def read(self, name: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.columns[name]) if name in self.columns else self.spark.read
        return reduce(DataFrame.unionByName, [reader.parquet(f"{self.root}/{name}/{folder}") for folder in folders])

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write rows to a new folder of a table; they count once a manifest names it."""
        folder = uuid.uuid4().hex
        writer = df.write
        if partition_by:
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.parquet(f"{self.root}/{name}/{folder}")
        return folder

    def publish(self, replaced: dict[str, str], added: dict[str, str], checkpoint: dict) -> None:
        """Make new folders the whole of some tables, or a further part of others."""
        now = self.manifest()
        tables = now["tables"] | {name: [folder] for name, folder in replaced.items()}
        tables |= {name: [*tables.get(name, []), folder] for name, folder in added.items()}
        self._add_rows("_manifests", [{"number": now["number"] + 1, "tables": tables, "checkpoint": checkpoint}])

    def log(self, steps: list[dict]) -> None:
        self._add_rows("_job_log", steps)


def default_warehouse_dir(spark: SparkSession, root: str) -> str:
    """A stable warehouse folder per source folder under the shared work folder."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return work_path(spark, "tillroll", "warehouse", tag)


def _run_steps(wh: Warehouse, steps: list[tuple]) -> tuple[dict[str, str], list[dict]]:
    """Write each (table, rows, partition column); rows may be a function of the folders
    written so far. Logs every step's row count, or the error that ends the run."""
    folders, log = {}, []
    for name, rows, partition_by in steps:
        try:
            folders[name] = wh.write(name, rows(folders) if callable(rows) else rows, partition_by)
            log.append({"step": name, "status": "SUCCESS", "rows": wh.read(name, [folders[name]]).count()})
        except Exception as error:
            wh.log([*log, {"step": name, "status": "FAILED", "error": str(error)[:500]}])
            raise
    return folders, log


def _last_sale(fact: DataFrame, before: int) -> int:
    last = fact.agg(F.max("sale_id").alias("last")).first().last
    return before if last is None else max(before, int(last))


def full_refresh(spark: SparkSession, t: RetailTables, warehouse_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild dimensions, date dimension, sales fact and daily summary; returns the written fact."""
    wh = Warehouse(spark, warehouse_dir)
    prior_c, prior_p = wh.table("dim_customer"), wh.table("dim_product")
    steps = [
        ("dim_customer", scd2_customer_load(t, prior_c if prior_c is not None else empty_like(spark, SCD2_CUSTOMER_COLUMNS), as_of), None),
        ("dim_product", scd2_product_load(t, prior_p if prior_p is not None else empty_like(spark, SCD2_PRODUCT_COLUMNS), as_of), None),
        ("dim_date", dim_date_frame(spark), None),
        ("fact_sales", sales_fact_frame(t), "date_key"),
        ("daily_summary", lambda done: daily_summary_frame(wh.read("fact_sales", [done["fact_sales"]]), t.customers), "date_key"),
    ]
    folders, log = _run_steps(wh, steps)
    fact = wh.read("fact_sales", [folders["fact_sales"]])
    wh.publish(folders, {}, {"last_sale_id": _last_sale(fact, -1), "last_time": f"{as_of} 00:00:00"})
    wh.log(log)
    return conform(fact, SALES_FACT_COLUMNS)


def incremental_refresh(spark: SparkSession, t: RetailTables, warehouse_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Append facts of completed sales above the checkpoint id, and version the customers that
    changed since it or are not in the dimension yet.

    Only the new facts are written. They and the new checkpoint count from the same
    manifest write on, so a stopped run can be started again without losing or
    repeating facts. The daily summary is not refreshed. Returns the whole fact.
    """
    wh = Warehouse(spark, warehouse_dir)
    loaded = wh.checkpoint()
    last_id, since = int(loaded["last_sale_id"]), F.to_timestamp_ntz(F.lit(loaded["last_time"]))
    steps, prior = [], wh.table("dim_customer")
    if prior is not None:
        known = prior.select("customer_id", F.lit(True).alias("_known")).distinct()
        changed = t.customers.join(known, "customer_id", "left").filter((F.col("updated_at") > since) | F.col("_known").isNull())
        steps.append(("dim_customer", scd2_customer_load(t.with_tables(customers=changed.select(*t.customers.columns)), prior, as_of), None))
    new_sales = t.sale_headers.filter(F.col("sale_id") > F.lit(last_id))
    steps.append(("fact_sales", fact_rows(distinct_lines(t), new_sales, t.products, t.customers), "date_key"))
    folders, log = _run_steps(wh, steps)
    added = {"fact_sales": folders.pop("fact_sales")}
    last = _last_sale(wh.read("fact_sales", list(added.values())), last_id)
    wh.publish(folders, added, {"last_sale_id": last, "last_time": f"{as_of} 00:00:00"})
    wh.log(log)
    return conform(wh.table("fact_sales"), SALES_FACT_COLUMNS)


def warehouse_full_refresh(spark: SparkSession, root: str, as_of: str = AS_OF, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the star schema from the operational tables and return the sales fact."""
    t = RetailTables(spark, root)
    return full_refresh(spark, t, warehouse_dir or default_warehouse_dir(spark, root), as_of)


FACT_DAILY_SUMMARY_SQL_TEMPLATE = """
WITH f AS ({fact})
SELECT f.date_key, c.state, count(DISTINCT f.sale_id), count(DISTINCT f.customer_id), sum(f.quantity),
       sum(f.line_total + f.discount_amount), sum(f.discount_amount), sum(f.line_total), sum(f.cost_amount), sum(f.profit_amount),
       avg(f.line_total::DOUBLE)
FROM f LEFT JOIN customers c ON c.customer_id = f.customer_id GROUP BY 1, 2
"""
FACT_DAILY_SUMMARY_SQL = FACT_DAILY_SUMMARY_SQL_TEMPLATE.format(fact=SALES_FACT_SQL)


def fact_daily_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily summary per (date, customer state) over the sales fact, written by date partition.

    Each run writes a new folder, unless one is given: there it replaces exactly the
    dates that it covers, and other dates stay.
    """
    t = RetailTables(spark, root)
    summary = daily_summary_frame(sales_fact_frame(t), t.customers)
    target = out_dir or new_run_path(spark, "daily_summary")
    summary.hint("rebalance", "date_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(target)
    return conform(spark.read.parquet(target), DAILY_SUMMARY_COLUMNS)


FACT_INVENTORY_SNAPSHOT_COLUMNS = (
    "date_key int, product_id long, stock int, reorder_level int, units_30d long, days_of_supply long, stock_value decimal(22,2)"
)


def fact_inventory_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per product on the snapshot date: stock, reorder level, days of supply and stock value at cost."""
    t = RetailTables(spark, root)
    end = lit_date(as_of)
    sales = t.sale_headers.filter(
        (F.col("sale_date") >= F.date_sub(end, 30).cast("timestamp_ntz")) & (F.col("sale_date") < end.cast("timestamp_ntz"))
    ).select("sale_id")
    units = distinct_lines(t).join(sales, "sale_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("u"))
    out = (
        t.products.join(units, "product_id", "left")
        .withColumn("date_key", F.date_format(end, "yyyyMMdd").cast("int"))
        .withColumn("units_30d", F.coalesce("u", F.lit(0)).cast("long"))
        .withColumn(
            "days_of_supply",
            F.when(F.col("units_30d") > 0, F.round(F.col("stock") / (F.col("units_30d") / F.lit(30.0)), 0)).otherwise(999),
        )
        .withColumn("stock_value", F.col("stock") * F.col("cost_price"))
    )
    return conform(out, FACT_INVENTORY_SNAPSHOT_COLUMNS)


FACT_INVENTORY_SNAPSHOT_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM sale_details d),
u AS (SELECT l.product_id, sum(l.quantity) AS u FROM l JOIN sale_headers s ON s.sale_id = l.sale_id
      WHERE s.sale_date >= TIMESTAMP '2024-12-02' AND s.sale_date < TIMESTAMP '2025-01-01' GROUP BY 1)
SELECT 20250101, p.product_id, p.stock, p.reorder_level, coalesce(u.u, 0),
       CASE WHEN coalesce(u.u, 0) > 0 THEN round(p.stock / (u.u / 30.0))::BIGINT ELSE 999 END, p.stock * p.cost_price
FROM products p LEFT JOIN u USING (product_id)
"""

FACT_CUSTOMER_LIFETIME_COLUMNS = (
    "customer_id long, first_purchase date, last_purchase date, orders long, items long, revenue decimal(22,2), "
    "returns long, returned_amount decimal(22,2), net_revenue decimal(23,2), avg_days_between double"
)


def fact_customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime fact per customer with completed or refunded sales: milestones, orders, items, refunds, cadence."""
    t = RetailTables(spark, root)
    st = F.lower(F.col("status"))
    s = t.sale_headers.filter(st.isin("completed", "refunded"))
    items = (
        distinct_lines(t)
        .join(s.filter(F.lower(F.col("status")) == "completed").select("sale_id", "customer_id"), "sale_id")
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("items"))
    )
    done = st == "completed"
    agg = s.groupBy("customer_id").agg(
        F.min(F.when(done, day_of("sale_date"))).alias("first_purchase"),
        F.max(F.when(done, day_of("sale_date"))).alias("last_purchase"),
        F.count_if(done).alias("orders"),
        F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        F.count_if(st == "refunded").alias("returns"),
        F.coalesce(F.sum(F.when(st == "refunded", F.col("total_amount"))), F.lit(0).cast("decimal(22,2)")).alias("returned_amount"),
    )
    out = (
        agg.join(items, "customer_id", "left")
        .withColumn("items", F.coalesce("items", F.lit(0)))
        .withColumn("net_revenue", F.col("revenue") - F.col("returned_amount"))
        .withColumn(
            "avg_days_between",
            F.when(F.col("orders") >= 2, days_between("last_purchase", "first_purchase") / (F.col("orders") - 1).cast("double")),
        )
    )
    return conform(out, FACT_CUSTOMER_LIFETIME_COLUMNS)


FACT_CUSTOMER_LIFETIME_SQL = """
WITH s AS (SELECT * FROM sale_headers WHERE lower(status) IN ('completed', 'refunded')),
i AS (SELECT s.customer_id, sum(l.quantity) AS items FROM (SELECT DISTINCT * FROM sale_details) l JOIN s ON s.sale_id = l.sale_id
      WHERE lower(s.status) = 'completed' GROUP BY 1),
a AS (SELECT customer_id, min(CAST(sale_date AS DATE)) FILTER (WHERE lower(status) = 'completed') AS f,
             max(CAST(sale_date AS DATE)) FILTER (WHERE lower(status) = 'completed') AS l,
             count(*) FILTER (WHERE lower(status) = 'completed') AS orders,
             coalesce(sum(total_amount) FILTER (WHERE lower(status) = 'completed'), 0) AS revenue,
             count(*) FILTER (WHERE lower(status) = 'refunded') AS returns,
             coalesce(sum(total_amount) FILTER (WHERE lower(status) = 'refunded'), 0) AS ret FROM s GROUP BY 1)
SELECT a.customer_id, f, l, orders, coalesce(items, 0), revenue, returns, ret, revenue - ret,
       CASE WHEN orders >= 2 THEN date_diff('day', f, l)::DOUBLE / (orders - 1) END
FROM a LEFT JOIN i USING (customer_id)
"""

DIM_LOOKUPS_COLUMNS = "dimension string, key long, name string, attribute_1 string, attribute_2 string"


def dim_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Employee (with manager name), payment-method (with payment class) and geography dimension
    rows; the latter are cities with their state and sales region, null for states in none."""
    t = RetailTables(spark, root)
    mgr = t.employees.select(F.col("employee_id").alias("manager_id"), F.col("name").alias("manager_name"))
    emp = t.employees.join(mgr, "manager_id", "left").select(
        F.lit("employee").alias("dimension"), F.col("employee_id").alias("key"), "name",
        F.col("manager_name").alias("attribute_1"), F.col("department").alias("attribute_2"),
    )
    lower = F.lower(F.col("method_name"))
    pay_class = (
        F.when(lower.contains("card"), "Card").when(lower.contains("cash"), "Cash").when(lower.contains("upi") | lower.contains("wallet"), "Digital")
        .otherwise("Other")
    )
    pay = t.payment_methods.select(
        F.lit("payment_method").alias("dimension"), F.col("payment_method_id").alias("key"), F.col("method_name").alias("name"),
        pay_class.alias("attribute_1"), F.col("processing_fee_percentage").cast("string").alias("attribute_2"),
    )
    region = F.coalesce(*[F.when(F.col("state").isin(states), F.lit(name)) for name, states in REGION_STATES.items()])
    geo = t.customers.select("city", "state").distinct().select(
        F.lit("geography").alias("dimension"), F.xxhash64("city", "state").alias("key"), F.col("city").alias("name"),
        F.col("state").alias("attribute_1"), region.alias("attribute_2"),
    )
    return conform(emp.unionByName(pay).unionByName(geo), DIM_LOOKUPS_COLUMNS)
