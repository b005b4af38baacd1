import pytest

from tests.compare import assert_same
from tillroll.plans import privacy as p

CASES = [
    (p.mask_columns, p.MASK_COLUMNS_SQL),
    (p.masked_customers, p.MASKED_CUSTOMERS_SQL),
    (p.masked_sales, p.MASKED_SALES_SQL),
    (p.audit_recent, p.AUDIT_RECENT_SQL),
    (p.audit_summary, p.AUDIT_SUMMARY_SQL),
    (p.audit_bursts, p.AUDIT_BURSTS_SQL),
    (p.audit_price_changes, p.AUDIT_PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


def test_masks_on_short_and_non_ascii_values(spark):
    # Made-up personal data for the test.
    rows = [("Åsa Öberg", "ab@example.org", "123"), ("Li", "noatsign", "98765 43210"), ("Zoë", "é@x.io", None)]
    df = spark.createDataFrame(rows, "name string, email string, phone string")
    got = df.select(
        p.mask_name(df["name"]).alias("n"), p.mask_email(df["email"]).alias("e"), p.mask_phone(df["phone"]).alias("p")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Å*******g", "a*@example.org", "***"),
        ("**", "noatsign", "*******3210"),
        ("Z*ë", "é*@x.io", None),
    ]


def test_audit_rows_between_snapshots(spark):
    old_sales = spark.createDataFrame([(1, "pending", 10.0), (2, "completed", 5.0)], "sale_id long, status string, total_amount double")
    new_sales = spark.createDataFrame([(1, "completed", 10.0), (3, "pending", 7.0)], "sale_id long, status string, total_amount double")
    old_p = spark.createDataFrame([(5, 100.0, None)], "product_id long, price double, cost_price double")
    new_p = spark.createDataFrame([(5, 120.0, None)], "product_id long, price double, cost_price double")
    rows = {(r.table_name, r.record_id): r for r in p.audit_changes_between(old_sales, new_sales, old_p, new_p, "u", "2025-01-01").collect()}
    assert rows[("sales", 1)].action_type == "UPDATE" and rows[("sales", 1)].status_changed
    assert rows[("sales", 2)].action_type == "DELETE" and rows[("sales", 2)].new_values is None
    assert rows[("sales", 3)].action_type == "INSERT" and rows[("sales", 3)].old_values is None
    assert rows[("products", 5)].price_changed and '"cost_price":null' in rows[("products", 5)].new_values


def test_erasure_keeps_every_other_event_once(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from tillroll.plans.privacy import erase_subjects
    from tillroll.sources.tables import RetailTables

    t = RetailTables(spark, odd_dir)
    asked = t.funnel_events.where("customer_id IS NOT NULL").select("customer_id").distinct().limit(5)
    asked = spark.createDataFrame(asked.collect(), asked.schema)
    erase_subjects(spark, t, asked, str(tmp_path))
    ids = [r.customer_id for r in asked.collect()]
    want = t.funnel_events.where(~F.col("customer_id").isin(ids) | F.col("customer_id").isNull())
    got = spark.read.parquet(f"{tmp_path}/funnel_events").select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
