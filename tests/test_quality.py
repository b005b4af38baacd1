import tempfile
from decimal import Decimal

import pytest

from tests.compare import assert_same, duck_rows
from tillroll.plans import quality as q
from tillroll.sources.schemas import schema_of
from tillroll.sources.tables import RetailTables

CASES = [
    (q.dq_orphans, q.DQ_ORPHANS_SQL),
    (q.dq_arithmetic, q.DQ_ARITHMETIC_SQL),
    (q.dq_reconcile, q.DQ_RECONCILE_SQL),
    (q.dq_ranges, q.DQ_RANGES_SQL),
    (q.dq_duplicates, q.DQ_DUPLICATES_SQL),
    (q.dq_required, q.DQ_REQUIRED_SQL),
    (q.dq_formats, q.DQ_FORMATS_SQL),
    (q.dq_temporal, q.DQ_TEMPORAL_SQL),
    (q.dq_business_rules, q.DQ_BUSINESS_RULES_SQL),
    (q.dq_table_profile, q.DQ_TABLE_PROFILE_SQL),
    (q.dq_report, q.DQ_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


def test_raw_load_validate(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    out = q.raw_load_validate(spark, odd_dir, out_dir=target + "/a")
    rows = out.collect()
    assert len({(r.table_name, r.row_key) for r in rows}) == len(rows)
    # Orphan lines: a line whose sale id is not in the raw sale headers.
    _, orphan = duck_rows(
        "SELECT DISTINCT sale_detail_id FROM sale_details WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers) "
        "AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL",
        odd_dir,
    )
    got = {r.row_key for r in rows if r.table_name == "sale_details"}
    assert {o[0] for o in orphan} <= got
    # Accepted plus rejected rows equal the distinct input rows of every table.
    for table in ("customers", "sale_details", "funnel_events"):
        accepted = spark.read.parquet(f"{target}/a/accepted/{table}").count()
        _, n = duck_rows(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})", odd_dir)
        assert accepted + sum(1 for r in rows if r.table_name == table) == n[0][0]
    again = q.raw_load_validate(spark, odd_dir, out_dir=target + "/b")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def _tables(spark, **rows):
    return {name: spark.createDataFrame(found, schema_of(name)) for name, found in rows.items()}


def test_reasons_of_repeated_missing_and_dangling_keys(spark):
    def product(key, name="a", category=1, sku=None):
        return {"product_id": key, "name": name, "category_id": category, "sku": sku, "price": Decimal(1)}

    products = [
        product(1, sku="s"), product(1, sku="s"), product(2, sku="s"), product(3, "x"), product(3, "y"), product(4, category=9),
        product(5, category=9, sku="s"), product(None), product(None), product(None, "b"), product(6, None, 9), product(7, category=None),
    ]
    raw = _tables(spark, categories=[{"category_id": 1, "category_name": "c"}], products=products, customer_tiers=[])
    tagged = q.validate_tables(raw)
    got = sorted(((r.product_id, r.name, r._reason) for r in tagged["products"].collect()), key=str)
    assert got == sorted([
        (1, "a", None), (2, "a", "duplicate_unique"), (3, "x", "duplicate_key"), (3, "y", "duplicate_key"), (4, "a", "orphan"),
        (5, "a", "duplicate_unique"), (None, "a", "null_required"), (None, "b", "null_required"), (6, None, "null_required"), (7, "a", None),
    ], key=str)
    assert [r._reason for r in tagged["categories"].collect()] == [None] and not tagged["customer_tiers"].collect()


def test_whole_rows_are_shuffled_once(spark, small_dir):
    """Sales move once with all columns; links to other tables are checked on keys alone."""
    names = ("customers", "employees", "payment_methods", "customer_tiers", "sale_headers")
    tagged = q.validate_tables({name: RetailTables(spark, small_dir).table(name) for name in names})["sale_headers"]

    def shuffles(node):
        below = node.children()
        found = [name for i in range(below.size()) for name in shuffles(below.apply(i))]
        return found + [node.output().mkString(",")] * (node.nodeName() == "Exchange")

    plan = tagged._jdf.queryExecution().executedPlan().initialPlan()
    whole = [columns for columns in shuffles(plan) if "notes" in columns]
    # One for sales with a key and one for those without.
    assert len(whole) == 2, whole


def test_blank_and_whole_value_rules(spark):
    """A tab-only name is blank; a phone number or address with a final newline is malformed."""
    from pyspark.sql import functions as F

    from tillroll.functions.expr import is_blank
    from tillroll.plans.quality import EMAIL_PATTERN, PHONE_PATTERN

    df = spark.createDataFrame([("\t\n", "0123456789\n", "a@b.co\n"), ("a", "0123456789", "a@b.co")], "n string, p string, e string")
    got = df.select(is_blank("n"), F.col("p").rlike(PHONE_PATTERN), F.col("e").rlike(EMAIL_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, False, False), (False, True, True)]
