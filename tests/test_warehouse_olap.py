import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.plans import olap as o
from tillroll.plans import warehouse as w
from tillroll.sources.tables import RetailTables

CASES = [
    (o.olap_rollup, o.OLAP_ROLLUP_SQL),
    (o.olap_cube, o.OLAP_CUBE_SQL),
    (o.olap_slice_dice, o.OLAP_SLICE_DICE_SQL),
    (o.olap_drill, o.OLAP_DRILL_SQL),
    (o.olap_pivot, o.OLAP_PIVOT_SQL),
    (o.olap_yoy_category, o.OLAP_YOY_CATEGORY_SQL),
    (o.olap_qoq, o.OLAP_QOQ_SQL),
    (o.olap_top_products, o.OLAP_TOP_PRODUCTS_SQL),
    (o.olap_moving_average, o.OLAP_MOVING_AVERAGE_SQL),
    (o.olap_mtd_compare, o.OLAP_MTD_COMPARE_SQL),
    (o.olap_contribution, o.OLAP_CONTRIBUTION_SQL),
    (o.olap_pareto, o.OLAP_PARETO_SQL),
    (o.category_month_subtotals, o.CATEGORY_MONTH_SUBTOTALS_SQL),
    (w.fact_inventory_snapshot, w.FACT_INVENTORY_SNAPSHOT_SQL),
    (w.fact_customer_lifetime, w.FACT_CUSTOMER_LIFETIME_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_full_refresh_fact_and_rerun(spark, request, which):
    d = request.getfixturevalue(which)
    target = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = w.warehouse_full_refresh(spark, d, warehouse_dir=target)
    assert_same(first, w.SALES_FACT_SQL, d)
    second = w.warehouse_full_refresh(spark, d, warehouse_dir=target)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    store = w.Warehouse(spark, target)
    dim = store.table("dim_customer")
    assert dim.filter("is_current").groupBy("customer_id").count().filter("count > 1").count() == 0
    assert dim.filter("is_current AND expiry_date <> DATE'9999-12-31'").count() == 0
    summary = store.table("daily_summary")
    net = summary.groupBy("date_key").agg(F.sum("net").alias("n"))
    fact_net = first.groupBy("date_key").agg(F.sum("line_total").alias("n"))
    assert net.exceptAll(fact_net).count() == 0
    assert store.checkpoint()["last_sale_id"] == first.agg(F.max("sale_id")).collect()[0][0]
    assert store.table("dim_date").count() == 1096


def test_daily_summary_refresh(spark, small_dir):
    target = tempfile.mkdtemp(prefix="ds-", dir="/tmp")
    out = w.fact_daily_summary(spark, small_dir, out_dir=target + "/s")
    assert_same(out, w.FACT_DAILY_SUMMARY_SQL, small_dir)
    before = out.count()
    again = w.fact_daily_summary(spark, small_dir, out_dir=target + "/s")
    assert again.count() == before


def test_scd2_same_day_reload_changes_nothing(spark, small_dir):
    t = RetailTables(spark, small_dir)
    empty = w.empty_like(spark, w.SCD2_PRODUCT_COLUMNS)
    once = w.scd2_product_load(t, empty)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = w.scd2_product_load(t, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("stop_at", ["publish", "log"])
def test_incremental_load_after_a_stop(spark, small_dir, tmp_path, monkeypatch, stop_at):
    """A run stopped before or after its manifest write, then started again, loads each new
    line once; customers that the dimension lacks get a version."""
    t = RetailTables(spark, small_dir)
    t = t.with_tables(sale_headers=t.sale_headers.filter("sale_date < TIMESTAMP_NTZ'2022-01-20'"))
    middle = t.sale_headers.agg(F.percentile_approx("sale_id", 0.5)).first()[0]
    early = t.with_tables(sale_headers=t.sale_headers.filter(F.col("sale_id") <= middle), customers=t.customers.filter("customer_id % 5 <> 0"))
    first = w.full_refresh(spark, early, str(tmp_path)).count()

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(w.Warehouse, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            w.incremental_refresh(spark, t, str(tmp_path))
    mark = early.sale_headers.filter("lower(status) = 'completed'").agg(F.max("sale_id")).first()[0]
    got, want = w.incremental_refresh(spark, t, str(tmp_path)), w.sales_fact_frame(t).filter(F.col("sale_id") > mark)
    assert want.count() > 0 and got.count() == first + want.count()
    assert got.groupBy("sale_detail_id").count().filter("count > 1").count() == 0
    known = w.Warehouse(spark, str(tmp_path)).table("dim_customer").filter("is_current").select("customer_id").distinct()
    assert t.customers.select("customer_id").exceptAll(known).count() == 0


def test_lookup_dimensions(spark, small_dir):
    t, rows = RetailTables(spark, small_dir), w.dim_lookups(spark, small_dir).collect()
    regions = {(r.attribute_1, r.attribute_2) for r in rows if r.dimension == "geography"}
    assert ("North Province", "north_east") in regions and ("Central Province", "central") in regions
    assert sum(r.dimension == "geography" for r in rows) == t.customers.select("city", "state").distinct().count()
    assert sum(r.dimension == "employee" for r in rows) == t.employees.count()
