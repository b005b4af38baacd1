import pytest

from tests.compare import assert_same
from tillroll.plans import sales_reports as m

CASES = [
    (m.sales_summary, m.SALES_SUMMARY_SQL),
    (m.sales_lines_profit, m.SALES_LINES_PROFIT_SQL),
    (m.daily_sales, m.DAILY_SALES_SQL),
    (m.monthly_sales, m.MONTHLY_SALES_SQL),
    (m.weekly_sales_report, m.WEEKLY_SALES_REPORT_SQL),
    (m.sales_trend, m.SALES_TREND_SQL),
    (m.product_performance, m.PRODUCT_PERFORMANCE_SQL),
    (m.category_performance, m.CATEGORY_PERFORMANCE_SQL),
    (m.product_category_share, m.PRODUCT_CATEGORY_SHARE_SQL),
    (m.customer_category_spend, m.CUSTOMER_CATEGORY_SPEND_SQL),
    (m.reorder_report, m.REORDER_REPORT_SQL),
    (m.stock_cover, m.STOCK_COVER_SQL),
    (m.inventory_turnover, m.INVENTORY_TURNOVER_SQL),
    (m.inventory_movement, m.INVENTORY_MOVEMENT_SQL),
    (m.operational_alerts, m.OPERATIONAL_ALERTS_SQL),
    (m.never_sold_products, m.NEVER_SOLD_PRODUCTS_SQL),
    (m.employee_performance, m.EMPLOYEE_PERFORMANCE_SQL),
    (m.employee_leaderboard, m.EMPLOYEE_LEADERBOARD_SQL),
    (m.employee_compensation, m.EMPLOYEE_COMPENSATION_SQL),
    (m.employee_hierarchy, m.EMPLOYEE_HIERARCHY_SQL),
    (m.category_tree, m.CATEGORY_TREE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


def test_dashboard_summary(spark, small_dir):
    row = m.dashboard_summary(spark, small_dir).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_customers > 0 and len(r.top_products) <= 5
