import pytest

from tests.compare import assert_same
from tillroll.plans import commerce as c

CASES = [
    (c.sales_by_payment_method, c.SALES_BY_PAYMENT_METHOD_SQL),
    (c.refund_rate_by_product, c.REFUND_RATE_BY_PRODUCT_SQL),
    (c.inventory_reconciliation, c.INVENTORY_RECONCILIATION_SQL),
    (c.customer_running_spend, c.CUSTOMER_RUNNING_SPEND_SQL),
    (c.category_price_leaders, c.CATEGORY_PRICE_LEADERS_SQL),
    (c.sales_report, c.SALES_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)
