import pytest

from tests.compare import assert_same
from tillroll.plans import relational as r

CASES = [
    (r.product_margins, r.PRODUCT_MARGINS_SQL),
    (r.sale_amount_components, r.SALE_AMOUNT_COMPONENTS_SQL),
    (r.city_presence, r.CITY_PRESENCE_SQL),
    (r.large_categories, r.LARGE_CATEGORIES_SQL),
    (r.revenue_calendar, r.REVENUE_CALENDAR_SQL),
    (r.recent_sales_page, r.RECENT_SALES_PAGE_SQL),
    (r.nth_price_products, r.NTH_PRICE_PRODUCTS_SQL),
    (r.products_outside_category_list, r.PRODUCTS_OUTSIDE_LISTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)
