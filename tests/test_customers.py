import pytest

from tests.compare import assert_same
from tillroll.plans import customers as m

CASES = [
    (m.customer_analytics, m.CUSTOMER_ANALYTICS_SQL),
    (m.customer_segments, m.CUSTOMER_SEGMENTS_SQL),
    (m.behavior_segments, m.BEHAVIOR_SEGMENTS_SQL),
    (m.rfm_scores, m.RFM_SCORES_SQL),
    (m.rfm_rule_segments, m.RFM_RULE_SEGMENTS_SQL),
    (m.clv_historical, m.CLV_HISTORICAL_SQL),
    (m.clv_predicted, m.CLV_PREDICTED_SQL),
    (m.churn_status, m.CHURN_STATUS_SQL),
    (m.churn_by_cohort, m.CHURN_BY_COHORT_SQL),
    (m.churn_score, m.CHURN_SCORE_SQL),
    (m.customer_health, m.CUSTOMER_HEALTH_SQL),
    (m.cohort_first_purchase, m.COHORT_FIRST_PURCHASE_SQL),
    (m.cohort_registration, m.COHORT_REGISTRATION_SQL),
    (m.order_sequence, m.ORDER_SEQUENCE_SQL),
    (m.retention_by_order, m.RETENTION_BY_ORDER_SQL),
    (m.repeat_purchase_rate, m.REPEAT_PURCHASE_RATE_SQL),
    (m.purchase_frequency, m.PURCHASE_FREQUENCY_SQL),
    (m.previous_purchase_amount, m.PREVIOUS_PURCHASE_AMOUNT_SQL),
    (m.second_highest_purchase, m.SECOND_HIGHEST_PURCHASE_SQL),
    (m.spend_distribution, m.SPEND_DISTRIBUTION_SQL),
    (m.running_revenue, m.RUNNING_REVENUE_SQL),
    (m.trailing_two_day_revenue, m.TRAILING_TWO_DAY_REVENUE_SQL),
    (m.top_products_per_category, m.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (m.above_category_average, m.ABOVE_CATEGORY_AVERAGE_SQL),
    (m.customers_without_sales, m.CUSTOMERS_WITHOUT_SALES_SQL),
    (m.tier_qualification, m.TIER_QUALIFICATION_SQL),
    (m.reassign_tiers, m.REASSIGN_TIERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)
