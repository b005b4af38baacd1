import re

import pytest

from tests.compare import assert_same
from tillroll.plans import features as f


def test_training_set_is_filtered_features(spark, small_dir):
    sql = (
        "WITH cf AS (" + f.CUSTOMER_FEATURES_SQL + ") SELECT cf.* FROM cf JOIN customers c ON c.customer_id = cf.customer_id "
        "WHERE c.registration_date <= DATE '2024-10-03'"
    )
    assert_same(f.churn_training_set(spark, small_dir), sql, small_dir)


def test_normalized_and_statistics(spark, small_dir):
    cf = {r.customer_id: r for r in f.customer_features(spark, small_dir).collect()}
    z = f.normalized_features(spark, small_dir).collect()
    assert len(z) == len(cf)
    stats = {r.feature_set: r for r in f.feature_statistics(spark, small_dir).collect()}
    assert stats["Customer Features"].records == len(cf)
    churn = sum(r.is_churned for r in cf.values())
    assert abs(stats["Customer Features"].rate_pct - 100.0 * churn / len(cf)) < 1e-9
    assert abs(sum(r.z_orders for r in z)) < 1e-6


def test_churn_model_quality(spark, small_dir):
    rows = f.churn_model(spark, small_dir).collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    held = [r for r in rows if r.customer_id % 5 == 0]
    pos = [r.churn_probability for r in held if r.churned == 1]
    neg = [r.churn_probability for r in held if r.churned == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.70
