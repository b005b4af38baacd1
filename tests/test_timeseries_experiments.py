import pytest

from tests.compare import assert_same
from tillroll.plans import experiments as x
from tillroll.sources.schemas import schema_of


def test_dropoff_of_odd_events(spark, tmp_path):
    """Events sent twice, at the same instant, and without a session, a time or a type."""
    steps, rows = [*x.FUNNEL_STEPS, "search", None], []
    for i in range(120):
        session = None if i % 11 == 0 else f"s{i % 5}"
        at = None if i % 13 == 0 else f"2024-03-01 10:{i * 7 % 30:02d}:00"
        rows += [(i, session, steps[i * 5 % 8], at)] * (1 + i % 2)
    rows.append((None, "s1", "purchase", "2024-03-01 11:00:00"))
    events = spark.createDataFrame(rows, "event_id long, session_id string, event_type string, at string")
    events.selectExpr("event_id", "session_id", "event_type", "cast(at as timestamp_ntz) AS created_at").write.parquet(f"{tmp_path}/funnel_events.parquet")
    sql = x.FUNNEL_DROPOFF_SQL.replace("funnel_events", f"read_parquet('{tmp_path}/funnel_events.parquet/*.parquet')")
    assert_same(x.funnel_dropoff(spark, str(tmp_path)), sql, str(tmp_path))


def test_dropoff_of_no_events(spark, tmp_path):
    spark.createDataFrame([], schema_of("funnel_events")).write.parquet(f"{tmp_path}/funnel_events.parquet")
    assert x.funnel_dropoff(spark, str(tmp_path)).collect() == []


def test_dropoff_reads_events_once(spark, small_dir):
    """Both figures come from the scanned sessions, without another look at the events."""
    plan = x.funnel_dropoff(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan, plan
