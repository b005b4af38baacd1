import re

import pytest

from tillroll.plans import customers, sales_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(sales_reports.monthly_sales(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    cols = set(re.findall(r"(\w+):", schemas[0]))
    assert cols == {"customer_id", "sale_date", "total_amount", "status"}
    assert "PushedFilters: [IsNotNull(status)]" in plan


def test_fixed_lookups_are_broadcast(spark, small_dir):
    plan = _plan(sales_reports.sales_summary(spark, small_dir))
    assert plan.count("BroadcastExchange") >= 3
