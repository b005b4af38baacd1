"""Shared building blocks over the sales model.

Sale lines can be delivered twice as identical rows; every job that sums lines
first collapses them. Lines are deduplicated after a shuffle on sale_id, so the
follow-up join to sale headers on sale_id reuses that partitioning instead of
shuffling the largest table a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import is_completed
from tillroll.sources.tables import RetailTables

# Sales regions as lists of the states they cover.
REGION_STATES = {
    "north_east": ["North Province", "East Province"],
    "south_west": ["South Province", "West Province"],
    "central": ["Central Province"],
}


def distinct_lines(t: RetailTables) -> DataFrame:
    """Sale lines with re-delivered identical rows collapsed, hash-partitioned by sale_id."""
    return t.sale_details.repartition("sale_id").dropDuplicates(["sale_id", "sale_detail_id"])


def completed_sales(t: RetailTables) -> DataFrame:
    return t.sale_headers.filter(is_completed("status"))


def dated_sales(t: RetailTables) -> DataFrame:
    """Completed sales with a known date, for series and calendar groups."""
    return completed_sales(t).filter(F.col("sale_date").isNotNull())


def lines_with_sales(t: RetailTables, completed_only: bool = True, sale_cols=("customer_id", "sale_date")) -> DataFrame:
    """Distinct lines joined to their sale header (inner: lines of missing sales drop out)."""
    sales = completed_sales(t) if completed_only else t.sale_headers
    sales = sales.select("sale_id", *sale_cols)
    return distinct_lines(t).join(sales, "sale_id", "inner")


def known_products(lines: DataFrame, t: RetailTables, cols=()) -> DataFrame:
    """Keep lines whose product exists, optionally adding product columns."""
    prods = t.products.select("product_id", *cols)
    if cols:
        return lines.join(prods, "product_id", "inner")
    return lines.join(prods, "product_id", "left_semi")


def customer_sales_summary(sales: DataFrame) -> DataFrame:
    """Per customer: order count, spend, first and last sale time of the given sales."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("spend"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def tier_for_spend(spend_df: DataFrame, spend_col: str, tiers: DataFrame, out_col: str = "new_tier_id") -> DataFrame:
    """Attach the tier with the greatest min_purchases <= spend (null when below all).

    The tier table is a fixed business lookup of a handful of rows. It is read
    once and turned into a CASE expression, so the rows are neither joined nor
    shuffled for it.
    """
    rules = sorted(
        ((r["min_purchases"], r["tier_id"]) for r in tiers.select("min_purchases", "tier_id").collect()
         if r["min_purchases"] is not None),
        key=lambda x: (x[0], x[1]),
        reverse=True,
    )
    spend = F.col(spend_col)
    expr = None
    for threshold, tier_id in rules:
        cond = spend >= F.lit(threshold)
        expr = F.when(cond, F.lit(tier_id)) if expr is None else expr.when(cond, F.lit(tier_id))
    value = expr if expr is not None else F.lit(None)
    return spend_df.withColumn(out_col, value.cast("long"))
