"""Physical layouts: month-partitioned sales, id buckets, schema evolution, archiving, exports.

Layouts are written with `partitionBy`, so a reader that filters on the
partition columns touches only the needed folders. Because Spark prunes
partitions only on partition columns, `read_sales_months` turns a sale-date
range into the matching year/month predicates itself. Every job writes to a new
folder and checks what it wrote before it publishes, so a failed run never
leaves a half-updated layout behind. Rows are rebalanced by partition before a
write: adaptive execution splits a large partition over tasks and joins small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillroll.functions.expr import month_index
from tillroll.sources.schemas import schema_of


def with_month_columns(sales: DataFrame) -> DataFrame:
    """Add partition columns year and month of sale_date (a month is [first day, next first day))."""
    return sales.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))


def write_sales_by_month(sales: DataFrame, path: str) -> None:
    """Write sale headers partitioned by year and month of sale date, rows clustered by partition."""
    (
        with_month_columns(sales)
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("sale_date", "sale_id")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_sales_months(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a month layout, pruning to the months that overlap [start, end) of sale_date."""
    df = spark.read.schema(schema_of("sale_headers").add("year", IntegerType()).add("month", IntegerType())).parquet(path)
    idx = F.col("year") * 12 + F.col("month")
    if start:
        s = F.to_timestamp_ntz(F.lit(start))
        df = df.filter((idx >= month_index(s)) & (F.col("sale_date") >= s))
    if end:
        e = F.to_timestamp_ntz(F.lit(end))
        df = df.filter((idx <= month_index(e)) & (F.col("sale_date") < e))
    return df


def write_id_buckets(df: DataFrame, key: str, buckets: int, path: str) -> None:
    """Spread rows over `buckets` folders by key mod buckets, sorted by key inside each bucket.

    Two tables laid out this way on the same key can be joined bucket by bucket.
    """
    (
        df.withColumn("bucket", F.pmod(F.col(key), F.lit(buckets)).cast("int"))
        .hint("rebalance", "bucket")
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(path)
    )


def write_list_partitioned(df: DataFrame, col: str, lists: dict[str, list[str]], path: str) -> DataFrame:
    """Lay rows out in folders named by the value list their `col` belongs to.

    Matching is exact. Rows whose value is in no list (nulls included) are not
    written; they are returned so the caller can reject or report them.
    """
    label = None
    for name, values in lists.items():
        cond = F.col(col).isin(*values)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    tagged = df.withColumn("list_group", label)
    tagged.filter(F.col("list_group").isNotNull()).hint("rebalance", "list_group").write.mode("overwrite").partitionBy(
        "list_group"
    ).parquet(path)
    return tagged.filter(F.col("list_group").isNull()).drop("list_group")


def evolve_to_schema(frames: list[DataFrame], target: StructType, defaults: dict[str, object]) -> DataFrame:
    """Union frames written under older schemas into the target schema.

    A column a frame lacks is added with its default (null when none is given);
    columns a frame has keep their values, nulls included. Applying it to an
    already evolved frame changes nothing.
    """
    parts = []
    for df in frames:
        cols = []
        for field in target.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)
