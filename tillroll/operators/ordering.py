"""Ordered scans over large tables without single-task windows.

A plain `Window.orderBy(...)` with no partition key, or a window partitioned by
a hot key (a walk-in customer holding a large share of all sales), sends that
whole group to one task. `keyed_scan` instead range-partitions the rows on
(keys, order), so a hot key is cut into many slices, scans each slice in its
own task, and adds to every row the counts and sums of the key's rows in
earlier slices. Those carries come from a summary with one row per
(slice, key), which is far smaller than the data.

The order must be total (end it with a unique id) so that results do not
depend on how ties happen to be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_slice"


def _n_slices(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str] = (),
    pos_col: str = "_pos",
    size_col: str | None = "_n",
    slices: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its key, the key's row count,
    and inclusive running sums `_run_<c>` of the given columns, in `order`.

    With no keys the whole table is one sequence (a global row number). With no
    `size_col` the row count is left out, and the scanned rows are not shuffled again.
    """
    keys = list(keys)
    n = _n_slices(df, slices)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn(_PID, F.spark_partition_id())

    w_local = Window.partitionBy(_PID, *keys).orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_pos", F.row_number().over(w_local))
    for c in sums:
        local = local.withColumn(f"_local_run_{c}", F.sum(c).over(w_run))
    # The slice of a row depends on range bounds sampled at run time, and Spark
    # seeds that sample per RDD: two plans reading the same range shuffle may cut
    # it differently. The scanned slices are therefore written once to reliable
    # storage, and both the carries and the rows are read from that copy.
    local = local.checkpoint(eager=True)

    summary = local.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("_slice_n"), *[F.sum(c).alias(f"_slice_sum_{c}") for c in sums]
    )
    w_before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    w_key = Window.partitionBy(*keys)
    carries = summary.select(
        _PID,
        *keys,
        F.coalesce(F.sum("_slice_n").over(w_before), F.lit(0)).alias("_before_n"),
        *([F.sum("_slice_n").over(w_key).alias(size_col)] if size_col else []),
        *[F.sum(f"_slice_sum_{c}").over(w_before).alias(f"_before_sum_{c}") for c in sums],
    )
    carries = carries.select(
        F.col(_PID).alias("_c_slice"), *[F.col(k).alias(f"_c_{k}") for k in keys], *[c for c in carries.columns if c != _PID and c not in keys]
    )
    cond = [F.col(_PID) == F.col("_c_slice")] + [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys]
    if size_col:
        joined = local.join(carries, on=cond, how="inner")
    else:
        # Only the first key of a slice can go on from earlier slices, so at most one row per slice is broadcast.
        continued = F.broadcast(carries.filter(F.col("_before_n") > 0))
        joined = local.join(continued, on=cond, how="left").fillna(0, ["_before_n"])
    joined = joined.drop("_c_slice", *[f"_c_{k}" for k in keys])
    out = joined.withColumn(pos_col, (F.col("_before_n") + F.col("_local_pos")).cast("long"))
    for c in sums:
        before = F.col(f"_before_sum_{c}")
        out = out.withColumn(
            f"_run_{c}",
            F.when(before.isNull(), F.col(f"_local_run_{c}"))
            .when(F.col(f"_local_run_{c}").isNull(), before)
            .otherwise(before + F.col(f"_local_run_{c}")),
        )
    drop = [_PID, "_local_pos", "_before_n"]
    drop += [f"_local_run_{c}" for c in sums] + [f"_before_sum_{c}" for c in sums]
    return out.drop(*drop)


def last_known(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, slices: int | None = None) -> DataFrame:
    """Replace `value` by its latest non-null value up to each row, within the row's key.

    Rows are cut into slices as in `keyed_scan`. A slice starts with the last value of the
    key's earlier slices, so a hot key is spread over many tasks.
    """
    keys = list(keys)
    ranged = df.repartitionByRange(_n_slices(df, slices), *[F.col(k) for k in keys], *order).withColumn(_PID, F.spark_partition_id())
    so_far = Window.partitionBy(_PID, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Written once, because range bounds are sampled anew for every plan.
    local = ranged.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).withColumn("_at", F.row_number().over(Window.partitionBy(_PID, *keys).orderBy(*order)))
    local = local.checkpoint(eager=True)
    ends = local.groupBy(_PID, *keys).agg(F.max_by(value, "_at").alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col(_PID).alias("_c_slice"), *[F.col(k).alias(f"_c_{k}") for k in keys], F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    same = [F.col(_PID) == F.col("_c_slice")] + [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys]
    joined = local.join(carried.where("_carried is not null"), same, "left")
    return joined.withColumn(value, F.coalesce(value, "_carried")).select(*df.columns)


def ntile_of(pos: Column, n: Column, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based position and the group size: rows 1..n split into
    consecutive groups, the first n mod buckets groups one row larger."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def _neighbour(scanned: DataFrame, keys, carry, pos_col: str, prefix: str, step: int) -> DataFrame:
    other = scanned.select(
        *[F.col(k).alias(f"_nk_{k}") for k in keys],
        (F.col(pos_col) - step).alias("_nk_pos"),
        *[F.col(c).alias(prefix + c) for c in carry],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_nk_{k}")) for k in keys] + [F.col(pos_col) == F.col("_nk_pos")]
    return scanned.join(other, on=cond, how="left").drop(*[f"_nk_{k}" for k in keys], "_nk_pos")


def previous_row(
    scanned: DataFrame, keys: Sequence[str], carry: Sequence[str], pos_col: str = "_pos", prefix: str = "prev_"
) -> DataFrame:
    """Attach columns of the previous row of the same key, found by joining on
    (keys, position - 1). The join key is unique, so a hot key cannot skew it."""
    return _neighbour(scanned, keys, carry, pos_col, prefix, -1)


def next_row(
    scanned: DataFrame, keys: Sequence[str], carry: Sequence[str], pos_col: str = "_pos", prefix: str = "next_"
) -> DataFrame:
    """Attach columns of the next row of the same key via (keys, position + 1)."""
    return _neighbour(scanned, keys, carry, pos_col, prefix, 1)
