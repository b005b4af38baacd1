"""Taking of requests from a stock in order, when a refused request takes nothing.

Whether a request fits depends on every earlier one, so a key's requests form a chain.
It is cut into slices of bounded size:

1. For a key with several slices, each slice is turned into a function from the stock
   before it to the stock after it. The slices of all keys are worked on at once.
2. Each key's functions are applied one after the other to its stock, which gives the
   stock before every slice. This step reads one row per slice, not the requests.
3. Every slice is replayed from the stock before it, again all at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import keyed_scan

SLICE_ROWS = 1024

_LEAST = -(2**62)


def slice_effect(changes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """What a slice of changes does to any stock before it: a stock from lows[i] up to
    the next low ends as itself plus shifts[i]."""
    lows, shifts = np.array([_LEAST]), np.array([0])
    for change in changes:
        # The stock that the change just fits in, for each range.
        least = -(shifts + change)
        highs = np.append(lows[1:], -_LEAST)
        refused, accepted = lows < least, highs > least
        at = np.concatenate([lows[refused], np.maximum(lows, least)[accepted]])
        after = np.concatenate([shifts[refused], shifts[accepted] + change])
        order = np.argsort(at, kind="stable")
        lows, shifts = at[order], after[order]
        new = np.append(True, shifts[1:] != shifts[:-1])
        lows, shifts = lows[new], shifts[new]
    return lows, shifts


def take_in_order(requests: DataFrame, key: str, order: Sequence[Column], change: str, start: Column, id_col: str) -> DataFrame:
    """Apply each key's changes in order to its stock `start`, refusing those that would take
    it below zero. A null change is refused. `order` must be total.

    Returns id, key, accepted, left_after (the stock after the request).
    """
    scanned = keyed_scan(requests.withColumn("_start", start.cast("long")), [key], order)
    rows = scanned.select(
        id_col, key, "_pos", "_start", F.col(change).cast("long").alias("_change"), F.floor((F.col("_pos") - 1) / SLICE_ROWS).alias("_slice"), "_n"
    ).checkpoint()
    schema = rows.select(F.col(key).alias("key"), "_slice", "_start").schema

    def effect(part: pd.DataFrame) -> pd.DataFrame:
        lows, shifts = slice_effect(part.sort_values("_pos")["_change"].dropna().astype("int64"))
        return pd.DataFrame({"key": part["key"].iloc[:1], "_slice": part["_slice"].iloc[:1], "_start": part["_start"].iloc[:1], "lows": [lows], "shifts": [shifts]})

    def chain(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values("_slice")
        stock, before = int(slices["_start"].iloc[0]), []
        for lows, shifts in zip(slices["lows"], slices["shifts"]):
            before.append(stock)
            stock += int(shifts[np.searchsorted(lows, stock, side="right") - 1])
        return slices[["key", "_slice"]].assign(_start=before)

    long = rows.filter(F.col("_n") > SLICE_ROWS).withColumn("key", F.col(key))
    effects = long.groupBy("key", "_slice").applyInPandas(effect, schema.simpleString()[7:-1].replace(":", " ") + ", lows array<long>, shifts array<long>")
    before = effects.groupBy("key").applyInPandas(chain, schema)
    before = before.select(F.col("key").alias("_key"), F.col("_slice").alias("_at"), F.col("_start").alias("_before"))

    row = F.struct("_pos", F.col(id_col).alias("id"), F.col("_change").alias("change"))
    slices = rows.groupBy(key, "_slice").agg(F.array_sort(F.collect_list(row)).alias("rows"), F.first("_start").alias("_start"))
    slices = slices.join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_at")), "left")

    def step(state: Column, request: Column) -> Column:
        accepted = F.coalesce(state["left"] + request["change"] >= 0, F.lit(False))
        left = F.when(accepted, state["left"] + request["change"]).otherwise(state["left"])
        done = F.struct(request["id"].alias("id"), accepted.alias("accepted"), left.alias("left"))
        return F.struct(left.alias("left"), F.concat(state["done"], F.array(done)).alias("done"))

    kind = rows.schema[id_col].dataType.simpleString()
    none = F.array().cast(f"array<struct<id:{kind},accepted:boolean,left:bigint>>")
    first = F.struct(F.coalesce("_before", "_start").alias("left"), none.alias("done"))
    decided = slices.select(key, F.explode(F.aggregate("rows", first, step)["done"]).alias("d"))
    return decided.select(F.col("d.id").alias(id_col), key, F.col("d.accepted").alias("accepted"), F.col("d.left").alias("left_after"))


def take_together(requests: DataFrame, group: str, item: str, amount: str, order: Sequence[str], stocks: DataFrame) -> DataFrame:
    """The groups whose requests all fit the stock that earlier accepted groups leave.

    A group is taken whole or not at all, and a refused one takes nothing. `order` names
    columns with one value per group; ties go by group. Amounts are positive; `stocks` has
    `item` and `stock`, and an unknown item or a null stock has nothing to take.

    Groups are decided in rounds. A group is accepted once it fits even if all open groups
    before it are, and refused once it doesn't fit beside the accepted ones alone. The
    first open group is always decided, and most others with it. Running sums over slices
    give both bounds, so an item with very many requests is spread over tasks.
    """
    needs = requests.groupBy(group, item, *order).agg(F.sum(amount).alias("_need"))
    known = stocks.select(item, F.coalesce("stock", F.lit(0)).alias("_stock"))
    rows = needs.join(known, item, "left").withColumn("_accepted", F.lit(None).cast("boolean"))
    while True:
        taken, is_open = F.col("_accepted").isNotNull(), F.col("_accepted").isNull()
        rows = rows.withColumn("_taken", F.when(taken, F.col("_need")).otherwise(0)).withColumn("_open", F.when(is_open, F.col("_need")).otherwise(0))
        scanned = keyed_scan(rows, [item], [*[F.col(c) for c in order], F.col(group)], sums=["_taken", "_open"])
        least = F.col("_run__taken") - F.col("_taken") + F.col("_need")
        most = least + F.col("_run__open") - F.col("_open")
        fits = lambda units: F.bool_and(F.coalesce(units <= F.col("_stock"), F.lit(False)))
        bounds = scanned.where("_accepted is null").groupBy(group).agg(fits(most).alias("_surely"), fits(least).alias("_perhaps"))
        rows = (
            scanned.join(bounds, group, "left")
            .where("_accepted or _perhaps")
            .withColumn("_accepted", F.when(F.col("_accepted") | F.col("_surely"), True))
            .select(*needs.columns, "_stock", "_accepted")
            .checkpoint()
        )
        if rows.where("_accepted is null").isEmpty():
            return rows.select(group).distinct()
