"""Table mutations as pure functions from an old table to a new one.

Parquet tables are not updated in place: each function returns the new
version of a table, which the caller writes to a new folder. All of them are
joins and column expressions, so they run distributed like any other job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Append rows whose key is not in the target; among new rows sharing a key, the first in `order` wins."""
    key = list(key)
    fresh = rows.join(target.select(*key), key, "left_anti").select(*rows.columns)
    if order:
        w = Window.partitionBy(*key).orderBy(*order)
        fresh = fresh.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    else:
        fresh = fresh.dropDuplicates(key)
    return target.unionByName(fresh.select(*target.columns))


def upsert(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    rules: Mapping[str, str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Insert new keys; on a key conflict apply a rule per column: 'overwrite' (default), 'add' or 'keep'.

    With replace=True a conflicting row is swapped whole for the new one.
    """
    key = list(key)
    rules = dict(rules or {})
    new = rows.select(*key, *[F.col(c).alias(f"_new_{c}") for c in target.columns if c not in key], F.lit(True).alias("_has_new"))
    j = target.withColumn("_has_old", F.lit(True)).join(new, key, "full_outer")
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
            continue
        old, fresh = F.col(c), F.col(f"_new_{c}")
        rule = "overwrite" if replace else rules.get(c, "overwrite")
        if rule == "add":
            merged = F.when(F.col("_has_old").isNull(), fresh).when(F.col("_has_new").isNull(), old).otherwise(
                F.coalesce(old, F.lit(0)) + F.coalesce(fresh, F.lit(0))
            )
        elif rule == "keep":
            merged = F.when(F.col("_has_old").isNull(), fresh).otherwise(old)
        else:
            merged = F.when(F.col("_has_new").isNull(), old).otherwise(fresh)
        cols.append(merged.cast(target.schema[c].dataType).alias(c))
    return j.select(*cols)


def apply_latest(
    target: DataFrame, feed: DataFrame, key: str, version: Sequence[str], columns: Sequence[str], defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """The target after a feed of changes that may be repeated and come in any order.

    Only the greatest `version` of each key counts, nulls being smallest; it must tell the
    changes of a key apart. It replaces `columns`, nulls included. A new key is added with
    `defaults` in its other columns, which may use the feed's version columns. `action` is
    'inserted', 'updated' (a value differs) or 'unchanged'.
    """
    defaults = dict(defaults or {})
    # The greatest change of a key is combined before the shuffle, however many it has.
    latest = feed.groupBy(key).agg(F.max(F.struct(*version, *[c for c in columns if c not in version])).alias("_new"))
    latest = latest.select(F.col(key).alias("_key"), "_new", *[F.col("_new")[v].alias(f"_feed_{v}") for v in version])
    joined = target.withColumn("_known", F.lit(True)).join(latest, F.col(key) == F.col("_key"), "full_outer")
    added, changed = F.col("_known").isNull(), F.col("_new").isNotNull()
    differs = F.lit(False)
    values = []
    for c in target.columns:
        kind = target.schema[c].dataType
        if c == key:
            values.append(F.coalesce(key, "_key").cast(kind).alias(c))
        elif c in columns:
            new = F.col("_new")[c].cast(kind)
            differs = differs | ~new.eqNullSafe(F.col(c))
            values.append(F.when(changed, new).otherwise(F.col(c)).alias(c))
        else:
            values.append(F.when(added, defaults.get(c, F.lit(None)).cast(kind)).otherwise(F.col(c)).alias(c))
    action = F.when(added, "inserted").when(changed & differs, "updated").otherwise("unchanged")
    return joined.select(*values, action.alias("action"))


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column], stamp: tuple[str, Column] | None = None) -> DataFrame:
    """Set columns on rows matching `cond`, each row once; optionally stamp changed rows (e.g. updated_at)."""
    out = df.withColumn("_hit", F.coalesce(cond, F.lit(False)))
    for c, v in sets.items():
        out = out.withColumn(c, F.when(F.col("_hit"), v.cast(df.schema[c].dataType)).otherwise(F.col(c)))
    if stamp:
        name, value = stamp
        out = out.withColumn(name, F.when(F.col("_hit"), value.cast(df.schema[name].dataType)).otherwise(F.col(name)))
    return out.drop("_hit")


def update_from(df: DataFrame, src: DataFrame, key: Sequence[str], sets: Mapping[str, str]) -> DataFrame:
    """Update columns from a joined source (column -> source column); rows without a match keep their values."""
    key = list(key)
    s = src.select(*key, *[F.col(v).alias(f"_src_{c}") for c, v in sets.items()], F.lit(True).alias("_matched"))
    j = df.join(s, key, "left")
    for c in sets:
        j = j.withColumn(c, F.when(F.col("_matched"), F.col(f"_src_{c}").cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return j.select(*df.columns)


def delete_rows(
    parent: DataFrame,
    parent_key: str,
    cond: Column,
    children: Mapping[str, tuple[DataFrame, str, str]] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete parent rows matching `cond`, honouring each child's foreign-key rule.

    `children` maps a name to (child table, foreign-key column, rule) with rule
    'restrict' (a parent with children is refused), 'cascade' (children go too)
    or 'set_null' (children keep their rows with a null key). Returns the new
    parent table, the new child tables and the refused parent rows.
    """
    children = dict(children or {})
    doomed = parent.filter(F.coalesce(cond, F.lit(False)))
    blocked_keys = None
    for child, fk, rule in children.values():
        if rule != "restrict":
            continue
        used = child.select(F.col(fk).alias(parent_key)).filter(F.col(parent_key).isNotNull()).distinct()
        blocked_keys = used if blocked_keys is None else blocked_keys.unionByName(used).distinct()
    refused = (doomed.join(blocked_keys, parent_key, "left_semi") if blocked_keys is not None else doomed.limit(0)).select(*parent.columns)
    deleted = doomed.join(refused.select(parent_key), parent_key, "left_anti")
    new_parent = parent.join(deleted.select(parent_key), parent_key, "left_anti").select(*parent.columns)
    gone = deleted.select(F.col(parent_key).alias("_gone")).withColumn("_del", F.lit(True))
    new_children = {}
    for name, (child, fk, rule) in children.items():
        if rule == "cascade":
            new_children[name] = child.join(gone.select(F.col("_gone").alias(fk)), fk, "left_anti").select(*child.columns)
        elif rule == "set_null":
            j = child.join(gone, child[fk] == F.col("_gone"), "left")
            new_children[name] = j.withColumn(fk, F.when(F.col("_del").isNull(), F.col(fk))).select(*child.columns)
        else:
            new_children[name] = child
    return new_parent, new_children, refused
