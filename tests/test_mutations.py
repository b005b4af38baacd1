import pytest
from pyspark.sql import functions as F
from tillroll.operators import mutations as m


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_ignore_and_upsert(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, name string, qty int")
    new = spark.createDataFrame([(2, "B", 5), (3, "c", 1), (3, "c2", 2)], "id long, name string, qty int")
    assert rows(m.insert_ignore(target, new, ["id"], order=[F.col("qty")])) == [(1, "a", 10), (2, "b", 20), (3, "c", 1)]
    up = m.upsert(target, new.filter("name <> 'c2'"), ["id"], rules={"qty": "add"})
    assert rows(up) == [(1, "a", 10), (2, "B", 25), (3, "c", 1)]
    assert rows(m.upsert(target, new.filter("id = 2"), ["id"], replace=True)) == [(1, "a", 10), (2, "B", 5)]


def test_update_where_and_from(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 50, None), (3, None, None)], "id long, stock int, note string")
    out = m.update_where(df, F.col("stock") < 10, {"stock": F.lit(30)}, stamp=("note", F.lit("restocked")))
    assert rows(out) == [(1, 30, "restocked"), (2, 50, None), (3, None, None)]
    src = spark.createDataFrame([(2, 7)], "id long, s int")
    assert rows(m.update_from(df, src, ["id"], {"stock": "s"})) == [(1, 5, None), (2, 7, None), (3, None, None)]


def test_delete_rules(spark):
    parent = spark.createDataFrame([(1, False), (2, False), (3, True)], "pid long, active boolean")
    sold = spark.createDataFrame([(10, 1)], "lid long, pid long")
    notes = spark.createDataFrame([(20, 2), (21, 3)], "nid long, pid long")
    new_parent, kids, refused = m.delete_rows(
        parent, "pid", ~F.col("active"), {"sold": (sold, "pid", "restrict"), "notes": (notes, "pid", "set_null")}
    )
    assert rows(new_parent) == [(1, False), (3, True)]
    assert rows(refused) == [(1, False)]
    assert rows(kids["notes"]) == sorted([(20, None), (21, 3)], key=lambda r: r[0])
    _, kids2, _ = m.delete_rows(parent, "pid", ~F.col("active"), {"notes": (notes, "pid", "cascade")})
    assert rows(kids2["notes"]) == [(21, 3)]
