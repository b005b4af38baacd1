import random

import pytest
from pyspark.sql import functions as F
from tillroll.operators import graphs
from tillroll.operators.mutations import apply_latest
from tillroll.operators.ordering import last_known
from tillroll.plans import profiles as p
from tillroll.plans import sales_reports as r


def test_shuffled_and_repeated_changes_give_the_same_table(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, None, 7)], "id long, name string, points int")
    feed = [(1, 10, 1, "x"), (1, 20, 2, None), (1, 20, 3, "y"), (2, None, 9, "late"), (2, 1, 4, "b"), (4, None, 5, "n"), (4, None, 6, "m")]
    want = {(1, "y", 5, "updated"), (2, "b", None, "unchanged"), (3, None, 7, "unchanged"), (4, "m", 0, "inserted")}
    for seed in range(3):
        rows = feed + random.Random(seed).choices(feed, k=5)
        random.Random(seed).shuffle(rows)
        changes = spark.createDataFrame(rows, "id long, at int, change long, name string")
        once = apply_latest(target, changes, "id", ["at", "change"], ["name"], {"points": F.lit(0)})
        assert {tuple(r) for r in once.collect()} == want
        again = apply_latest(once.drop("action"), changes, "id", ["at", "change"], ["name"], {"points": F.lit(0)})
        assert {r.action for r in again.collect()} == {"unchanged"}


def test_last_known_value_crosses_slices_of_a_hot_key(spark):
    rows = [(1, i, i if i % 97 == 5 else None) for i in range(2000)] + [(2, 3, None), (2, 4, 8), (2, 5, None), (None, 1, 6), (None, 2, None)]
    df = spark.createDataFrame(rows, "key int, at int, value int")
    found = last_known(df, ["key"], [F.col("at")], "value", slices=16)
    want, last = set(), {}
    for key, at, value in rows:
        last[key] = value if value is not None else last.get(key)
        want.add((key, at, last[key]))
    assert {tuple(r) for r in found.collect()} == want
    assert df.repartitionByRange(16, "key", "at").where("key = 1").select(F.spark_partition_id()).distinct().count() > 4


def test_a_chain_of_links_ends_in_one_group(spark):
    nodes = random.Random(1).sample(range(100, 1000), 51)
    links = list(zip(nodes, nodes[1:])) + [(5, 5), (7, 8), (8, 7), (2000, 2001), (2000, 2002), (2003, 2002)]
    found = {r.member: r.leader for r in graphs.linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {n: min(nodes) for n in nodes} | {7: 7, 8: 7, 2000: 2000, 2001: 2000, 2002: 2000, 2003: 2000}


def test_sales_and_customers_of_merged_records_are_written(spark, small_dir, tmp_path):
    out = p.merge_duplicate_customers(spark, small_dir, f"{tmp_path}/merged").collect()
    customers = spark.read.parquet(f"{tmp_path}/merged/customers")
    sales = spark.read.parquet(f"{tmp_path}/merged/sale_headers")
    assert {r.customer_id for r in customers.collect()} == {r.survivor_id for r in out}
    assert any(r.records > 1 for r in out)
    assert sales.count() == spark.read.parquet(f"{small_dir}/sale_headers.parquet").count()
    merged = {r.customer_id for r in out} - {r.survivor_id for r in out}
    assert not merged & {r.customer_id for r in sales.select("customer_id").distinct().collect()}
