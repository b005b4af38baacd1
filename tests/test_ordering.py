import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.allocation import take_in_order
from tillroll.operators.ordering import keyed_scan, next_row, ntile_of, previous_row


def _hot_rows(n=4000, seed=3):
    # Made-up rows: key 1 holds about 90% of them, some keys are null, amounts may repeat.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 1 if rnd.random() < 0.9 else rnd.choice([2, 3, None])
        rows.append((i, k, rnd.randint(0, 50), rnd.choice([None, 1, 2, 3])))
    return rows


def test_keyed_scan_splits_hot_key_and_matches_windows(spark):
    df = spark.createDataFrame(_hot_rows(), "id long, k long, t int, v int")
    got = keyed_scan(df, ["k"], [F.col("t"), F.col("id")], sums=["v"], slices=8)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("pos", F.row_number().over(w)).withColumn(
        "run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    a = {r.id: (r._pos, r._run_v, r._n) for r in got.collect()}
    b = {r.id: (r.pos, r.run, r.n) for r in want.collect()}
    assert a == b
    # The hot key really is spread over several range slices.
    ranged = df.repartitionByRange(8, "k", "t", "id").withColumn("p", F.spark_partition_id())
    assert ranged.filter("k = 1").select("p").distinct().count() > 1


def test_keyed_scan_without_sizes_moves_rows_once(spark):
    df = spark.createDataFrame(_hot_rows(), "id long, k long, t int, v int")
    order = [F.col("t"), F.col("id")]
    for keys in (["k"], []):
        sized = keyed_scan(df, keys, order, sums=["v"], slices=8)
        got = keyed_scan(df, keys, order, sums=["v"], slices=8, size_col=None)
        assert got.columns == [c for c in sized.columns if c != "_n"]
        assert {r.id: (r._pos, r._run_v) for r in got.collect()} == {r.id: (r._pos, r._run_v) for r in sized.collect()}
        # The rows of slices are joined where they are; only what goes on between slices is sent.
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_neighbour_rows_and_global_order(spark):
    df = spark.createDataFrame(_hot_rows(500), "id long, k long, t int, v int")
    scanned = keyed_scan(df, ["k"], [F.col("t"), F.col("id")], slices=4)
    both = next_row(previous_row(scanned, ["k"], ["id"]), ["k"], ["id"])
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("p", F.lag("id").over(w)).withColumn("nx", F.lead("id").over(w))
    assert {r.id: (r.prev_id, r.next_id) for r in both.collect()} == {r.id: (r.p, r.nx) for r in want.collect()}
    glob = keyed_scan(df, [], [F.col("t"), F.col("id")], slices=4)
    ref = df.withColumn("g", F.row_number().over(Window.orderBy("t", "id")))
    assert {r.id: r._pos for r in glob.collect()} == {r.id: r.g for r in ref.collect()}


def test_ntile_of_matches_spark(spark):
    for n in (1, 4, 5, 7, 23):
        df = spark.range(n).withColumnRenamed("id", "x")
        w = Window.orderBy("x")
        got = df.withColumn("pos", F.row_number().over(w)).withColumn("mine", ntile_of(F.col("pos"), F.lit(n), 5)).withColumn(
            "theirs", F.ntile(5).over(w)
        )
        assert all(r.mine == r.theirs for r in got.collect())


def test_first_fit_matches_sequential_fold(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice([1, 1, 1, 2]), rnd.randint(1, 6), rnd.randint(0, 40)) for i in range(600)]
    stock = {1: 37, 2: 5}
    df = spark.createDataFrame([(i, k, q, t, stock[k]) for i, k, q, t in rows], "id long, k long, q int, t int, s int")
    got = {r.id: (r.accepted, r.left_after) for r in take_in_order(df.withColumn("c", -F.col("q")), "k", [F.col("t"), F.col("id")], "c", F.coalesce("s", F.lit(0)), "id").collect()}
    want = {}
    for k in (1, 2):
        left = stock[k]
        for i, kk, q, t in sorted((r for r in rows if r[1] == k), key=lambda r: (r[3], r[0])):
            ok = q <= left
            left -= q if ok else 0
            want[i] = (ok, left)
    assert got == want
