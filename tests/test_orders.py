import tempfile

import pytest


def _made_up_sales(seed, n):
    import random

    rnd = random.Random(seed)
    return [(10 * s + i, s, rnd.choice([1, 1, 1, 2, 3, 4]), rnd.randint(1, 6), s // 3) for s in range(n) for i in range(rnd.randint(1, 3))]


def _take_sales_one_by_one(rows, stock):
    left, accepted = dict(stock), set()
    for sale in sorted({(r[4], r[1]) for r in rows}):
        need = {}
        for r in rows:
            if r[1] == sale[1]:
                need[r[2]] = need.get(r[2], 0) + r[3]
        if all(left.get(p) is not None and q <= left[p] for p, q in need.items()):
            accepted.add(sale[1])
            for p, q in need.items():
                left[p] -= q
    return accepted


def test_whole_sales_match_a_sequential_fold(spark):
    from tillroll.operators.allocation import take_together

    stock = {1: 150, 2: 40, 3: 1000, 4: None}
    stocks = spark.createDataFrame(list(stock.items()), "product_id long, stock int")
    rows = _made_up_sales(5, 150)
    frame = spark.createDataFrame(rows, "request_id long, sale_id long, product_id long, quantity int, at int")
    got = {r.sale_id for r in take_together(frame, "sale_id", "product_id", "quantity", ["at"], stocks).collect()}
    assert got == _take_sales_one_by_one(rows, stock)
    assert take_together(frame.limit(0), "sale_id", "product_id", "quantity", ["at"], stocks).count() == 0


def test_many_requests_for_one_product(spark):
    from tillroll.operators.allocation import take_together

    sales = spark.range(100_000).selectExpr("id AS sale_id", "1L AS product_id", "1 + id % 7 AS quantity", "id AS at")
    stocks = spark.createDataFrame([(1, 5002)], "product_id long, stock int")
    got = sorted(r.sale_id for r in take_together(sales, "sale_id", "product_id", "quantity", ["at"], stocks).collect())
    left, want = 5002, []
    for i in range(100_000):
        if 1 + i % 7 <= left:
            left -= 1 + i % 7
            want.append(i)
    assert got == want
