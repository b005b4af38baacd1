import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.functions.json_text import edit_object, json_object, text_values, typed_field
from tillroll.operators.graphs import ancestors
from tillroll.plans import commerce, documents, preferences, relational


@pytest.mark.parametrize("fn,sql", [(commerce.category_rollup_revenue, commerce.CATEGORY_ROLLUP_REVENUE_SQL), (relational.customer_pages_by_id, relational.CUSTOMER_PAGES_BY_ID_SQL)])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), sql, d)


def test_ancestors_of_a_cycle(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 6), (5, 4), (6, 5), (7, 99), (8, 8)], "id long, up long")
    found = {tuple(r) for r in ancestors(nodes, "id", "up").collect()}
    cycle = {(a, b) for a in (4, 5, 6) for b in (4, 5, 6)}
    assert found == {(1, 1), (2, 2), (2, 1), (3, 3), (3, 2), (3, 1), (7, 7), (8, 8)} | cycle


def loads(text):
    """The value of JSON text, in a list; none if it is null or broken."""
    try:
        return [json.loads(text)] if text is not None else []
    except ValueError:
        return []


def customers(spark, d):
    return {r.customer_id: r for r in spark.read.parquet(f"{d}/customers.parquet").collect()}


def strings(path, value):
    if isinstance(value, str):
        return [(path, value)]
    items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    return [x for k, v in items for x in strings(f"{path}.{k}" if isinstance(value, dict) else f"{path}[{k}]", v)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_preferences(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    stored = customers(spark, d)
    parsed = {i: loads(r.preferences) for i, r in stored.items()}

    index = sorted(map(tuple, preferences.preferences_text_index(spark, d).collect()))
    assert index == sorted((i, *found) for i, values in parsed.items() for v in values for found in strings("$", v))

    rows = preferences.update_preferences(spark, d, f"{tmp_path}/new").collect()
    assert len(rows) == len(stored)
    for r in rows:
        old = parsed[r.customer_id]
        assert r.changed == bool(old and isinstance(old[0], dict))
        if not r.changed:
            assert r.preferences == stored[r.customer_id].preferences
            continue
        want = {k: v for k, v in old[0].items() if k != "address_book"} | {"loyalty_points": 500}
        want.setdefault("referral_code", "REF001")
        if "newsletter" in want:
            want["newsletter"] = False
        if isinstance(want.get("preferred_categories"), list):
            want["preferred_categories"] = [0, *want["preferred_categories"], 5]
        assert json.loads(r.preferences) == want
    other = [c for c in spark.read.parquet(f"{d}/customers.parquet").columns if c != "preferences"]
    written = spark.read.parquet(f"{tmp_path}/new/customers").select(*other)
    assert written.exceptAll(spark.read.parquet(f"{d}/customers.parquet").select(*other)).isEmpty()

    typed = preferences.typed_preferences(spark, d, f"{tmp_path}/typed")
    get = lambda v, *path: v if not path else get(v.get(path[0]), *path[1:]) if isinstance(v, dict) else None
    only = lambda kind, v: v if isinstance(v, kind) else None
    for r in typed.collect():
        v = (parsed[r.customer_id] or [None])[0]
        note = ("settings", "notifications")
        assert tuple(r)[1:] == (
            only(bool, get(v, "newsletter")), only(str, get(v, "settings", "theme")), only(str, get(v, "settings", "language")),
            only(bool, get(v, *note, "email")), only(bool, get(v, *note, "sms")),
        )
    plan = typed.where("theme = 'dark'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(theme,dark)" in plan and "preferences:string" not in plan

    cities = preferences.city_customer_index(spark, d).collect()
    want = {}
    for i, r in stored.items():
        want.setdefault(r.city, {})[str(i)] = r.name
    assert {r.city: json.loads(r.customers_by_id) for r in cities} == want
    assert {r.city: r.customers for r in cities} == {c: len(x) for c, x in want.items()}


def test_deep_json(spark):
    deep = "[" * 5000 + '"x"' + "]" * 5000
    objects = '{"a":' * 1000 + '"y"' + "}" * 1000
    df = spark.createDataFrame([(1, deep), (2, objects)], "id int, text string")
    found = {r.id: r.found for r in df.select("id", text_values("text").alias("found")).collect()}
    assert [(x.path, x.value) for x in found[1]] == [("$" + "[0]" * 5000, "x")]
    assert [(x.path, x.value) for x in found[2]] == [("$" + ".a" * 1000, "y")]
    profiles = df.select(documents.json_profile("text").alias("p")).select("p.*").collect()
    assert [(r.valid, r.json_type, r.depth, r.length) for r in profiles] == [(True, "ARRAY", 5001, 1), (True, "OBJECT", 1001, 1)]


def test_null_fields_are_present(spark):
    df = spark.createDataFrame([('{"a":null,"b":[null,1.50],"c":"true"}',), ("[1]",), ("null",), (None,), ("{",), ("{}",)], "text string")
    edited = edit_object("text", default={"a": "1", "d": "2"}, replace={"a": "3", "e": "4"}, extend={"b": ("0", '"z"'), "c": ("0", "0")})
    found = [json.loads(r[0]) if r[0] else None for r in df.select(edited).collect()]
    assert found == [{"a": 3, "b": [0, None, 1.5, "z"], "c": "true", "d": 2}, None, None, None, None, {"a": 1, "d": 2}]
    assert [r[0] for r in df.select(typed_field(json_object("text"), "$.c", "boolean")).collect()] == [None] * 6
