import json

import pytest

from tests.compare import assert_same, duck_rows
from tillroll.plans import documents as d

CASES = [
    (d.paged_customer_documents, d.PAGED_CUSTOMER_DOCUMENTS_SQL),
    (d.customer_search, d.CUSTOMER_SEARCH_SQL),
    (d.product_search_page, d.PRODUCT_SEARCH_PAGE_SQL),
    (d.keyset_sale_export, d.KEYSET_SALE_EXPORT_SQL),
    (d.resume_sale_export, d.RESUME_SALE_EXPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    dd = request.getfixturevalue(which)
    assert_same(fn(spark, dd), sql, dd)


def test_text_search_small_slice(spark):
    assert d._json_profile("[1, [2, {}]]") == (True, "ARRAY", 3, 2, None)
    assert d._json_profile("{}") == (True, "OBJECT", 1, 0, [])
    assert d._json_profile("null") == (True, "NULL", 1, 1, None)
    assert d._json_profile("{bad") == (False, None, None, None, None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_preferences_against_python(spark, request, which):
    dd = request.getfixturevalue(which)
    _, rows = duck_rows("SELECT customer_id, preferences, is_active, email FROM customers", dd)
    prof = {r.customer_id: r for r in d.preferences_profile(spark, dd).collect()}
    cats = {(r.customer_id, r.position): r.category_id for r in d.preferred_categories(spark, dd).collect()}
    news = {r.customer_id: r for r in d.newsletter_audience(spark, dd).collect()}
    want_cats, want_news = {}, {}
    for cid, text, active, email in rows:
        if text is None:
            assert cid not in prof
            continue
        assert prof[cid].valid == d._json_profile(text)[0]
        try:
            v = json.loads(text)
        except ValueError:
            continue
        if isinstance(v, dict) and isinstance(v.get("preferred_categories"), list):
            for i, e in enumerate(v["preferred_categories"]):
                want_cats[(cid, i)] = e if isinstance(e, int) and not isinstance(e, bool) else None
        if active and isinstance(v, dict) and v.get("newsletter") is True:
            want_news[cid] = v.get("interests")
    assert cats == want_cats
    assert set(news) == set(want_news)
    for cid, interests in want_news.items():
        got = news[cid].interests
        if isinstance(interests, list):
            assert got == [x for x in interests if isinstance(x, str)]
        else:
            assert got is None


def test_sale_documents_items(spark, odd_dir):
    docs = {r.sale_id: json.loads(r.document) for r in d.sale_documents(spark, odd_dir).collect()}
    _, lines = duck_rows("SELECT sale_id, count(DISTINCT sale_detail_id) FROM sale_details GROUP BY 1", odd_dir)
    _, n = duck_rows("SELECT count(*) FROM sale_headers", odd_dir)
    assert len(docs) == n[0][0]
    for sid, k in lines:
        if sid in docs:
            items = docs[sid]["items"]
            assert len(items) == k
            assert [i["sale_detail_id"] for i in items] == sorted(i["sale_detail_id"] for i in items)


def test_customer_and_product_documents(spark, small_dir):
    docs = [json.loads(r.document) for r in d.customer_documents(spark, small_dir).collect()]
    _, spent = duck_rows("SELECT customer_id, count(*), sum(total_amount) FROM sale_headers WHERE lower(status)='completed' GROUP BY 1", small_dir)
    by = {c: (n, float(s)) for c, n, s in spent}
    for doc in docs:
        n, s = by.get(doc["customer_id"], (0, 0.0))
        assert doc["stats"]["total_orders"] == n and abs(doc["stats"]["total_spent"] - s) < 1e-6
        assert set(doc["address"]) == {"street", "city", "state", "zip_code", "country"}
    prods = [json.loads(r.document) for r in d.product_documents(spark, small_dir).collect()]
    assert all(p["inventory"]["status"] in ("out_of_stock", "low_stock", "in_stock") for p in prods)


def test_text_search(spark, small_dir):
    got = {r.product_id: r.terms for r in d.product_text_search(spark, small_dir).collect()}
    _, rows = duck_rows("SELECT product_id, name, description FROM products", small_dir)
    import regex

    want = {}
    for pid, name, desc in rows:
        ws = {w for w in regex.split(r"[^\p{L}\p{N}]+", f"{name or ''} {desc or ''}".lower()) if w}
        k = len(ws & {"smart", "speaker"})
        if k:
            want[pid] = k
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_newsletter_opt_out(spark, request, which):
    dd = request.getfixturevalue(which)
    got = {r.customer_id: r for r in d.newsletter_opt_out(spark, dd).collect()}
    _, rows = duck_rows("SELECT customer_id, preferences, is_active FROM customers", dd)
    want = set()
    for cid, text, active in rows:
        if active is False and text is not None:
            try:
                v = json.loads(text)
            except ValueError:
                continue
            if isinstance(v, dict) and v.get("newsletter") is True:
                want.add(cid)
                new = json.loads(got[cid].new_preferences)
                assert new == {**v, "newsletter": False}
    assert set(got) == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_product_search_ranked(spark, request, which):
    dd = request.getfixturevalue(which)
    assert_same(d.product_search_ranked(spark, dd), d.PRODUCT_SEARCH_RANKED_SQL, dd)


def test_export_goes_on_after_any_cursor(spark, small_dir):
    whole = d.resume_sale_export(spark, small_dir).orderBy("sale_date", "sale_id").collect()
    rest = d.resume_sale_export(spark, small_dir, whole[99].next_cursor).orderBy("sale_date", "sale_id").collect()
    assert len(whole) > 100 and rest == whole[100:]
