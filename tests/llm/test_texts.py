"""Operators on whole texts, against plain per-text versions. All texts are made up."""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tillroll.llm import language, lengths, packing, personal_data, quality, tokens, web_text

#: Odd texts: null, empty, blank, short, repetitive, long runs, other scripts, markup of special tokens.
TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "a b c d",
    "one two three four five six seven eight nine ten eleven",
    "a b c d e f a b c d e f",
    "x y z. " * 40,
    "line one\n\nline one\n  \nline two\nline one\n",
    "é ü ß 日本語 🙂 words with\x85odd\x1cseparators and more of them here",
    "a" * 30_000,
    " " * 30_000 + "end",
    "<|endoftext|> is text # * $ % & | < >",
    "write to jo.doe+x@mail.example.com, a@b.c_d@e.f or a@b@c.de; call +1 (017) 555-7713 from 10.0.0.255 not 10.0.0.256",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, v1.2.3.4.5.6.7.8, +49 30 1234567890",
    "🙂 4845168114407329 🙂 der@x.y 007.1.1.1",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", i) for i, text in enumerate(TEXTS)]
    rows += [(5, TEXTS[5], None, 0), (None, "no id but ten words or more are in this text here", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, length long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures(docs, none):
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    got = quality.quality_report(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        text = TEXTS[row.doc_id] if row.doc_id is not None else "no id but ten words or more are in this text here"
        assert tuple(row[n] for n in names) == measures(text), text
        assert not (row.base_failed and row.kept)
    assert {r.doc_id for r in got if r.kept} >= {5, None}
    assert quality.quality_report(none).count() == 0
    assert sorted(r.length for r in quality.keep_good_documents(docs).collect()) == sorted(r.length for r in docs.collect() if not measures(r.text)[5] and r.doc_id not in rejected(got))


def rejected(report):
    return {r.doc_id for r in report if not r.kept}


def test_rule_order_changes_no_verdict(docs):
    verdict = lambda rules: {(r.doc_id, r.kept) for r in quality.quality_report(docs, rules).collect()}
    assert verdict(quality.RULES) == verdict(quality.RULES[::-1])


def test_tokens_equal_the_plain_tokenizer():
    folder = tokens.tokenizer_folder()
    plain = tokens._plain(folder)
    for text in TEXTS[1:]:
        assert tokens.encode(text, folder) == plain.encode(text, add_special_tokens=False).ids
    assert tokens.encode(None, folder) == []


def test_packing_is_gapless_and_whole(docs, none):
    folder, limit = tokens.tokenizer_folder(), 16
    got = packing.pack_documents(docs, limit=limit).collect()
    ids = {i: [*tokens.encode(text, folder), 0] for i, text in enumerate(TEXTS)}
    for doc_id, own in ids.items():
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == doc_id})
        assert [p[0] for p in pieces] == list(range(-(-len(own) // limit))) and sum(p[2] for p in pieces) == len(own)
        for _, start, length, crc in pieces:
            assert crc == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own[start : start + length]))
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= limit
    assert packing.pack_documents(none).count() == 0


def test_best_fit_needs_few_sequences():
    counts = {n: 1 + n * 7919 % 50 for n in range(1, 2049)}
    runs = packing.best_fit_runs(counts)
    used = max(first + n for _, _, _, n, first, _ in runs)
    least = -(-sum(length * n for length, n in counts.items()) // 2048)
    assert least <= used <= 1.01 * least
    assert len(runs) < 4 * 2048


def test_length_histogram(docs, none):
    folder = tokens.tokenizer_folder()
    sizes = [len(tokens.encode(r.text, folder)) for r in docs.collect()]
    got = lengths.length_histogram(docs).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(sizes))
    for r in got:
        assert r.n_docs == sizes.count(r.n_tokens) and r.docs_over == sum(n > r.n_tokens for n in sizes)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes) and r.total_tokens == sum(sizes)
        assert r.docs_within == len(sizes) - r.docs_over and r.tokens_within == sum(n for n in sizes if n <= r.n_tokens)
    assert lengths.length_histogram(none).count() == 0


def plain_spans(text):
    text, found = text or "", []
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    for rank, (kind, (pattern, check)) in enumerate(formats.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if check(m[0])]
    return [x[2] for x in sorted(found)]


def test_personal_data_formats(spark, docs, none):
    """Base spans equal the plain patterns'; named and unnamed made-up keys are added."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(100 + i, f'set token = "{key(i)}" in build 2024{i:04d}{i:04d}' if i % 2 else f"found {key(i)} there") for i in range(400)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = personal_data.personal_data(more).collect()
    assert len(got) == docs.count() + 400
    for r in got:
        text = rows[r.doc_id - 100][1] if r.doc_id is not None and r.doc_id >= 100 else TEXTS[r.doc_id] if r.doc_id is not None else ""
        base = plain_spans(text)
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in ("email", "ip", "card", "phone")]
        assert [s for s in r.spans.split(",") if s in base] == base
    assert personal_data.personal_data(none).count() == 0


def test_named_credentials_need_no_other_rows(spark):
    """Made-up keys that follow a name are found even where all candidates are such keys."""
    rows = [(i, f'set token = "{hashlib.sha1(str(i).encode()).hexdigest()}"') for i in range(5)]
    got = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5 and all("secret:13:53" in r.spans.split(",") for r in got)


def test_each_kind_has_its_own_threshold():
    """Many unknown numbers with top scores don't keep secrets from being selected."""
    rows = [("number", 99, 10_000, 5_000.0), ("secret", 99, 5, 5.0), ("secret", 80, 5, 5.0), ("secret", 10, 90, 0.0)]
    assert personal_data.least_scores([Row(kind=k, score=s, n=n, right=r) for k, s, n, r in rows]) == {"secret": 80}


def test_long_runs_do_not_overflow(spark):
    hard = ["a." * 50_000, "a@" + "b." * 50_000 + "c", "1 " * 50_000, "1." * 50_000, "+1" + "." * 50_000]
    got = personal_data.personal_data(spark.createDataFrame(list(enumerate(hard)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_email for r in got} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 0}


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.98


def test_language_odd_texts(docs, none):
    model = language.learn_languages(docs.select("text", F.lit("xx").alias("lang")).where("doc_id > 2"))
    got = {r.doc_id: r for r in language.identify_languages(docs.select("doc_id", "text"), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", "xx"] and got[0].score == 0 and got[3].score == 1
    unlearned = language.learn_languages(none.select("text", F.lit("xx").alias("lang")))
    assert {r.lang_pred for r in language.identify_languages(docs.select("doc_id", "text"), unlearned).collect()} == {"und"}


def test_code_lengths_are_probabilities():
    """After any two symbols, the chances of all next ones sum to at most 1."""
    import numpy as np

    counts = np.random.RandomState(1).poisson(0.3, (6, 6, 6))
    assert (np.exp2(-language._costs(counts)).sum(axis=-1) < 1 + 1e-5).all()


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body class="c{0}"><header>Site</header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><div id=main class="post-{0}"><h1>Head &amp; line</h1><p>First  <b>para</b><br>graph&nbsp;{0}<p>Second, a > b<ul><li>x<li>y</ul>
<form>Search</form><div class="comments"><p>A reader's much longer comment {1}</p></div></div><aside>Side</aside><!-- <p>no</p> --><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"https://Example.com:80/{i}", PAGE.format(i, "words " * 50 * i)) for i in range(4)]
    rows += [(9, None, None), (10, "no host", ""), (11, "http://example.com/x", "<p>only this"), (12, "http://example.com/y", "<<p <a href='")]
    got = {r.page_id: r for r in web_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i].text == f"Head & line\n\nFirst para graph {i}\n\nSecond, a > b\n\nx\n\ny"
    assert got[9].text == got[10].text == "" and got[11].text == "only this" and len(got) == 8
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize("wrapper", ['<div class="has-sidebar">', '<article class="post category-social">', '<div class="sidebar"><article>', '<form id="search">', '<div class="widget"><main>'])
def test_names_of_wrappers_hide_no_article(wrapper):
    page = f'{wrapper}<h2 id="share-prices-fall">Prices</h2><p>They fell again today.</p><div class="share">Send</div><div class="comments"><p>{"Too long a comment. " * 9}</div>'
    assert [text for _, text in web_text.page_blocks(page)] == ["Prices", "They fell again today."]


@pytest.mark.parametrize("tag", ["article", "main", "div", "body"])
def test_heading_and_lead_outside_the_body_text(tag):
    page = f'<{tag} class="post"><h1>Head</h1><p>Lead</p><div class="body"><p>{"Long text. " * 20}</p></div></{tag}>'
    blocks = web_text.page_blocks(page)
    path = web_text.main_container(blocks)
    assert [text for at, text in blocks if web_text._within(at, path)][:2] == ["Head", "Lead"]
