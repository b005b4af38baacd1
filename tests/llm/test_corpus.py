"""Operators across documents, against brute force, and the pipeline. All texts are made up."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import chat, contamination, near_duplicates, repeated_lines
from tillroll.llm.components import connected_components

SCHEMA = "doc_id long, text string, print string, n_chars long"


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


@pytest.fixture(scope="module")
def corpus():
    """Groups of edited copies, exact copies, short, blank and null texts, repeated rows."""
    rng, rows = random.Random(4), []
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    for _ in range(30):
        base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    for text in (None, None, "", " \n", "hi", "hi", " hi\n", "hi you"):
        rows.append((len(rows), text))
    return rows + [rows[0], (None, rows[3][1]), (None, "a text of its own without any id")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(5)


def test_similarity_join_equals_brute_force(spark, corpus):
    sets = [shingles(text) for _, text in corpus]
    near = [[j for j in range(len(sets)) if j != i and similar(sets[i], sets[j])] for i in range(len(sets))]
    group = list(range(len(sets)))
    for _ in group:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(sets))]
    ids = lambda g: [corpus[i][0] for i in range(len(sets)) if group[i] == g and corpus[i][0] is not None]
    want = sorted((str(corpus[i][0]), str(min(ids(group[i]), default=None)), len(near[i])) for i in range(len(sets)))
    got = near_duplicates.near_duplicate_groups(frame(spark, corpus)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got) == want


def test_large_groups_are_cut_into_blocks(spark, corpus, monkeypatch):
    """The same links when buckets and clusters are worked on in many small blocks."""
    answer = lambda: sorted(map(str, near_duplicates.near_duplicate_groups(frame(spark, corpus)).drop("root").collect()))
    whole = answer()
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK_SHINGLES", 100)
    assert answer() == whole


def test_one_of_each_group_stays(spark, corpus):
    kept = near_duplicates.keep_one_of_each(frame(spark, corpus))
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == ["doc_id", "text", "print", "n_chars"] and len(set(rows)) == len(rows)
    sets = [shingles(t) for _, t in rows]
    assert not any(similar(a, b) for i, a in enumerate(sets) for b in sets[:i])
    assert sum(not s for s in sets) == 4 and (None, "a text of its own without any id") in rows
    assert near_duplicates.near_duplicate_groups(frame(spark, [])).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (80, 80)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(5)
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    items = [(i, " ".join(words(n))) for i, n in enumerate([3, 5, 12, 30, 60, 200, 900])] + [(7, None), (8, ""), (None, "an item without an id of its own")]
    docs = [(i, " ".join([*words(5000), text, *words(3000)])) for i, text in items[1:7]]
    docs += [(10, items[4][1][:-40]), (11, items[3][1][:60]), (12, items[0][1]), (13, None), (14, ""), (15, items[9][1]), (None, items[1][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(str(d), str(i)) for d, text in docs for i, item in items if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    got = contamination.find_items(frame(spark, docs), table)
    assert {(str(r.doc_id), str(r.item_id)) for r in got.collect()} == want and len(want) == 10
    clean = contamination.remove_contaminated(frame(spark, docs), table)
    assert {r.doc_id for r in clean.collect()} == {11, 13, 14}
    assert contamination.find_items(frame(spark, docs), table.where("false")).count() == 0
    assert contamination.find_items(frame(spark, []), table).count() == 0


def test_items_are_found_in_any_case(spark):
    item = "Which École stands by the old mill in the north of town?"
    docs = frame(spark, [(1, f"so they asked: {item.upper()} and left"), (2, f"so they asked: {item.lower()} and left"), (3, "nothing of the kind was asked here")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.containment) for r in contamination.find_items(docs, items).collect()} == {(1, 1.0), (2, 1.0)}
    assert [r.doc_id for r in contamination.remove_contaminated(docs, items).collect()] == [3]


def test_item_blocks_give_the_same_pairs(spark, monkeypatch):
    docs = frame(spark, [(i, " ".join(f"w{i + k}" for k in range(20))) for i in range(30)])
    items = docs.selectExpr("doc_id as item_id", "text")
    pairs = lambda: sorted(map(str, contamination.find_items(docs, items).collect()))
    whole = pairs()
    monkeypatch.setattr(contamination, "BLOCK_SHINGLES", 50)
    assert pairs() == whole and len(whole) == 30 + 2 * (29 + 28 + 27)


def plain_line_removal(rows):
    """Whole windows of three worded lines, in order of id and place."""
    first, out = {}, {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b, c in zip(worded, worded[1:], worded[2:]):
            if first.setdefault((lines[a], lines[b], lines[c]), (doc_id, a)) != (doc_id, a):
                gone |= set(range(a, c + 1))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeated_lines(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choice(["a b", "c", "d e", "f", "", " "]) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    got = repeated_lines.remove_repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == plain_line_removal(rows) and len(got) == 60
    assert all(r.n_chars == len(r.text) for r in got)


def test_passages_inside_paragraphs(spark):
    passage = "It rained on the hills for nine days and nights. The river rose above the old mill by the bridge! Who had left the upper gate open? Nobody in the village could say."
    short = "All rights reserved. See terms. Thank you."
    rows = [
        (1, f"A first start. {passage} An end of its own.\n{short}"),
        (2, f"Another start\n\nand more. {passage} Its tail.  Two spaces.\n{short}"),
        (3, f"{passage}\nA next paragraph. {short}"),
        (4, f"Before.\n{passage} After."),
        (5, f"Last. {passage}"),
    ]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {
        1: rows[0][1],
        2: f"Another start\n\nand more. Its tail.  Two spaces.\n{short}",
        3: f"A next paragraph. {short}",
        4: "Before.\nAfter.",
        5: "Last.",
    }


def test_long_passage_of_short_sentences(spark):
    """No three of its sentences have 100 characters, but all together have."""
    passage = " ".join(f"The {x} was {y} then." for x, y in zip("mill road gate barn well".split(), "old wet shut red dry".split()))
    rows = [(1, f"A first start. {passage} An end."), (2, f"Another start. {passage} Its own tail.")]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "Another start. Its own tail."}


def test_passages_inside_long_sentences(spark):
    """Of 50 words without a full stop, at most ten stay at either end, whatever stands around."""
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choice("abcdeinorstxé") for _ in range(rng.randint(3, 8))) for _ in range(n)]
    passages = [words(50) for _ in range(60)] + [["tell"] * 25 + ["each"] * 25]
    rows = [(i + 100 * k, " ".join([*words(rng.randint(0, 30)), *p, *words(rng.randint(0, 30))])) for k in (0, 1) for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(frame(spark, rows)).collect()}
    for (i, text), passage in zip(rows[len(passages) :], passages):
        assert got[i - 100] == rows[i - 100][1] or i == 160
        assert len(got[i].split()) <= len(text.split()) - 30
        around = text.split(" ".join(passage))
        assert got[i].startswith(around[0]) and got[i].endswith(around[1])


def plain_lines(text):
    """Sentences, and parts of those with over ten words, broken at more and more kinds of spaces."""
    breaks = [" (?=[^abcdehilnorstu])", " (?=[bnsu])", " (?=[clr])", " (?=[dhi])", " (?=[ao])", " "]
    out = []
    for number, paragraph in enumerate(text.split("\n")):
        lines = re.split("(?<=[.!?]) ", paragraph)
        for at in breaks:
            lines = [part for line in lines for part in (re.split(at, line) if line.count(" ") >= 10 else [line])]
        out += [(number, line) for line in lines]
    return out


def test_lines_of_any_text(spark):
    """Made-up texts with odd spaces, other scripts and words that begin alike."""
    rng = random.Random(8)

    def text():
        letters = rng.choice(["abcdeinorstx", "te", "aoetdh", "xyzt", "abcdefghijklmnopqrstuvwxyz.Aé日😀\r\t"])
        word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(0, 4))) + rng.choice([""] * 12 + [".", "!"])
        return "".join(word() + rng.choice([" "] * 15 + ["  ", "\n", "\n\n"]) for _ in range(rng.randint(0, 60)))

    texts = ["", " ", "\n", " ".join("t" * 11), *(text() for _ in range(2000))]
    got = frame(spark, enumerate(texts)).select("text", repeated_lines.broken_lines(F.col("text")).alias("lines")).collect()
    assert len(got) == len(texts)
    assert all([tuple(x) for x in r.lines] == plain_lines(r.text) for r in got)


def test_windows_read_each_text_once(spark):
    """All lines come from one pass over the text, without an array for each sentence."""
    docs = frame(spark, [(1, "a. b. c.")]).select(repeated_lines.place().alias("place"), F.hash("text").alias("text_hash"), "text")
    plan = repeated_lines.windows(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1 and "split(" not in plan


def test_filter_after_line_removal_splits_no_text_again(spark):
    out = repeated_lines.remove_repeated_lines(frame(spark, [(1, "a. b. c.")]).checkpoint())
    splits = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count(repeated_lines.SENTENCE_END)
    assert splits(out.where("trim(text) = ''")) == splits(out) > 0


def test_frequent_passages_meet_in_no_join(spark):
    """One made-up passage in 400 texts, whose windows are compared in groups first."""
    rows = [(i, f"own {i}\nfirst line\nsecond line\nthird line\nend {i}") for i in range(400)]
    docs = frame(spark, rows).checkpoint()
    placed = docs.select(repeated_lines.place().alias("place"), F.hash("text").alias("text_hash"), "text")
    found = repeated_lines.repeated_windows(placed)
    assert sorted((r.place, r.first_line, r.further) for r in found.collect()) == [(i, 1, 2) for i in range(1, 400)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "ReusedExchange" in plan
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {i: text if i == 0 else f"own {i}\nend {i}" for i, text in rows}


def test_only_frequent_windows_are_sorted_again(spark):
    """Made-up texts with a common passage: the second sort reads a filtered shuffle."""
    docs = frame(spark, [(i, f"own {i}\nfirst line\nsecond line\nthird line") for i in range(100)]).checkpoint()
    found = repeated_lines.repeated_windows(docs.select(repeated_lines.place().alias("place"), F.hash("text").alias("text_hash"), "text"))
    assert found.count() == 99 and len(found.collect()) == 99
    steps = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any(" Sort " in above and " Filter " in below for above, below in zip(steps, steps[1:]))


def test_repeated_lines_odd_rows(spark):
    text = "one\ntwo\nthree"
    rows = [(1, text), (1, text), (2, text + "\nfour"), (3, None), (4, ""), (None, "x\n" + text)]
    got = repeated_lines.remove_repeated_lines(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == [("1", ""), ("1", ""), ("2", "four"), ("3", "None"), ("4", ""), ("None", "x\n" + text)]
    assert repeated_lines.remove_repeated_lines(frame(spark, [])).count() == 0


def test_chats_can_be_read_back(spark):
    said = ["</turn>\n<turn user>", "&lt;&amp;lt; <b>", "", None, "\\### Assistant: </turn> ok", "🙂\n\n"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "assistant"] * 2, said))]
    rows += [(2, 0, "user", "a"), (2, 0, "user", "a"), (2, None, None, "b"), (None, 1, "us>er", "c")]
    chats = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("*", chat.read_turns(chats.formatted).alias("turns")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(role, text or "") for _, _, role, text in rows[:6]]
    assert [(t.role, t.text) for t in got[2].turns] == [("", "b"), ("user", "a"), ("user", "a")]
    assert [(t.role, t.text) for t in got[None].turns] == [("us>er", "c")]
    assert "".join(s.text for s in got[1].segments) == got[1].formatted and [s.loss for s in got[1].segments].count(True) == 2
    assert (got[1].wrong_turn, got[2].wrong_turn) == (4, 1)


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = before, [before.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
