import hashlib
import random
import zlib

from pyspark.sql import functions as F

from tillroll.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over a list of digests and each one's siblings as (left, right), bottom up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a : a + 16]
            for k, members in enumerate(groups[a : a + 16]):
                for i in members:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest(*run))
            merged.append([i for members in groups[a : a + 16] for i in members])
        nodes, groups = parents, merged
    return nodes[0], proofs


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees.append((mine, *plain_tree([plain_leaf(r) for r in mine])))
    root, upper = plain_tree([t[1] for t in trees])
    return sorted(((r[0], plain_leaf(r), subroot, root, tuple(p + up)) for (mine, subroot, proofs), up in zip(trees, upper) for r, p in zip(mine, proofs)), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def found_manifest(spark, rows):
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.proof)) for r in found), key=str)


def test_manifest_matches_a_plain_tree(spark):
    rng = random.Random(13)
    rows = [(i, "web" if i % 3 else rng.choice(["b", "ß", "B", None, ""]), rng.choice(["en", None]), i % 7, f"Text Ä {i}") for i in rng.sample(range(-500, 900), 700)]
    rows += [(7000 + i, f"site {i}", None, None, None) for i in range(20)]
    rows += [(None, None, None, None, ""), (1, "web", "en", 1, "again"), (1, "web", "en", 1, "again")]
    assert found_manifest(spark, rows) == plain_manifest(rows)


def test_small_tables(spark):
    for rows in ([], [(1, "a", "en", 1, "x")], [(1, "a", "en", 1, "x"), (2, "a", "en", 1, "x")], [(1, None, "en", 1, "x"), (2, "", "en", 1, "x")]):
        assert found_manifest(spark, rows) == (plain_manifest(rows) if rows else [])


def test_altered_copies_are_found(spark, small_dir):
    found = {r.doc_id: r for r in manifest.verified_documents(spark, small_dir).collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(*manifest.FIELDS).collect()
    plain = {p[0]: p for p in plain_manifest([tuple(d) for d in docs])}
    assert len(found) == len(docs)
    for doc in docs:
        row, (_, leaf, subroot, root, proof) = found[doc.doc_id], plain[doc.doc_id]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf, subroot, root, digest(*[a + b for a, b in proof]))
        altered = zlib.crc32(str(doc.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in doc.text or "")
        assert row.verified == (not altered) == (row.folded_root == root)


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", 5, "y")], SCHEMA + ", low int, digest string")
    assert manifest.merkle_manifest(docs, keep=[F.col("digest")]).first().digest == "y"
