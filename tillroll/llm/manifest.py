"""A Merkle manifest of a dataset: digests that prove each row belongs to one version of it.

Rows are the leaves of one tree per source, and the sources' trees are the leaves of a top
tree. Every node is labelled with the interval of leaf ranks that it covers. Levels are
built from the leaves up. Then each node finds its parent from the top down: within a
level, a parent's interval holds the node's, and both share the interval's place on
that level, so the join is on equal keys. The parent's other children, left and
right of the node's interval, are its siblings and make up the proof of the rows below.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import keyed_scan
from tillroll.session import ensure_work_dir

#: Nodes that share a parent.
FAN_OUT = 16
#: Columns that make up a leaf, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and its text, or
    a dash if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that cover `width` leaf ranks, with their children: (tree, n, low, high, digest, children)."""
    child = F.struct("low", "high", "digest")
    family = nodes.groupBy("tree", "n", (F.col("low") - F.col("low") % width).alias("_low")).agg(F.array_sort(F.collect_list(child)).alias("children"))
    digest = F.sha2(F.array_join(F.col("children")["digest"], ""), 256)
    return family.select("tree", "n", F.col("_low").alias("low"), F.least(F.col("_low") + width, "n").alias("high"), digest.alias("digest"), "children")


def _with_proofs(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """The nodes with their proof and root: the siblings under the parent that covers them,
    then the parent's own proof."""
    above = parents.select(
        F.col("tree").alias("_tree"), F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("children").alias("_family"), F.col("proof").alias("_above"), "top"
    )
    covers = (F.col("tree") == F.col("_tree")) & (F.col("low") - F.col("low") % width == F.col("_low")) & (F.col("high") <= F.col("_high"))
    joined = nodes.join(above, covers)
    side = lambda keep: F.array_join(F.filter("_family", keep)["digest"], "")
    siblings = F.struct(
        side(lambda c: c["high"] <= F.col("low")).alias("left"), side(lambda c: c["low"] >= F.col("high")).alias("right")
    )
    return joined.select(*nodes.columns, F.concat(F.array(siblings), "_above").alias("proof"), "top")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes of the trees over leaves(tree, n, low, high, digest), by level from the
    leaves up. A tree ends at the level on which one node covers its n leaves."""
    most, levels, width = leaves.agg(F.max("n")).first()[0] or 0, [leaves], 1
    while width < most:
        below = levels[-1].where(F.col("n") > width)
        width *= FAN_OUT
        levels.append(_parents(below, width).checkpoint())
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [nodes.where(F.col("n") <= FAN_OUT**k).select("tree", "digest") for k, nodes in enumerate(levels)]
    return reduce(DataFrame.union, roots)


def _proven_leaves(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `proof` and `top`, given both for the root of every tree."""
    proven = None
    for k, nodes in reversed(list(enumerate(levels))):
        found = nodes.where(F.col("n") <= FAN_OUT**k).join(tops, "tree").select(*nodes.columns, "proof", "top")
        if proven is not None:
            found = found.union(_with_proofs(nodes.where(F.col("n") > FAN_OUT**k), proven, FAN_OUT ** (k + 1)))
        proven = found
    return proven


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with n, low and high of their place within their tree."""
    scanned = keyed_scan(rows, ["tree"], [F.col(c) for c in order], pos_col="high", size_col="n")
    return scanned.withColumn("low", F.col("high") - 1)


def merkle_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[Column] = ()) -> DataFrame:
    """doc_id, source, leaf, subroot, root and proof of every row of docs, and the columns `keep`.

    `leaf` is the digest of the row's fields. Leaves of a source are ordered by doc_id, runs
    of FAN_OUT nodes get a parent until one node, the subroot, is left, and the subroots
    by source give `root` in the same way. A single node is its own root. `proof` lists the
    siblings left and right of the leaf's path from the bottom up; `folded` computes the
    root from it. Nulls count as values: a null source comes first and a null doc_id before
    all others. Rows that share a doc_id are ordered by their digests, so repeated rows
    each have a place and the manifest does not depend on how the table is stored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    kept = [column.alias(f"_keep_{i}") for i, column in enumerate(keep)]
    names = docs.select(*keep).columns if keep else []
    rows = docs.select("doc_id", "source", tree.alias("tree"), leaf_digest([F.col(f) for f in fields]).alias("digest"), *kept)
    # Written first, as the range partitioning below reads its input twice.
    leaves = _ranked(rows.checkpoint(), ["doc_id", "digest"])
    levels = _levels(leaves)
    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = _levels(_ranked(subroots, ["of"]))
    top = _roots(upper).select("tree", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("top"))
    tops = _proven_leaves(upper, top).select(F.col("of").alias("tree"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _proven_leaves(levels, tops).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof", *[F.col(f"_keep_{i}").alias(name) for i, name in enumerate(names)]
    )


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which the texts of one
    document in five have lost their capitals.

    A document is verified if its copy's leaf and its proof still lead to the root.
    """
    ensure_work_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    copied = [F.translate("text", capitals, small) if f == "text" else F.col(f) for f in FIELDS]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf_digest(copied))
    found = merkle_manifest(docs, keep=[altered.alias("altered")])
    found = found.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
