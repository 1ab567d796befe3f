"""A Merkle manifest of documents: one root digest for a corpus, and per document the proof that leads to it.

Documents are the leaves of one tree per language, in order of doc_id; the trees' roots, in order of
language, are the leaves of the last tree. On each level every two neighbours become the digest of
both, and a last one without a neighbour the digest of itself, until one node is left.

Trees are cut into superblocks of 256 nodes that lie side by side. On the way up, each superblock is
reduced to its root, and these roots form the next, much smaller level. On the way down, the nodes of
each superblock are cogrouped with the outer nodes that its own root needs, so a document's whole proof
is put together, and a received copy folded up to the root, where its superblock lies. No task holds
more of a tree than one superblock.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import stored

#: Levels of a tree that one superblock spans.
LEVELS = 8
#: What a document's leaf covers.
FIELDS = "doc_id", "source", "lang", "n_chars", "text"
#: Range partitions up to this number (times languages) are broadcast with their offsets; beyond it, Spark joins them by a shuffle.
BROADCAST_ROWS = 500_000
#: Sides of a proof step: the other node lies to the left, to the right, or there is none.
LEFT, RIGHT, ALONE = "<", ">", "="


def leaf(fields: Mapping[str, Column]) -> Column:
    """Digest of a row's fields, each written as its length in bytes, a colon and its value, or as - if null."""
    texts = [field.cast("string") for field in fields.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        if step[0] == LEFT:
            digest = parent(step[1:], digest)
        else:
            digest = parent(digest, step[1:])
    return digest


def levels_within(digests: list[str], size: int) -> list[list[str]]:
    """The levels of one superblock of a tree with `size` nodes, its own nodes first, its root last."""
    levels = [digests]
    for _ in range(min(LEVELS, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([parent(*last[k : k + 2]) for k in range(0, len(last), 2)])
    return levels


def steps_within(levels: list[list[str]], place: int) -> list[str]:
    """The part of a node's proof that lies in its superblock."""
    steps = []
    for level in levels[:-1]:
        other = place ^ 1
        steps.append((LEFT if other < place else RIGHT) + level[other] if other < len(level) else ALONE)
        place >>= 1
    return steps


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree and its size, numbered in range partitions side by side.

    `nodes` has a column tree; `order` names the columns that order all of them, trees kept together.
    """
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order, "digest")
    rows = stored(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    offsets = stored(parts.select("tree", "part", (before - F.col("first")).alias("offset"), F.sum("rows").over(tree).alias("size")))
    joined = rows.join(F.broadcast(offsets) if offsets.count() <= BROADCAST_ROWS else offsets, ["tree", "part"])
    return joined.withColumn("place", F.col("row") + F.col("offset")).drop("part", "row", "offset")


def _block() -> Column:
    return F.shiftright("place", LEVELS).alias("block")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their superblocks, and so on to one root per tree; two levels at least."""
    def reduce(key: tuple[str, int], rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        root = levels_within(rows.sort_values("place")["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size >> LEVELS)], "digest": [root]})

    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        level = levels[-1].select("tree", "place", "size", "digest")
        levels.append(stored(level.groupBy("tree", _block()).applyInPandas(reduce, "tree string, place long, size long, digest string")))
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each node of the first level with its proof. `tops` has tree, place, proof, subroot and root for the last level."""
    def descend(key: tuple[str, int], rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        levels = levels_within(rows["digest"].tolist(), int(rows["size"].iloc[0]))
        above = outer.iloc[0]
        proofs = [steps_within(levels, k) + list(above["proof"]) for k in range(len(rows))]
        folded = [fold(digest, proof) for digest, proof in zip(rows["received"], proofs, strict=True)]
        return rows.assign(proof=proofs, folded_root=folded, subroot=above["subroot"], root=above["root"])[names]

    names = ["tree", "place", "id", "digest", "proof", "folded_root", "subroot", "root"]
    schema = "tree string, place long, id string, digest string, proof array<string>, folded_root string, subroot string, root string"
    for level in reversed(levels[:-1]):
        if "received" not in level.columns:
            level = level.withColumn("id", F.lit(None).cast("string")).withColumn("received", F.col("digest"))
        outer = tops.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
        tops = level.groupBy("tree", _block()).cogroup(outer).applyInPandas(descend, schema)
    return tops


def document_proofs(documents: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """Per document: doc_id, leaf, subroot, root, proof, folded_root and verified.

    `proof` lists, from leaf to root, the node beside one's own with its side (`<` left, `>` right, `=`
    none). `received` gives expressions for fields as a receiver has them; the leaf of these is folded
    along the proof, and `verified` says whether it leads to the root. By default nothing has changed.
    Nulls are values of their own and sort first. Rows that repeat an id are leaves side by side, in
    order of digest. Columns that are not `FIELDS` are not covered. No documents give no rows.
    """
    fields = {name: F.col(name) for name in FIELDS}
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", F.col("doc_id").cast("string").alias("id"),
        leaf(fields).alias("digest"), leaf(fields | dict(received or {})).alias("received"))
    # A missing language is the empty tree name, the others begin with =, so names sort as languages do.
    levels = _levels(_placed(leaves, ["tree", "doc_id"]).drop("doc_id"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.col("digest").alias("received"))
    above = _levels(_placed(subroots, ["id"]))
    no_proof = F.array().cast("array<string>").alias("proof")
    root = above[-1].select("tree", "place", no_proof, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _proved(above, root).select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    found = _proved(levels, stored(tops))
    return found.select(
        F.col("id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"),
        "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_report(documents: DataFrame, received: Mapping[str, Column] | None = None) -> DataFrame:
    """As `document_proofs`, with one digest of the proof's nodes, from leaf to root, in place of the proof."""
    nodes = F.transform("proof", lambda step: F.substring(step, 2, 64))
    proofs = document_proofs(documents, received).withColumn("proof_sha256", F.sha2(F.array_join(nodes, ""), 256))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
