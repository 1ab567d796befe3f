"""What several operators share: folds, shared storage, bounded labelled samples, linked groups."""

from __future__ import annotations

import tempfile
import zlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def shared_folder(spark: SparkSession) -> str:
    """The session's own folder in `spark.checkpoint.dir`, which all executors share.

    Where none is set, a local session gets a temporary one; a cluster must name one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder: lost executors cost nothing that came before."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


#: Characters of all texts together that a model is trained on, at most.
SAMPLE_CHARS = 12_000_000


def whole_texts(sample: DataFrame, max_chars: int) -> list[Row]:
    """Rows of a small sample (doc_id, _text and others), their texts whole and together no longer than `max_chars`.

    Rows are taken in an order drawn by id; a text that no longer fits is left out.
    """
    sample, room, fitting = stored(sample), max_chars, []
    sizes = sample.select("doc_id", F.length("_text").alias("size")).collect()
    for doc_id, size in sorted(sizes, key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["size"])):
        if size <= room:
            room -= size
            fitting.append(doc_id)
    return sorted(sample.where(F.col("doc_id").isin(fitting)).collect(), key=lambda row: row["doc_id"])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int = SAMPLE_CHARS, seed: int = 1) -> tuple[list[str], list, dict]:
    """Texts and labels of at most about `max_rows` labelled documents, as many of each label, and all labels' counts.

    `labels` holds doc_id and the label column. Rows are drawn by a hash of the id, so a rerun draws
    the same. Texts are whole, and have at most `max_chars` characters together, which bounds what the
    driver holds. Null labels and texts are left out; a repeated id counts once.
    """
    known = labels.select("doc_id", F.col(label).alias("_label")).dropna().groupBy("doc_id").agg(F.min("_label").alias("_label"))
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    if not counts:
        return [], [], {}
    share = max_rows // len(counts)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    kept = reduce(lambda a, b: a | b, ((F.col("_label") == value) & (draw < int(1e6 * min(1, share / n))) for value, n in counts.items()))
    texts = documents.select(F.col("doc_id"), F.col("text").alias("_text")).dropna()
    rows = whole_texts(texts.join(F.broadcast(known.where(kept)), "doc_id").select("doc_id", "_text", "_label").dropDuplicates(["doc_id"]), max_chars)
    return [row["_text"] for row in rows], [row["_label"] for row in rows], counts


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, component. `links` has long columns a and b.
    Each round gives all neighbours of a node, and the node, the smallest of them as their new
    neighbour, first over all neighbours and then over the smaller ones (alternating large-star and
    small-star). It ends when nothing changes, after about log(longest chain) rounds. No step gathers
    a node's neighbours in one row.
    """
    def stars(edges: DataFrame, both: bool) -> DataFrame:
        if both:
            near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = edges
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        joined = near.join(least, "a").withColumn("least", F.least("a", "least"))
        if both:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select("b", "least", "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*").where("a != b")

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        edges = stored(stars(stars(edges, True).distinct(), False).distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            found = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
            return found.union(found.select("component", "component").distinct())
        state = now
