"""From raw documents to packed training sequences.

Stages run in order; each gets all that the one before kept, reread from Parquet:

1. language: documents whose language can't be told are left out;
2. quality: documents of low quality are left out;
3. near duplicates: of each group of near-duplicate documents one stays;
4. packing: what is left is packed into sequences of at most 2048 tokens.

All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import jaccard, language, packing, quality
from paysift.llm.common import shared_folder, stored

#: A document stays if its likeliest language has this chance or more.
LANGUAGE_CHANCE = 0.4
#: A document stays if its chance of good quality is this or more.
QUALITY_CHANCE = 0.7


def _carried(docs: DataFrame) -> DataFrame:
    """Documents as doc_id, text and one column of all others, so that no name clashes with an operator's."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _restored(carried: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs, in their order."""
    return carried.select([F.col(name) if name in ("doc_id", "text") else F.col("others").getField(name).alias(name) for name in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the network, trained on those with a language label, can tell."""
    judged = language.identify(_carried(docs), language.fit_documents(docs.select("doc_id", "text", "lang")))
    return _restored(judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LANGUAGE_CHANCE)), docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text resembles those labelled as good."""
    model = quality.fit_documents(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(quality.score(_carried(docs), model).where(F.col("score") >= QUALITY_CHANCE), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without near duplicates, and of each group of near duplicates the one with the smallest id.

    Rows that share an id can't be told apart by it: if any of them leads a group, all their different texts stay.
    """
    groups = stored(jaccard.near_duplicates(docs.select("doc_id", "text")))
    ids = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("leads"), F.count("*").alias("rows"))
    odd = stored(ids.where("not leads or rows > 1").select(F.col("doc_id").alias("odd_id"), "leads"))
    few = F.broadcast(odd) if odd.count() <= jaccard.BROADCAST_ROWS else odd
    marked = _carried(docs).join(few, F.col("doc_id") == F.col("odd_id"), "left").where("leads is null or leads")
    single, repeated = marked.where("odd_id is null"), marked.where("odd_id is not null")
    return _restored(single.unionByName(repeated.dropDuplicates(["doc_id", "text"])), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their training sequence and place there."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents; what each returns is written to a new folder of the shared checkpoint folder."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
