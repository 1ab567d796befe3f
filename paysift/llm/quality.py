"""Text quality from supervised subword embeddings.

Every hashed character n-gram, word and mark of a repeated word has a learned vector. A document is
the sum of its mean vectors of each kind, and a softmax layer turns that into the chance of good
quality. Vectors and layer are trained together in numpy by stochastic gradient descent on a bounded
labelled sample. As the layer is linear, scoring adds one learned number per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paysift.llm.common import fold, labelled_sample
from paysift.llm.text import SpanHash, text_blocks, word_spans

BUCKET_BITS = 16
VECTOR = 8
CHARACTERS = (1, 3, 4)
#: Marks of words: the same as the word before, the same as the one before that, neither.
SAME, ALTERNATING, OTHER = range(3)


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: bucket of each place, and for each document its first place and the end."""
    shift = np.uint32(32 - BUCKET_BITS)
    found = []
    wide = data.astype(np.uint32)
    for n in CHARACTERS:
        places = max(0, len(data) - n + 1)
        code = np.full(places, n * 0x9E3779B1 % 2**32, np.uint32)
        for k in range(n):
            code = (code ^ wide[k : k + places]) * np.uint32(0x85EBCA6B)
            code ^= code >> np.uint32(13)
        found.append((code * np.uint32(0xC2B2AE35) >> shift, np.minimum(offsets[:-1], places), np.clip(offsets[1:] - n + 1, np.minimum(offsets[:-1], places), places)))
    starts, ends, first = word_spans(data, offsets)
    codes = SpanHash(data).of(starts, ends)
    found.append(((codes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), first[:-1], first[1:]))
    marks = np.full(len(codes), OTHER, np.uint32)
    marks[2:][codes[2:] == codes[:-2]] = ALTERNATING
    marks[1:][codes[1:] == codes[:-1]] = SAME
    found.append((marks, first[:-1], first[1:]))
    return found


class Embeddings:
    """Vectors of every kind's buckets, the softmax layer of two classes, and a shift for the classes' real shares."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.1, (len(CHARACTERS) + 2, 1 << BUCKET_BITS, VECTOR)).astype(np.float32)
        self.layer = draw.normal(0, 0.3, (VECTOR, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.shift = 0.0

    def train(self, texts: list[str], labels: list[int], epochs: int = 5, rate: float = 1.0, seed: int = 5) -> None:
        bags = []
        for text in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            kinds = [np.unique(bucket, return_counts=True) for bucket, _, _ in features(data, np.array([0, len(data)]))]
            bags.append([(k, bucket, (n / n.sum()).astype(np.float32)) for k, (bucket, n) in enumerate(kinds) if len(n)])
        draw = np.random.default_rng(seed)
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in draw.permutation(len(bags)):
                document = np.zeros(VECTOR, np.float32)
                for k, bucket, share in bags[i]:
                    document += share @ self.vectors[k, bucket]
                logits = document @ self.layer + self.bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                back = self.layer @ error
                self.layer -= 0.1 * step * np.outer(document, error)
                self.bias -= 0.1 * step * error
                for k, bucket, share in bags[i]:
                    self.vectors[k, bucket] -= step * share[:, None] * back

    def folded(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log odds of label 1, and the constant part."""
        side = self.layer[:, 1] - self.layer[:, 0]
        return self.vectors @ side, float(self.bias[1] - self.bias[0]) + self.shift


def fit(texts: list[str], labels: list[int], counts: dict[int, int]) -> Embeddings:
    """Train on texts labelled 0 or 1. `counts` are the labels' numbers among all labelled documents.

    With one label only, or none, every text gets that label's score, or one half.
    """
    model = Embeddings()
    seen = [labels.count(0), labels.count(1)]
    if all(seen):
        model.train(texts, labels)
        model.shift = math.log(counts[1] / counts[0]) - math.log(seen[1] / seen[0])
    else:
        model.vectors[:] = 0
        model.shift = 5.0 * (bool(seen[1]) - bool(seen[0]))
    return model


def score(documents: DataFrame, model: Embeddings) -> DataFrame:
    """Add score, the chance of label 1, from each whole text. A column of that name is replaced, others stay.

    Null and empty texts get the score of a text without features. Repeated rows are scored alike.
    """
    weights, constant = model.folded()
    source = documents.drop("score")
    schema = StructType([*source.schema, StructField("score", DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                logit = np.full(block.num_rows, constant)
                for weight, (bucket, first, end) in zip(weights, features(data, offsets), strict=True):
                    sums = np.concatenate([[0.0], np.cumsum(weight[bucket], dtype=np.float64)])
                    logit += (sums[end] - sums[first]) / np.maximum(end - first, 1)
                chance = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(chance)], names=schema.names)

    return source.mapInArrow(judge, schema)


def fit_documents(documents: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, max_rows: int = 2_000) -> Embeddings:
    """Train on a sample of at most about `max_rows` documents with a quality label, none of the held-out fold."""
    return fit(*labelled_sample(documents, labels.where(fold("doc_id", folds) != held_out), "quality", max_rows))


def document_quality(spark: SparkSession, tables_dir: str, accept: float = 0.7) -> DataFrame:
    """The quality of every document: doc_id, held_out, score, predicted (1 from a score of `accept`)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_documents(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score(documents, model)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
