"""Language identification with a byte convolutional network.

Texts are cut into windows of fixed length over their lower-cased UTF-8 bytes. Filters of several
widths slide over a window, each keeps its largest response, and a softmax turns these into
languages. A document's languages are the length-weighted mean of its windows' log probabilities.
The network is trained in numpy on a bounded labelled sample and applied inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.common import fold, labelled_sample
from paysift.llm.text import LOWER, text_blocks

WINDOW = 160
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
#: Windows that go through the network together.
BATCH = 256


class ByteNet:
    """The network. A filter of width w is w tables, each with a weight for every byte value."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response in each window; and for training, all responses."""
        every = []
        for tables in self.tables:
            places = WINDOW - len(tables) + 1
            response = tables[0][windows[:, :places]]
            for k in range(1, len(tables)):
                response += tables[k][windows[:, k : k + places]]
            every.append(response)
        return np.maximum(np.concatenate([r.max(1) for r in every], 1), 0), every

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows)[0] @ self.out + self.bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, seed: int = 7, batch: int = 64) -> None:
        """Stochastic gradient descent with a step size per weight (Adagrad)."""
        draw = np.random.default_rng(seed)
        size = [np.full_like(t, 0.1) for t in self.tables], np.full_like(self.out, 0.1), np.full_like(self.bias, 0.1)
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for rows in np.split(order, range(batch, len(order), batch)):
                x, y = windows[rows], labels[rows]
                features, every = self.pooled(x)
                logits = features @ self.out + self.bias
                p = np.exp(logits - logits.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(y)), y] -= 1
                p /= len(y)
                back = (p @ self.out.T) * (features > 0)
                for weight, total, gradient in ((self.out, size[1], features.T @ p), (self.bias, size[2], p.sum(0))):
                    total += gradient**2
                    weight -= 0.05 * gradient / np.sqrt(total)
                for i, (tables, response) in enumerate(zip(self.tables, every, strict=True)):
                    best = response.argmax(1)
                    gradient = np.zeros_like(tables)
                    for k in range(len(tables)):
                        np.add.at(gradient[k], (np.take_along_axis(x, best + k, 1), np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                    size[0][i] += gradient**2
                    tables -= 0.05 * gradient / np.sqrt(size[0][i])


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the documents, the last of each filled up with zero bytes; their documents and lengths."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    held = np.minimum(WINDOW, lengths[owner] - within)
    padded = np.concatenate([LOWER[data], np.zeros(WINDOW, np.uint8)])
    found = padded[(offsets[owner] + within)[:, None] + np.arange(WINDOW)]
    found[np.arange(WINDOW) >= held[:, None]] = 0
    return found, owner, held


def fit(texts: list[str], languages: list[str], max_windows: int = 9_000, epochs: int = 5) -> ByteNet:
    """Train on the windows of labelled texts, at most `max_windows` of them, drawn from the texts in turn."""
    names = sorted(set(languages))
    net = ByteNet(names)
    if texts:
        encoded = [t.encode() for t in texts]
        windows, owner, held = windows_of(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
        labels = np.array([names.index(x) for x in languages])[owner]
        drawn = np.random.default_rng(3).permutation(np.flatnonzero(held > 20))
        drawn = drawn[np.argsort(owner[drawn], kind="stable")]
        turn = np.arange(len(drawn)) - np.searchsorted(owner[drawn], owner[drawn])
        chosen = drawn[np.argsort(turn, kind="stable")][:max_windows]
        net.train(windows[chosen], labels[chosen], epochs)
    return net


def identify(documents: DataFrame, net: ByteNet) -> DataFrame:
    """Add lang_pred and score (the language's probability) to documents, from their whole texts.

    Columns of these names are replaced; all others stay. Null texts, and texts without a letter, are
    `und` with score 0; so is every text if the network knows no language. Repeated rows are judged alike.
    """
    names = ("lang_pred", "score")
    source = documents.drop(*names).withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = source.drop("_letters").schema.add("lang_pred", "string").add("score", "double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                total = np.zeros((block.num_rows, max(1, len(net.languages))))
                if net.languages:
                    windows, owner, held = windows_of(data, offsets)
                    for at in range(0, len(windows), BATCH):
                        part = slice(at, at + BATCH)
                        np.add.at(total, owner[part], net.log_probabilities(windows[part]) * held[part, None])
                total /= np.maximum(np.diff(offsets), 1)[:, None]
                chances = np.exp(total - total.max(1, keepdims=True))
                chances /= chances.sum(1, keepdims=True)
                letters = block.column("_letters").to_numpy(zero_copy_only=False) & bool(net.languages)
                language = np.where(letters, np.array(net.languages or [UNKNOWN], object)[chances.argmax(1)], UNKNOWN)
                added = [pa.array(language, pa.string()), pa.array(np.where(letters, chances.max(1), 0.0))]
                columns = [c for name, c in zip(block.schema.names, block.columns, strict=True) if name != "_letters"]
                yield pa.RecordBatch.from_arrays([*columns, *added], names=schema.names)

    return source.mapInArrow(judge, schema)


def fit_documents(documents: DataFrame, folds: int = 4, held_out: int = 2, max_rows: int = 3_000) -> ByteNet:
    """Train on a sample of at most about `max_rows` documents with a language, none of the held-out fold."""
    known = documents.where(fold("doc_id", folds) != held_out)
    texts, languages, _ = labelled_sample(known, known, "lang", max_rows)
    return fit(texts, languages)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    net = fit_documents(documents)
    judged = identify(documents.select("doc_id", "text"), net)
    return judged.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
