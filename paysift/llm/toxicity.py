"""Toxicity by weak supervision.

Many voters, each a word of a lexicon or a pattern, say toxic or nothing. A generative label model
estimates how often each votes in toxic and in clean texts, and which voters repeat each other beyond
that; repeats share one vote. Its posteriors are the labels of a sparse linear classifier over all
distinct words of a text, which also catches what no voter knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paysift.llm.common import fold, labelled_sample
from paysift.llm.text import LOWER, SpanHash, text_blocks, word_spans

#: Insults in English, German, French and Spanish.
LEXICON = """
bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic scum stupid trash ugly vermin worthless
abschaum arschloch dumm dummkopf ekelhaft hässlich idiotisch trottel versager widerlich
abruti connard crétin débile dégoûtant imbécile minable ordure pourriture salaud
asco asqueroso basura cabrón escoria estúpido idiota inútil patético tonto
""".split()
#: Patterns of attacks and threats, over lower-cased text.
PATTERNS = [r"\byou(?:'re| are) (?:an? |all |so )?(?:\w+ )?(?:idiots?|trash|scum|nothing|worthless)\b", r"\b(?:shut up|go to hell|drop dead|kill yourself)\b", r"\b(?:i|we) hate (?:you|them)\b", r"\bf+u+c+k\w*|\bsh[i1]t\w*", r"\b\w*[a-z]\*{2,}[a-z]?\w*\b"]
BUCKET_BITS = 22
#: Lengths in bytes of the stems that count besides whole words: insults come with many endings.
STEMS = (4, 5, 6, 7)
#: The share of toxic training texts that hold a telling word (three texts at least), and telling words that vote, at most.
LEAST, TELLING = 0.01, 600
#: Words and stems that the classifier weighs, at most: those most frequent in toxic texts beyond chance.
FEATURES = 3_000
#: Everything but letters and bytes beyond ASCII parts words here.
PARTING = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every lower-cased word and of its first bytes, a row for each kind; and each document's first word (one more at the end)."""
    starts, ends, first = word_spans(data, offsets, PARTING)
    spans = SpanHash(LOWER[data])
    kinds = [spans.of(starts, ends), *(spans.of(starts, np.minimum(ends, starts + k)) for k in STEMS)]
    return (np.stack(kinds) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first


def held_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts and the buckets they hold, each pair once."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(texts), 100):
        encoded = [t.encode() for t in texts[at : at + 100]]
        bucket, first = words_of(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
        found.append(np.unique(np.repeat(np.arange(at, at + len(encoded)), np.diff(first)) << BUCKET_BITS | bucket))
    pairs = np.concatenate(found)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def votes(texts: list[str], labels: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Which voter finds something in which text. Voters are the lexicon, the patterns, and telling words.

    Telling words and stems stand in many toxic training texts and in hardly any clean one; the
    `TELLING` most frequent vote.
    """
    toxic, clean = (np.bincount(bucket[labels[owner] == y], minlength=1 << BUCKET_BITS) for y in (1, 0))
    telling = np.flatnonzero((toxic >= max(3, LEAST * labels.sum())) & (toxic >= 60 * clean))
    telling = telling[np.argsort(-toxic[telling], kind="stable")][:TELLING]
    _, listed = held_words(LEXICON)
    voters = np.union1d(telling, np.intersect1d(listed, bucket))
    place = np.minimum(np.searchsorted(voters, bucket), max(0, len(voters) - 1))
    hit = voters[place] == bucket if len(voters) else np.zeros(len(bucket), bool)
    found = np.zeros((len(texts), len(voters) + len(PATTERNS)))
    found[owner[hit], place[hit]] = 1
    for k, pattern in enumerate(map(regex.compile, PATTERNS)):
        found[:, len(voters) + k] = [bool(pattern.search(text.lower())) for text in texts]
    return found


def label_model(x: np.ndarray, labels: np.ndarray, rounds: int = 5) -> np.ndarray:
    """The chance that each text is toxic, by voters' estimated accuracies and correlations.

    Expectation maximisation over the votes starts from the labels. Given the class, voters that still
    agree (correlation above 0.3) share one vote: a voter's evidence is divided by how much others repeat it.
    A voter that finds nothing abstains, as does one that is hardly likelier to vote in toxic texts; only
    where all abstain, that counts as evidence itself.
    """
    chance = np.clip(labels.astype(float), 0.02, 0.98)
    share = chance.mean()
    for _ in range(rounds):
        toxic = (chance @ x + 0.05) / (chance.sum() + 1)
        clean = ((1 - chance) @ x + 0.05) / ((1 - chance).sum() + 1)
        rest = (x - np.outer(chance, toxic) - np.outer(1 - chance, clean)).astype(np.float32)
        rest /= np.sqrt((rest**2).sum(0)) + 1e-9
        alike = rest.T @ rest
        weight = 1 / np.maximum(1, np.where(alike > 0.3, alike, 0).sum(1))
        telling = toxic > 3 * clean
        silent = x[:, telling].sum(1) == 0
        quiet = np.log((chance @ silent + 0.05) / (chance.sum() + 1)) - np.log(((1 - chance) @ silent + 0.05) / ((1 - chance).sum() + 1))
        evidence = np.where(silent, quiet, x @ (telling * weight * np.log(toxic / clean)))
        chance = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + evidence, -30, 30)))
    return chance


def train(chance: np.ndarray, owner: np.ndarray, bucket: np.ndarray, steps: int = 200, sparse: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights of word buckets and a constant: logistic regression on posteriors, by gradient steps that keep small weights at zero."""
    used, column = np.unique(bucket, return_inverse=True)
    number, toxic = np.bincount(column), np.bincount(column, chance[owner])
    spread = chance.mean() * (1 - chance.mean())
    excess = (toxic - number * chance.mean()) / np.sqrt(number * spread + 1e-9)
    often = (number >= max(3, LEAST * chance.sum())) & (excess >= max(2.0, np.sort(excess)[-min(len(excess), FEATURES)]))
    keep = often[column]
    owner, column = owner[keep], (np.cumsum(often) - 1)[column[keep]]
    used = used[often]
    weight, constant, total = np.zeros(len(used)), float(np.log(chance.mean() / (1 - chance.mean()))), np.full(len(used), 1e-8)
    for _ in range(steps):
        logit = constant + np.bincount(owner, weight[column], len(chance))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - chance) / len(chance)
        slope = np.bincount(column, error[owner], len(used))
        total += slope**2
        step = 0.1 / np.sqrt(total)
        weight -= step * slope
        weight = np.sign(weight) * np.maximum(np.abs(weight) - step * sparse, 0)
        constant -= 2 * error.sum()
    full = np.zeros(1 << BUCKET_BITS, np.float32)
    full[used] = weight
    return full, constant


def fit(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """The classifier, from texts labelled 0 or 1. With one label only it gives that label; with none, one half."""
    if len(set(labels)) < 2:
        return np.zeros(1 << BUCKET_BITS, np.float32), 5.0 * (2 * labels[0] - 1) if labels else 0.0
    owner, bucket = held_words(texts)
    known = np.array(labels)
    return train(label_model(votes(texts, known, owner, bucket), known), owner, bucket)


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add score, the chance that a text is toxic, from its whole text. A column of that name is replaced, others stay.

    Null and empty texts, and texts without a known word, get the constant's chance. A repeated word counts once.
    """
    source = documents.drop("score")
    schema = StructType([*source.schema, StructField("score", DoubleType())])
    telling, constant = np.flatnonzero(model[0]), model[1]
    values = model[0][telling]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << BUCKET_BITS)
        weight[telling] = values
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                bucket, first = words_of(data, offsets)
                kind, word = np.nonzero(weight[bucket])
                pairs = np.unique((np.searchsorted(first, word, "right") - 1) << BUCKET_BITS | bucket[kind, word])
                logit = constant + np.bincount(pairs >> BUCKET_BITS, weight[pairs & ((1 << BUCKET_BITS) - 1)], block.num_rows)
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], names=schema.names)

    return source.mapInArrow(judge, schema)


def fit_documents(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, max_rows: int = 3_000) -> tuple[np.ndarray, float]:
    """Train on a sample of at most about `max_rows` documents with a toxicity label, none of the held-out fold."""
    texts, known, _ = labelled_sample(documents, labels.where(fold("doc_id", folds) != held_out), "toxic", max_rows)
    return fit(texts, known)


def document_toxicity(spark: SparkSession, tables_dir: str, accept: float = 0.5) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted (1 from a score of `accept`)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score(documents, fit_documents(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
