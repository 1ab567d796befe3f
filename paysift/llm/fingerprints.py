"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes sets chunk boundaries, so an edit only moves those near it. Boundaries
are rarer before the normal chunk size and likelier after it, which keeps sizes close together. A
fingerprint is the set of a text's chunk digests with their lengths; how much of a text another one
contains is the share of its length in common chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.common import stored
from paysift.llm.text import BLOCK_BYTES, SpanHash

#: Bytes of a chunk. The hash sees the last LEAST bytes, so nothing before a text matters.
LEAST, NORMAL, MOST = 16, 40, 128
#: One of so many places is a boundary, before and after the normal size.
RARE, OFTEN = 64, 12
_GEAR = np.random.default_rng(77).integers(0, 2**32, 256, dtype=np.uint32)
#: Documents in a range of ids, and ranges, at most.
RANGE, RANGES = 500, 10_000


def cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of every chunk of the texts in `data`."""
    gear = _GEAR[data]
    for width in (1, 2, 4, 8):
        gear[width:] += gear[:-width] << np.uint32(width)
    gear >>= np.uint32(16)
    far = np.array([len(data) + MOST])
    rare = np.concatenate([np.flatnonzero(gear < 65536 // RARE), far])
    often = np.concatenate([np.flatnonzero(gear < 65536 // OFTEN), far])
    document = np.flatnonzero(np.diff(offsets))
    start, end = offsets[document], offsets[document + 1]
    found = []
    while len(document):
        early = rare[np.searchsorted(rare, start + LEAST - 1)] + 1
        late = np.minimum(often[np.searchsorted(often, start + NORMAL - 1)] + 1, start + MOST)
        cut = np.minimum(np.where(early < start + NORMAL, early, late), end)
        found.append((document, start, cut))
        more = cut < end
        document, start, end = document[more], cut[more], end[more]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct chunks, sorted, as 40-bit numbers: a digest of 32 bits and the length."""
    encoded = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    document, start, end = cuts(data, offsets)
    chunk = (SpanHash(data).of(start, end) >> np.uint64(32)) << np.uint64(8) | (end - start).astype(np.uint64)
    order = np.lexsort((chunk, document))
    document, chunk = document[order], chunk[order]
    new = np.ones(len(chunk), bool)
    new[1:] = (chunk[1:] != chunk[:-1]) | (document[1:] != document[:-1])
    document, chunk = document[new], chunk[new]
    return np.split(chunk, np.searchsorted(document, np.arange(1, len(texts))))


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, ten digits for each chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of a's length in chunks that b has too. Empty texts contain each other, and nothing else is in them."""
    if not len(a):
        return float(not len(b))
    lengths = (a & np.uint64(255)).astype(np.int64)
    place = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    return float(lengths[b[place] == a].sum() / lengths.sum()) if len(b) else 0.0


def with_next(documents: DataFrame) -> DataFrame:
    """Documents in ranges of descending doc_id, each range followed by the next one's first document (`tail`).

    So every document's successor is in its own range; the last range is followed by the first
    document of all. Null ids come last; repeated ids are ordered by their text.
    """
    ids = stored(documents.select(F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place")))
    count = min(RANGES, ids.count() // RANGE + 1)
    bounds = sorted(set(ids.approxQuantile("place", [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []
    ranged = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="place", outputCol="range") if bounds else None

    def placed(df: DataFrame) -> DataFrame:
        return ranged.transform(df) if ranged else df.withColumn("range", F.lit(0.0))

    heads = placed(ids).groupBy("range").agg(F.max("place").alias("head")).orderBy("range").collect()
    target = [(row["head"], float(after["range"])) for row, after in zip(heads, [*heads[1:], *heads[:1]], strict=True)]
    ahead = documents.sparkSession.createDataFrame(target, "head double, target double")
    rows = placed(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("place")))
    rows = rows.join(F.broadcast(ahead), F.col("place") == F.col("head"), "left")
    own, tail = F.struct(F.col("range"), F.lit(False).alias("tail")), F.struct(F.col("target").alias("range"), F.lit(True).alias("tail"))
    rows = rows.withColumn("at", F.explode(F.when(F.col("head").isNull(), F.array(own)).otherwise(F.array(own, tail))))
    return rows.select("doc_id", "text", "at.range", "at.tail").repartitionByRange(F.desc("range")).sortWithinPartitions(F.desc("range"), "tail", F.desc_nulls_last("doc_id"), "text")


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, whose last third is replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, the
    share of the text that the edited text and the next document contain. Null texts count as empty. A single
    document is its own successor. Repeated rows stay.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, tails, size = [], [], [], 0

        def out() -> pa.RecordBatch:
            """All held rows but the last, which waits for its successor."""
            edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, texts[1:], strict=False)]
            prints, changed = fingerprints(texts), fingerprints(edited) if edited else []
            rows = [
                (ids[i], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), as_text(prints[i]), as_text(changed[i]), containment(prints[i], changed[i]), containment(prints[i], prints[i + 1]))
                for i in range(len(edited)) if not tails[i]
            ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)

        for batch in batches:
            for doc_id, text, tail in zip(*(batch.column(k) for k in range(3)), strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                tails.append(tail.as_py())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield out()
                    ids, texts, tails, size = ids[-1:], texts[-1:], tails[-1:], 0
        if texts:
            yield out()

    rows = with_next(documents.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "text", "tail")
    return rows.mapInArrow(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited version and with the next document."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
