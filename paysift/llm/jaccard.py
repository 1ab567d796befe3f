"""Near-duplicate documents: an exact join of shingle sets by Jaccard similarity.

Documents with equal sets are joined once, as one node. Of each node's set, ordered rare shingles
first, only a prefix is indexed: a single shingle where it is rare, combinations of two where it is
frequent. Prefixes are as long as it takes for any two similar sets to share an entry, so a passage
in very many documents makes no large index entry, and no link is lost. Candidates are checked
against a lower bound of their difference, then against the whole sets.

Large groups of copies are not compared pair by pair: within an index entry each node meets its
neighbour and the node with fewest rare shingles (in a group of edited copies, the text they come
from), and only nodes that are still in different groups after that are compared with each other. Of
these, many pairs are known to be too different from how many rare shingles each has to itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.common import linked_groups, stored
from paysift.llm.text import mix, shingle_hashes, text_blocks

WORDS = 5
#: Shingles held as frequent, at most; the index is exact with any choice.
FREQUENT = 200_000
#: Documents in which a shingle counts as frequent.
MANY = 6
#: Shingles that are counted at a time.
COUNTED = 2_000_000
#: Sets below this size use single shingles even where these are frequent.
SMALL_BAND = 5
#: Cells of the histogram that bounds how far two sets differ, at least and at most.
CELLS = 16, 2048
#: Rows of ids and keys up to this number are broadcast (8 to 32 bytes each); beyond it, Spark joins them by a shuffle.
BROADCAST_ROWS = 500_000


def frequent_shingles(documents: DataFrame, words: int = WORDS) -> np.ndarray:
    """The most frequent shingles of all documents, at most `FREQUENT`, as sorted hashes.

    Tasks count whole texts and report what they saw more than once; equal sets count once in a task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()

        def out() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                for found in shingle_hashes(data, offsets, words):
                    key = hash(found.tobytes())
                    if key not in seen:
                        seen.add(key)
                        held.append(found)
                        size += len(found)
                if size >= COUNTED:
                    yield out()
                    held, size, seen = [], 0, set()
        if held:
            yield out()

    counts = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= MANY).orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def index_entries(found: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Entries under which a set of sorted hashes is indexed. Sets with 80 % or more in common share one.

    Returns entries of rare shingles, entries of frequent ones, how many shingles are rare, and the size of
    the largest set that can be similar without sharing a rare one. Entries of frequent shingles are
    for such sets alone: where none can exist, there are no entries, and pairs beyond the size don't count.

    At most a fifth of a set can be missing from a similar one. With r rare shingles and p[g] frequent
    ones of group g in the prefix, r + sum(p[g] - 1) is above that fifth, so either a rare shingle or
    two of one group are shared. Groups depend on the size of the smaller set of a pair; a set is
    indexed for each size class that the smaller one can have.
    """
    n = len(found)
    missing = n // 5
    rare, common = _parted(found, frequent)
    # Similar sets of n and m share 4 (n + m) / 9 shingles or more.
    reach = 9 * (n - len(rare)) // 4 - n
    if len(rare) > missing or 5 * reach < 4 * n:
        return rare[: missing + 1], found[:0], len(rare), reach
    bands = {(-(-4 * n // 5)).bit_length(), n.bit_length()}
    return rare, np.unique(np.concatenate([_combined(common, missing + 1 - len(rare), band) for band in bands])), len(rare), reach


def close_entries(found: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Those entries of frequent shingles that a set needs to meet similar sets of its size or above.

    Of the smaller set of a similar pair at most a ninth is missing from the other one, so a shorter prefix will do.
    Likewise its first n // 9 + 1 rare shingles are enough.
    """
    rare, common = _parted(found, frequent)
    need = len(found) // 9 + 1 - len(rare)
    return np.unique(_combined(common, need, len(found).bit_length())) if need > 0 else found[:0]


def _parted(found: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rare and the frequent shingles of a set."""
    place = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
    often = frequent[place] == found if len(frequent) else np.zeros(len(found), bool)
    return found[~often], found[often]


def _combined(common: np.ndarray, need: int, band: int) -> np.ndarray:
    """Entries of the frequent shingles in a prefix that has `need` more of them than groups."""
    if band <= SMALL_BAND:
        return common[:need]
    group = (common % np.uint64((1 << band) // 20)).astype(np.int64)
    first = np.zeros(len(common), bool)
    first[np.unique(group, return_index=True)[1]] = True
    prefix = int(np.searchsorted(np.cumsum(~first), need)) + 1
    order = np.argsort(group[:prefix], kind="stable")
    token, group = common[:prefix][order], group[:prefix][order]
    lag, entries = 1, [common[:0]]
    while lag < prefix and (same := group[lag:] == group[:-lag]).any():
        entries.append(mix(token[:-lag][same] * np.uint64(0x9E3779B97F4A7C15) + mix(token[lag:][same]) + np.uint64(band)))
        lag += 1
    return np.concatenate(entries)


def _nodes(documents: DataFrame, frequent: np.ndarray, words: int) -> DataFrame:
    """Per document: row (unique), doc_id, n, key of its set; and where a task saw the set first, what `index_entries` says and its histogram.

    Entries of frequent shingles begin with the `close` ones, see `close_entries`.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, seen = TaskContext.get().partitionId() << 40, set()
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                keys, sizes, indexed, close, cells = [], [], [], [], []
                for found in shingle_hashes(data, offsets, words):
                    keys.append(_key(found))
                    sizes.append(len(found))
                    new = keys[-1] is not None and keys[-1] not in seen
                    seen.add(keys[-1])
                    entries, common, rare, reach = index_entries(found, shared.value) if new else (None,) * 4
                    first = close_entries(found, shared.value) if new and len(common) else found[:0]
                    indexed.append((entries, np.concatenate([first, np.setdiff1d(common, first)]) if new else None, rare, reach))
                    close.append(len(first))
                    cells.append(histogram(found) if new else None)
                rows = np.arange(number, number + block.num_rows)
                number += block.num_rows
                entries, common, rare, reach = zip(*indexed, strict=True)
                lists = [pa.array([None if x is None else x.view(np.int64) for x in each], pa.list_(pa.int64())) for each in (entries, common)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *lists, pa.array(rare, pa.int64()), pa.array(reach, pa.int64()), pa.array(close, pa.int64()), pa.array(cells, pa.binary())],
                    names=["row", "doc_id", "n", "key", "entries", "common", "rare", "reach", "close", "cells"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "row long, doc_id long, n long, key binary, entries array<long>, common array<long>, rare long, reach long, close long, cells binary")


def histogram(found: np.ndarray) -> bytes:
    """How many of a set's hashes fall in each cell, up to 255; larger sets have more cells, always a power of two."""
    cells = min(max(1 << max(0, len(found).bit_length() - 2), CELLS[0]), CELLS[1])
    return np.minimum(np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells), 255).astype(np.uint8).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles two sets differ in, at least, by their histograms. The finer one is folded to the coarser."""
    x, y = (np.frombuffer(cells, np.uint8).astype(np.int32) for cells in (a, b))
    if x.max() == 255 or y.max() == 255:
        return 0
    size = min(len(x), len(y))
    return int(np.abs(x.reshape(-1, size).sum(0) - y.reshape(-1, size).sum(0)).sum())


def _key(found: np.ndarray) -> bytes | None:
    """128 bits that name a set; None for the empty one."""
    if not len(found):
        return None
    return np.array([mix(found).sum(dtype=np.uint64), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()


def _near(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leave out pairs whose histograms already differ too much: sets with 80 % in common differ in at most a ninth of both."""
    a = nodes.select(F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("cells").alias("cells_a"))
    b = nodes.select(F.col("row").alias("b"), F.col("n").alias("n_b"), F.col("cells").alias("cells_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            differ = [least_difference(x, y) for x, y in zip(batch.column("cells_a").to_pylist(), batch.column("cells_b").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(9 * np.array(differ, np.int64) <= total))

    return pairs.join(a, "a").join(b, "b").where("5 * n_a >= 4 * n_b and 5 * n_b >= 4 * n_a").mapInArrow(check, "a long, b long")


def _links(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """Of candidate pairs of nodes those that are similar, by their whole sets."""
    near = stored(_near(pairs, nodes))
    wanted = stored(near.select(F.col("a").alias("row")).union(near.select("b")).distinct().join(nodes.select("row", "doc_id", "key"), "row"))
    ids = wanted.select("doc_id").distinct()
    few = wanted.count() <= BROADCAST_ROWS
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                found = shingle_hashes(data, offsets, words)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(map(_key, found), pa.binary()), pa.array([x.tobytes() for x in found], pa.binary())], names=["doc_id", "key", "shingles"])

    whole = texts.mapInArrow(sets, "doc_id long, key binary, shingles binary").join(F.broadcast(wanted) if few else wanted, ["doc_id", "key"]).select("row", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= 80 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = near.join(whole.select(F.col("row").alias("a"), F.col("shingles").alias("x")), "a").join(whole.select(F.col("row").alias("b"), F.col("shingles").alias("y")), "b")
    return both.mapInArrow(compare, "a long, b long").distinct()  # rows that repeat an id and text repeat its set


def near_duplicates(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Per document its set's size and its group: doc_id, n_shingles, component_id.

    Documents link when their sets of `words`-word shingles have a Jaccard similarity of 0.8 or more;
    a group is all that links reach, named by its smallest doc_id. Shorter texts are one shingle.
    Null texts and texts without words have no shingles and link with nothing. Repeated rows and
    repeated ids stay, each with its own text's group. No documents give no rows.
    """
    described = stored(_nodes(documents, frequent_shingles(documents, words), words))
    first = described.where("entries is not null").groupBy("key").agg(F.min("row").alias("node"))
    members = stored(described.select("row", "doc_id", "n", "key").join(first, "key", "left").select("row", "doc_id", "n", "node"))
    again = stored(described.where("entries is not null").select("row").join(members.where("row != node").select("row"), "row", "left_semi"))
    again = F.broadcast(again) if again.count() <= BROADCAST_ROWS else again
    nodes = described.where("entries is not null").join(again, "row", "left_anti")

    entry = Window.partitionBy("entry")
    ordered = entry.orderBy("n", "row")
    any_size = F.lit(2**40).alias("reach")  # sets that share a rare shingle may be similar whatever their other ones
    index = nodes.select(F.posexplode("entries").alias("place", "entry"), "n", "row", "rare", any_size, F.expr("n div 9 + 1").alias("close"))
    index = index.union(nodes.select(F.posexplode("common"), "n", "row", "rare", "reach", "close")).withColumn("close", F.col("place") < F.col("close")).drop("place")
    index = index.select("*", F.lag("row").over(ordered).alias("before"), F.min(F.struct("rare", "n", "row")).over(entry).getField("row").alias("least"), F.lead("row").over(ordered).alias("after"))
    index = stored(index.where("before is not null or after is not null"))
    met = index.select(F.explode(F.array("before", "least")).alias("o"), "row").where("o != row").select(F.least("o", "row").alias("a"), F.greatest("o", "row").alias("b")).distinct()
    met = stored(met)
    links = stored(_links(met, nodes, documents, words))
    grouped = index.select("entry", "n", "row", "reach", "close").join(linked_groups(links).withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    apart = grouped.select("*", (F.min("component").over(entry) != F.max("component").over(entry)).alias("apart")).where("apart").drop("apart")
    other = apart.select("entry", F.col("n").alias("m"), F.col("row").alias("other"), F.col("component").alias("theirs"), F.col("reach").alias("their_reach"), F.col("close").alias("theirs_close"))
    # The smaller set of a pair is met under its close entries, which spares most repeats of a pair; of equal sizes both are.
    rest = apart.join(other, "entry").where("component < theirs and 5 * n >= 4 * m and 5 * m >= 4 * n and m <= reach and n <= their_reach and (close or n > m) and (theirs_close or m > n)")
    rest = rest.select(F.least("row", "other").alias("a"), F.greatest("row", "other").alias("b")).distinct().join(met, ["a", "b"], "left_anti")
    groups = linked_groups(links.union(_links(stored(rest), nodes, documents, words)))

    placed = members.join(groups, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component"))
    placed = stored(placed)
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
