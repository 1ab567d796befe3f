"""Periodic runs: stretches of words that repeat the same words four times or more.

A run is as long as its repetition holds, and its period is the smallest one. Texts are exploded into
overlapping tiles for each group of period octaves (periods from 2^k to below 2^(k+1)): tiles of small
periods are short, those of large periods long. Tiles are solved on their own, and what they find of
one run is shuffled by document and period and stitched together.

Inside a tile, boundaries lie every 2^k words. A run with such a period repeats the 2 * 2^k words after
some boundary, so that boundary's Z-function (how far the words from there on equal those some words
later) names the run's period and, with its mirror image, the run's ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import stored
from paysift.llm.text import mix

#: Least repetitions and least words of a run.
REPEATS, LEAST_WORDS = 4, 6
#: Words that neighbouring tiles of the smallest periods share; a tile is four times as long.
OVERLAP = 8192
#: Octaves that share one size of tiles.
OCTAVES = 3
#: Bytes of text whose words are taken apart at a time, and words solved together.
PIECE_BYTES, BLOCK_WORDS = 1_000_000, 250_000
#: Runs up to this number are broadcast (24 bytes each); beyond it, Spark joins them by a shuffle.
BROADCAST_RUNS = 500_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded piece at a time."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def tile_places(words: int, overlap: int = OVERLAP) -> Iterator[tuple[int, int, int, int]]:
    """Tiles of a text with so many words: first word, end, first octave, end of octaves.

    Neighbours share more than four of their largest periods, so a tile that sees less than four
    periods of a run can be left out: the run is seen whole, or longer, by a neighbour.
    """
    octave = 0
    while REPEATS << octave <= words:
        if words <= 4 * overlap:
            yield 0, words, octave, 63
            return
        end = (overlap // (2 * REPEATS)).bit_length()
        for start in range(0, words - overlap, 3 * overlap):
            yield start, min(words, start + 4 * overlap), octave, end
        octave, overlap = end, overlap << OCTAVES


def solve(words: np.ndarray, first: int, end: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs with periods in these octaves, among words given as 64-bit codes."""
    n = len(words)
    powers = np.multiply.accumulate(np.full(n + 1, _BASE, np.uint64))
    inverse = np.multiply.accumulate(np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.view(np.uint64) * powers[:n], out=sums[1:])

    def span(start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (sums[start + size] - sums[start]) * inverse[start]

    def reach(a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words from a < b on (or before them) are equal."""
        size = np.zeros(len(a), np.int64)
        for bit in reversed(range(longest.bit_length())):
            step = size + (1 << bit)
            fits = np.flatnonzero(step <= (a if back else n - b))
            x, y, more = (a[fits] - step[fits], b[fits] - step[fits], 1 << bit) if back else (a[fits] + size[fits], b[fits] + size[fits], 1 << bit)
            same = fits[span(x, more) == span(y, more)]
            size[same] = step[same]
        return size

    found = []
    for octave in range(first, end):
        block = 1 << octave
        if REPEATS * block > longest:
            break
        ahead = (sums[2 * block :] - sums[: n + 1 - 2 * block]) * inverse[: n + 1 - 2 * block]
        repeats = ahead[block:] == np.repeat(ahead[::block], block)[: len(ahead) - block]
        repeats[block:] &= ~repeats[:-block].copy()  # a run's first boundary speaks for the others
        later = np.flatnonzero(repeats) + block
        boundary = (later // block - 1) * block
        period = later - boundary
        start, stop = boundary - reach(boundary, later, True), later + reach(boundary, later, False)
        kept = stop - start >= REPEATS * period
        start, stop, period = start[kept], stop[kept], period[kept]
        kept = ~_has_shorter(start, period, span)
        found.append((start[kept], stop[kept], period[kept]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _has_shorter(start: np.ndarray, period: np.ndarray, span: Callable) -> np.ndarray:
    """Whether a run also has a shorter period, which then is the period divided by one of its prime factors."""
    shorter, rest, factor = np.zeros(len(period), bool), period.copy(), 2

    def test(rows: np.ndarray, by: np.ndarray | int) -> None:
        part = period[rows] // by
        shorter[rows] |= span(start[rows], period[rows] - part) == span(start[rows] + part, period[rows] - part)

    while len(rest) and factor * factor <= rest.max():
        rows = np.flatnonzero(rest % factor == 0)
        if len(rows):
            test(rows, factor)
            while len(rows):
                rest[rows] //= factor
                rows = rows[rest[rows] % factor == 0]
        factor += 1
    rows = np.flatnonzero(rest > 1)
    test(rows, rest[rows])
    return shorter


def _tiles(texts: DataFrame, overlap: int) -> DataFrame:
    """Tiles of texts (key, text): key, first word, octaves, and the words as 64-bit codes."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, size = ["key", "start", "first", "end", "words"], [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                codes = [np.fromiter(map(hash, piece), np.int64, len(piece)) for piece in word_pieces(text.as_buffer().to_pybytes())]
                codes = np.concatenate(codes) if codes else np.zeros(0, np.int64)
                for start, stop, first, end in tile_places(len(codes), overlap):
                    rows.append((key, start, first, end, codes[start:stop].tobytes()))
                    size += stop - start
                    if size >= BLOCK_WORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    return texts.mapInArrow(explode, "key string, start long, first long, end long, words binary")


def _solved(tiles: DataFrame) -> DataFrame:
    """What tiles see of runs: key, period, start, end (word numbers in the text)."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "first", "end", "words")), strict=True):
                if block and (size >= BLOCK_WORDS or row[2:4] != block[0][2:4]):
                    yield block
                    block, size = [], 0
                block.append(row)
                size += len(row[4]) // 8
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            # A code of its own ends each tile, so that no run crosses into the next.
            marks = mix(np.arange(1, len(block) + 1, dtype=np.uint64)).view(np.int64)
            parts = [np.append(np.frombuffer(row[4], np.int64), mark) for row, mark in zip(block, marks, strict=True)]
            places = np.cumsum([0, *map(len, parts)])
            start, stop, period = solve(np.concatenate(parts), *block[0][2:4], max(map(len, parts)))
            tile = np.searchsorted(places, start, "right") - 1
            shift = np.array([row[1] for row in block], np.int64)[tile] - places[tile]
            keys = pa.array([block[t][0] for t in tile.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([keys, pa.array(period), pa.array(start + shift), pa.array(stop + shift)], names=["key", "period", "start", "end"])

    return tiles.mapInArrow(run, "key string, period long, start long, end long")


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with a key of their id and text; null without a text."""
    return documents.withColumn("key", F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "text")))


def periodic_runs(documents: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """All runs of the documents' words (parted by ASCII whitespace): key, start, period, length.

    `key` is that of `_keyed`. Rows that repeat an id and text give their runs once. Null, empty and
    short texts have no runs.
    """
    texts = _keyed(documents.select("doc_id", "text")).select("key", "text").dropna()
    # A word and its gap take two bytes, so texts below this size are one tile, which needs no dealing out.
    long = F.octet_length("text") > 8 * overlap
    dealt = _tiles(texts.where(long), overlap).repartition("key", "first", "start")
    seen = _solved(_tiles(texts.where(~long), overlap)).unionByName(_solved(dealt)).distinct()
    ordered = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # Two runs of one period share fewer words than it has; parts of one run share more.
    new = F.coalesce(before - F.col("start") < F.col("period"), F.lit(True)).cast("int")
    parts = seen.withColumn("new", new).withColumn("run", F.sum("new").over(ordered))
    runs = parts.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select("key", "start", "period", (F.col("end") - F.col("start")).alias("length")).where(F.col("length") >= LEAST_WORDS)


def without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by one space, without those that a run (start, period, length) repeats."""
    gone = np.array([(start + period, start + length) for start, period, length in runs], np.int64).reshape(-1, 2)
    begins, ends, first, kept = np.sort(gone[:, 0]), np.sort(gone[:, 1]), 0, []
    for words in word_pieces(text):
        if len(gone):
            places = np.arange(first, first + len(words))
            stays = np.searchsorted(begins, places, "right") == np.searchsorted(ends, places, "right")
            first += len(words)
            words = [words[k] for k in np.flatnonzero(stays).tolist()]
        if words:
            kept.append(b" ".join(words))
    return b" ".join(kept)


def collapse_runs(documents: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """Per document its runs and the text in which each run keeps only its first period.

    Returns doc_id, runs (array of start, period, length, sorted) and collapsed. Null texts count as
    empty. Repeated rows and ids stay, each with its own text's runs; other columns are ignored. No
    documents give no rows.
    """
    found = stored(periodic_runs(documents, overlap))
    runs = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    keyed = _keyed(documents.select("doc_id", "text"))
    joined = keyed.join(F.broadcast(runs) if found.count() <= BROADCAST_RUNS else runs, "key", "left")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                without_repeats(text.as_buffer().to_pybytes() if text.is_valid else b"", [tuple(run.values()) for run in runs or ()]).decode()
                for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    typed = joined.select("doc_id", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"), "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,period:long,length:long>>, collapsed string"
    return typed.mapInArrow(collapse, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest one, and digests of all runs and of the collapsed text.

    The strongest run has most repetitions (length / period); of equal ones the first, then the one
    with the shorter period. Without runs its columns are null. Otherwise as `collapse_runs`.
    """
    strongest = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("repeats"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    report = collapse_runs(documents).withColumn("best", strongest)
    return report.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
