"""Packing of tokenised documents into training sequences, by hierarchical best fit.

Documents become pieces of at most one sequence. Each partition packs its pieces by best fit, longest
first, and gives out the sequences that are nearly full. The others go on as items of their own to
fewer partitions, which pack them again, until one partition is left or more rounds would not bring
more of them together. Only lengths and ids of pieces travel, never their tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.common import stored
from paysift.llm.text import BLOCK_BYTES, text_blocks

CAPACITY = 2048
#: Items that one task packs at a time.
ITEMS = 100_000
#: Partitions whose open sequences meet in one.
FAN_IN = 8
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, offset long"


class Encoder:
    """Token ids of texts under the byte-level vocabulary of 50,257 ids, as little-endian unsigned 32-bit bytes.

    Words between single spaces are looked up in a table of bounded size, which gives the same ids as
    encoding the text at once: the split pattern never joins what a single space parts. Texts with
    other white space beside a space, or with the end-of-text string, are encoded whole.
    """

    WORDS = 120_000

    def __init__(self, folder: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        self.library = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
        self.library.no_truncation()
        self.library.no_padding()
        self.plain = _rank_encoding(f"{folder}/byte_bpe_50k.tiktoken")
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside a space")
        ids = np.array(self.plain.encode_ordinary(" " + word), "<u4").tobytes()
        if len(self.words) < self.WORDS and len(word) < 40 and "\n" not in word:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|endoftext|>" in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        if rest and first and not first[-1].isspace():
            known, new = self.words.get, self._word
            try:
                return np.array(self.plain.encode_ordinary(first), "<u4").tobytes() + b"".join([known(word) or new(word) for word in rest])
            except ValueError:
                pass
        return np.array(self.plain.encode_ordinary(text), "<u4").tobytes()


def _rank_encoding(path: str):
    import base64

    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


_encoders: dict[str, Encoder] = {}


def encoder(folder: str) -> Encoder:
    """The encoder of this Python process."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]


def pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Each document's tokens and the end id, cut into pieces: doc_id, piece, start, length, ids_crc32, offset 0.

    Only documents longer than `capacity` are cut; their first piece takes what is over. A null text
    counts as empty and is one piece of the end id. Repeated rows give repeated pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            for block, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                text, rows = data.tobytes(), []
                for doc_id, a, b in zip(block.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    ids = encode(text[a:b].decode()) + end
                    n = len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    rows += [(doc_id, k, x, y - x, zlib.crc32(ids[4 * x : 4 * y]), 0) for k, (x, y) in enumerate(zip(edges, edges[1:], strict=False))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE_NAMES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECE)


_PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]
_PIECE_TYPES = [pa.int32() if field.endswith(" int") else pa.int64() for field in PIECE.split(", ")]


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, in their order, each where the least room is left that holds it; their bins and offsets there."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room left
    some = 0  # a bit for each room that some bin has
    bins, places, count = [], [], 0
    for length in lengths:
        fits = some >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, chosen, count = capacity, count, count + 1
        bins.append(chosen)
        places.append(capacity - left)
        room[left - length].append(chosen)
        some |= 1 << (left - length)
    return np.array(bins, np.int64), np.array(places, np.int64)


def _pack(level: int, capacity: int, full: int):
    """A task's work: sequences from bins (length, members), each with a number that no other has, and whether it is done."""
    from pyspark import TaskContext

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, count = TaskContext.get().partitionId(), 0, [], 0

        def out() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            members = table.column("members").chunk(0) if table.column("members").num_chunks == 1 else pa.concat_arrays(table.column("members").chunks)
            lengths, sizes = table.column("length").to_numpy(), members.value_lengths().to_numpy(zero_copy_only=False)
            flat = members.flatten()
            lead = np.cumsum(sizes) - sizes
            ids, piece = (np.asarray(flat.field(name).fill_null(-1))[lead] for name in ("doc_id", "piece"))
            order = np.lexsort((piece, ids, -lengths))  # the same however rows arrived
            chosen, places = best_fit(lengths[order].tolist(), capacity)
            grouped = np.argsort(chosen, kind="stable")
            rows, target = order[grouped], chosen[grouped]
            taken = members.take(pa.array(rows)).flatten()
            shift = np.repeat(places[grouped], sizes[rows])
            fields = {name: taken.field(name) for name in _PIECE_NAMES}
            fields["offset"] = pa.array(np.asarray(fields["offset"]) + shift)
            total = np.bincount(target, lengths[rows]).astype(np.int64)
            edges = np.concatenate([[0], np.cumsum(np.bincount(target, sizes[rows]).astype(np.int64))]).astype(np.int32)
            packed = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(list(fields.values()), names=_PIECE_NAMES))
            names = (level << 56) + (part << 32) + number + np.arange(len(total))
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(total), packed, pa.array(total >= full)], names=["sequence_id", "length", "members", "done"])

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= ITEMS:
                yield (done := out())
                number, held, count = number + done.num_rows, [], 0
        if count:
            yield out()

    return pack


def pack(items: DataFrame, capacity: int = CAPACITY, slack: float = 0.01) -> DataFrame:
    """Give every piece a sequence and its place there: the columns of `pieces` with offset, and sequence_id.

    A sequence with at most the share `slack` of room is done at once. Places in a sequence have no
    gaps. Ties are broken by id, so a task that runs again packs alike. No pieces give no rows.
    """
    made = f"sequence_id long, length long, members array<struct<{', '.join(x.replace(' ', ':') for x in PIECE.split(', '))}>>, done boolean"
    full = int(capacity * (1 - slack))
    items = stored(items)
    bins = items.select("length", F.array(F.struct(*_PIECE_NAMES)).alias("members"))
    parts, level, finished = max(1, items.rdd.getNumPartitions()), 0, []
    while True:
        packed = stored(bins.mapInArrow(_pack(level, capacity, full), made))
        left = packed.where("not done").count()
        fewer = max(-(-left // ITEMS), parts // FAN_IN, 1)
        if parts == 1 or fewer >= parts or not left:
            finished.append(packed)
            break
        finished.append(packed.where("done"))
        bins, parts, level = packed.where("not done").select("length", "members").repartition(fewer), fewer, level + 1
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    return every.select("sequence_id", F.explode("members").alias("m")).select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens; the tokenizer files' folder defaults to TOKENIZER_DIR."""
    return pack(pieces(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"]))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and place."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
