"""BPE encoding as a streaming transducer with bounded lookahead, and decoding as a state machine.

A merge list fixes how far to the right of a token the text can still change it. `Merges` computes
that bound from the list. The encoder reads a word's bytes into a short buffer, merges there, and
emits each token once the bound's worth of text lies behind it; so a word of any length takes constant
memory. Encoding what is left anew gives the same tokens, as no merge crosses a token's end.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paysift.llm.text import text_blocks

END = "</w>"
#: Contractions, runs of letters, single digits and runs of other signs are words of the vocabulary.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Words kept with their ids in a process, at most, and the longest of these.
WORDS, LONGEST = 120_000, 40
NONE = 1 << 30


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """A merge list: pairs of ids by rank, and how many symbols after a token can still change it."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        self.width = max(vocabulary.values()) + 1
        self.rank: dict[int, int] = {}
        self.made: list[int] = []
        size = dict.fromkeys(vocabulary.values(), 1)
        waits = dict.fromkeys(vocabulary.values(), 0)  # what must be known after a token to know that it forms
        takes = dict.fromkeys(vocabulary.values(), 0)  # and to know that no earlier merge takes it to the right
        for rank, (left, right) in enumerate(merges):
            a, b, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            waits[token] = max(waits[token], waits[b], takes[b], max(waits[a], takes[a]) - size[b])
            size[token] = size[a] + size[b]
            takes[a] = max(takes[a], size[b] + max(waits[b], takes[b]))
            self.rank[a * self.width + b] = rank
            self.made.append(token)
        self.lookahead = max([1, *waits.values(), *takes.values()])

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        get, width = self.rank.get, self.width
        ranks = [get(a * width + b, NONE) for a, b in zip(ids, ids[1:], strict=False)]
        while ranks and (low := min(ranks)) != NONE:
            i = ranks.index(low)
            ids[i : i + 2] = [self.made[low]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] * width + ids[i], NONE)
            if i < len(ranks):
                ranks[i] = get(ids[i] * width + ids[i + 1], NONE)
        return ids


class Transducer:
    """Encodes and decodes texts as the tokenizers library does with a lower-casing vocabulary file with word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        self.merges = Merges(vocabulary, [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]])
        letters = byte_letters()
        self.inner = [vocabulary[letter] for letter in letters]
        self.last = [vocabulary[letter + END] for letter in letters]
        self.size = [0] * self.merges.width
        self.longest = max(map(len, vocabulary))
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.texts = [""] * (1 + max(self.merges.width - 1, *self.special.values()))
        for token, number in vocabulary.items():
            self.texts[number] = token
            self.size[number] = len(token.removesuffix(END))
        for token, number in self.special.items():
            self.texts[number] = token
        byte = {letter: bytes([b]) for b, letter in enumerate(letters)}
        self.bytes = [b"".join(byte.get(letter, letter.encode()) for letter in text.removesuffix(END)) + b" " * text.endswith(END) for text in self.texts]
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word = regex.compile(WORD)
        self.words: dict[str, bytes] = {"": b""}

    def stream(self, word: bytes, buffer: int = 256) -> Iterator[int]:
        """The ids of one word; no more than `buffer` and the lookahead are held at a time."""
        held, at, room = [], 0, max(buffer, self.longest) + self.merges.lookahead
        while at < len(word):
            taken = word[at : at + room - len(held)]
            at += len(taken)
            held += [self.inner[b] for b in taken]
            if at == len(word):
                held[-1] = self.last[word[-1]]
                yield from self.merges.merge(held)
                return
            done, stable = 0, len(held) - self.merges.lookahead
            for token in self.merges.merge(held.copy()):
                if done + self.size[token] > stable:
                    break
                yield token
                done += self.size[token]
            del held[:done]

    def _chunk(self, chunk: str) -> bytes:
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids = b"".join([ids if (ids := self.words.get(word)) is not None else self._word(word) for word in self.word.findall(text)])
        return self._kept(chunk, ids)

    def _word(self, word: str) -> bytes:
        return self._kept(word, np.array(list(self.stream(word.encode())), "<u4").tobytes())

    def _kept(self, text: str, ids: bytes) -> bytes:
        if len(self.words) < WORDS and len(text) <= LONGEST:
            self.words[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if "<|" in text and len(parts := self.parts.split(text)) > 1:
            return b"".join(np.array([self.special[x]], "<u4").tobytes() if x in self.special else self.encode(x) for x in parts)
        known, new = self.words.get, self._chunk
        return b"".join([ids if (ids := known(chunk)) is not None else new(chunk) for chunk in text.split(" ")])

    def read(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """The text of ids that come in pieces, with a space after each word."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield state.decode(b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield state.decode(b"", True)

    def decode(self, ids: bytes, piece: int = 65_536) -> Iterator[str]:
        """The text of ids, in pieces: each token's bytes as printable characters, a space between tokens."""
        between = ""
        for at in range(0, len(ids), 4 * piece):
            yield between + " ".join(map(self.texts.__getitem__, np.frombuffer(ids[at : at + 4 * piece], "<u4").tolist()))
            between = " "


_transducers: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """The transducer of this Python process."""
    if path not in _transducers:
        _transducers[path] = Transducer(path)
    return _transducers[path]


def encoded(documents: DataFrame, path: str, keep_ids: bool = True) -> DataFrame:
    """Add to documents n_tokens, ids (binary, if `keep_ids`), ids_sha256 and decoded_sha256 of their whole texts.

    Columns of these names are replaced, others stay. Null texts count as empty: no ids.
    """
    kind = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    source = documents.drop(*kind, "ids")
    schema = StructType([*source.schema, *(StructField(name, t) for name, t in kind.items())])
    if keep_ids:
        schema = schema.add("ids", "binary")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for block, data, offsets in text_blocks(batch):
                text, held, rows = data.tobytes(), [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    ids, digest = machine.encode(text[a:b].decode()), hashlib.sha256()
                    for piece in machine.decode(ids):
                        digest.update(piece.encode())
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), digest.hexdigest()))
                    held.append(ids if keep_ids else None)
                columns = [*block.columns, *map(pa.array, zip(*rows, strict=True)), *([pa.array(held, pa.binary())] if keep_ids else [])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(work, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.col("text"))
    return encoded(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False).drop("text")
