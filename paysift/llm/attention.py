"""Language-model scores from a causal self-attention model over subwords.

Texts become lower-cased words, and words become subwords of the first merges of a public vocabulary,
each ending in a mark, so subwords give back the words. The model starts from how often subwords follow each
other in all training texts. Its weights add what it gathers by attending from each subword to those before it
within a window. They start from a bounded sample; then every task trains them on all its texts, and their mean is taken. A word that stands in the training texts
also has a chance by how often it does. Windows overlap: the first part
of each is context that the window before has scored, so each token is scored once. Next to it stands
a base score from word counts over all training texts.

A subword's number is two digits; the softmax first gives the high one, then the low one given the
high one. That makes a proper distribution over all subwords at the cost of two small ones.
"""

from __future__ import annotations

import copy
import json
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType

from paysift.llm.common import SAMPLE_CHARS, fold, stored, whole_texts
from paysift.llm.text import BLOCK_BYTES, LOWER, SPACE, SpanHash, text_blocks, word_spans
from paysift.llm.transducer import END, Merges, byte_letters

DIGITS = 48
SUBWORDS = DIGITS * DIGITS
#: Context before a window's scored tokens, tokens scored in a window, size of vectors.
CONTEXT, SCORED, WIDTH = 8, 24, 24
#: Windows that are scored together.
BATCH = 128
#: Words that are merged together; words of more than LONG bytes are merged alone.
MERGED, LONG = 4_096, 40
#: More than the places in a word that is merged with others.
PLACES = 64


class Subwords:
    """Words to subword numbers: bytes, bytes that end a word, the first merges, and last the end of a text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        names = [*letters, *(letter + END for letter in letters)]
        merges = []
        for pair in model["merges"][: SUBWORDS - 1 - len(names)]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            merges.append((left, right))
            names.append(left + right)
        self.merges = Merges({name: number for number, name in enumerate(names)}, merges)
        self.end = self.none = SUBWORDS - 1  # no merge takes the end, so it also fills up short words
        self.ranks = np.full(SUBWORDS * SUBWORDS, np.iinfo(np.int16).max, np.int16)
        pairs = np.array(list(self.merges.rank), np.int64).reshape(-1)
        self.ranks[pairs // self.merges.width * SUBWORDS + pairs % self.merges.width] = list(self.merges.rank.values())
        self.made = np.array(self.merges.made, np.int32)

    def _long(self, word: bytes) -> bytes:
        ids: list[int] = []
        for at in range(0, len(word), 512):  # a longer run is merged in parts, which keeps time in proportion
            part = list(word[at : at + 512])
            if at + 512 >= len(word):
                part[-1] += 256
            ids += self.merges.merge(part)
        return np.array(ids, np.uint16).tobytes()

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge words: in each step every word merges its pair of lowest rank, the leftmost first.

        A column of `ids` is a word, filled up with `none`. As each step makes all of them one subword shorter, the columns
        shrink with it.
        """
        done, column = np.full_like(ids, self.none), np.arange(ids.shape[1])
        ranks = self.ranks[ids[:-1] * SUBWORDS + ids[1:]].astype(np.int32) * PLACES
        while len(column):
            place = np.arange(len(ranks), dtype=np.int32)[:, None]
            low = (ranks + place).min(0, initial=len(self.made) * PLACES)
            live = low < len(self.made) * PLACES
            if not live.all():
                done[: len(ids), column[~live]] = ids[:, ~live]
                column, ids, ranks, low = column[live], ids[:, live], ranks[:, live], low[live]
                if not len(column):
                    break
            rank, at = low // PLACES, low % PLACES
            new, each = self.made[rank], np.arange(len(at))
            after = place > at
            ids, ranks = np.where(after, ids[1:], ids[:-1]), np.where(after[:-1], ranks[1:], ranks[:-1])
            ids[at, each] = new
            for left in (at - 1, at):
                inside = np.flatnonzero((left >= 0) & (left < len(ranks)))
                left = left[inside]
                ranks[left, inside] = self.ranks[ids[left, inside] * SUBWORDS + ids[left + 1, inside]].astype(np.int32) * PLACES
        return done

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of lower-cased words, which are spans of `data`, one after another, and each word's number of them."""
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        order, long = np.split(order, [np.searchsorted(sizes[order], LONG, "right")])
        count, merged = np.zeros(len(sizes), np.int64), []
        for at in range(0, len(order), MERGED):
            words = order[at : at + MERGED]
            place = np.arange(sizes[words[-1]] + 1)[:, None]
            ids = np.where(place < sizes[words], data[np.minimum(starts[words] + place, len(data) - 1)], np.int32(self.none))
            ids[sizes[words] - 1, np.arange(len(words))] += 256
            ids = self._merge(ids).T
            real = ids != self.none
            count[words] = real.sum(1)
            merged.append((words, ids[real]))
        for word in long.tolist():
            ids = np.frombuffer(self._long(data[starts[word] : ends[word]].tobytes()), np.uint16)
            count[word] = len(ids)
            merged.append((np.array([word]), ids))
        found, first = np.zeros(count.sum(), np.int64), np.cumsum(count) - count
        for words, ids in merged:
            n = count[words]
            found[np.repeat(first[words] - np.cumsum(n) + n, n) + np.arange(len(ids))] = ids
        return found, count


class Spelled:
    """The words of a block of texts, each text's end counted as one, with their subwords.

    `items` are all words in order, as places among the distinct ones; `first` is each text's first item (one more
    at the end). Distinct words have a hash in `word`, a number of occurrences in `n`, and their subwords in `ids`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, subwords: Subwords) -> None:
        lower = LOWER[data]
        starts, ends, first = word_spans(data, offsets, SPACE)
        word, at, place, n = np.unique(SpanHash(lower).of(starts, ends).view(np.int64), return_index=True, return_inverse=True, return_counts=True)
        count = len(offsets) - 1
        ids, size = subwords.of_words(lower, starts[at], ends[at])
        self.first = first + np.arange(count + 1)
        self.items = np.full(len(place) + count, len(word))
        self.items[np.arange(len(place)) + np.repeat(np.arange(count), np.diff(first))] = place
        self.word, self.n = np.append(word, END_OF_TEXT), np.append(n, count)
        self.ids, self.size = np.append(ids, subwords.end), np.append(size, 1)
        self.start = np.cumsum(self.size) - self.size

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of all texts in order, and each item's first one (one more at the end)."""
        size = self.size[self.items]
        edges = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(self.start[self.items] - edges[:-1], size) + np.arange(edges[-1])], edges

    def texts(self) -> list[np.ndarray]:
        tokens, edges = self.tokens()
        return np.split(tokens, edges[self.first[1:-1]])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of subwords that follow each other (before * SUBWORDS + token), and how often: within distinct words, then between words."""
        inner = np.ones(len(self.ids), bool)
        inner[self.start] = False
        inner = np.flatnonzero(inner)
        before = np.roll(self.ids[(self.start + self.size - 1)[self.items]], 1)
        before[self.first[:-1]] = SUBWORDS
        between = before * SUBWORDS + self.ids[self.start[self.items]]
        return np.concatenate([self.ids[inner - 1] * SUBWORDS + self.ids[inner], between]), np.concatenate([np.repeat(self.n, self.size - 1), np.ones(len(between), np.int64)])


class Attention:
    """One causal self-attention layer between subword vectors and a two-digit softmax."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        length = CONTEXT + SCORED
        self.p = {
            "token": weights(SUBWORDS + 1, WIDTH, scale=0.3),  # the last one stands before a text
            "query": weights(WIDTH, WIDTH, scale=0.2), "key": weights(WIDTH, WIDTH, scale=0.2), "value": weights(WIDTH, WIDTH, scale=0.2),
            "distance": np.zeros(length, np.float32) - 0.1 * np.arange(length, dtype=np.float32),
            "last": weights(WIDTH, WIDTH, scale=0.2),
            "high": weights(WIDTH, DIGITS, scale=0.1), "low": weights(WIDTH, DIGITS, scale=0.1),
        }
        self.high_after = np.zeros((SUBWORDS + 1, DIGITS), np.float32)
        self.low_after = np.zeros(((SUBWORDS + 1) * DIGITS, DIGITS), np.float32)
        gap = np.arange(length)[:, None] - np.arange(length)
        self.gap, self.later = np.maximum(gap, 0), gap < 0

    def forward(self, seen: np.ndarray, first: int) -> dict[str, np.ndarray]:
        """Hidden states after each token of `seen` from place `first` on."""
        p, n = self.p, seen.shape[1]
        x = p["token"][seen]
        q, k, v = x[:, first:] @ (p["query"] * np.float32(WIDTH**-0.5)), x @ p["key"], x @ p["value"]
        a = q @ k.transpose(0, 2, 1)
        a += np.where(self.later[first:n, :n], np.float32(-1e9), p["distance"][self.gap[first:n, :n]])
        np.minimum(a, 60, out=a)
        np.exp(a, out=a)
        total = (a.reshape(-1, n) @ np.ones(n, np.float32)).reshape(*a.shape[:2], 1) + np.float32(1e-30)
        h = np.tanh(a @ v / total + x[:, first:] @ p["last"])
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "total": total, "h": h}

    def count(self, pairs: np.ndarray, weight: float = 4.0) -> None:
        """Start both digits' logits from how often tokens follow each other (`pairs`, see `corpus_counts`), mixed with how often they occur."""
        pairs = pairs.reshape(SUBWORDS + 1, SUBWORDS)
        alone = pairs.sum(0, dtype=np.float64) + 0.05
        low_after = self.low_after.reshape(SUBWORDS + 1, DIGITS, DIGITS)
        for at in range(0, SUBWORDS + 1, DIGITS):  # a part at a time takes little memory
            part = (pairs[at : at + DIGITS] + weight * alone / alone.sum()).reshape(-1, DIGITS, DIGITS)
            high = part.sum(2)
            self.high_after[at : at + DIGITS] = np.log(high / high.sum(1, keepdims=True))
            low_after[at : at + DIGITS] = np.log(part / high[:, :, None])

    def output(self, h: np.ndarray, before: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Natural log probability of each target after each state and token; and of both digits, the unscaled chances and their sums."""
        high, low = np.divmod(target, DIGITS)
        total, chances, sums = np.zeros(len(target), np.float32), [], []
        for digit, logits in ((high, h @ self.p["high"] + self.high_after[before]), (low, h @ self.p["low"] + self.low_after[before * DIGITS + high])):
            np.clip(logits, -60, 60, out=logits)
            total += logits[np.arange(len(digit)), digit]
            chances.append(np.exp(logits, out=logits))
            sums.append(logits @ np.ones(DIGITS, np.float32))
            total -= np.log(sums[-1])
        return total, chances, sums

    def train(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 3, rate: float = 0.03, batch: int = 64, seed: int = 3, past: dict | None = None) -> None:
        """Adam on windows of tokens and the tokens after each; negative targets are padding.

        `past`, at first empty, keeps Adam's averages from call to call; the rate then stays as it is.
        """
        draw, p, state = np.random.default_rng(seed), self.p, {} if past is None else past
        moment, square = (state.setdefault(name, {k: np.zeros_like(v) for k, v in p.items()}) for name in ("moment", "square"))
        step, steps = state.get("step", 0), epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for rows in np.split(order, range(batch, len(order), batch)):
                seen, target = windows[rows], targets[rows]
                f, real = self.forward(seen, 0), target >= 0
                h, goal = f["h"][real], target[real]
                _, (high, low), sums = self.output(h, seen[real], goal)
                digits = np.divmod(goal, DIGITS)
                for chance, digit, whole in zip((high, low), digits, sums, strict=True):
                    chance /= whole[:, None]
                    chance[np.arange(len(digit)), digit] -= 1
                    chance /= len(goal)
                g = {k: np.zeros_like(v) for k, v in p.items()}
                g["high"], g["low"] = h.T @ high, h.T @ low
                dh = np.zeros_like(f["h"])
                dh[real] = (high @ p["high"].T + low @ p["low"].T) * (1 - h**2)
                flat = f["x"].reshape(-1, WIDTH)
                dx = dh @ p["last"].T
                f["a"] /= f["total"]
                g["last"] = flat.T @ dh.reshape(-1, WIDTH)
                da = dh @ f["v"].transpose(0, 2, 1)
                ds = f["a"] * (da - (da * f["a"]).sum(2, keepdims=True))
                n = seen.shape[1]
                g["distance"] = np.bincount(self.gap[:n, :n].ravel(), ds.sum(0).ravel(), CONTEXT + SCORED).astype(np.float32)
                for name, d in (("query", ds @ f["k"] * np.float32(WIDTH**-0.5)), ("key", ds.transpose(0, 2, 1) @ f["q"]), ("value", f["a"].transpose(0, 2, 1) @ dh)):
                    g[name] = flat.T @ d.reshape(-1, WIDTH)
                    dx += d @ p[name].T
                order_seen = np.argsort(seen, axis=None, kind="stable")
                tokens, first = np.unique(seen.ravel()[order_seen], return_index=True)
                g["token"][tokens] = np.add.reduceat(dx.reshape(-1, WIDTH)[order_seen], first)
                step += 1
                now = rate if past is not None else rate * (1 - step / (steps + 1))
                for name, gradient in g.items():
                    moment[name] = 0.9 * moment[name] + 0.1 * gradient
                    square[name] = 0.99 * square[name] + 0.01 * gradient**2
                    p[name] -= now * (moment[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        state["step"] = step

    def logs(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log probability of every token, text by text."""
        seen, target, _ = windows_of(texts)
        found = [np.zeros(0, np.float32)]
        for at in range(0, len(seen), BATCH):
            part = slice(at, at + BATCH)
            real = target[part] >= 0
            found.append(self.output(self.forward(seen[part], CONTEXT)["h"][real], seen[part, CONTEXT:][real], target[part][real])[0])
        return np.concatenate(found)


def windows_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows: tokens seen (context, then one before each scored one), scored tokens, and their text.

    SUBWORDS stands before every text, as often as the context is long. Scored places past a text's end are -1.
    """
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // SCORED)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * SCORED
    room = CONTEXT + 1
    starts = np.cumsum(sizes + room) - sizes
    line = np.full(int((sizes + room).sum()) + SCORED, SUBWORDS, np.int64)
    line[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.concatenate(texts)
    at = (starts[owner] + within)[:, None]
    target = line[at + np.arange(SCORED)]
    target[within[:, None] + np.arange(SCORED) >= sizes[owner][:, None]] = -1
    return line[at + np.arange(-CONTEXT - 1, SCORED - 1)], target, owner


def lines_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows side by side for training, with every token once: tokens before, and the tokens after each; -1 past a text's end."""
    length = CONTEXT + SCORED
    sizes = np.array([len(t) for t in texts])
    room = -(-sizes // length) * length
    first = np.cumsum(room) - room
    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    target, seen = np.full(room.sum(), -1, np.int64), np.full(room.sum() + 1, SUBWORDS, np.int64)
    target[at] = seen[at + 1] = np.concatenate(texts)
    seen[first] = SUBWORDS
    return seen[:-1].reshape(-1, length), target.reshape(-1, length)


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def fit(texts: list[str], path: str, max_windows: int = 30_000, pairs: np.ndarray | None = None) -> Attention:
    """Train on overlapping windows of texts, at most `max_windows`, drawn evenly.

    `pairs` are the pair counts of all texts, where `texts` are only some of them.
    """
    pieces, model, windows, own = subwords(path), Attention(), [], None if pairs is not None else np.zeros((SUBWORDS + 1) * SUBWORDS)
    for _, data, offsets in text_blocks(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})):
        spelled = Spelled(data, offsets, pieces)
        windows.append([part.astype(np.int16) for part in windows_of(spelled.texts())[:2]])
        if pairs is None:
            own += np.bincount(*spelled.pairs(), len(own))
    if windows or pairs is not None:
        model.count(own if pairs is None else pairs)
    if windows:
        seen, target = map(np.concatenate, zip(*windows, strict=True))
        chosen = np.random.default_rng(1).permutation(len(seen))[:max_windows]
        seen, target = seen[chosen].astype(np.int64), target[chosen].astype(np.int64)
        full = np.concatenate([seen[:, 1 : CONTEXT + 1], target], 1)  # context tokens are learned from too
        full[full == SUBWORDS] = -1
        model.train(seen, full)
    return model


_subwords: dict[str, Subwords] = {}


def subwords(path: str) -> Subwords:
    """The subwords of this Python process."""
    if path not in _subwords:
        _subwords[path] = Subwords(path)
    return _subwords[path]


#: Words whose counts every task holds: the most frequent ones. All others are counted by a join.
HELD = 200_000
#: Distinct words and pairs of blocks that a task holds before it adds them up.
COUNTED = 2_000_000
#: The end of a text, as a word.
END_OF_TEXT = 1
#: The part of a word's chance that comes from how often it stands in the training texts; the rest comes from the model.
KNOWN = 0.25


def corpus_counts(documents: DataFrame, path: str) -> DataFrame:
    """How often words stand in all whole texts, and pairs of subwords follow each other: pair (which of both), key, n.

    A word's key is its hash; each text's end counts as a word. A pair's is before * SUBWORDS + token, with SUBWORDS
    before every text. The rows are stored; texts are read once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, total, held, size = subwords(path), np.zeros((SUBWORDS + 1) * SUBWORDS, np.int64), [], 0

        def out(pair: bool, key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(key), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_pydict({"pair": np.full(len(key[part]), pair), "key": key[part], "n": n[part]})

        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                spelled = Spelled(data, offsets, pieces)
                np.add.at(total, *spelled.pairs())
                held.append((spelled.word, spelled.n))
                size += len(spelled.word)
                if size >= COUNTED:
                    yield from out(False, *added(*map(np.concatenate, zip(*held, strict=True))))
                    held, size = [], 0
        if held:
            yield from out(False, *added(*map(np.concatenate, zip(*held, strict=True))))
        pair = np.flatnonzero(total)
        yield from out(True, pair, total[pair])

    return stored(documents.select("text").mapInArrow(count, "pair boolean, key long, n long").groupBy("pair", "key").agg(F.sum("n").alias("n")))


def pair_table(counts: DataFrame) -> np.ndarray:
    """The pair counts among `corpus_counts`. Their number has a fixed bound."""
    found = counts.where("pair").select(F.col("key").cast("int").alias("key"), F.col("n").cast("float").alias("n")).toArrow()
    pairs = np.zeros((SUBWORDS + 1) * SUBWORDS, np.float32)
    pairs[found.column("key").to_numpy()] = found.column("n").to_numpy()
    return pairs


def frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words of `counts` (word, n), at most HELD. Words of about the same frequency are all in or all out."""
    size = F.round(10 * F.log2("n"))
    held, least = 0, math.inf
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # ten rows for each doubling of n
        held += row["count"]
        if held > HELD:
            break
        least = row["size"]
    return counts.where(size >= least)


def score(documents: DataFrame, counts: DataFrame, model: Attention, path: str, known: float = KNOWN) -> DataFrame:
    """Score whole texts: the columns of `documents` but text, and n_tokens, n_known, train_tokens, base_score, score.

    `counts` are the `corpus_counts` of the training texts. The base is the sum over words and the end of
    log10((c + 1) / (N + V + 1)) with c the word's count, N all counts and V the number of words. In the score a
    word's chance is `known` times c / N, and for the rest the product of its subwords' chances under the model. So
    what it knows grows with the training texts. Null texts count as empty: only their end is scored. Repeated rows
    are scored alike; no documents give no rows. Columns of the new names are replaced.
    """
    counts = counts.where("not pair").select(F.col("key").alias("word"), "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent(counts).toArrow()
    order = np.argsort(top.column("word").to_numpy())
    held = documents.sparkSession.sparkContext.broadcast((top.column("word").to_numpy()[order], top.column("n").to_numpy()[order], model))
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    source = documents.drop(*new)
    others = [c for c in source.columns if c != "text"]
    kept = F.struct(*others).alias("kept")
    share, rest_share = math.log(known / max(1, total)), math.log(1 - known)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, (word, n, net), pieces = TaskContext.get().partitionId() << 40, held.value, subwords(path)
        for batch in batches:
            for block, data, offsets in text_blocks(batch, limit=BLOCK_BYTES // 4):
                spelled, rows = Spelled(data, offsets, pieces), block.num_rows
                place = np.minimum(np.searchsorted(word, spelled.word), max(0, len(word) - 1))
                times = np.where(word[place] == spelled.word, n[place], 0) if len(word) else np.zeros(len(spelled.word), np.int64)
                times, owner = times[spelled.items], np.repeat(np.arange(rows), np.diff(spelled.first))
                found = times > 0
                chance = np.add.reduceat(net.logs(spelled.texts()).astype(np.float64), spelled.tokens()[1][:-1]) + rest_share
                mixed = np.where(found, np.logaddexp(chance, share + np.log(np.maximum(times, 1))), chance)
                edges = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block.column("kept"), pa.array(np.arange(number, number + rows)), pa.array(np.diff(spelled.first)),
                    pa.array(np.bincount(owner[found], minlength=rows)), pa.array(np.bincount(owner, np.log10(times + 1.0), rows)),
                    pa.ListArray.from_arrays(edges, pa.array(spelled.word[spelled.items[~found]])), pa.ListArray.from_arrays(edges, pa.array(chance[~found].astype(np.float32))),
                    pa.array(np.bincount(owner, mixed, rows)),
                ], names=["kept", "row", "n_tokens", "held", "logs", "rest", "chances", "mixed"])
                number += rows

    shape = source.select(kept).schema.add("row", "long").add("n_tokens", "long").add("held", "long").add("logs", "double")
    shape = shape.add("rest", ArrayType(LongType())).add("chances", ArrayType(FloatType())).add("mixed", "double")
    scored = stored(source.select(kept, "text").mapInArrow(judge, shape))
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "chances")).alias("each")).select("row", F.col("each.rest").alias("word"), F.col("each.chances").alias("chance")).join(counts, "word")
    gain = F.log(F.col("n")) + share - F.col("chance")  # log(a + b) = log(a) + log(1 + b / a), written so that nothing overflows
    gain = F.greatest(gain, F.lit(0.0)) + F.log1p(F.exp(-F.abs(gain)))
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.sum(gain).alias("gain"))
    every = scored.drop("rest", "chances").join(rare, "row", "left").fillna(0, ["more", "more_logs", "gain"])
    return every.select(
        *(F.col("kept").getField(c).alias(c) for c in others),
        "n_tokens", (F.col("held") + F.col("more")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        ((F.col("mixed") + F.col("gain")) / math.log(10)).alias("score"),
    )


#: Weights are added up as whole numbers of this size, so that the order of tasks changes nothing.
GRAIN = 2.0**-24


def trained_on_all(documents: DataFrame, model: Attention, path: str, rate: float = 0.004) -> Attention:
    """Train the model's weights on every subword of all whole texts.

    Each task trains a copy on its texts, a block at a time. The new weights are the copies' mean, each counting by
    its windows. Null texts count as empty; without documents the model stays as it is.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    names = sorted(model.p)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, pieces, past, count = copy.deepcopy(held.value), subwords(path), {}, 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                seen, target = lines_of(Spelled(data, offsets, pieces).texts())
                net.train(seen, target, epochs=1, rate=rate, past=past)
                count += len(seen)
        if count:
            weights = np.rint(np.concatenate([net.p[name].ravel() for name in names]).astype(np.float64) / GRAIN).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(weights)), "weight": weights * count, "n": np.full(len(weights), count)})

    sums = documents.select("text").mapInArrow(learn, "place long, weight long, n long").groupBy("place").agg(
        F.sum(F.col("weight").cast("decimal(38,0)")).alias("weight"), F.sum("n").alias("n")
    )
    means = sums.select("place", (F.col("weight").cast("double") / F.col("n") * GRAIN).alias("mean")).toArrow()  # one row for each weight of the model
    if means.num_rows:
        new = np.zeros(means.num_rows, np.float32)
        new[means.column("place").to_numpy()] = means.column("mean").to_numpy()
        ends = np.cumsum([model.p[name].size for name in names])
        model.p = {name: part.reshape(model.p[name].shape) for name, part in zip(names, np.split(new, ends[:-1]), strict=True)}
    return model


def fit_documents(documents: DataFrame, counts: DataFrame, path: str, max_rows: int = 3_000, max_chars: int = SAMPLE_CHARS) -> Attention:
    """Start from the subword pairs of all whole texts (`corpus_counts`), and train weights on all of them.

    So that the tasks' weights can be averaged, they start from the same ones. These come from a sample of at most about
    `max_rows` whole texts, drawn by a hash of the id, with `max_chars` characters together.
    """
    share = max_rows / max(1, documents.count())
    drawn = documents.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(1e6 * min(1, share)))
    texts = [row["_text"] for row in whole_texts(drawn.select("doc_id", F.col("text").alias("_text")).dropna(), max_chars)]
    return trained_on_all(documents, fit(sorted(texts), path, pairs=pair_table(counts)), path)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under the model and under word counts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    training = documents.where(~held_out)
    counts = corpus_counts(training, path)
    scored = score(documents, counts, fit_documents(training, counts, path), path)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
