"""Periodic runs against a search by every period. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from paysift.llm import periods


def runs_by_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    words = [draw.choice("ab" if seed % 2 else "abcdefghijklmnop") for _ in range(count)]
    for _ in range(3):
        start = draw.randrange(count)
        period = 1 + (count - start) // draw.randint(3, 9)
        for k in range(start, min(count, start + draw.randint(3, 7) * period)):
            words[k] = words[start + (k - start) % period]
    return words


@pytest.fixture(scope="module")
def texts():
    texts = [" ".join(repetitive(seed, 20 + 13 * seed)) for seed in range(30)]
    return [*texts, "x " * 700, "x\t\n" * 6, "x " * 5, None, "", " \n", "é 🙂 " * 9, texts[3], "a b", "one two three " * 200 + "end"]


@pytest.mark.parametrize("overlap", [8, 64, periods.OVERLAP])
def test_runs_and_collapsed_texts_equal_brute_force(spark, texts, overlap):
    rows = [(k if k != 5 else None, text, "clash", 1) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, key string, runs int")
    got = {}
    for row in periods.collapse_runs(documents, overlap).collect():
        got.setdefault(row.doc_id, []).append(([tuple(run) for run in row.runs], row.collapsed))
    assert len(got) == len(rows) and len(got[2]) == 2 and got[2][0] == got[2][1]
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = runs_by_force(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert got[doc_id][0] == (runs, " ".join(word for k, word in enumerate(words) if k not in gone)), doc_id


def test_report(spark):
    text = "a b " * 4 + "c " + "d " * 9
    got = periods.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    by_id = {row.doc_id: tuple(row)[1:] for row in got}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert by_id[1] == (2, 9, 9, 1, 9000, digest("0,8,2\n9,9,1\n"), digest("a b c d"))
    assert by_id[2] == (0, None, None, None, None, digest(""), digest(""))
    assert periods.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_are_the_same_in_pieces(monkeypatch):
    text = ("word, " * 50 + "a" * 80 + "\x0b b\x0c\x1f c").encode()
    monkeypatch.setattr(periods, "PIECE_BYTES", 7)
    assert [word for piece in periods.word_pieces(text) for word in piece] == text.split()
