"""Corpus operators on small rows built here, among them odd ones. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysift.llm import attention, fingerprints, jaccard, language, neighbours, packing, quality, toxicity, transducer, urls
from paysift.llm.common import linked_groups
from paysift.llm.text import shingle_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, score string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def words(seed: int, count: int, syllables: str = "an the re in ed or st al") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(syllables.split(), k=draw.randint(1, 3))) for _ in range(count)]


def texts() -> list[tuple[int, str | None]]:
    base = words(1, 120)
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (3, 60, 119)]
    passage = " ".join(words(2, 60))
    shared = [f"{passage} {' '.join(words(50 + k, 70))}" for k in range(12)]
    rows = [" ".join(base), *near, " ".join(base).upper(), *shared, None, "", " \n ", "one two", "ONE  two", "é ñ 日本語 🙂", " ".join(words(3, 5000))]
    return [(7 * k + 3, text) for k, text in enumerate(rows)] + [(3, rows[0]), (10, "another text under a repeated id")]


def documents(spark, rows=None):
    return spark.createDataFrame([(i, t, None, "kept") for i, t in (texts() if rows is None else rows)], DOCUMENTS)


def grouped_by_force(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    sets = []
    for _, text in rows:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[k : k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


def test_near_duplicates_equal_brute_force(spark):
    assert sorted(map(tuple, jaccard.near_duplicates(documents(spark)).collect())) == grouped_by_force(texts())
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0


def can_meet(x: np.ndarray, y: np.ndarray, frequent: np.ndarray) -> bool:
    """Whether the index brings two sets together."""
    (rare_x, common_x, _, reach_x), (rare_y, common_y, _, reach_y) = (jaccard.index_entries(s, frequent) for s in (x, y))
    near = len(y) <= reach_x and len(x) <= reach_y and len(np.intersect1d(common_x, common_y))
    return bool(len(np.intersect1d(rare_x, rare_y)) or near)


def test_short_edited_copies_are_not_compared_with_each_other():
    base = words(5, 34)
    texts = [" ".join([*base[: k % 34], f"new{k}", *base[k % 34 + 1 :]]) for k in range(2000)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    sets = shingle_hashes(data, offsets, 5)
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    frequent = shingles[counts >= jaccard.MANY]
    held = {}
    for row, found in enumerate(sets):
        rare, common, _, reach = jaccard.index_entries(found, frequent)
        for entry in [*rare.tolist(), *common.tolist()]:
            held.setdefault(entry, []).append((row, len(found), reach))
    pairs = {(a, b) for rows in held.values() for a, n, far in rows for b, m, wide in rows if a < b and m <= far and n <= wide}
    similar = sum(len(np.intersect1d(sets[a], sets[b])) * 1.8 >= 0.8 * (len(sets[a]) + len(sets[b])) for a, b in pairs)
    assert len(pairs) < 0.04 * len(sets) ** 2 / 2 and similar > len(pairs) / 4


def test_similar_sets_share_an_index_entry_whatever_is_frequent():
    draw = np.random.default_rng(1)
    for size in (1, 4, 9, 31, 33, 40, 130, 700):
        for share in (0, 0.5, 0.95, 1):
            for _ in range(20):
                both = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
                room = len(both) // 4  # with all of it on one side the similarity is just 0.8
                left = int(draw.integers(0, room + 1))
                x, y = (np.unique(np.concatenate([both, draw.integers(0, 2**63, n, dtype=np.uint64)])) for n in (left, room - left))
                every = np.union1d(x, y)
                frequent = np.sort(draw.choice(every, int(share * len(every)), replace=False))
                assert can_meet(x, y, frequent)


def close_pair(x: np.ndarray, y: np.ndarray, frequent: np.ndarray) -> int:
    """Under how many entries the join compares two sets: the smaller one's close entries, of equal sizes those of both."""
    shared = 0
    (rare_x, common_x, _, reach_x), (rare_y, common_y, _, reach_y) = (jaccard.index_entries(s, frequent) for s in (x, y))
    if len(x) <= len(y):
        rare_x, common_x = rare_x[: len(x) // 9 + 1], np.intersect1d(common_x, jaccard.close_entries(x, frequent))
    if len(y) <= len(x):
        rare_y, common_y = rare_y[: len(y) // 9 + 1], np.intersect1d(common_y, jaccard.close_entries(y, frequent))
    if len(y) <= reach_x and len(x) <= reach_y:
        shared = len(np.intersect1d(common_x, common_y))
    return shared + len(np.intersect1d(rare_x, rare_y))


def test_similar_sets_share_a_close_entry_whatever_is_frequent():
    draw = np.random.default_rng(2)
    for size in (1, 4, 9, 31, 33, 40, 130, 700):
        for share in (0, 0.5, 0.95, 1):
            for _ in range(30):
                both = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
                room = len(both) // 4
                left, right = draw.choice([(room // 2, room // 2), (0, room), (room // 3, room - room // 3)])  # equal sizes among them
                x, y = (np.unique(np.concatenate([both, draw.integers(0, 2**63, n, dtype=np.uint64)])) for n in (left, right))
                every = np.union1d(x, y)
                frequent = np.sort(draw.choice(every, int(share * len(every)), replace=False))
                assert close_pair(x, y, frequent) and close_pair(y, x, frequent)


def test_much_edited_copies_are_compared_under_few_entries():
    draw = np.random.default_rng(3)
    text = np.unique(draw.integers(0, 2**63, 146, dtype=np.uint64))

    def edited(count: int) -> np.ndarray:
        return np.unique(np.concatenate([draw.permutation(text)[count:], draw.integers(0, 2**63, count, dtype=np.uint64)]))

    met = [close_pair(edited(16), edited(5), text) for _ in range(200)]
    assert max(met) <= 2


def test_linked_groups_follow_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 200), (300, 200), (5, 5)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(41)} | {100: 100, 200: 100, 300: 100}


@needs_vocabulary
def test_transducer_equals_the_library(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), transducer.transducer(path)
    long = "".join(words(9, 4000))
    for text in [t or "" for _, t in texts()] + [long, "<|endoftext|> A<|startoftext|>", "don't 12 É É ΑΣ", "a\x1cb\x85c"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert "".join(own.decode(own.encode(text), piece=7)) == library.decode(ids, skip_special_tokens=False)
    assert list(own.stream(long.encode(), buffer=3)) == library.encode(long, add_special_tokens=False).ids
    # Merges at this word's end reach back 40 letters; put at the buffer's end they decide tokens long before.
    chain = "fjvljfvbdxyrpfmkcmhlmncdsdgyswnusscoolilere"
    for before in range(0, 220, 3):
        word = "q" * before + 3 * chain
        assert list(own.stream(word.encode(), buffer=3)) == library.encode(word, add_special_tokens=False).ids
    ids = own.encode("Été 日本語 🙂 don't")
    assert "".join(own.read(ids[k : k + 4] for k in range(0, len(ids), 4))) == "été 日本語 🙂 don 't "
    rows = transducer.encoded(documents(spark), path).collect()
    assert len(rows) == len(texts()) and {r["score"] for r in rows} == {"kept"}
    assert [r["n_tokens"] for r in rows if not r["text"]] == [0, 0]


@needs_vocabulary
def test_packing_places_every_token_once(spark):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark), FOLDER).collect()
    want = Counter()
    for doc_id, text in texts():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want[doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert packing.pack_documents(documents(spark, []), FOLDER).count() == 0


def test_fingerprints_survive_shifts_and_know_the_next_document(spark):
    text = " ".join(words(4, 800))
    plain, shifted = fingerprints.fingerprints([text, "a new start " + text])
    assert fingerprints.containment(plain, shifted) > 0.95
    rows = sorted((r.doc_id, r.n_chars, r.fingerprint, r.edited_fingerprint) for r in fingerprints.compare_with_next(documents(spark)).collect())
    ordered = sorted(((i, t or "") for i, t in texts()), key=lambda x: (-x[0], x[1]))
    want = []
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        own, changed = fingerprints.fingerprints([text, text[: len(text) - len(text) // 3] + after[: len(text) // 3]])
        want.append((doc_id, len(text), fingerprints.as_text(own), fingerprints.as_text(changed)))
    assert rows == sorted(want)
    assert fingerprints.compare_with_next(documents(spark, [])).count() == 0


def test_urls_follow_rules_then_the_model(spark):
    made = [("http://a.COM/x", "com/"), ("https://example.com/en/1", "example.com/en/"), ("https://www.example.com/en/1", "www.example.com/en/"), ("http://b.net/es/1?q", "net/es/"), ("http://b.net", None), ("no scheme", None), (None, None), ("http://com", None)]
    rows = [(k, url) for k, (url, _) in enumerate(made)] + [(100 + k, f"http://site{k}.com/news/{k}") for k in range(60)] + [(200 + k, f"http://casino{k}.net/es/win/{k}") for k in range(60)]
    rows += [(300, "http://casino.org/es/win/9"), (301, "http://site.org/news/7"), (301, "http://site.org/news/7")]
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()
    by = {r.page_id: r for r in found}
    assert len(found) == len(rows) and [by[k].rule for k in range(len(made))] == [rule for _, rule in made]
    assert (by[0].host, by[0].path, by[3].path, by[5].host) == ("a.com", "/x", "/es/1", "")
    assert (by[300].verdict, by[301].verdict) == ("block", "allow")
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_embeddings_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    near = draw.normal(size=16)
    vectors = [*draw.normal(size=(300, 16)), *(near + draw.normal(size=(40, 16)) * 0.03), near, near]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[k].n_links for k in range(len(vectors))] == links.tolist()
    assert {found[k].component_id for k in range(300, len(vectors))} == {300} and found[300].kept and not found[301].kept
    assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 904))


def test_groups_of_two_dense_halves_stay_whole(spark):
    draw = np.random.default_rng(4)

    def around(centre: np.ndarray, count: int, spread: float) -> np.ndarray:
        return centre + draw.normal(size=(count, 32)) * spread

    hot, halves = around(draw.normal(size=32), 600, 0.02), []
    for centre in draw.normal(size=(30, 32)):
        halves += [around(centre, 10, 0.002), around(centre + draw.normal(size=32) * 0.2, 10, 0.002)]
    vectors = np.concatenate([hot, *halves, draw.normal(size=(300, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    least = np.arange(len(vectors))
    while (now := np.where(near, least, len(vectors)).min(1)).tolist() != least.tolist():
        least = now
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in neighbours.near_duplicates(rows).collect())
    assert found == list(zip(range(len(vectors)), (near.sum(1) - 1).tolist(), least.tolist(), strict=True))


@needs_vocabulary
def test_language_model_is_a_distribution_and_counts_words(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    model = attention.fit([t for _, t in texts() if t], path)
    before, state = np.full(attention.SUBWORDS, 5), np.repeat(model.forward(np.array([[1, 5]]), 1)["h"][0], attention.SUBWORDS, 0)
    assert np.exp(model.output(state, before, np.arange(attention.SUBWORDS))[0]).sum() == pytest.approx(1, abs=1e-3)
    rows = attention.score(documents(spark), attention.corpus_counts(documents(spark), path), model, path).collect()
    every = [[*WORD.findall((t or "").lower()), None] for _, t in texts()]
    counts = Counter(w for found in every for w in found)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i, len(found), sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in found)) for (i, _), found in zip(texts(), every, strict=True))
    for row, (doc_id, n, base) in zip(sorted(rows, key=lambda r: (r.doc_id, r.n_tokens, r.base_score)), want, strict=True):
        assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (doc_id, n, n, total)
        assert row.base_score == pytest.approx(base) and math.isfinite(row.score)


@needs_vocabulary
def test_language_model_counts_pairs_of_all_whole_texts(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    some = attention.fit_documents(documents(spark), attention.corpus_counts(documents(spark), path), path, max_rows=2, max_chars=50)
    whole = attention.fit([t or "" for _, t in texts()], path)
    assert np.allclose(some.high_after, whole.high_after) and np.allclose(some.low_after, whole.low_after)


@needs_vocabulary
def test_language_model_weights_learn_from_texts_outside_the_first_sample(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    # Made-up texts in which a word tells which one follows two words later: pairs alone can't know.
    rows = documents(spark, [(k, " ".join(["left and up", "right and down"][(k + j) % 2] for j in range(0, 400, 1 + k % 3))) for k in range(300)]).repartition(2)
    counts = attention.corpus_counts(rows, path)
    started = attention.fit([], path, pairs=attention.pair_table(counts))
    trained = attention.fit_documents(rows, counts, path, max_rows=0)
    before, after = (attention.score(rows, counts, model, path, known=0.01).agg({"score": "avg"}).first()[0] for model in (started, trained))
    assert after > 0.8 * before


@needs_vocabulary
def test_language_model_scores_alike_however_few_words_every_task_holds(spark, monkeypatch):
    path = f"{FOLDER}/word_bpe_49k.json"
    counts = spark.createDataFrame([(k, 1 if k < 50 else k) for k in range(100)], "word long, n long")
    model, all_counts = attention.fit([], path), attention.corpus_counts(documents(spark), path)

    def scores():
        return [tuple(row)[-5:] for row in attention.score(documents(spark), all_counts, model, path).orderBy("doc_id", "n_tokens", "base_score").collect()]

    every = scores()
    for most in (0, 7, 60):
        monkeypatch.setattr(attention, "HELD", most)
        found = sorted(row.word for row in attention.frequent(counts).collect())
        assert len(found) <= most and found == list(range(100 - len(found), 100))
        assert np.allclose(scores(), every)
    assert len(found) == 50  # words that occur once are all in or all out


def test_training_windows_hold_every_token_once():
    texts = [np.arange(1, size + 1) for size in (1, 32, 33, 70)]
    seen, target = attention.lines_of(texts)
    assert target[target >= 0].tolist() == np.concatenate(texts).tolist()
    real = (target >= 0) & (target != 1)
    assert (seen[real] == target[real] - 1).all() and (seen[target == 1] == attention.SUBWORDS).all()


def test_classifiers_learn_and_take_odd_rows(spark):
    english, german = ([" ".join(words(k, 80, s)) for k in range(150)] for s in ("the ing and tion wh", "sch ung über ein ßt"))
    net = language.fit([*english[:100], *german[:100]], ["en"] * 100 + ["de"] * 100)
    judged = language.identify(documents(spark, list(enumerate([*english[100:], *german[100:], None, "", "12 !?"]))), net).orderBy("doc_id").collect()
    assert sum(r.lang_pred == ("en" if r.doc_id < 50 else "de") for r in judged[:100]) >= 97
    assert [(r.lang_pred, r.score) for r in judged[100:]] == [("und", 0.0)] * 3

    junk = [re.sub(" ", "### ", t) for t in english]
    model = quality.fit([*english[:100], *junk[:100]], [1] * 100 + [0] * 100, {1: 100, 0: 100})
    scores = [r.score for r in quality.score(documents(spark, list(enumerate([*english[100:], *junk[100:], None, ""]))), model).orderBy("doc_id").collect()]
    assert min(scores[:50]) > 0.7 > max(scores[50:100]) and scores[100] == scores[101]

    rude = [f"{t[:200]} you idiot {t[200:]} pathetic scum" for t in english]
    scores = [r.score for r in toxicity.score(documents(spark, list(enumerate([*english[100:], *rude[100:], None, ""]))), toxicity.fit([*english[:100], *rude[:100]], [0] * 100 + [1] * 100)).orderBy("doc_id").collect()]
    assert max(scores[:50]) < 0.5 < min(scores[50:100]) and scores[100] == scores[101]
    for fitted, score in ((quality.fit([], [], {}), quality.score), (toxicity.fit([], []), toxicity.score)):
        assert {r.score for r in score(documents(spark), fitted).collect()} == {0.5}
        assert score(documents(spark, []), fitted).count() == 0
    assert {r.lang_pred for r in language.identify(documents(spark), language.fit([], [])).collect()} == {"und"}


def test_words_merged_together_equal_words_merged_alone():
    pieces = attention.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: short, long, repeated, non-ASCII and empty words.
    texts = [b"", b" \n", b"a", b"the other mother bothered the others", b"x" * 41 + b" " + b"ab" * 700, "é中文 naïve é中文".encode(), b"\xff\x00 1,000.50"]
    alone = [b"".join(pieces._long(word) for word in text.split()) for text in texts]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    for _ in range(2):  # the second time words are remembered
        spelled = attention.Spelled(data, offsets, pieces)
        assert [ids[:-1].astype(np.uint16).tobytes() for ids in spelled.texts()] == alone
        assert all(ids[-1] == pieces.end for ids in spelled.texts())
    follow = Counter()
    for ids in spelled.texts():
        follow.update(zip([attention.SUBWORDS, *ids.tolist()], ids.tolist(), strict=False))
    pairs, counts = attention.added(*spelled.pairs())
    assert dict(zip(pairs.tolist(), counts.tolist(), strict=True)) == {a * attention.SUBWORDS + b: n for (a, b), n in follow.items()}
