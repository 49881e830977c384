"""Resampling, spelling variants and language models against brute force or held-out texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from termweave.llm import language_models, spelling_variants, target_resampling

DOCS = "doc_id long, text string, lang string, n long, word string, found int"


def rows(texts: list[str | None], lang: str = "en") -> list[tuple]:
    return [(i, text, lang, 1, "w", 2) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = "harbour market winter bridge letter garden window signal copper ladder été naïve x1 don't".split()
    prose = [" ".join(rng.choice(words) + rng.choice(["", ".", ",\n"]) for _ in range(rng.randrange(5, 60))) for _ in range(80)]
    return [*prose, prose[0], None, "", "!!", "ONE", "\x00a\x7fb", "market " * 30_000]


def ngrams(text: str | None, most: int) -> list[str]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("most,buckets", [(1, 500), (3, 70_000)])
def test_texts_are_drawn_by_what_their_ngrams_gain(frame, texts, most, buckets):
    target = ["harbour harbour bridge", None, "copper ladder"]
    docs, aim = ([[zlib.crc32(g.encode()) % buckets for g in ngrams(t, most)] for t in side] for side in (texts, target))
    s, t = (Counter(b for own in side for b in own) for side in (docs, aim))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = {}
    for i, own in enumerate(docs):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in want if len(ngrams(texts[i], 1)) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[: 30 * len(able) // 100], 1):
        want[i][3] = rank
    found = target_resampling.resample_to_target(frame(rows(texts), DOCS), frame(rows(target), DOCS), percent=30, ngrams=most, buckets=buckets, seed="7")
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == want


def test_resampling_of_odd_tables(frame):
    none = frame([], DOCS)
    assert target_resampling.resample_to_target(none, none).collect() == []
    same = [(i, "same words " * 20, None, 0, None, 0) for i in (5, 5, None, 3)]
    found = target_resampling.resample_to_target(frame(same, DOCS), none, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4] and len({r.weight for r in found}) == 1


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("bucket_words", [4096, 7])  # one index, and several for one half of a word
def test_near_words_are_those_one_error_away(frame, bucket_words):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 8))): rng.randrange(1, 9) for _ in range(500)}
    found = spelling_variants.near_words(frame(list(words.items()), "word string, n long"), bucket_words)
    want = {}
    for word in words:
        near = sorted((w for w in words if one_error(word, w)), key=lambda w: (-words[w], w))
        if near:
            want[word] = (len(near), near[0], words[near[0]])
    assert {r.word: (r.n_near, r.form, r.form_n) for r in found.collect()} == want


def test_forms_are_followed_to_the_most_frequent_spelling(frame):
    text = "Harbour " * 40 + "harbor " * 15 + "harbr " * 4 + "harrbr,harrbr,tiny " * 2 + "alone " * 9
    found = {r.word: r for r in spelling_variants.spelling_variants(frame(rows([text, None, "", "harbr"]), DOCS), least_times=4).collect()}
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in found.items()} == {
        "harbour": (None, "harbour", 40, 1, None),
        "harbor": ("harbour", "harbour", 15, 2, 40),
        "harbr": ("harbor", "harbour", 5, 2, 15),
        "harrbr": (None, "harrbr", 4, 1, None),
        "alone": (None, "alone", 9, 0, None),
    }
    assert spelling_variants.spelling_variants(frame([], DOCS)).collect() == []


ENGLISH = "the of and to in that was for with his they have from this which would there their about when were been".split()
GERMAN = "der die und den von das mit sich des auf für ist nicht auch eine als dass nach wird über größe schön".split()


def prose(words: list[str], n: int, rng: random.Random) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_probabilities_after_every_history_add_up_to_one(frame):
    texts = pa.array(["abracadabra abba", "cab cab bad"])
    docs = frame([(1, "abracadabra abba cab", "x", 0, "", 0), (2, "bad dab cab", "x", 0, "", 0)], DOCS)
    counts = language_models._count_ngrams(docs, 3).toPandas()
    grams = np.frombuffer(b"".join(counts["gram"]), np.uint32).reshape(-1, 3)
    assert counts["n"].sum() == len("abracadabra abba cab") + len("bad dab cab")
    characters = np.unique(grams)
    model = language_models.CharacterModel(grams, counts["n"].to_numpy(), len(characters) + 1)
    for history in ("  ", " a", "ab", "zz", "dc"):
        streams = np.array([[*map(ord, history), c] for c in characters], np.uint32)
        total = np.exp(model.log_probabilities(streams.ravel(), np.arange(len(characters)) * 3 + 2)).sum()
        assert total <= 1 and total == pytest.approx(1, abs=0.08)  # the rest is kept for characters never seen
    models = language_models.LanguageModels({"x": model}, 3)
    nats, letters = models.cross_entropies(texts)
    assert letters.tolist() == [15, 9]
    padded = np.array([*map(ord, "  cab cab bad")], np.uint32)
    assert nats[1, 0] == pytest.approx(-model.log_probabilities(padded, np.arange(2, 13)).mean())


def test_languages_of_unseen_and_odd_texts(frame, monkeypatch):
    rng = random.Random(8)
    docs = [(i, prose(GERMAN if i % 3 == 0 else ENGLISH, rng.randrange(20, 60), rng), "de" if i % 3 == 0 else "en", 0, "", 0) for i in range(300)]
    models = language_models.train_language_models(frame([*docs, (None, None, "de", 0, "", 0), (7, "no language", None, 0, "", 0)], DOCS), texts=120)
    odd = [None, "", "12 + 3!", prose(GERMAN, 30, rng).upper(), prose(ENGLISH, 30, rng), "xq zvk qqx jjz " * 20, "für " * 4000 + "the " * 2000]
    judge = frame(rows(odd), DOCS)
    found = {r.doc_id: r for r in language_models.identify_languages(judge, models).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["und", "und", "und", "de", "en", found[5].lang_pred, "de"]
    assert [found[i].accepted for i in range(6)] == [False, False, False, True, True, False]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].score == 0
    assert found[3].word == "w"  # other columns stay
    # A text read in many slices has nearly the same cross-entropy.
    texts = pa.array(odd)
    whole, letters = models.cross_entropies(texts)
    monkeypatch.setattr(language_models, "BLOCK", 1 << 12)
    monkeypatch.setattr(language_models, "_POSITION", np.uint64((1 << 20) - 1))
    sliced, same = models.cross_entropies(texts)
    assert same.tolist() == letters.tolist() and np.allclose(whole, sliced, atol=0.02)


def test_without_labelled_texts_no_language_is_learned(frame):
    models = language_models.train_language_models(frame([(1, "text", None, 0, "", 0)], DOCS))
    assert [r.lang_pred for r in language_models.identify_languages(frame(rows(["text"]), DOCS), models).collect()] == ["und"]
