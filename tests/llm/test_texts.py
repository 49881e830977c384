"""Operators on texts, against brute force or exact round trips over small made-up rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from termweave.llm import byte_pairs, class_model, line_dedup, packing, quality_model, similar_texts
from termweave.llm.words import hash_words

SCHEMA = "doc_id long, text string, source string, extra string, size int, n int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("river boat water town night light stone old new the of and to in is was".split()) + rng.choice(["", "s", "ly", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, nulls, empty and long texts, repeated rows and a repeated id."""
    rng = random.Random(4)
    base = [prose(rng, rng.randrange(1, 150)) for _ in range(60)]
    near = [" ".join("changed" if rng.random() < 0.02 else w for w in base[i % 6].split(" ")) for i in range(40)]
    rows = [*base, *near, *base[:5], None, "", " \n ", "one", "ONE", "one two", "x" * 5000, prose(rng, 20_000)]
    table = [(i, text, f"site{i % 3}" if i % 7 else None, "e", 1, 2) for i, text in enumerate(rows)]
    return [*table, table[0], (None, "no id here at all", "site1", "e", 1, 2)]


def test_similar_texts_link_as_by_brute_force(frame, texts):
    rows = [r for r in texts if r[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]) > 0:
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[c] == c for c in component.values()):
            break
    found = similar_texts.similar_text_components(frame(texts, SCHEMA), width=3, threshold=(9, 10)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), component[i]) for i in sets}


def test_every_text_is_encoded_as_by_the_vocabulary_and_decoded_back(frame, texts, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs._ranks(ranks), special_tokens={})
    odd = ["a  b", "a \n b\t\tc", "don't   stop", "　x  y", "漢字 かな", "end  ", "<|endoftext|> stays text", "é à  è", " " * 3000 + "z"]
    rows = [*texts, *((1000 + i, text, None, None, 0, 0) for i, text in enumerate(odd))]
    for chunk in (1 << 16, 400):  # long texts in one piece, and in stitched chunks
        tokens = byte_pairs.encode_texts(frame(rows, SCHEMA), ranks, chunk_chars=chunk, overlap_chars=30)
        for r in tokens.withColumn("raw", byte_pairs.decoded(F.col("ids"), ranks)).collect():
            assert r.ids == plain.encode_ordinary(r.text or "")
            assert bytes(r.raw).decode() == (r.text or "")


def test_pieces_fill_sequences_without_gaps(frame, texts, vocabularies):
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(frame(texts, SCHEMA), ranks, capacity=256).toPandas()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs._ranks(ranks), special_tokens={})
    ids = {i: np.array([*plain.encode_ordinary(text or ""), 0], "<u4") for i, text, *_ in texts}
    for piece in pieces.dropna(subset="doc_id").itertuples():
        own = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert zlib.crc32(own) == piece.ids_crc32 and (piece.piece == 0 or piece.length == 256)
    assert pieces.length.sum() == sum(len(ids[i]) for i, *_ in texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / 256 + 1


def test_several_packing_rounds_merge_what_is_left(spark):
    items = spark.range(3000).select(F.col("id").alias("item"), (F.col("id") % 97 + 1).alias("size"))
    placed = packing.pack_items(items, capacity=100, task_items=200).join(items, "item").toPandas()
    assert len(placed) == 3000
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own["size"].cumsum()[:-1]] and own["size"].sum() <= 100


def test_lines_common_on_their_site_go(frame):
    rows = [(i, f"menu\nown text {i}\n\nfoot{i % 2}", f"site{i % 2}", "e", 1, 2) for i in range(40)]
    rows += [(100 + i, "copied page\nwith two lines", "site1", "e", 1, 2) for i in range(30)] + [(200, None, None, None, None, None), (201, "menu", None, "e", 1, 2), (202, "", "site1", "e", 1, 2)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame(rows, SCHEMA), ratio=0.3).collect()}
    assert all(kept[i] == f"own text {i}\n" for i in range(40))
    assert all(kept[100 + i] == "copied page\nwith two lines" for i in range(30))  # copies count as one page
    assert (kept[200], kept[201], kept[202]) == (None, "menu", "")


def test_footers_of_small_sites_go_whatever_the_columns_are_called(frame):
    rows = [(f"article {i} of site {i // 4}\nfoot {i // 4}", f"site{i // 4}", "a", "b", "c") for i in range(12)] + [("only page\nfoot", "one", None, None, None)]
    kept = line_dedup.drop_boilerplate(frame(rows, "text string, source string, common_keys string, common_source string, doc string"))
    assert kept.columns == ["text", "source", "common_keys", "common_source", "doc"]
    assert sorted(r.text for r in kept.collect()) == sorted([f"article {i} of site {i // 4}" for i in range(12)] + ["only page\nfoot"])


def test_near_copies_on_one_site_keep_their_text(frame):
    rng = random.Random(6)
    article = [prose(rng, 12) for _ in range(12)]
    near = ["\n".join([*article[:i], article[i] + " edited", *article[i + 1 :]]) for i in range(8)]
    rows = [(i, f"{prose(rng, 30)}\nfoot", "site", "e", 1, 2) for i in range(200)] + [(1000 + i, f"{text}\nfoot", "site", "e", 1, 2) for i, text in enumerate(near)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame(rows, SCHEMA)).collect()}
    assert [kept[1000 + i] for i in range(8)] == near
    assert all(kept[i] == rows[i][1].removesuffix("\nfoot") for i in range(200))


def test_class_model_counts_exactly_and_beats_word_frequencies(frame, texts):
    docs = frame(texts, SCHEMA)
    model = class_model.train_class_model(docs)
    scores = class_model.score_texts(docs, model).toPandas()
    assert len(scores) == len(texts)
    assert (scores.n_tokens == scores.n_known).all() and scores.train_tokens.unique().tolist() == [scores.n_tokens.sum()]
    assert sorted(scores.n_tokens) == sorted(len((t[1] or "").split()) + 1 for t in texts)
    assert scores.score.sum() > scores.base_score.sum() and np.isfinite(scores.score).all()
    unseen = class_model.score_texts(frame([(1, "zzz qqq")], "doc_id long, text string"), model).first()
    assert (unseen.n_tokens, unseen.n_known) == (3, 1) and unseen.score < 0


def test_exchange_finds_words_that_follow_each_other():
    bigrams = np.zeros((20, 20))
    bigrams[np.ix_(range(0, 20, 2), range(1, 20, 2))] = bigrams[np.ix_(range(1, 20, 2), range(0, 20, 2))] = 5
    own = class_model.exchange_clusters(bigrams, 2)
    assert len(set(own[::2])) == len(set(own[1::2])) == 1 and own[0] != own[1]


def test_words_beyond_the_single_moves_join_classes_by_their_neighbours(frame, monkeypatch):
    monkeypatch.setattr(class_model, "SINGLE_MOVES", 20)
    rng = np.random.default_rng(4)
    things, deeds = [f"thing{i}" for i in range(150)], [f"deed{i}" for i in range(150)]
    falling = 1 / np.arange(3, 153)
    falling /= falling.sum()
    pairs = zip(rng.choice(things, 20000, p=falling), rng.choice(deeds, 20000, p=falling))
    words = [word for pair in pairs for word in pair]
    model = class_model.train_class_model(frame([(i, " ".join(words[i * 400 : i * 400 + 400])) for i in range(100)], "doc_id long, text string"))

    def classes(group):
        at = np.searchsorted(model.held, hash_words(pa.array(group))[0])
        return set(model.held_class[at])

    assert len(model.held) == 301 and class_model.CLASSES not in classes(things + deeds)
    assert not classes(things) & classes(deeds)


def test_quality_is_learned_from_document_labels(frame):
    rng = random.Random(5)
    rows = [(i, prose(rng, 90) + (" $$$ ### &&& WIN" * 20 if i % 3 == 0 else "") + " " + prose(rng, 90), "s", "e", 1, 2) for i in range(240)]
    docs = frame([*rows, (900, None, "s", "e", 1, 2), (901, "", "s", "e", 1, 2)], SCHEMA)
    labels = frame([(i, int(i % 3 > 0)) for i in range(160)] + [(0, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels)).collect()}
    right = [(scored[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240)]
    assert sum(right) >= 0.95 * len(right) and 0 <= scored[900] == scored[901] <= 1
    unlabelled = quality_model.train_quality_model(docs, labels.limit(0))
    assert quality_model.score_quality(docs, unlabelled).where("score <> 0.5").count() == 0


def test_empty_tables_give_empty_results(spark, vocabularies):
    none = spark.createDataFrame([], SCHEMA)
    ranks = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    assert similar_texts.similar_text_components(none).count() == 0
    assert byte_pairs.encode_texts(none, ranks).count() == 0
    assert packing.pack_documents(none, ranks).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert class_model.score_texts(none, class_model.train_class_model(none)).count() == 0
