"""Every stage of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("river boat water town night light stone old new the of and to in is was".split()) for _ in range(words)).capitalize() + "."


def table(frame, texts: list[str | None]):
    return frame([(i, text, "en", f"site{i % 2}", len(text or "")) for i, text in enumerate(texts)], DOCS)


def test_rejected_documents_go(spark, frame, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 80) if i % 2 else "BUY!!! $$$ " * rng.randrange(20, 60) for i in range(200)]
    frame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = table(frame, texts)
    kept = pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: text for i, text in enumerate(texts) if i % 2}


def test_common_lines_go(spark, frame):
    rng = random.Random(2)
    own = [prose(rng, 40) for _ in range(30)]
    docs = table(frame, [f"{text}\nAll rights reserved" for text in own])
    kept = pipeline.drop_boilerplate_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {i: (text, len(text)) for i, text in enumerate(own)}


def test_one_document_of_each_similar_group_stays(spark, frame):
    rng = random.Random(3)
    own = [prose(rng, 100) for _ in range(20)]
    texts = [*own, *own[:5], own[7] + " One more line.", None, "", None]
    kept = pipeline.keep_one_of_similar(spark, table(frame, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 26, 27, 28]


def test_sequences_hold_every_document(spark, frame):
    texts = [prose(random.Random(i), 30 + 40 * i) for i in range(40)] + [None, ""]
    pieces = pipeline.pack_sequences(spark, table(frame, texts), "").toPandas()
    assert set(pieces.doc_id) == set(range(42))
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
