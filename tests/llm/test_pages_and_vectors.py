"""Operators on web pages and embeddings, against brute force or exact round trips over small made-up rows."""

import base64
import hashlib
import io
from datetime import UTC, datetime
from email.parser import BytesParser
from http.client import HTTPResponse

import numpy as np

from termweave.llm import main_text, nearest_vectors, similar_vectors, web_archive

PAGES = "page_id long, url string, html string, text string"
VECTORS = "vec_id long, embedding array<float>, label int"


def test_archive_gives_every_record_back(spark, frame, tmp_path):
    bodies = ["<p>é</p>", "<p>é</p>", None, "", "WARC/1.1\r\n\r\nnot a header", "<p>é</p>"]
    pages = frame([(9 - i, f"http://a.example/{i}", body, "x") for i, body in enumerate(bodies)], PAGES)
    folder = str(tmp_path / "archive")
    web_archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    records = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    for i, body in enumerate(bodies):
        own, payload = records[9 - i], (body or "").encode()
        assert bytes(own.payload) == payload
        assert f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}\r\n" in own.header
        response = 9 - i in (4, 6, 5)
        assert ("WARC-Type: response" in own.header) == response
        assert bytes(own.record) == own.header.encode() + (payload if response else b"") + b"\r\n\r\n"


class Received(io.BytesIO):
    """Bytes that an HTTP client reads as if from a connection."""

    def makefile(self, mode: str) -> io.BytesIO:
        return self


def test_records_are_read_by_other_parsers(spark, frame, tmp_path):
    pages = frame([(1, "http://a.example/é 1", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "http://a.example/3", None, "x")], PAGES)
    web_archive.write_archive(pages, str(tmp_path / "archive"), date=datetime(2024, 2, 3, 4, 5, 6, tzinfo=UTC))
    for row in web_archive.read_archive(spark, str(tmp_path / "archive")).collect():
        stream = io.BytesIO(bytes(row.record))
        assert stream.readline() == b"WARC/1.1\r\n"
        head = b"".join(iter(stream.readline, b"\r\n"))
        fields = BytesParser().parsebytes(head)
        assert fields["WARC-Date"] == "2024-02-03T04:05:06Z" and fields["WARC-Target-URI"] and fields["WARC-Record-ID"] == f"<urn:page:{row.page_id}>"
        block = stream.read(int(fields["Content-Length"]))
        assert stream.read() == b"\r\n\r\n"
        response = HTTPResponse(Received(block))
        response.begin()
        assert response.status == 200 and response.length == len(row.payload)
        if fields["WARC-Type"] == "response":
            assert response.read() == bytes(row.payload)
        else:
            assert row.page_id == 2 and fields["WARC-Refers-To"] == "<urn:page:1>" and block.endswith(b"\r\n\r\n")


def test_main_text_is_found_with_and_without_telling_names(frame):
    say = "The bridge was closed for the night, and the last tram went back empty. "
    named = f"<nav><a href='/'>Home</a></nav><article><h1>Bridge &amp; tram</h1><p>{say}<br>{say}<p>  Two \n words </p></article><div class='comments'><p>{say}</p></div>"
    plain = f"<script>var a='<p>';</script><div class='menu'><a href='/'>Home</a></div><div class='content'><h2>Bridge</h2><p>{say * 2}</p></div><footer>© A</footer>"
    pages = frame([(1, "u", named, None), (2, "u", plain, None), (3, "u", None, None), (4, None, "", "old"), (1, "u", named, None), (5, "u", f"<head><title>T</title><body><article><p>{say}</article>", None)], PAGES)
    texts = [(r.page_id, r.text) for r in main_text.extract_main_text(pages, main_text.train_block_field(pages)).collect()]
    line = say.strip()
    assert sorted(texts) == [(1, f"Bridge & tram\n{line} {line}\nTwo words")] * 2 + [(2, f"Bridge\n{line} {line}"), (3, ""), (4, ""), (5, line)]


def vectors(n: int) -> tuple[list[tuple], np.ndarray]:
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, 16))
    x[n // 2 :] = x[: n - n // 2] + rng.normal(size=(n - n // 2, 16)) * 0.1
    x[7] = x[8] = x[9]
    x = x.astype(np.float32).astype(float)
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    return [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(n + i, v, 0) for i, v in enumerate(bad)], x


def test_all_close_vectors_are_linked(frame):
    rows, x = vectors(1200)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in similar_vectors.similar_vector_components(frame(rows, VECTORS)).collect()}
    assert len(found) == len(rows)
    own = np.array([found[i].n_links for i in range(len(x))])
    assert (own <= links).all() and own.sum() >= 0.98 * links.sum()
    assert found[9].component_id == found[8].component_id == found[7].component_id
    assert all(found[i].kept and found[i].n_links == 0 for i in range(len(x), len(rows)))


def test_all_links_of_a_large_close_group_are_found(frame):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2600, 64)) / 8
    x = x[0] / np.linalg.norm(x[0]) + x * 0.19  # different vectors with cosines of about 0.95 to 0.98
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = similar_vectors.similar_vector_components(frame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    own = found.toPandas().set_index("vec_id").n_links.sort_index().to_numpy()
    assert links.min() > 1000 and (own <= links).all() and own.sum() >= 0.98 * links.sum()


def test_nearest_vectors_have_high_recall_and_exact_scores(frame):
    rows, x = vectors(4000)
    table = frame(rows, VECTORS)
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (x * x[query]).sum(1)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 11)) and np.allclose(scores[own.vec_id], own.score, atol=1e-12)
    assert found.query_id.nunique() == 80 and hits >= 0.9 * 800


def test_several_samples_and_lists_give_full_rankings(frame, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(nearest_vectors, "LIST_VECTORS", 100)
    rows, x = vectors(3000)
    x[1000:2000] = x[7]  # a third of the rows are equal
    rows[1000:2000] = [(i, x[7].tolist(), 0) for i in range(1000, 2000)]
    table = frame(rows, VECTORS)
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 40 = 0"), k=10, probed=1.0).toPandas()
    for query, own in found.groupby("query_id"):
        scores = (x * x[query]).sum(1)
        scores[query] = -np.inf
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own.score, np.sort(scores)[::-1][:10], atol=1e-12)
    assert found.query_id.nunique() == 75


def test_few_or_no_vectors(frame, spark):
    few = frame(vectors(12)[0], VECTORS)
    assert nearest_vectors.nearest_vectors(few, few, k=20).count() == 12 * 11
    none = spark.createDataFrame([], VECTORS)
    assert nearest_vectors.nearest_vectors(none, none).count() == 0
    assert similar_vectors.similar_vector_components(none).count() == 0
