"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage
of 64 words is encoded from the kinds of characters in it and the words it repeats.
A gated attention network, trained on document labels alone, weighs the passages,
and the weighted sum of their representations gives the document's score. So a few
bad passages count in a document that opens and closes well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.words import find_words, hash_runs, text_blocks

PASSAGE_WORDS = 64
TRAINING_TEXTS = 3000  # labelled rows that the model is fitted to, at most
HIDDEN, GATE = 16, 8
_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()", "!?", "#$%&*+/<=>@\\^_`{|}~[]", "\n", " \t\r"]
_KIND = np.zeros((256, len(_KINDS) + 1), np.float32)
for _k, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode()), _k] = 1
_KIND[128:, -1] = 1
FEATURES = len(_KINDS) + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the number of passages of each text. A text
    without words is one passage of zeros."""
    data, starts, first = find_words(texts)
    words = hash_runs(data, starts)
    counts = np.diff(first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    before = np.append(0, np.cumsum(passages))
    x = np.zeros((before[-1], FEATURES), np.float32)
    text = np.repeat(np.arange(len(counts)), passages)
    lead = first[text] + (np.arange(before[-1]) - before[text]) * PASSAGE_WORDS
    full = np.flatnonzero(counts[text] > 0)
    lead = lead[full]
    if not len(lead):
        return x, passages
    size = np.diff(starts[lead], append=len(data))[:, None].astype(np.float32)
    tail = data[starts[lead[0]] :]
    for k in range(_KIND.shape[1]):
        x[full, k] = np.add.reduceat(_KIND[tail, k], starts[lead] - starts[lead[0]]) / size[:, 0]
    n = np.diff(lead, append=len(words))
    for k, back in enumerate((1, 2)):
        same = np.zeros(len(words), np.float32)
        same[back:] = words[back:] == words[:-back]
        x[full, len(_KINDS) + 1 + k] = np.add.reduceat(same, lead) / n
    place = np.repeat(np.arange(len(lead)), n)
    order = np.lexsort((words[lead[0] :], place))
    new = np.append(True, (np.diff(words[lead[0] :][order]) != 0) | (np.diff(place[order]) != 0))
    x[full, -2] = np.bincount(place[order][new], minlength=len(lead)) / n
    x[full, -1] = np.minimum(size[:, 0] / n / 10, 3)
    return x, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document classifier with their weights."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"we": (FEATURES, HIDDEN), "be": (HIDDEN,), "wv": (HIDDEN, GATE), "wu": (HIDDEN, GATE), "wa": (GATE,), "wc": (HIDDEN,), "bc": (1,)}
        self.w = {k: rng.normal(0, 0.3, shape) if k[0] == "w" else np.zeros(shape) for k, shape in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, passages: np.ndarray):
        w, first = self.w, np.append(0, np.cumsum(passages)[:-1])
        h = np.tanh((x - self.mean) / self.scale @ w["we"] + w["be"])
        v, u = np.tanh(h @ w["wv"]), _sigmoid(h @ w["wu"])
        s = (v * u) @ w["wa"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, first), passages))
        a = e / np.repeat(np.add.reduceat(e, first), passages)
        z = np.add.reduceat(a[:, None] * h, first)
        return first, h, v, u, a, z, _sigmoid(z @ w["wc"] + w["bc"])

    def score(self, x: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return self._forward(x, passages)[-1] if len(passages) else np.empty(0)

    def fit(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.03) -> None:
        """Adam on the cross-entropy over all documents."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        scaled = (x - self.mean) / self.scale
        first_moment = {k: np.zeros_like(v) for k, v in self.w.items()}
        second_moment = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            first, h, v, u, a, z, p = self._forward(x, passages)
            w, d = self.w, (p - labels) / len(labels)
            dz = np.repeat(d[:, None] * w["wc"], passages, 0)
            da = (dz * h).sum(1)
            ds = a * (da - np.repeat(np.add.reduceat(a * da, first), passages))
            dv, du = ds[:, None] * w["wa"] * u * (1 - v * v), ds[:, None] * w["wa"] * v * u * (1 - u)
            dh = (a[:, None] * dz + dv @ w["wv"].T + du @ w["wu"].T) * (1 - h * h)
            slope = {
                "we": scaled.T @ dh, "be": dh.sum(0), "wv": h.T @ dv, "wu": h.T @ du,
                "wa": (v * u).T @ ds, "wc": z.T @ d, "bc": d.sum(keepdims=True),
            }
            for k, g in slope.items():
                g = g + 1e-5 * w[k]
                first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
                second_moment[k] = 0.999 * second_moment[k] + 0.001 * g * g
                w[k] -= rate * first_moment[k] / (1 - 0.9**step) / (np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8)


def train_quality_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> AttentionModel:
    """Fits the model to at most ``texts`` labelled rows, chosen by a hash of doc_id.

    ``labels`` holds doc_id and ``quality``, 1 for good and 0 for bad; rows with a null
    in either are ignored, and of repeated ones the highest label counts. Without any
    labelled row, the model gives every document the same middling score.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch.column(0)):
                x, passages = encode_passages(batch.column(0)[rows])
                ends = np.append(0, np.cumsum(passages))
                bags = [x[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([pa.array(bags, pa.binary()), batch.column(1)[rows].cast(pa.int32())], names=["x", "quality"])

    bags = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = bags.mapInArrow(encode, "x binary, quality int").toArrow()
    model = AttentionModel()
    if rows.num_rows:
        each = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows.column(0).to_pylist()]
        model.fit(np.concatenate(each), np.array([len(x) for x in each]), rows.column(1).to_numpy().astype(float))
    else:
        model.w["wc"][:] = 0
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for better texts.

    Every passage of the whole text counts. Null and empty texts are scored as one
    empty passage. Rows are scored one by one, so repeated rows score alike; other
    columns are kept, and a ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        each = [model.score(*encode_passages(texts[rows])) for rows in text_blocks(texts)]
        return pa.array(np.concatenate([np.empty(0), *each]), pa.float64())

    return docs.withColumn("score", score("text"))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that sees the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
