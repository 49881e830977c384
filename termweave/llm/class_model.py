"""Language-model scoring by a class-based bigram model over Brown classes.

Exchange clustering assigns words to classes: each word moves to the class where the
class bigrams of the corpus tell most about each other. The most frequent words move
one by one, until few do. Then all others move together in rounds, by the classes of
the words before and after them, which Spark counts. Words seen once share a class of
their own: they show where new words stand. A text's probability is the
product of class transitions and word emissions. Counts come from all training
texts; only the counts of a bounded number of words are held in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.words import Tally, hash_words
from termweave.sources.store import materialize

CLASSES = 32
SIDES = CLASSES + 1  # with the class of rare and new words
SINGLE_MOVES = 1000  # words that move one by one, from the counts of all their bigrams
JOINT_ROUNDS = 2  # in which the other words move
HELD_WORDS = 400_000  # whose counts and classes every task holds, 10 MB; rarer words' counts are joined
END = np.uint64(0xE5D0F7E3C1B2A495)  # the token after each text


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a text column with END after each text, and where each text's tokens end."""
    words, first = hash_words(texts)
    return np.insert(words, first[1:], END), first[1:] + np.arange(1, len(first))


def _place(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The index of each token in the sorted array ``known``, or its length if absent."""
    at = np.searchsorted(known, tokens)
    return np.where(known[np.minimum(at, len(known) - 1)] == tokens, at, len(known))


def _tallied(docs: DataFrame, keys) -> DataFrame:
    """Sums over all texts of how often ``keys(tokens)`` gives each number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tally()
        for batch in batches:
            own.add(keys(_tokens(batch.column(0))[0]))
        yield own.rows()

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _columns(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = table.select("key", "n").toArrow()
    return rows.column(0).to_numpy().view(np.uint64), rows.column(1).to_numpy()


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(bigrams: np.ndarray, classes: int, rounds: int = 12) -> np.ndarray:
    """The class of each word, from the counts of word pairs; words are ordered by frequency."""
    n = len(bigrams)
    own = np.arange(n) % classes
    member = np.eye(classes)[own]
    counts = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            member[w] = 0
            after, before, self_pair = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w]
            a = own[w]
            counts[a] -= after
            counts[:, a] -= before
            counts[a, a] -= self_pair
            rows, columns, diagonal = counts.sum(1) + before, counts.sum(0) + after, np.diag(counts)
            gain = (_xlogx(counts + after) - _xlogx(counts)).sum(1) + (_xlogx(counts + before[:, None]) - _xlogx(counts)).sum(0)
            gain += _xlogx(diagonal + after + before + self_pair) + _xlogx(diagonal)
            gain -= _xlogx(diagonal + after) + _xlogx(diagonal + before)
            gain -= _xlogx(rows + after.sum() + self_pair) - _xlogx(rows) + _xlogx(columns + before.sum() + self_pair) - _xlogx(columns)
            b = int(gain.argmax())
            counts[b] += after
            counts[:, b] += before
            counts[b, b] += self_pair
            member[w, b], own[w], moved = 1, b, moved + (a != b)
        if moved * 100 < n:
            break
    return own


def _class_pairs(own: np.ndarray) -> np.ndarray:
    """A number for each token's class and the one before it. Texts end with END, so the last token also precedes the first."""
    return (np.roll(own, 1) * SIDES + own).astype(np.uint64)


def _move_together(docs: DataFrame, held: np.ndarray, held_class: np.ndarray, moving: np.ndarray) -> pa.Table:
    """``(word, class)``: the best class of each ``moving`` word, while all others stay where they are."""
    first_word = SIDES * SIDES  # smaller keys are pairs of classes

    def contexts(tokens: np.ndarray) -> np.ndarray:
        at = _place(tokens, held)
        own, free = np.append(held_class, CLASSES)[at], moving[at]
        before, after = (at * 2 * SIDES + np.roll(own, 1))[free], (at * 2 * SIDES + SIDES + np.roll(own, -1))[free]
        return np.concatenate([_class_pairs(own), (np.concatenate([before, after]) + first_word).astype(np.uint64)])

    counts = materialize(_tallied(docs, contexts))
    pair, times = _columns(counts.where(F.col("key") < first_word))
    seen = np.zeros(SIDES * SIDES)
    seen[pair.astype(np.int64)] = times
    seen = seen.reshape(SIDES, SIDES)
    expected = np.outer(seen.sum(1), seen.sum(0)) / max(seen.sum(), 1)
    pull = np.log((seen + 1) / (expected + 1))
    gains = np.concatenate([pull[:, :CLASSES], pull[:CLASSES].T])  # of each class, by the class before and the class after

    def choose(part: pa.Table) -> pa.Table:
        key = part["key"].to_numpy() - first_word
        word, place = np.unique(key // (2 * SIDES), return_inverse=True)
        near = np.bincount(place * 2 * SIDES + key % (2 * SIDES), part["n"].to_numpy(), len(word) * 2 * SIDES)
        return pa.table({"word": word, "class": (near.reshape(len(word), -1) @ gains).argmax(1)})

    bucket = F.expr(f"pmod((key - {first_word}) div {2 * SIDES}, 64)")
    return counts.where(F.col("key") >= first_word).groupBy(bucket.alias("bucket")).applyInArrow(choose, "word long, class long").toArrow()


@dataclass
class ClassModel:
    """Word counts and smoothed class probabilities, as logarithms to base 10."""

    counts: DataFrame  # (key, n) of every training token
    tokens: int
    distinct: int
    held: np.ndarray  # sorted hashes of the most frequent tokens
    held_counts: np.ndarray
    held_class: np.ndarray
    transition: np.ndarray
    held_emission: np.ndarray
    rest_total: int  # occurrences of the tokens in the last class
    discount: float  # taken from each count there, and left to unknown tokens
    rest_distinct: int


def train_class_model(docs: DataFrame) -> ClassModel:
    """Fits the model to the whole ``text`` of every row; a null text is empty."""
    counts = materialize(_tallied(docs, lambda tokens: tokens))
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    often = counts
    if distinct > 2 * HELD_WORDS:  # about twice the words that are kept reach the task that orders them
        often = counts.where(F.col("n") >= counts.agg(F.percentile_approx("n", 1 - 2 * HELD_WORDS / distinct, 100_000)).first()[0])
    words, n = _columns(often.orderBy(F.desc("n"), "key").limit(HELD_WORDS))
    if not len(words):
        words, n = np.array([END]), np.zeros(1, np.int64)

    core = np.sort(words[:SINGLE_MOVES])
    size = len(core)

    def pairs(tokens: np.ndarray) -> np.ndarray:
        at = _place(tokens, core)
        both = (at[:-1] < size) & (at[1:] < size)
        return (at[:-1][both] * size + at[1:][both]).astype(np.uint64)

    pair, times = _columns(_tallied(docs, pairs))
    bigrams = np.zeros(size * size)
    bigrams[pair.astype(np.int64)] = times
    ranked = _place(words[:size], core)
    core_class = np.empty(size, np.int64)
    core_class[ranked] = exchange_clusters(bigrams.reshape(size, size)[np.ix_(ranked, ranked)], CLASSES)

    order = np.argsort(words)
    held, held_counts = words[order], n[order]
    held_class = np.full(len(held), CLASSES)
    held_class[_place(core, held)] = core_class
    moving = np.append((held_class == CLASSES) & (held_counts > 1), False)
    for _ in range(JOINT_ROUNDS if moving.any() else 0):
        moved = _move_together(docs, held, held_class, moving)
        held_class[moved.column(0).to_numpy()] = moved.column(1).to_numpy()

    def moves(tokens: np.ndarray) -> np.ndarray:
        return _class_pairs(np.append(held_class, CLASSES)[_place(tokens, held)])

    pair, times = _columns(_tallied(docs, moves))
    seen = np.zeros(SIDES * SIDES)
    seen[pair.astype(np.int64)] = times
    seen = seen.reshape(SIDES, SIDES)
    overall = (seen.sum(0) + 1) / (seen.sum() + SIDES)
    transition = np.log10((seen + 10 * overall) / (seen.sum(1, keepdims=True) + 10))

    classed = held_class < CLASSES
    totals = np.bincount(held_class[classed], held_counts[classed], CLASSES + 1)
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    rest_total = int(total - totals[:CLASSES].sum())
    totals[CLASSES] = max(rest_total, 1)
    emission = np.log10(np.maximum(held_counts - np.where(classed, 0, discount), 0.1) / np.maximum(totals, 1)[held_class])
    return ClassModel(
        counts, total, distinct, held, held_counts, held_class, transition, emission, rest_total, discount, distinct - int(classed.sum())
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity)`` per row.

    ``base_score`` is the add-one unigram log10 probability of the whole text,
    ``score`` the model's, ``n_known`` the tokens seen in training. A null or empty
    text is one token, its end. Repeated rows and doc_ids are scored row by row;
    other columns are ignored.
    """
    held, held_class, transition, emission = model.held, np.append(model.held_class, CLASSES), model.transition, np.append(model.held_emission, 0.0)
    floor = np.log10(model.tokens + model.distinct + 1)
    unigram, known = np.append(np.log10(model.held_counts + 1) - floor, 0.0), np.append(model.held_counts > 0, False)
    end_class = held_class[_place(np.array([END]), held)[0]]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            tokens, ends = _tokens(batch.column(1))
            n = len(ends)
            at = _place(tokens, held)
            own = held_class[at]
            before = np.append(end_class, own[:-1])[: len(own)]
            text = np.repeat(np.arange(n), np.diff(ends, prepend=0))
            sums = [np.bincount(text, x, n) for x in (unigram[at], transition[before, own] + emission[at], known[at])]
            rare = at == len(held)
            order = np.lexsort((tokens[rare], text[rare]))
            word, doc = tokens[rare][order], text[rare][order]
            first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (doc[1:] != doc[:-1]))[: len(word)])
            yield pa.record_batch(
                {
                    "row": pa.array(np.concatenate([np.arange(n), doc[first]]) + row),
                    "key": pa.array(np.concatenate([np.arange(n) + row, word[first].view(np.int64)])),
                    "times": pa.array(np.concatenate([np.zeros(n, np.int64), np.diff(first, append=len(word))])),
                    "doc_id": pa.concat_arrays([batch.column(0), pa.nulls(len(first), batch.column(0).type)]),
                    "n_tokens": pa.array(np.concatenate([np.diff(ends, prepend=0), np.zeros(len(first), np.int64)])),
                    **{
                        name: pa.array(np.concatenate([x, np.zeros(len(first))]))
                        for name, x in zip(("base", "model", "known"), sums)
                    },
                }
            )
            row += n

    parts = docs.select("doc_id", "text").mapInArrow(
        score, f"row long, key long, times long, doc_id {kind}, n_tokens long, base double, model double, known double"
    )
    seen = F.coalesce("n", F.lit(0))
    rest = F.when(seen > 0, seen - model.discount).otherwise(max(model.discount * model.rest_distinct, 1.0)) / max(model.rest_total, 1)

    def total(part: str, tail: Column) -> Column:
        return F.sum(F.col(part) + F.when(F.col("times") > 0, F.col("times") * tail).otherwise(0.0))

    scored = (
        parts.join(model.counts, "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            total("known", F.when(seen > 0, 1.0).otherwise(0.0)).cast("long").alias("n_known"),
            total("base", F.log10(seen + 1) - float(floor)).alias("base_score"),
            total("model", F.log10(rest)).alias("score"),
        )
    )
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_likelihoods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by a model of six sevenths of them, chosen by a checksum of doc_id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, train_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
