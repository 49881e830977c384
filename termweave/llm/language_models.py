"""Language identification by interpolated Kneser-Ney models over characters.

Every language has a model of its own. It gives each character of a text a probability
after the characters before it, and the language whose model needs the fewest nats per
character wins. The n-grams of a model are sorted arrays of hashes with log
probabilities beside them. A block of text looks up each of its distinct n-grams once.

Texts unlike all languages fit even the best model badly. How badly the texts of a
language fit their own model is measured on texts that the models have not seen, and
worse fits than that are marked as not accepted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.words import text_bytes

ORDER = 4
TRAINING_TEXTS = 2000  # texts per language that a model is fitted to, about
BLOCK = 1 << 20  # characters handled at once; positions in a block take 20 bits
SHARPNESS = 10.0
_PLACE = np.cumprod(np.full(16, 0x9E3779B97F4A7C15, np.uint64))
_POSITION = np.uint64(BLOCK - 1)


@lru_cache(1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its lower case, or a space if it is neither a letter nor a mark, and whether it is a letter."""
    kinds = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    fold = np.full(0x110000, 32, np.uint32)
    for c, kind in enumerate(kinds):
        if kind in "LM":
            lower = chr(c).lower()
            fold[c] = ord(lower) if len(lower) == 1 else c
    return fold, np.array([kind == "L" for kind in kinds])


def _slices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A column's bytes, where each slice of them starts, and the text it belongs to. Texts longer than half a block have several slices."""
    data, offsets = text_bytes(pc.fill_null(texts, ""))
    sizes = np.diff(offsets)
    pieces = np.maximum(1, -(-sizes // (BLOCK // 2)))
    text = np.repeat(np.arange(len(sizes)), pieces)
    starts = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (BLOCK // 2)
    for _ in range(3):  # a character's bytes after the first stay with it
        inside = (starts > offsets[text]) & (starts < len(data))
        starts[inside] += data[starts[inside]] & 0xC0 == 0x80
    return data, np.append(starts, len(data)), text


def _streams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of slices as characters: lower-case letters, with one space for all between two words.

    Gives the characters, the positions where slices start, the texts they belong to and
    their letters. ``order`` - 1 spaces stand before each slice, so n-grams never cross its start.
    """
    fold, letter = _alphabet()
    data, starts, text = _slices(texts)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK // 2, "right")) - 1)
        block = data[starts[at] : starts[to]]
        points = np.frombuffer(block.tobytes().decode().encode("utf-32-le"), np.uint32)
        begin = np.append(0, np.cumsum(block & 0xC0 != 0x80))[starts[at:to] - starts[at]]
        own = fold[points]
        keep = own != 32
        keep[1:] |= own[:-1] != 32
        before = np.append(0, np.cumsum(keep))
        slot = np.searchsorted(begin, np.flatnonzero(keep), "right")
        first = before[begin] + np.arange(to - at) * (order - 1)
        out = np.full(before[-1] + (to - at) * (order - 1), 32, np.uint32)
        out[np.arange(before[-1]) + slot * (order - 1)] = own[keep]
        letters = np.append(0, np.cumsum(letter[points]))[np.append(begin, len(points))]
        yield out, first, text[at:to], np.diff(letters)
        at = to


def _hash(stream: np.ndarray, ends: np.ndarray | slice, order: int, back: int = 0) -> np.ndarray:
    """The hashes of the ``order`` characters up to each end, or without the last ``back`` of them."""
    total = np.uint64(0)
    for k in range(back, order):
        column = stream[ends - k] if isinstance(ends, np.ndarray) else stream[ends.start - k : ends.stop - k]
        total = total + column * _PLACE[k]
    return total >> np.uint64(20)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModel:
    """One language's n-grams of each length: sorted hashes, log probabilities and, per history, the log weight of shorter ones."""

    def __init__(self, grams: np.ndarray, times: np.ndarray, alphabet: int) -> None:
        """``grams`` has one row of characters per distinct n-gram, ``times`` how often it occurs."""
        order = grams.shape[1]
        flat, ends = np.ascontiguousarray(grams).ravel(), np.arange(1, len(grams) + 1) * order - 1
        counts = []
        for k in range(order, 0, -1):
            # Below the full length, an n-gram counts once for each character found before it.
            keys, first, place = np.unique(_hash(flat, ends, k), return_index=True, return_inverse=True)
            times = np.bincount(place, times).astype(np.int64) if k == order else np.bincount(place)
            ends = ends[first]
            counts.append((keys, ends, times))
        self.unknown = -np.log(alphabet)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        shorter = None
        for k, (keys, ends, times) in enumerate(reversed(counts), 1):
            once, twice = (times == 1).sum(), (times == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            histories, place = np.unique(_hash(flat, ends, k, 1) if k > 1 else np.zeros(len(ends), np.uint64), return_inverse=True)
            total = np.bincount(place, times)
            weight = discount * np.bincount(place) / total
            below = np.exp(shorter[1][_find(shorter[0], _hash(flat, ends, k - 1))[0]]) if shorter else 1 / alphabet
            shorter = keys, np.log((times - discount) / total[place] + weight[place] * below)
            self.levels.append((*shorter, histories, np.log(weight)))

    def log_probabilities(self, stream: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of the character at each end after those before it."""
        result, left = np.zeros(len(ends)), np.arange(len(ends))
        for k in range(len(self.levels), 0, -1):
            keys, values, histories, weights = self.levels[k - 1]
            at, known = _find(keys, _hash(stream, ends[left], k))
            result[left[known]] += values[at[known]]
            left = left[~known]
            at, known = _find(histories, _hash(stream, ends[left], k, 1) if k > 1 else np.zeros(len(left), np.uint64))
            result[left[known]] += weights[at[known]]
        result[left] += self.unknown
        return result


class LanguageModels:
    """The models of all languages, and the worst fit that each accepts."""

    def __init__(self, models: dict[str, CharacterModel], order: int) -> None:
        self.models, self.order = dict(sorted(models.items())), order
        self.limits = {language: np.inf for language in models}

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of every text under every language, and each text's letters."""
        nats, size, letters = np.zeros((len(texts), len(self.models))), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for stream, first, text, own in _streams(texts, self.order):
            np.add.at(letters, text, own)
            # Sorting hashes with their positions in the low bits brings equal n-grams together.
            found = _hash(stream, slice(self.order - 1, len(stream)), self.order) << np.uint64(20)
            found |= np.arange(self.order - 1, len(stream), dtype=np.uint64)
            found.sort()
            position = (found & _POSITION).astype(np.int64)
            new = np.diff(found >> np.uint64(20), prepend=np.uint64(1 << 63)) != 0
            gram = np.zeros(len(stream), np.int64)
            gram[position] = np.cumsum(new)
            ends = position[new]
            # The spaces before a slice's start have no probability of their own.
            gram[(first[:, None] + np.arange(self.order - 1)).ravel()] = 0
            np.add.at(size, text, np.diff(first, append=len(stream)) - (self.order - 1))
            for k, model in enumerate(self.models.values()):
                each = np.append(0, model.log_probabilities(stream, ends))
                np.add.at(nats[:, k], text, -np.add.reduceat(each[gram], first))
        return nats / np.maximum(size, 1)[:, None], letters


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """``(lang, gram, n)``: the character n-grams of each language's texts, as UTF-32 bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                own = batch.filter(pc.equal(batch["lang"], lang))
                for stream, first, _, _ in _streams(own["text"], order):
                    inside = np.ones(len(stream), bool)
                    inside[(first[:, None] + np.arange(order - 1)).ravel()] = False
                    ends = np.flatnonzero(inside)
                    _, at, n = np.unique(_hash(stream, ends, order), return_index=True, return_counts=True)
                    grams = stream[ends[at][:, None] - np.arange(order - 1, -1, -1)]
                    rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * order), len(grams), [None, pa.py_buffer(grams.tobytes())])
                    yield pa.record_batch([pa.repeat(lang, len(grams)), rows.cast(pa.binary()), pa.array(n)], names=["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, gram binary, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_language_models(docs: DataFrame, texts: int = TRAINING_TEXTS, order: int = ORDER, accepted: float = 0.995) -> LanguageModels:
    """Fits a model to each language in the column ``lang`` from about ``texts`` of its rows.

    A hash of doc_id and text chooses them. A fifth of the chosen rows only serves to find the fit that
    the share ``accepted`` of a language's texts reaches. Rows with a null language or text
    are ignored. Without any row no language is learned.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(sizes), "lang").where(draw * F.col("rows") < texts)
    apart = F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"), F.lit(5)) == 0
    counts = _count_ngrams(chosen.where(~apart), order).toPandas()
    grams = np.frombuffer(b"".join(counts["gram"]), np.uint32).reshape(-1, order)
    alphabet = len(np.unique(grams)) + 1
    times, own = counts["n"].to_numpy(), counts.groupby("lang").indices
    models = LanguageModels({lang: CharacterModel(grams[rows], times[rows], alphabet) for lang, rows in own.items()}, order)
    fits = identify_languages(chosen.where(apart), models).where("lang = lang_pred").groupBy("lang")
    models.limits |= {lang: fit for lang, fit in fits.agg(F.percentile_approx("cross_entropy", accepted, 10_000)).collect()}
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

    ``lang_pred`` is the language with the lowest cross-entropy over the whole text, the first
    by name among ties. ``score`` is its share among all languages, from 0 to 1, where a
    language weighs exp(-10 x its nats per character). ``accepted`` is false for a text that
    fits its language worse than nearly all texts of that language do. Texts that are null or
    without letters get ``und`` with a score of 0 and are not accepted. Repeated rows are
    judged alike; other columns are kept, and columns with these names are replaced.
    """
    languages = pa.array([*models.models, "und"])
    limits = np.array([*(models.limits[language] for language in models.models), -np.inf])

    @F.arrow_udf("struct<lang_pred:string,score:double,cross_entropy:double,accepted:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        nats, letters = models.cross_entropies(texts)
        none = (letters == 0) | (nats.shape[1] == 0)
        nats = np.column_stack([nats, np.full(len(nats), np.inf)])
        best = np.where(none, nats.shape[1] - 1, nats.argmin(1))
        least = np.where(none, 0, nats.min(1))
        share = np.where(none, 0, 1 / np.exp(-SHARPNESS * (nats - least[:, None])).sum(1))
        columns = [languages.take(pa.array(best)), pa.array(share), pa.array(least, mask=none), pa.array(least <= limits[best])]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "cross_entropy", "accepted"])

    found = docs.withColumn("_found", identify("text"))
    return found.withColumns({name: F.col("_found")[name] for name in ("lang_pred", "score", "cross_entropy", "accepted")}).drop("_found")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    models = train_language_models(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
