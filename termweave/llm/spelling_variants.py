"""Groups words that are one spelling error away from a much more frequent word.

All words within one inserted, deleted or replaced character of a word are found by a
bit-sliced index: for every position and character, a set of bits tells which words of
the vocabulary have that character there. Reading a word letter by letter, a few
operations on whole bit sets keep track of all words that agree so far and of those
that agree but for one error, shifted by a position where the error changed the length.

One error leaves the first or the second half of a word as it is. So words meet in
buckets by either half, and each bucket has an index of its own, whose size does not
grow with the vocabulary.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.store import materialize

WORD = "[A-Za-zÀ-ÿ]+"
BUCKET_WORDS = 4096  # words that one index holds on average; a half shared by more is split
_FOUND = "word string, n_near long, form_n long, form string"


def count_words(docs: DataFrame, least_chars: int, least_times: int, pattern: str = WORD) -> DataFrame:
    """``(word, n)``: the words of all texts with A-Z in lower case, and how often they occur."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), 0)).alias("word"))
    return words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


class PositionIndex:
    """Bit sets over a list of words: those of each length, and those with a character at a position."""

    def __init__(self, words: list[str]) -> None:
        places, lengths = defaultdict(list), defaultdict(list)
        for bit, word in enumerate(words):
            lengths[len(word)].append(bit)
            for place in enumerate(word):
                places[place].append(bit)
        size = len(words) // 8 + 1
        self.everything = (1 << len(words)) - 1
        self.having = {place: self._bits(bits, size) for place, bits in places.items()}
        self.of_length = {length: self._bits(bits, size) for length, bits in lengths.items()}

    @staticmethod
    def _bits(members: list[int], size: int) -> int:
        data = bytearray(size)
        for bit in members:
            data[bit >> 3] |= 1 << (bit & 7)
        return int.from_bytes(data, "little")

    def near(self, word: str, half: int) -> tuple[int, int]:
        """The words that exactly one error parts from ``word``, and all words that share its first ``half`` characters."""
        having, size = self.having.get, len(word)
        equal, replaced, longer, shorter, agree = self.everything, 0, 0, 0, self.everything
        for i, c in enumerate(word):
            here = having((i, c), 0)
            shorter = shorter & having((i - 1, c), 0) | equal
            longer = (longer | equal) & having((i + 1, c), 0)
            replaced = replaced & here | equal & ~here
            equal &= here
            if i + 1 == half:
                agree = equal
        found = replaced & self.of_length.get(size, 0)
        found |= (longer | equal) & self.of_length.get(size + 1, 0) | shorter & self.of_length.get(size - 1, 0)
        return found, agree


def _search_bucket(rows: pa.Table) -> pa.Table:
    """For every row its near words in the bucket: how many, and the most frequent one.

    A pair belongs to the length of its shorter word, and to the bucket of the first
    half if both agree there, else to that of the second. So it is counted once. The
    index lists frequent words first, which makes the lowest bit the most frequent word.
    """
    own = rows.filter(rows["own"]).group_by(["word", "n"]).aggregate([]).sort_by([("n", "descending"), ("word", "ascending")])
    words, times = own["word"].to_pylist(), own["n"].to_pylist()
    index = PositionIndex(words)
    out = []
    for word, shorter, front in zip(*(rows[name].to_pylist() for name in ("word", "shorter", "front"))):
        found, agree = index.near(word, shorter // 2)
        found &= agree if front else ~agree
        found &= index.of_length.get(shorter, 0) | (index.of_length.get(shorter + 1, 0) if len(word) == shorter else 0)
        if found:
            best = (found & -found).bit_length() - 1
            out.append((word, found.bit_count(), times[best], words[best]))
    columns = list(zip(*out)) or [[]] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``(word, n_near, form, form_n)`` for every distinct word of ``(word, n)`` with a word one error away.

    ``form`` is the most frequent of the near words, the smallest among ties.
    """
    size = F.char_length("word")
    shorter = F.explode(F.array(size, size - 1)).alias("shorter")
    sides = words.select("word", "n", shorter).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    # Of the longer word, all after the first half but one character; of the shorter, all after it.
    part = F.when(F.col("front"), F.substring("word", F.lit(1), half)).otherwise(F.right("word", F.col("shorter") - half))
    rows = materialize(sides.withColumn("key", F.xxhash64("shorter", "front", part)))
    buckets = rows.count() // bucket_words + 1
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / bucket_words).alias("blocks")).where("blocks > 1")
    # A half that very many words share has indexes of its own; every word is looked up in all, and is in one.
    spread = rows.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")
    split = F.when(F.col("blocks") > 1, F.col("key")).alias("split")
    bucket = F.when(F.col("blocks") > 1, F.col("block")).otherwise(F.pmod("key", F.lit(buckets))).alias("bucket")
    placed = spread.select(split, bucket, "word", "n", "shorter", "front", own.alias("own"))
    found = placed.groupBy("split", "bucket").applyInArrow(_search_bucket, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)``: each word of ``(word, form)`` with the last form on its way. Every
    round doubles the steps taken, and a way has no circles as each form is more frequent."""
    ways = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.select("word", "root").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if ways.where("next is not null").isEmpty():
            return ways.select("word", "root")


def spelling_variants(docs: DataFrame, least_chars: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the column ``text``.

    A word has ``least_chars`` characters and ``least_times`` occurrences (``n``) at least.
    ``n_near`` counts the words one error away. The most frequent of them is the word's
    ``form`` if it occurs at least ``ratio`` times as often, and ``root`` is where following
    forms ends: the word itself if it has none.

    Texts that are null, empty or without words add nothing; repeated rows count again.
    Texts of any length are read whole. Other columns are ignored. Without any word the
    result is empty.
    """
    words = materialize(count_words(docs, least_chars, least_times))
    near = near_words(words)
    clear = F.col("form_n") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")
        )
    )
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
