"""Group spelling variants: words one letter apart, led by the most frequent of them."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, stored
from dataloom.llm.words import POWERS, mixed

LETTERS = np.array([ord(c) for c in string.ascii_lowercase] + list(range(0xC0, 0x100)))
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
BITS_PER_WORD = 16
CHUNK = 1 << 17  # letters of words whose edits are hashed at once


@dataclass
class LengthFilter:
    """Bloom filters of words, one per word length, in blocks of 64 bits.

    ``first`` and ``size`` say which blocks belong to each length. Only the
    ``blocks`` from number ``start`` on are held, so that a vocabulary of any
    size is probed in rounds of bounded memory.
    """

    first: np.ndarray
    size: np.ndarray
    start: int = 0
    blocks: np.ndarray | None = None

    @classmethod
    def plan(cls, counts: dict[int, int]) -> LengthFilter:
        size = np.zeros(max(counts, default=0) + 2, np.int64)
        for length, words in counts.items():
            size[length] = -(-words * BITS_PER_WORD // 64)
        return cls(np.cumsum(size) - size, size)

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word hash, and the four bits that it sets there."""
        h = mixed(sums)
        block = self.first[length] + ((h >> np.uint64(32)) * np.uint64(self.size[length]) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(h.shape, np.uint64)
        for turn in range(4):
            bits |= np.uint64(1) << (h >> np.uint64(6 * turn) & np.uint64(63))
        return block, bits

    def may_hold(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether words of these hashes may be in the blocks held here; false alarms are possible, misses are not."""
        if not self.size[length]:
            return np.zeros(sums.shape, bool)
        block, bits = self.places(sums, length)
        block -= self.start
        here = (block >= 0) & (block < len(self.blocks))
        return here & (self.blocks[np.where(here, block, 0)] & bits == bits)


def letter_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of letter values times powers of the position; the last one is the word's hash."""
    up, _ = POWERS.upto(codes.shape[1] + 1)
    sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum(_VALUES[codes] * up[:-1], axis=1, out=sums[:, 1:])
    return sums


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as rows of code points, a bounded number at once, with their row numbers."""
    texts = words.to_numpy(zero_copy_only=False)
    lengths = np.array([len(w) for w in texts], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, CHUNK // int(length))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            yield some, np.array(texts[some], f"U{length}").view(np.uint32).reshape(len(some), length).astype(np.int64)


def probed_edits(codes: np.ndarray, known: LengthFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edited words that the filter may hold, with the rows that they come from.

    Two words one letter apart are found from one side only: from the longer
    one by a deletion, or from the one with the smaller letter by a replacement.
    """
    length = codes.shape[1]
    sums = letter_sums(codes)
    up, down = POWERS.upto(length + 2)
    total = sums[:, -1:]
    shorter = sums[:, :-1] + (total - sums[:, 1:]) * down[1]
    found = known.may_hold(shorter, length - 1)
    found[:, 1:] &= codes[:, 1:] != codes[:, :-1]  # either of two equal letters gives the same word
    row, at = np.nonzero(found)
    yield row, codes[row][np.arange(length) != at[:, None]].reshape(len(row), length - 1)
    own = _VALUES[codes]
    for letter in LETTERS:
        row, at = np.nonzero(codes < letter)
        hit = known.may_hold(total[row, 0] + (_VALUES[letter] - own[row, at]) * up[at], length)
        row, at = row[hit], at[hit]
        changed = codes[row]
        changed[np.arange(len(row)), at] = letter
        yield row, changed


def word_filters(words: DataFrame, max_blocks: int) -> Iterator[LengthFilter]:
    """Filters that hold all words together, each of at most ``max_blocks`` blocks of eight bytes."""
    lengths = words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("words"))
    plan = LengthFilter.plan({r["length"]: r["words"] for r in lengths.collect()})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in by_length(batch.column("word")):
                block, bits = plan.places(letter_sums(codes)[:, -1], codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    blocks = stored(words.select("word").mapInArrow(placed, "block long, bits long")
                    .groupBy("block").agg(F.bit_or("bits").alias("bits")), "word-filter")
    for start in range(0, int(plan.size.sum()), max_blocks):
        part = blocks.where(F.col("block").between(start, start + max_blocks - 1)).toArrow()
        held = np.zeros(min(max_blocks, int(plan.size.sum()) - start), np.uint64)
        held[part.column("block").to_numpy() - start] = part.column("bits").to_numpy().view(np.uint64)
        yield LengthFilter(plan.first, plan.size, start, held)


def near_words(words: DataFrame, max_blocks: int = 4 << 20) -> DataFrame:
    """All pairs of ``word, n`` that differ by one inserted, deleted or replaced letter, each in both directions.

    Every edit of every word is probed against broadcast Bloom filters of at
    most ``max_blocks`` * 8 bytes (32 MB) at a time. Only edits that pass are shuffled to a
    join with the words themselves, which removes the filters' false alarms.
    Returns ``word, near, near_n``.
    """
    context = words.sparkSession.sparkContext
    candidates = None
    for words_filter in word_filters(words, max_blocks):
        shared = context.broadcast(words_filter)

        def probed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, codes in by_length(batch.column("word")):
                    for row, edited in probed_edits(codes, shared.value):
                        if len(row):
                            texts = np.ascontiguousarray(edited.astype(np.uint32)).view(f"U{edited.shape[1]}")[:, 0]
                            yield pa.RecordBatch.from_arrays(
                                [*(batch.column(c).take(pa.array(rows[row])) for c in ("word", "n")),
                                 pa.array(texts.tolist(), pa.string())], ["word", "n", "near"])

        found = words.select("word", "n").mapInArrow(probed, "word string, n long, near string")
        candidates = found if candidates is None else candidates.union(found)
    if candidates is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).where("false")
    pairs = stored(candidates.join(words.toDF("near", "near_n"), "near"), "near-words")
    return (pairs.select("word", "near", "near_n")
            .union(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))


def last_forms(forms: DataFrame) -> DataFrame:
    """From ``word, form`` to ``word, root``, the end of each chain of forms; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "forms")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def letter_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with one row per word of its text: runs of Latin letters, A to Z in lower case, in a column ``word``."""
    lowered = F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text_column, "word")], F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, lead: int = 2,
                      max_blocks: int = 4 << 20) -> DataFrame:
    """Lead every word to the spelling that it is probably a variant of.

    ``occurrences`` has one row per use of a ``word`` made of letters a to z and
    À to ÿ. Words of at least ``min_length`` letters and ``min_count`` uses take part. Two are
    near if one inserted, deleted or replaced letter tells them apart. A word's
    form is its near word of most uses (ties: the first in code point order), if
    it has at least ``lead`` times as many uses; its root is where following
    forms ends.

    Returns ``word, form, root, n, n_near, form_n``, one row per word; a word
    without a form is its own root. Null words are ignored, repeated rows are
    uses, an empty table gives no rows, other columns are ignored.
    """
    ship_library(occurrences.sparkSession)
    words = stored(occurrences.where(F.char_length("word") >= min_length).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    near = (near_words(words, max_blocks).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("uses"), "near")).alias("best")))
    leads = -F.col("best.uses") >= lead * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.uses")).alias("form_n")), "word-forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
