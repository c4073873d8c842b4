"""Quality rules as a ledger: measure each text once, store which rules it fails, decide by policy later."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, table
from dataloom.llm.words import CONTINUES, TextBlock, sums_before, text_blocks

REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
            "n_echoes")

# Every rule as the condition under which a text fails it. A rule's place is its bit in the ledger, so
# new rules go to the end and none is removed; policies choose which rules count.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "n_lines >= 5 and 10 * n_dup_lines > 5 * n_lines",
    "capitals": "n_letters >= 20 and 10 * n_capitals > 4 * n_letters",
    "echoed_words": "10 * n_echoes > 2 * n_words",
}

# Policies by version: the rules that reject a text.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), range(97, 123))


def _repeats(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur more than once, and did it occur before?"""
    order = np.argsort(groups, kind="stable")
    same = groups[order][1:] == groups[order][:-1]
    again, later = np.zeros(len(groups), bool), np.zeros(len(groups), bool)
    again[order[1:]] = same
    later[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def measure(block: TextBlock) -> list[np.ndarray]:
    """The values of MEASURES for each text of the block."""
    data, offsets = block.data, block.offsets
    starts, ends = block.words
    n_words = np.diff(block.first_word)
    chars = sums_before(~CONTINUES[data])
    word_chars = sums_before(chars[ends] - chars[starts])[block.first_word]

    own = np.uint64(0x632BE59BD9B4E019)  # keeps equal windows of different texts apart
    at, windows = block.windows(REPEAT_WINDOW)
    again, _ = _repeats(windows ^ (block.text_of_words[at].astype(np.uint64) * own))
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WINDOW, -1)
    n_repeat = sums_before(np.cumsum(cover[:-1]) > 0)[block.first_word]

    hashes, text_of = block.word_hashes, block.text_of_words
    echoes = np.zeros(len(hashes), bool)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    n_echoes = sums_before(echoes)[block.first_word]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.r_[offsets[:-1], breaks + 1], kind="stable")
    line_ends = np.sort(np.r_[breaks, offsets[1:]], kind="stable")
    text = np.searchsorted(offsets, line_starts, "right") - 1
    text = np.minimum(text, len(block) - 1)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, text = line_starts[filled], line_ends[filled], text[filled]
    _, later = _repeats(block.hashes(line_starts, line_ends) ^ (text.astype(np.uint64) * own))
    n_lines = np.bincount(text, minlength=len(block))
    n_dup = np.bincount(text[later], minlength=len(block))
    return [n_words, np.diff(word_chars), block.per_text(_SYMBOL[data]), n_lines, n_dup, np.diff(n_repeat),
            block.per_text(_LETTER[data]), block.per_text(_CAPITAL[data]), np.diff(n_echoes)]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in text_blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(block)), *[pa.array(m.astype(np.int64)) for m in measure(block)]],
                ["doc_id", *MEASURES])


def _measured(texts: pa.Array) -> pa.Array:
    """The measurements of each text as one struct."""
    parts = [pa.StructArray.from_arrays([pa.array(m.astype(np.int64)) for m in measure(block)], list(MEASURES))
             for _, block in text_blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(m, pa.int64()) for m in MEASURES]))


def failures() -> Column:
    """The ledger bits of a row with measurements."""
    bits = F.lit(0).cast("long")
    for bit, failed in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0))
    return bits


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, with bit i set if it fails rule i of RULES.

    A null text counts as an empty one, repeated rows are judged one by one, a
    null id is kept, an empty table gives no rows and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    return texts.mapInArrow(_measure_batches, schema).withColumn("failures", failures())


def rule_mask(rules: Sequence[str]) -> int:
    """The ledger bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its failure bits, of which there are few
    combinations, so texts are not read again.
    """
    mask = rule_mask(POLICIES[policy])
    bits = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures"))
            .agg(F.count(F.lit(1)).alias("documents")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (bits.select("*", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(failed, F.col("documents"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("documents"))), F.lit(0))
                 .alias("only_this_rule")))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with their columns; every row is judged by its own text, whatever its id."""
    ship_library(docs.sparkSession)
    measured = F.arrow_udf(_measured, ", ".join(f"{m} long" for m in MEASURES))
    # Only texts go to Python and only measurements come back; the rows wait in Spark.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       measured(F.col("text").cast("string")).alias("measures"))
    return rows.select("doc", "measures.*").withColumn("failures", failures()).where(passes(policy)).select("doc.*")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, base rules and verdict of the current policy for every document."""
    return rule_ledger(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
