"""Remove passages that an earlier document already has, found with a full-text index per shard."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.fm_index import FmIndex, earlier_runs
from dataloom.llm.tables import ship_library, stored, table
from dataloom.llm.words import TextBlock, mixed, text_blocks

ANCHOR = 16  # words that are hashed to pick a window's anchor
LONGEST_RUN = 60  # windows in one segment, so that segments stay shorter than the index sorts
SHARD_WORDS = 400_000  # words in one index
HOT_DOCUMENTS = 8_000  # an anchor of more documents is searched in pairs of blocks
_OWN = np.uint64(0x632BE59BD9B4E019)


def window_anchors(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window of ``size`` words, and the smallest hash of ANCHOR words in it."""
    at, hashes = block.windows(ANCHOR)
    low = np.full(len(block.word_hashes) + 1, np.iinfo(np.uint64).max)
    low[at] = hashes
    wide, width = size - ANCHOR + 1, 1
    while 2 * width <= wide:
        low = np.minimum(low, np.r_[low[width:], np.full(width, low[-1])][:len(low)])
        width *= 2
    windows, _ = block.windows(size)
    return windows, np.minimum(low[windows], low[windows + wide - width])


def _distinct(texts: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, first = np.unique(mixed(anchors ^ (texts.astype(np.uint64) * _OWN)), return_index=True)
    first = first[np.argsort(texts[first], kind="stable")]
    return texts[first], anchors[first]


def document_anchors(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_words, sha256, anchors`` of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                windows, anchors = window_anchors(block, size)
                of, anchors = _distinct(block.text_of_words[windows], anchors)
                raw, offsets = block.data.tobytes(), block.offsets
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)), pa.array(np.diff(block.first_word)),
                     pa.array([hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest()
                               for a, b in zip(offsets, offsets[1:])], pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(block) + 1)).astype(np.int32)),
                                              pa.array(anchors.view(np.int64)))],
                    ["doc_id", "n_words", "sha256", "anchors"])

    return texts.mapInArrow(read, "doc_id long, n_words long, sha256 string, anchors array<long>")


def anchored_segments(marked: DataFrame, size: int) -> DataFrame:
    """The words around repeated anchors: all windows in a row that share one form a segment."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                repeated = batch.column("repeated").slice(row, len(block))
                of = np.repeat(np.arange(len(block)), repeated.value_lengths().to_numpy())
                known = repeated.flatten()
                key = mixed(known.field("anchor").to_numpy().view(np.uint64) ^ (of.astype(np.uint64) * _OWN))
                order = np.argsort(key)
                windows, anchors = window_anchors(block, size)
                text = block.text_of_words[windows]
                wanted = mixed(anchors ^ (text.astype(np.uint64) * _OWN))
                at = np.minimum(np.searchsorted(key[order], wanted), len(key) - 1)
                hit = key[order][at] == wanted
                windows, text, anchors, at = windows[hit], text[hit], anchors[hit], order[at[hit]]
                new = np.ones(len(windows), bool)
                new[1:] = (windows[1:] != windows[:-1] + 1) | (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                run = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                new |= (np.arange(len(new)) - run) % LONGEST_RUN == 0
                first = np.flatnonzero(new)
                begin, words = windows[first], np.diff(np.r_[first, len(windows)]) + size - 1
                bounds = np.r_[0, np.cumsum(words)]
                codes = (block.word_hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - begin, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[first].view(np.int64)), known.field("blocks").take(pa.array(at[first])),
                     batch.column("doc_id").slice(row, len(block)).take(pa.array(text[first])),
                     pa.array(begin - block.first_word[text[first]]),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(codes[inside]))],
                    ["anchor", "blocks", "doc_id", "start", "words"])

    return marked.mapInArrow(cut, "anchor long, blocks int, doc_id long, start long, words array<int>")


def search_shard(segments: pd.DataFrame, size: int) -> pd.DataFrame:
    """The stretches of the segments of one shard that occur in a document of smaller id."""
    segments = segments.sort_values(["doc_id", "start"])
    lengths = segments["words"].str.len().to_numpy()
    codes = np.concatenate(segments["words"].to_list())
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int(lengths.sum() + len(lengths)), np.int64)
    places = np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)
    text[places] = np.unique(codes, return_inverse=True)[1] + 1
    docs = segments["doc_id"].to_numpy()
    own = starts[np.searchsorted(docs, docs)]  # where the first segment of the same document starts

    # Two words in a row that no earlier document has cannot lie in a repeated window.
    pairs = text[:-1] * (text.max() + 1) + text[1:]
    _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
    segment = np.repeat(np.arange(len(lengths)), lengths + 1)
    fresh = np.r_[first[which] >= own[segment[:-1]], True] | (text == 0)
    cuts = np.flatnonzero(fresh)
    begin, end = np.r_[0, cuts[:-1] + 1], cuts + (text[cuts] != 0)  # the first word of a fresh pair may end a match
    long = end - begin >= size
    begin, end = begin[long], end[long]
    if not len(begin):
        return pd.DataFrame({"doc_id": [], "from_word": [], "to_word": []}).astype("int64")
    lane, a, b = earlier_runs(FmIndex(text), text, begin, end, own[segment[begin]], size)
    of = segment[begin[lane]]
    offset = segments["start"].to_numpy()[of] - starts[of]
    return pd.DataFrame({"doc_id": docs[of], "from_word": a + offset, "to_word": b + offset})


def repeated_passages(texts: DataFrame, seen: DataFrame, size: int) -> DataFrame:
    """``doc_id, runs``: the stretches of each document that smaller documents have too.

    Every window of ``size`` words has an anchor that depends on its words
    alone, so equal windows meet in the shard of their anchor. Only windows
    whose anchor several documents have are indexed. An anchor of very many
    documents is dealt into blocks, and every two blocks are searched together.
    """
    anchors = seen.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = (anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
                .withColumn("blocks", F.ceil(F.col("documents") / HOT_DOCUMENTS).cast("int")))
    marks = (anchors.join(repeated, "anchor").groupBy("doc_id")
             .agg(F.collect_list(F.struct("anchor", "blocks")).alias("repeated")))
    segments = stored(anchored_segments(texts.join(marks, "doc_id"), size), "segments")
    words = segments.agg(F.sum(F.size("words"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(words // SHARD_WORDS + 1))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    placed = segments.select("doc_id", "start", "words", "blocks", "anchor", shard.alias("shard"), F.explode(pair).alias("pair"))
    place = F.when(F.col("blocks") == 1, F.struct("shard", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
                   ).otherwise(F.struct(F.col("anchor").alias("shard"), F.col("pair.low").cast("long").alias("low"),
                                        (F.col("pair.high") + 1).cast("long").alias("high")))
    found = (placed.select("doc_id", "start", "words", place.alias("place")).groupBy("place")
             .applyInPandas(lambda group: search_shard(group[["doc_id", "start", "words"]], size),
                            "doc_id long, from_word long, to_word long"))
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("from_word", "to_word")).alias("runs"))


def remove_passages(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by ``size`` words in a row that also stand in a document of smaller id.

    Matches are judged on the whole input, not on what other removals leave.
    Returns ``doc_id, n_words, n_removed, kept_sha256, kept``; kept is the text
    of the remaining words joined by spaces, given only where words were
    removed, and kept_sha256 its hash. Null texts have no words; rows that share
    an id do not count as earlier than each other and need equal texts; a null
    id keeps its words and is no one's earlier document; an empty table gives no
    rows; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    seen = stored(document_anchors(texts, size), "document-anchors")
    # Of documents with equal words only the first needs a search: it holds all windows of the others.
    firsts = seen.where("doc_id is not null").groupBy("sha256").agg(F.min("doc_id").alias("first"))
    told = seen.join(firsts, "sha256", "left").select(
        "doc_id", "n_words", "sha256", "anchors", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("copy"))
    searched = told.where("not copy and doc_id is not null").dropDuplicates(["doc_id"])
    runs = stored(repeated_passages(texts, searched, size), "passages")

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for text, found in zip(batch["text"], batch["runs"], strict=True):
                words = text.encode().split()
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, [r["from_word"] for r in found], 1)
                np.add.at(cover, [r["to_word"] for r in found], -1)
                kept.append([w for w, c in zip(words, np.cumsum(cover)) if not c])
            joined = [b" ".join(words) for words in kept]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_kept": [len(words) for words in kept],
                                "kept": [text.decode() for text in joined],
                                "trimmed_sha256": [hashlib.sha256(text).hexdigest() for text in joined]})

    trimmed = (texts.join(runs, "doc_id").mapInPandas(trim, "doc_id long, n_kept long, kept string, trimmed_sha256 string")
               .dropDuplicates(["doc_id"]))
    gone = F.col("copy") & (F.col("n_words") >= size)
    return told.join(trimmed, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        F.when(gone, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("trimmed_sha256", "sha256"))
        .alias("kept_sha256"), F.when(gone, F.lit("")).otherwise(F.col("kept")).alias("kept"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that remain without passages of earlier documents, as counts and a hash."""
    return remove_passages(table(spark, root, "documents")).drop("kept")
