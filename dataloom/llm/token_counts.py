"""Count a SentencePiece model's tokens per document without encoding every document."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, table
from dataloom.llm.words import TextBlock, sums_before, text_blocks

BLOCK_BYTES = 4 << 20
REMEMBERED = 2_000_000  # pre-tokens whose counts a task keeps between blocks
_MARK = np.frombuffer("▁".encode(), np.uint8)


def pre_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Spans between which no piece of a model can reach: before spaces and around line ends.

    Spaces become ``▁``, which pieces only hold at their start, and no piece
    holds a line end. A text's own ``▁`` acts like a space.
    """
    data, n = block.data, len(block.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    gap = data == 32
    after_mark = np.zeros(n, bool)
    if n > 3:
        after_mark[3:] = (data[:-3] == _MARK[0]) & (data[1:-2] == _MARK[1]) & (data[2:-1] == _MARK[2])
    cut[1:n] = gap[1:] & ~gap[:-1] & ~after_mark[1:]
    line_end = data == 10
    cut[:n] |= line_end
    cut[1:] |= line_end
    cut[block.offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class PieceCounter:
    """Numbers of pieces of pre-tokens; each distinct one is encoded once and then remembered."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, block: TextBlock) -> np.ndarray:
        """Tokens of each text: per-text frequencies of pre-tokens times their pieces."""
        starts, ends = pre_tokens(block)
        opens = np.isin(starts, block.offsets)  # at the start of a text, the model itself adds a space
        hashes = block.hashes(starts, ends) ^ opens.astype(np.uint64)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        known = at < len(self.known)
        known[known] = self.known[at[known]] == distinct[known]
        pieces = np.zeros(len(distinct), np.int64)
        pieces[known] = self.counts[at[known]]
        new = np.flatnonzero(~known)
        pieces[new] = self._encoded(block, starts[first[new]], ends[first[new]], opens[first[new]])
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.counts = distinct, pieces
        else:
            order = np.argsort(merged := np.r_[self.known, distinct[new]])
            self.known, self.counts = merged[order], np.r_[self.counts, pieces[new]][order]
        totals = sums_before(pieces[which])
        return np.diff(totals[np.searchsorted(starts, block.offsets)])

    def _encoded(self, block: TextBlock, starts, ends, opens) -> list[int]:
        raw = block.data.tobytes()
        # Behind a line end the model adds no space of its own; the two pieces in front are subtracted.
        texts = [("" if opened else "\n") + raw[a:b].decode() for a, b, opened in zip(starts, ends, opens, strict=True)]
        found = self.processor.encode(texts, num_threads=1)
        return [len(ids) - (0 if opened else 2) for ids, opened in zip(found, opens, strict=True)]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokens of each whole text under a SentencePiece model whose pieces hold spaces only at their start.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``. A null text counts as
    empty, repeated rows are counted one by one, an empty table gives no rows
    and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)), pa.array(np.diff(block.offsets)),
                     pa.array(counter.count(block))], ["doc_id", "n_bytes", "n_tokens"])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A tokenizer file (under 1 MB) of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def run_count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    return count_tokens(table(spark, root, "documents"), read_model())
