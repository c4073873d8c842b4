"""Align two tokenizers' tokens of the same texts, and count which tokens end together across a corpus."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.piece_coding import gather
from dataloom.llm.tables import ship_library, stored, table
from dataloom.llm.token_counts import read_model
from dataloom.llm.words import text_blocks

BLOCK_BYTES = 1 << 20
# How byte-level vocabularies cut a text before they merge bytes: contractions, words, numbers, signs and white space.
BYTE_LEVEL_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PAIR = 1 << 32  # a pair of ids as one number: first id * PAIR + second id


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and the byte it stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenBytes:
    """What each id of a vocabulary writes; many ids are written at once."""

    def __init__(self, written: list[bytes]):
        self.length = np.array([len(w) for w in written])
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(written), np.uint8)

    def write(self, ids: np.ndarray) -> np.ndarray:
        return self.data[gather(self.start[ids], self.length[ids])]


class ByteLevelTokens(TokenBytes):
    """A byte-level BPE tokenizer file whose ids follow the order of its merges; special tokens within texts are plain text."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        letters, special = byte_letters(), {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        written = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            written[i] = token
        super().__init__(written)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(t) for t in texts]


class PieceTokens(TokenBytes):
    """A SentencePiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = self.processor.is_byte
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        super().__init__([bytes([int(p[1:-1], 16)]) if is_byte(i) else p.replace("▁", " ").encode()
                          for i, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def shared_tokenizers(first: bytes, second: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    """One pair of tokenizers per Python worker."""
    return ByteLevelTokens(first), PieceTokens(second)


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indices of those ends in ``a`` that are in ``b`` too; both rise, and the last one is shared.

    Each undecided stretch of ``a`` looks for a shared end near its middle, in
    ever wider steps, by bisecting ``b``. The end found cuts the stretch into
    halves that go on by themselves; a stretch without one is done. All
    stretches of one level are searched at once.
    """
    found = []
    low, high = np.array([0]), np.array([len(a)])
    while len(low := low[keep := high > low]):
        high = high[keep]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        waiting, near, far = np.arange(len(low)), 0, 1
        while len(waiting):
            away = np.arange(near, far)
            steps = np.stack([away, -away], axis=1).ravel()
            at = middle[waiting, None] + steps
            inside = (at >= low[waiting, None]) & (at < high[waiting, None])
            ends = a[np.where(inside, at, 0)]
            shared = inside & (b[np.searchsorted(b, ends)] == ends)
            nearest, hit = shared.argmax(axis=1), shared.any(axis=1)
            cut[waiting[hit]] = at[hit, nearest[hit]]
            waiting = waiting[~hit & (far <= (high - low)[waiting] // 2)]
            near, far = far, 2 * far
        split = cut >= 0
        found.append(cut[split])
        low, high = np.r_[low[split], cut[split] + 1], np.r_[cut[split], high[split]]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


class GroupWriter:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, most_ids: int):
        self.text = np.array([f"{i}{mark}" for i in range(most_ids) for mark in (",", "|", ";")], object)

    def hashes(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, groups: np.ndarray) -> Iterator[str]:
        """A hash of each text's groups; ``a_last`` and ``b_last`` are the places of each group's last tokens."""
        n = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        start = np.r_[0, np.cumsum(n[0] + n[1])]
        marked = np.empty(len(a) + len(b), np.int64)
        for ids, last, sizes, first, mark in ((a, a_last, n[0], start[:-1], 1), (b, b_last, n[1], start[:-1] + n[0], 2)):
            kind = np.zeros(len(ids), np.int64)
            kind[last] = mark
            marked[gather(first, sizes)] = 3 * ids + kind
        bounds = start[np.r_[0, np.cumsum(groups)]]
        for begin, end in zip(bounds, bounds[1:]):
            yield hashlib.sha256("".join(self.text[marked[begin:end]])[:-1].encode()).hexdigest() if end > begin else ""


def aligned_tokens(texts: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Per row of ``doc_id, text``: ``n_a, n_b, n_groups, groups_sha256`` and ``links``, the id pairs that end together."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared_tokenizers(first, second)
        writer = GroupWriter(max(len(t.length) for t in tokenizers))
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), BLOCK_BYTES):
                raw = block.data.tobytes()
                wanted = [b" " + raw[a:b] if b > a else b"" for a, b in zip(block.offsets, block.offsets[1:])]
                exact, sides = np.array([len(w) > 0 for w in wanted]), []
                for tokens, space in zip(tokenizers, (0, 1), strict=True):
                    found = tokens.encode([w[space:].decode() for w in wanted])
                    sizes = np.array([len(ids) for ids in found])
                    ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
                    written, ends = tokens.write(ids).tobytes(), np.r_[0, np.cumsum(tokens.length[ids])][np.r_[0, np.cumsum(sizes)]]
                    exact &= [written[a:b] == w for a, b, w in zip(ends, ends[1:], wanted)]
                    sides.append((tokens, ids, sizes))
                # Both sides write the same bytes for the texts kept here, so that these align like one long text.
                (a, a_ends, n_a), (b, b_ends, n_b) = ((kept := ids[np.repeat(exact, sizes)], np.cumsum(tokens.length[kept]),
                                                       np.where(exact, sizes, 0)) for tokens, ids, sizes in sides)
                a_last = shared_ends(a_ends, b_ends)
                b_last = np.searchsorted(b_ends, a_ends[a_last])
                bounds = np.searchsorted(a_last, np.r_[0, np.cumsum(n_a)]).astype(np.int32)
                groups = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)), pa.array(n_a), pa.array(n_b), pa.array(groups, pa.int64()),
                     pa.array(writer.hashes(a, b, a_last, b_last, groups), pa.string()),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(a[a_last] * PAIR + b[b_last]))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                   "links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``pair, count, best``; best marks the second id's largest count.

    Of two tokens that end together one is the end of the other. So there are
    at most as many pairs as the vocabularies have token endings, some hundred
    thousand, however large the corpus is.
    """
    counts = stored(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
                    .withColumn("second", F.col("pair") % PAIR), "link-counts")
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    return counts.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, first: bytes, second: bytes, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Align a byte-level BPE tokenizer (``first``, a tokenizer file) with a SentencePiece model (``second``).

    Both read a text with one space before it. Where tokens of both end at the
    same byte, the text is cut into groups and the two tokens are linked.

    Returns per document ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links to the token that the second one is most
    often linked to in the whole corpus, ties included), ``count_sum`` (how often
    each link's ids are linked in the corpus, summed) and ``groups_sha256``, a hash
    of the ids by group. A text that is null, empty or not written back exactly by
    both tokenizers has no tokens. Repeated rows count one by one, null ids are
    kept, an empty table gives no rows and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    aligned = stored(aligned_tokens(texts, first, second), "aligned-tokens")
    counts = link_counts(aligned).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([counts.column(c).to_numpy() for c in ("pair", "count", "best")])

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, count, best = shared.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            bounds = np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(values[at], dtype=np.int64)][bounds]) for values in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")), pa.array(np.diff(bounds)),
                 *map(pa.array, sums), batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(rated, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups_sha256 string")


def run_align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the two tokenizers align on every document."""
    return align_tokenizers(table(spark, root, "documents"), read_model(name="byte_bpe_50k.json"), read_model())
