"""SentencePiece encoding by a streaming Viterbi search, and decoding back to the exact text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, table
from dataloom.llm.token_counts import pre_tokens, read_model
from dataloom.llm.words import TextBlock, text_blocks

BLOCK_BYTES = 1 << 20
REMEMBERED = 1_000_000  # pre-tokens whose ids a worker keeps between blocks of texts
REMEMBERED_PAIRS = 500_000  # neighbouring pieces whose fit a worker remembers
START = -1  # stands before a text; a character without a piece is stored as -2 - its code point


class PieceEncoder:
    """Finds a BPE model's ids with one pass over the characters.

    The encoding of every prefix of a text ends in exactly one piece: the one
    that may stand beside the last piece of the shorter prefix before it. So one
    backpointer per character is enough, and a piece's start lies at most the
    longest piece's length back.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        plain = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i)
                                                or self.processor.is_byte(i) or self.processor.is_unused(i))]
        self.text = {i: self.processor.id_to_piece(i) for i in plain}
        self.ids = {piece: i for i, piece in self.text.items()}
        self.longest = max(map(len, self.ids))
        # By their last two characters: the lengths that pieces have, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {tail: tuple(sorted(found, reverse=True)) for tail, found in lengths.items()}
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.beside: dict[tuple[int, int], bool] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether the model leaves these two pieces as they are when one follows the other."""
        own = [i for i in (left, right) if i >= 0]
        # A line end in front keeps the model from adding a space there; it takes two ids.
        text = "\n" + "".join(self.text[i] for i in own)
        if len(self.beside) >= REMEMBERED_PAIRS:
            self.beside.clear()
        fits = self.beside[left, right] = self.processor.encode(text)[2:] == own
        return fits

    def encode(self, text: str) -> list[int]:
        """The ids of a text whose spaces are written as ``▁``."""
        out: list[int] = []
        last, length = [START], [0]  # per boundary since the last settled one: the piece ending there
        ids, beside = self.ids, self.beside
        for end in range(1, len(text) + 1):
            at = len(last)
            for size in self.lengths.get(text[max(0, end - 2):end], (1,)):
                piece = ids.get(text[end - size:end]) if size <= at else None
                if piece is None:
                    continue
                left = last[at - size]
                fits = beside.get((left, piece))
                if fits or fits is None and self.fits(left, piece):
                    break
            else:
                piece, size = START - 1 - ord(text[end - 1]), 1
            last.append(piece)
            length.append(size)
            if len(last) > 8 * self.longest:
                settled = self._meeting(length)
                out += self._path(last, length, settled)
                last, length = last[settled:], length[settled:]
                length[0] = 0
        return out + self._path(last, length, len(last) - 1)

    def _meeting(self, length: list[int]) -> int:
        """The boundary that the paths to all boundaries still in reach have in common."""
        paths = set(range(len(length) - self.longest, len(length)))
        while len(paths) > 1:
            latest = max(paths)
            paths.remove(latest)
            paths.add(latest - length[latest])
        return paths.pop()

    def _path(self, last: list[int], length: list[int], end: int) -> list[int]:
        """The ids from the last settled boundary to ``end``."""
        found: list[int] = []
        while end > 0:
            piece = last[end]
            found += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(chr(START - 1 - piece).encode())]
            end -= length[end]
        return found[::-1]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive stretches: each start and the ``length - 1`` places after it."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceCoder:
    """Encodes and decodes blocks of texts; each distinct pre-token is searched once and then remembered."""

    def __init__(self, model: bytes):
        self.encoder = PieceEncoder(model)
        self._forget()
        processor = self.encoder.processor
        written = [b""] * processor.get_piece_size()
        for i, piece in self.encoder.text.items():
            written[i] = piece.replace("▁", " ").encode()
        for b, i in enumerate(self.encoder.byte_ids):
            written[i] = bytes([b])
        self.piece_length = np.array([len(w) for w in written])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(written), np.uint8)

    def _forget(self) -> None:
        self.known, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.found = np.zeros(0, np.int32)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end."""
        starts, ends = pre_tokens(block)
        opens = np.isin(starts, block.offsets)
        hashes = block.hashes(starts, ends) ^ opens.astype(np.uint64)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        new = np.flatnonzero(new)
        raw = block.data.tobytes()
        ids = [self.encoder.encode(("▁" if opens[k] else "") + raw[starts[k]:ends[k]].decode().replace(" ", "▁"))
               for k in first[new]]
        lengths = np.array([len(i) for i in ids], np.int64)
        self.start = np.insert(self.start, at[new], len(self.found) + np.cumsum(lengths) - lengths)
        self.length = np.insert(self.length, at[new], lengths)
        self.known = np.insert(self.known, at[new], distinct[new])
        self.found = np.r_[self.found, np.array([i for piece in ids for i in piece], np.int32)]
        at = np.searchsorted(self.known, distinct)[which]
        bounds = np.r_[0, np.cumsum(self.length[at])][np.searchsorted(starts, block.offsets)]
        return self.found[gather(self.start[at], self.length[at])], bounds

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all texts in a row, and where each starts and ends."""
        lengths = self.piece_length[ids]
        data = self.piece_bytes[gather(self.piece_start[ids], lengths)]
        ends = np.r_[0, np.cumsum(lengths)][bounds]
        opening = ends[:-1][ends[1:] > ends[:-1]]  # the space that encoding put before each text
        data = np.delete(data, opening)
        return data, ends - np.searchsorted(opening, ends)


@lru_cache(maxsize=1)
def shared_coder(model: bytes) -> PieceCoder:
    """One coder per Python worker, so that tasks running there one after another share what it remembers."""
    return PieceCoder(model)


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with a SentencePiece BPE model.

    Returns ``doc_id, ids, n_tokens, exact``; exact tells that decoding the ids
    gives the text back, which only a text with its own ``▁`` does not. A null
    text counts as empty and has no ids, repeated rows are encoded one by one,
    an empty table gives no rows and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(model)
        for batch in batches:
            for row, block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, bounds = coder.encode(block)
                data, ends = coder.decode(ids, bounds)
                same = np.array([np.array_equal(data[a:b], block.data[c:d]) for a, b, c, d in
                                 zip(ends, ends[1:], block.offsets, block.offsets[1:])], bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(bounds)), pa.array(same)], ["doc_id", "ids", "n_tokens", "exact"])

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_tokens long, exact boolean"
    return texts.mapInArrow(encoded, schema)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """From ``doc_id, ids`` back to ``doc_id, text``; null ids give an empty text."""
    ship_library(encoded.sparkSession)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared_coder(model)
        for batch in batches:
            ids = batch.column("ids")
            lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, ends = coder.decode(ids.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lengths)])
            raw = data.tobytes()
            texts = [raw[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decoded, schema)


def run_encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_texts(table(spark, root, "documents"), read_model())
