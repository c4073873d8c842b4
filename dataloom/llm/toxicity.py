"""Score texts for toxicity: a support vector machine over a kernel of shared letter subsequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.tables import ship_library, stored, table
from dataloom.llm.words import TextBlock, text_blocks

# Letters by byte: A to Z in either case are 1 to 26, later bytes of other letters 27 to 58, also in either case.
_CODES = np.zeros(256, np.int64)
_CODES[65:91] = _CODES[97:123] = np.arange(1, 27)
_CODES[128:192] = 27 + np.arange(64) % 32

# Three letters in a row with at most two others between them; each one skipped lowers the weight.
DECAY = 0.9
STEPS = [(j, k, DECAY ** (k - 2)) for k in range(2, 5) for j in range(1, k)]
TRIPLES = 64 ** 3
LONGEST = 20  # letters in a piece; longer words are read as overlapping pieces
CLOSE, SAME = 0.45, 0.6  # less similar pieces do not match, more similar ones count as the same word
LEAST_EVIDENCE = 12  # logarithm of how much likelier a word's texts are if it speaks for toxic ones


def likeness(cosine: np.ndarray) -> np.ndarray:
    """From 0 for pieces that are not close to 1 for those that differ by a letter or an ending."""
    return np.clip((cosine - CLOSE) / (SAME - CLOSE), 0, 1)


@dataclass
class Pieces:
    """The letter triples of the pieces of some texts, sorted by piece."""

    text: np.ndarray  # of each piece
    piece: np.ndarray  # of each triple
    triple: np.ndarray
    weight: np.ndarray

    def of(self, pieces: np.ndarray) -> Pieces:
        """Some of the pieces, with equal triples of one piece added up."""
        number = np.full(len(self.text), -1)
        number[pieces] = np.arange(len(pieces))
        wanted = number[self.piece] >= 0
        keys, which = np.unique(number[self.piece[wanted]] * TRIPLES + self.triple[wanted], return_inverse=True)
        return Pieces(self.text[pieces], keys // TRIPLES, keys % TRIPLES,
                      np.bincount(which, self.weight[wanted], minlength=len(keys)))


def letter_pieces(block: TextBlock) -> Pieces:
    """Words as runs of letters, whatever else stands between the letters.

    Letters that stand alone one after another are read as one word.
    """
    starts, _ = block.words
    codes = _CODES[block.data]
    begins = np.zeros(len(codes) + 1, np.int64)
    begins[starts] = 1
    at = np.flatnonzero(codes)
    codes, word = codes[at], (np.cumsum(begins[:-1]) - 1)[at]
    alone = np.bincount(word, minlength=len(starts)) == 1
    text = block.text_of_words
    joined = np.zeros(len(starts), bool)
    joined[1:] = alone[1:] & alone[:-1] & (text[1:] == text[:-1])
    run = np.cumsum(~joined) - 1
    text, word = text[~joined], run[word]
    first = np.searchsorted(word, np.arange(len(text)))
    place = np.arange(len(word)) - first[word]
    long = np.bincount(word, minlength=len(text))[word] > LONGEST
    # Long words are cut twice, the second time in the middle of the first pieces.
    cuts = [(codes, word, place // LONGEST), (codes[long], word[long], (place[long] + LONGEST // 2) // LONGEST)]
    codes = np.concatenate([c for c, *_ in cuts])
    new = np.concatenate([np.r_[True, (w[1:] != w[:-1]) | (p[1:] != p[:-1])][:len(w)] for _, w, p in cuts])
    text = text[np.concatenate([w for _, w, _ in cuts])][new]
    piece = np.cumsum(new) - 1
    found = []
    for j, k, weight in STEPS:
        n = max(0, len(codes) - k)
        here = np.flatnonzero(piece[:n] == piece[k:])
        found.append((piece[here], (codes[here] * 64 + codes[here + j]) * 64 + codes[here + k], np.full(len(here), weight)))
    return Pieces(text, *map(np.concatenate, zip(*found, strict=True)))


class Landmarks:
    """Words that texts are compared with, as normalised triples."""

    def __init__(self, words: list[str]):
        raw = [w.encode() for w in words]
        found = letter_pieces(TextBlock(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])))
        self.size = len(words)
        found = found.of(np.unique(found.text, return_index=True)[1])
        norm = np.sqrt(np.bincount(found.piece, found.weight ** 2, minlength=len(found.text)))
        triples, which = np.unique(found.triple, return_inverse=True)
        self.row = np.zeros(TRIPLES, np.int32)  # row 0 stands for triples that no landmark has
        self.row[triples] = np.arange(1, len(triples) + 1)
        self.weights = np.zeros((len(triples) + 1, self.size), np.float32)
        self.weights[which + 1, found.text[found.piece]] = found.weight / norm[found.piece]
        self.most = self.weights.max(axis=1, initial=0)

    def kernel(self) -> np.ndarray:
        """The similarity of the landmarks to each other."""
        return (self.weights.T @ self.weights).astype(np.float64) ** 3

    def similarity(self, block: TextBlock) -> np.ndarray:
        """Per text and landmark, the kernel of the landmark with all close pieces, damped so that repeats add less and less."""
        pieces = letter_pieces(block)
        out = np.zeros(len(block) * self.size)
        # No landmark is nearer to a piece than this bound; most pieces end here.
        bound = np.bincount(pieces.piece, pieces.weight * self.most[self.row[pieces.triple]], minlength=len(pieces.text))
        norm = np.sqrt(np.bincount(pieces.piece, pieces.weight ** 2, minlength=len(pieces.text)))
        likely = np.flatnonzero((bound > 0) & (bound >= CLOSE * norm))
        for k in range(0, len(likely), 4096):
            some = pieces.of(likely[k:k + 4096])
            norm = np.sqrt(np.bincount(some.piece, some.weight ** 2, minlength=len(some.text)))
            first = np.searchsorted(some.piece, np.arange(len(some.text)))
            shared = np.add.reduceat(self.weights[self.row[some.triple]] * some.weight[:, None].astype(np.float32), first)
            near = shared / norm[:, None]
            piece, landmark = np.nonzero(near >= CLOSE)
            out += np.bincount(some.text[piece] * self.size + landmark, likeness(near[piece, landmark]), len(out))
        return np.sqrt(out).reshape(len(block), self.size)


class ToxicityModel:
    """A linear support vector machine on Nyström features of texts."""

    def __init__(self, words: list[str]):
        self.landmarks = Landmarks(words)
        self.slope, self.offset = np.zeros(len(words)), -1.0

    def fit(self, similarity: np.ndarray, toxic: np.ndarray, penalty: float = 0.3) -> None:
        """Minimise the squared hinge loss by Newton steps over the examples inside the margin."""
        if len(set(toxic)) < 2:
            return
        values, vectors = np.linalg.eigh(self.landmarks.kernel())
        kept = values > 0.01 * values.max()
        nystroem = vectors[:, kept] / np.sqrt(values[kept])
        x, y = np.c_[similarity @ nystroem, np.ones(len(toxic))], np.where(toxic, 1.0, -1.0)
        ridge = penalty * np.eye(x.shape[1])
        ridge[-1, -1] = 1e-6
        w, inside = np.zeros(x.shape[1]), np.ones(len(y), bool)
        for _ in range(50):
            w = np.linalg.solve(ridge + x[inside].T @ x[inside], x[inside].T @ y[inside])
            before, inside = inside, y * (x @ w) < 1
            if (inside == before).all():
                break
        self.slope, self.offset = nystroem @ w[:-1], w[-1]

    def scores(self, block: TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-4 * (self.landmarks.similarity(block) @ self.slope + self.offset)))


def telling_words(examples: DataFrame, most: int) -> list[str]:
    """Words and starts of words that speak most for a toxic text, no two of them nearly alike.

    A start stands for insults with many endings. Each must be in so many toxic
    and so few other texts that chance hardly explains it.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,20}"), F.lit(0))
    starts = F.flatten(F.transform(F.array_distinct(words), lambda w: F.array(w, *(F.left(w, F.lit(n)) for n in range(4, 9)))))
    in_texts = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")
    totals = examples.agg(*in_texts).first()
    counts = examples.select("toxic", F.explode(F.array_distinct(starts)).alias("word")).groupBy("word").agg(*in_texts)
    ratio = ((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) / ((F.col("other") + 0.5) / (totals["other"] + 1))
    evidence = F.col("toxic") * F.log(ratio)
    found = counts.where(evidence > LEAST_EVIDENCE).orderBy(F.desc(evidence), F.desc(F.char_length("word")), "word").limit(16 * most)
    words = [r["word"] for r in found.collect()]
    alike, chosen = Landmarks(words).weights, []
    for k in range(len(words)):
        if len(chosen) < most and (alike[:, chosen].T @ alike[:, k] < 0.9).all():
            chosen.append(k)
    return [words[k] for k in chosen]


def train_toxicity(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_landmarks: int = 64) -> ToxicityModel:
    """Fit the model on texts of ``doc_id, text`` whose ``doc_id, toxic`` is known.

    At most ``most_examples`` labels are used, chosen by a hash of their ids.
    The driver sees one short row of landmark similarities per example.
    """
    spark = docs.sparkSession
    ship_library(spark)
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxic-examples")
    model = ToxicityModel(telling_words(examples, most_landmarks))
    if not model.landmarks.size:
        return model
    shared = spark.sparkContext.broadcast(model.landmarks)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                found = shared.value.similarity(block)
                text, landmark = np.nonzero(found)
                bounds = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(row, len(block)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(landmark)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(found[text, landmark]))], ["toxic", "landmark", "near"])

    rows = examples.mapInArrow(compared, "toxic boolean, landmark array<long>, near array<double>").toArrow().combine_chunks()
    similarity = np.zeros((len(rows), model.landmarks.size))
    landmark, near = (rows.column(c).combine_chunks() for c in ("landmark", "near"))
    similarity[np.repeat(np.arange(len(rows)), landmark.value_lengths().to_numpy(zero_copy_only=False)),
               landmark.flatten().to_numpy()] = near.flatten().to_numpy()
    model.fit(similarity, rows.column("toxic").to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` of each whole text; scores run from 0 to 1, and 0.5 and more is toxic.

    A word counts as an insult that the model knows also if letters are put in
    or left out, or if spaces or signs stand between its letters. Null texts
    count as empty, repeated rows are scored one by one, null ids are kept, an
    empty table gives no rows and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(block)),
                                                  pa.array(shared.value.scores(block))], ["doc_id", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scored, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether an id belongs to the share of documents that no model is trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == 0


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                                              "score", "predicted")
