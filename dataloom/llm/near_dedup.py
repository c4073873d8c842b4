"""Near-duplicate documents by weighted MinHash over word shingles, verified exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.llm.components import components
from dataloom.llm.tables import ship_library, stored, table
from dataloom.llm.words import TextBlock, mixed, sums_before, text_blocks

# A pair of similarity s shares a band with probability 1 - (1 - s**ROWS)**BANDS: 0.9998 at 0.8.
BANDS, ROWS = 36, 7
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word shingles of each text: text number, shingle hash, count.

    A text of fewer words than a shingle has one shingle, all its words.
    """
    at, hashes = block.windows(size)
    texts = block.text_of_words[at]
    n_words = np.diff(block.first_word)
    short = np.flatnonzero(n_words < size)
    texts, hashes = np.r_[texts, short], np.r_[hashes, sequence_hashes(block)[short]]
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    first = np.flatnonzero(np.r_[True, (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])][:len(texts)])
    return texts[first], hashes[first], np.diff(np.r_[first, len(texts)])


def sequence_hashes(block: TextBlock) -> np.ndarray:
    """A hash of all words of each text in their order."""
    n = np.diff(block.first_word)
    place = np.arange(len(block.word_hashes)) - np.repeat(block.first_word[:-1], n)
    sums = sums_before(mixed(block.word_hashes + place.astype(np.uint64) * _STEP))
    return mixed(sums[block.first_word[1:]] - sums[block.first_word[:-1]] + n.astype(np.uint64))


def bag_signatures(texts: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_texts: int,
                   size: int) -> np.ndarray:
    """BagMinHash signatures; two agree in a component with the probability of their weighted Jaccard similarity.

    Weights are cut into the ranges (0, 1], (1, 2], (2, 4], (4, 8], ... Every
    shingle has a Poisson process on each range up to its count: points come in
    the order of time, each with a random component and a random height in the
    range, and count if the height is at most the weight. Texts that share a
    shingle share these points up to the smaller count. A component keeps its
    earliest point, and a process ends once its time is past all of them.
    """
    parts = []
    for level in range(int(counts.max(initial=1) - 1).bit_length() + 1):
        low = (1 << level) >> 1
        has = counts > low
        parts.append((texts[has], mixed(hashes[has] + np.uint64(level) * np.full(1, _STEP)), counts[has] - low,
                      np.full(int(has.sum()), max(1, low))))
    text, seed, height, rate = map(np.concatenate, zip(*parts, strict=True))
    time = np.zeros(len(text))
    out = np.full((n_texts, size), np.inf)
    drawn, many = 0, 1
    while len(text):
        turns = (np.arange(drawn, drawn + many, dtype=np.uint64) + np.uint64(1)) * _STEP
        random = mixed(seed[:, None] + turns)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / rate[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        other = mixed(random ^ _STEP)
        component = (other >> np.uint64(32)) % np.uint64(size)
        counted = (other & np.uint64(0xFFFFFFFF)) % rate.astype(np.uint64)[:, None] < height.astype(np.uint64)[:, None]
        cells = (text[:, None] * size + component.astype(np.int64))[counted]
        np.minimum.at(out.reshape(-1), cells, times[counted])
        time = times[:, -1]
        going = time < out.max(axis=1)[text]
        text, seed, height, rate, time = (x[going] for x in (text, seed, height, rate, time))
        drawn, many = drawn + many, min(64, max(1, drawn))
    return out


def band_hashes(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of consecutive components, different for each band."""
    values = mixed(signatures.view(np.uint64)).reshape(len(signatures), bands, rows)
    turn = mixed(np.arange(1, rows + 1, dtype=np.uint64))
    return mixed((values * turn).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _STEP)


def signature_table(texts: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, words_hash, n_shingles, bands`` of each document; documents equal in words_hash have equal words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                found = shingle_counts(block, shingle)
                hashes = band_hashes(bag_signatures(*found, len(block), bands * rows), bands, rows)
                n = np.bincount(found[0], found[2], minlength=len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)), pa.array(sequence_hashes(block).view(np.int64)),
                     pa.array(n), pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, bands, dtype=np.int32)),
                                                           pa.array(hashes.reshape(-1).view(np.int64)))],
                    ["doc_id", "words_hash", "n_shingles", "bands"])

    return texts.mapInArrow(signed, "doc_id long, words_hash long, n_shingles long, bands array<long>")


def shingle_table(texts: DataFrame, shingle: int) -> DataFrame:
    """``doc, shingle, n``: each shingle of each text with its count."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column("text")):
                of, hashes, counts = shingle_counts(block, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(block)).take(pa.array(of)), pa.array(hashes.view(np.int64)),
                     pa.array(counts.astype(np.int32))], ["doc", "shingle", "n"])

    return texts.mapInArrow(listed, "doc long, shingle long, n int")


def rare_shingle_pairs(apart: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Pairs of texts of different classes that can be similar enough; no such pair is left out.

    With every text's shingles sorted from rare to common, two similar texts
    must share one of their first: few enough can differ. The shorter text needs
    a larger share in common, so fewer of its shingles have to be looked at.
    All that two texts share lies at or after the first shingle they share, so
    a pair only meets on a shingle with enough of both texts left from there.
    Texts that only share what a whole group has in common never meet.
    """
    found = shingle_table(texts, shingle)
    seen = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    by_rarity = Window.partitionBy("doc").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("n").over(Window.partitionBy("doc"))
    first = (found.join(seen, "shingle")
             .select("doc", "shingle", size.alias("size"), F.coalesce(F.sum("n").over(by_rarity), F.lit(0)).alias("slot")))
    needed = lambda share: F.col("size") - F.ceil(share * F.col("size") - 1e-6)
    first = stored(first.where(F.col("slot") <= needed(similarity)).join(apart, "doc"), "rare-shingles")
    short = (first.where(F.col("slot") <= needed(2 * similarity / (1 + similarity)))
             .select("shingle", *[F.col(c).alias(f"{c}2") for c in ("doc", "size", "slot", "common", "root")]))
    most_shared = F.least("common", "common2", F.col("size") - F.col("slot"), F.col("size2") - F.col("slot2"))
    return (first.join(short, "shingle")
            .where((F.col("root") != F.col("root2")) & (F.struct("size2", "doc2") < F.struct("size", "doc"))
                   & (most_shared >= similarity / (1 + similarity) * (F.col("size") + F.col("size2")) - 1e-6))
            .select(F.least("doc", "doc2").alias("a"), F.greatest("doc", "doc2").alias("b")).distinct())


def similar_pairs(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle multisets overlap enough: sum of minima over sum of maxima."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, left in text_blocks(batch.column("a_text")):
                n = len(left)
                overlap, total = np.zeros(n), np.zeros(n)
                for at, right in text_blocks(batch.column("b_text").slice(row, n)):
                    rows = slice(at, at + len(right))
                    a, b = shingle_counts(left, shingle), shingle_counts(right, shingle)
                    own = np.uint64(0x632BE59BD9B4E019)
                    keys = [mixed(h ^ (t.astype(np.uint64) * own)) for t, h in ((a[0] - at, a[1]), (b[0], b[1]))]
                    _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                    overlap[rows] = np.bincount(b[0][j], np.minimum(a[2][i], b[2][j]), minlength=len(right))
                    total[rows] = (np.bincount(a[0], a[2], minlength=n)[rows]
                                   + np.bincount(b[0], b[2], minlength=len(right)))
                close = overlap >= similarity * (total - overlap) - 1e-9
                yield batch.select(["a", "b"]).slice(row, n).filter(pa.array(close))

    one, two = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "a_text", "b_text").mapInArrow(verified, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Put every document into a class of near-duplicates, named by its smallest id.

    Two texts are linked if the multisets of their ``shingle``-word runs have a
    weighted Jaccard similarity of at least ``similarity``; classes are what
    links join. Texts of equal words are one text from the start. BagMinHash
    bands propose pairs, of which every accepted one is verified on the texts.

    A bucket of equal bands is not expanded into all pairs: its members are
    first compared with its best connected one. Texts of buckets that then still
    hold several classes are compared where they share rare shingles.

    Returns ``doc_id, class_id``, one row per row of ``docs``. Null texts count
    as empty, texts without words are copies of each other, rows that share an
    id share a class, a null id has a null class, an empty table gives no rows.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(signature_table(texts, shingle, BANDS, ROWS), "signatures")
    firsts = (signed.where("doc_id is not null").groupBy("words_hash")
              .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    members = firsts.select("doc", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")

    # A text cannot overlap another in shingles that it alone has. This exact bound leaves out texts that
    # resemble many others, though none closely enough, before any pair is formed.
    some = lambda ids: (texts.join(ids.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]))
    own = (shingle_table(some(members), shingle).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("texts"), F.min("doc").alias("doc"), F.sum("n").alias("n"))
           .where("texts = 1").groupBy("doc").agg(F.sum("n").alias("own")))
    members = members.join(own, "doc", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    smallest = members.groupBy("bucket").agg(F.min("n").alias("smallest"))
    closest = F.col("common") / (F.col("n") + F.greatest("smallest", "common") - F.col("common"))
    members = stored(members.join(smallest, "bucket").where(closest >= similarity - 1e-9)
                     .select("doc", "n", "common", "bucket", "size"), "buckets")

    # Round one: each bucket's members against the one that shares most buckets with others.
    ties = members.groupBy("doc").agg(F.sum("size").alias("ties"))
    hubs = (members.join(ties, "doc").groupBy("bucket")
            .agg(F.max(F.struct("ties", F.col("doc").alias("hub"), F.col("n").alias("hub_n"),
                                F.col("common").alias("hub_common"))).alias("h")).select("bucket", "h.*"))
    share = similarity / (1 + similarity)  # of both texts' shingles that a close enough pair has in common
    alike = F.least("common", "hub_common") >= share * (F.col("n") + F.col("hub_n")) - 1e-9
    stars = stored(members.join(hubs, "bucket").where((F.col("doc") != F.col("hub")) & alike)
                   .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct(), "star-pairs")
    ends = stars.select(F.explode(F.array("a", "b")).alias("doc"))
    links = stored(similar_pairs(stars, some(ends), shingle, similarity), "links")
    classes = components(links)

    # Round two: texts in buckets that still hold several classes, except pairs already compared.
    named = (members.join(classes.withColumnRenamed("node", "doc"), "doc", "left")
             .withColumn("root", F.coalesce("root", "doc")))
    split = named.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = stored(named.join(split, "bucket", "left_semi").select("doc", "common", "root").distinct(), "apart")
    rest = rare_shingle_pairs(apart, some(apart), shingle, similarity).join(stars, ["a", "b"], "left_anti")
    rest = stored(rest, "rest-pairs")
    more = stored(similar_pairs(rest, some(apart), shingle, similarity), "links")
    if not more.isEmpty():
        classes = components(links.union(more))

    same_words = signed.select("doc_id", "words_hash").join(firsts.select("words_hash", "doc"), "words_hash", "left")
    smallest = classes.groupBy("root").agg(F.min("node").alias("class_id"))
    named = classes.join(smallest, "root").select(F.col("node").alias("doc"), "class_id")
    return (same_words.join(named, "doc", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc")).alias("class_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicates: the one with the smallest id, also where rows share an id or have none."""
    every = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    numbered = stored(every.withColumn("row", F.monotonically_increasing_id()), "numbered")
    classes = near_duplicates(numbered, id_column="row", text_column="doc.text").withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    firsts = (numbered.select("row", order.alias("order")).join(classes, "row").groupBy("class_id")
              .agg(F.min("order").alias("first")).select("first.row"))
    return numbered.join(firsts, "row", "left_semi").select("doc.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(table(spark, root, "documents"))
