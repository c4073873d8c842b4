"""Balanced training shards: the corpus in one global order, cut at equal numbers of bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.ranks import running_positions
from dataloom.llm.tables import table


def assign_shards(docs: DataFrame, shards: int = 8, whole_copies: float = 0.01,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document a shard of nearly equal bytes and a gapless slot within it.

    Documents are ordered by a hash of their text, which mixes sources and
    puts copies next to each other. A global prefix sum of sizes comes from
    per-partition totals, and the order is cut at equal targets. A cut that
    would part copies of one text moves to their start if together they weigh
    at most ``whole_copies`` of a shard; larger groups are cut like any others.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: size
    is the text's UTF-8 bytes plus one (a null text has none), law is
    ``bytes``, grown_shard is null. Repeated rows are placed one by one; an
    empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.select(F.col(id_column).alias("doc_id"),
                        (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.xxhash64(text).alias("copies"))
    placed = running_positions(sized, ["copies", "doc_id"], sums=["size"], label="shards")
    placed = placed.withColumn("shard", _shard_of(F.col("size_before"), _cuts(placed, shards, whole_copies)))
    # One row per shard: where it starts in the global order.
    starts = dict(placed.groupBy("shard").agg(F.min("position")).collect())
    first = F.element_at(F.array(*[F.lit(starts.get(k, 0)) for k in range(shards)]), F.col("shard") + 1)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("position") - first).cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def _cuts(placed: DataFrame, shards: int, whole_copies: float) -> list[int]:
    """The byte offsets at which shards 1, 2, ... start; the driver sees one row per cut."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    cuts = [total * k // shards for k in range(1, shards)]
    inside = [(F.col("size_before") < c) & (F.col("size_before") + F.col("size") > c) for c in cuts]
    edge = F.lit(False)
    for found in inside:
        edge = edge | found
    parted = [r[0] for r in placed.where(edge).select("copies").distinct().collect()]
    groups = (placed.where(F.col("copies").isin(parted)).groupBy("copies")
              .agg(F.min("size_before").alias("start"), F.sum("size").alias("size")).collect())
    for g in groups:
        if g["size"] <= whole_copies * total / shards:
            cuts = [g["start"] if g["start"] < c < g["start"] + g["size"] else c for c in cuts]
    return cuts


def _shard_of(offset, cuts: list[int]):
    passed = F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda cut: cut <= offset)
    return F.size(passed) if cuts else F.lit(0)


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents as one folder per shard (``shard=0``, ...); ids must be unique."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    docs.join(placed, "doc_id").write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return assign_shards(table(spark, root, "documents"), shards=8)
