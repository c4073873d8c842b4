"""Mix sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom.llm.ranks import running_positions
from dataloom.llm.tables import stored, table

WORD = r"[^\x20\x09-\x0D]+"
SPREAD = 64  # parts into which the rows of one source are dealt when they meet its target


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's size and the number of words that the mix should take from it.

    Sources in code point order (null last) take ``weights`` in turn. They
    divide ``share`` times all words by weight; a target stops at ``most``
    times its source's size and what is left over is divided among the others.
    With sources sorted by size per weight, those that stop come first, so
    running sums find the level at which all others are filled.
    """
    sources = sized.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy("no_source", "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
               .withColumn("stop", most * F.col("source_size")))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "no_source", "source")
    earlier, later = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (budget - F.coalesce(F.sum("stop").over(earlier), F.lit(0.0)))
                                 / F.sum("weight").over(later))
    stops = F.col("stop") <= F.col("level") * F.col("weight")
    sources = sources.withColumn("stops", stops)
    level = F.min_by("level", F.when(~F.col("stops"), F.col("stop") / F.col("weight"))).over(everything)
    return sources.select("no_source", "source", "source_size",
                          F.when(F.col("stops"), F.col("stop")).otherwise(level * F.col("weight")).alias("target"))


def with_source_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each row to the one row of facts of its source.

    The facts are repeated for every part of a source, so that a source with most
    of the rows is spread over many tasks and later sums are combined there first.
    """
    parts = facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (rows.withColumn("part", F.pmod("position", F.lit(SPREAD)).cast("int"))
            .join(parts, ["no_source", "source", "part"]).drop("part"))


def copies_at(position: Column, rate: Column, offset: Column) -> Column:
    """How many integers the running sum of ``rate`` crosses at this position, starting from ``offset``."""
    return F.floor((position + 1) * rate + offset) - F.floor(position * rate + offset)


def nearest_offsets(mixed: DataFrame, seed: int, tried: int = 16) -> DataFrame:
    """Of some random offsets, each source's one whose sample comes nearest to its target.

    A few very long documents can otherwise leave a small source well off its target.
    """
    starts = [F.pmod(F.xxhash64("no_source", "source", F.lit(seed + k)), F.lit(1 << 20)) / float(1 << 20)
              for k in range(tried)]
    taken = mixed.groupBy("no_source", "source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * copies_at(F.col("position"), F.col("rate"), u)).alias(f"taken{k}")
          for k, u in enumerate(starts)])
    tries = F.array(*[F.struct(F.abs(F.col(f"taken{k}") - F.col("target")).alias("miss"), u.alias("start"))
                      for k, u in enumerate(starts)])
    return taken.select("no_source", "source", F.array_min(tries)["start"].alias("start"))


def sample_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                   seed: int = 17, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source", carried: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    Within a source all documents have the same expected number of copies,
    target / size. Sorted by length, their running sum starts at a random
    offset, and a document is taken once for every integer that the sum
    crosses. Long and short documents are thus taken in the same proportion.

    Returns ``doc_id, size, source_size, target, taken, copies``, where size
    counts words (null text: 0) and taken is size times copies. The seed fixes
    the result. A null source is a source of its own, repeated rows are sampled
    one by one, an empty table gives no rows and other columns are ignored,
    except that ``carried`` ones are returned too and order rows that share an id.
    """
    sized = docs.select(F.col(id_column).alias("doc_id"),
                        F.col(source_column).isNull().alias("no_source"),
                        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"),
                        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        *carried)
    sized = sized.withColumn("mixed", F.xxhash64("doc_id", F.lit(seed)))
    placed = running_positions(sized, ["size", "mixed", "doc_id", *carried], ["no_source", "source"], label="mix")
    targets = source_targets(placed, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    mixed = with_source_facts(placed, targets).withColumn("rate", rate)
    offsets = nearest_offsets(mixed, seed)
    mixed = (with_source_facts(mixed, offsets)
             .withColumn("copies", copies_at(F.col("position"), F.col("rate"), F.col("start")).cast("int")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies", *carried)


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents, each row as many times as ``sample_sources`` takes it, also where ids are null or shared."""
    # Stored, so that both sides of the join see the same row numbers.
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    keyed = rows.withColumn("__text", F.xxhash64(settings.get("text_column", "text")))
    taken = (sample_sources(keyed, **settings, carried=["__text", "__row"]).where("copies > 0")
             .select("__row", F.col("copies").alias("__copies")))
    return (rows.join(taken, "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns))


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the number of words that the training mix takes from each."""
    return sample_sources(table(spark, root, "documents")).drop("copies")
