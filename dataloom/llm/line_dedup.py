"""Remove runs of lines that an earlier document already has, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.llm.mixing import WORD
from dataloom.llm.tables import stored, table


def line_windows(keyed: DataFrame, run: int, words: int) -> DataFrame:
    """Every window of lines that counts as a run, with its fingerprint, the smallest line hash in it.

    A window has ``run`` lines, or fewer that hold at least ``words`` words or are
    the whole text. One that two shorter windows cover is left out, as these
    repeat wherever it does. Neighbouring windows mostly share their smallest
    line, so few lines become fingerprints, yet equal windows always have equal ones.
    """
    lines = F.split("text", "\n")
    blank = F.xxhash64(F.lit(""))
    size = F.size("hashes")

    def wordy(start: Column, first: int, length: int) -> Column:
        return sum(F.get("words", start + k) for k in range(first, first + length)) >= words

    def windows_at(start: Column) -> Column:
        """The windows that begin at one line; each holds a few hashes, however long the text is."""
        windows = []
        for length in range(1, run + 1):
            hashes = F.array(*[F.get("hashes", start + k) for k in range(length)])
            counts = F.lit(True) if length == run else wordy(start, 0, length)
            if length > 1:
                counts = counts & ~(wordy(start, 0, length - 1) & wordy(start, 1, length - 1))
            found = F.when((start + length <= size) & counts,
                           F.struct(start.alias("start"), hashes.alias("hashes"), F.xxhash64(hashes).alias("lines")))
            if length < run:
                # A short text only equals other whole texts, not the same lines within a longer one.
                whole = (start == 0) & (size == length) & ~wordy(start, 0, length)
                found = found.when(whole, F.struct(start.alias("start"), hashes.alias("hashes"),
                                                   F.xxhash64(hashes, F.lit("whole")).alias("lines")))
            windows.append(found)
        return F.array_compact(F.array(*windows))

    fingerprint = F.array_min(F.filter("window.hashes", lambda line: line != blank))
    return (keyed.where("text is not null")
            .select("doc_id", "row_key", F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
                    F.transform(lines, lambda line: F.regexp_count(line, F.lit(WORD))).alias("words"))
            .select("doc_id", "row_key", F.explode(F.flatten(F.transform(F.sequence(F.lit(0), size - 1), windows_at))).alias("window"))
            .select("doc_id", "row_key", "window.start", F.size("window.hashes").alias("length"),
                    fingerprint.alias("fingerprint"),
                    (F.col("window.start") + F.array_position("window.hashes", fingerprint) - 1).alias("at"), "window.lines")
            .where("fingerprint is not null"))


def repeated_lines(keyed: DataFrame, run: int, words: int) -> DataFrame:
    """Per document, the sorted numbers of its lines that lie in a run found earlier."""
    windows = stored(line_windows(keyed, run, words), "line-windows")
    # Winnowing: only fingerprints found at two places can lie in a repeated run.
    places = windows.select("fingerprint", "doc_id", "row_key", "at").distinct()
    found = places.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    # Extend each match both ways: all windows around a repeated fingerprint whose lines agree.
    matched = windows.join(found, "fingerprint", "left_semi")
    place = F.struct("doc_id", "row_key", "start")
    # Once written, both sides of the join are plain shuffles, so that Spark can split the windows of a frequent run.
    firsts = stored(matched.groupBy("lines").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("lines", "first"), "first-runs")
    later = matched.join(firsts, "lines").where(place != F.col("first"))
    # A run that overlaps its own first occurrence leaves that one whole.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
    start = F.when(same, F.greatest(F.col("start"), F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    end = F.col("start") + F.col("length") - 1
    removed = later.select("row_key", F.explode(F.sequence(start, end)).alias("line"))
    return removed.groupBy("row_key").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, run: int = 3, id_column: str = "doc_id",
                          text_column: str = "text", words: int = 20) -> DataFrame:
    """The documents without the lines that lie in a run found earlier.

    A run is at least ``run`` consecutive lines, or fewer that hold at least
    ``words`` words, so a long passage on one line goes and a short common
    sentence stays. A text shorter than that is a run only as a copy of a whole text.

    Documents are read in the order of their ids, lines in their order; a run
    is repeated if the same consecutive lines start at an earlier place, in
    another document or the same one. Runs of blank lines do not count. The
    first occurrence stays whole, and so does every row: a document whose lines
    are all repeated keeps an empty text.

    Returns the columns of ``docs`` plus ``lines_before`` and ``lines_removed``, which replace columns of these names.
    A null text stays null, rows equal in id and text keep the same lines, a
    null id comes first, and an empty table gives no rows.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    keyed = row.select("doc", F.col(f"doc.`{id_column}`").alias("doc_id"),
                       F.col(f"doc.`{text_column}`").alias("text"))
    keyed = keyed.withColumn("row_key", F.xxhash64("doc_id", "text"))
    removed = repeated_lines(keyed, run, words)
    lines = F.split("text", "\n")
    # Between two removed lines, and before the first and after the last, whole stretches stay.
    start = lambda k: F.when(k == 0, 0).otherwise(F.get("removed", k - 1) + 1)
    end = lambda k: F.coalesce(F.get("removed", k), F.size("lines"))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed")),
                                 lambda k: F.slice("lines", start(k) + 1, end(k) - start(k))))
    out = keyed.join(removed, "row_key", "left").withColumn("lines", lines)
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_column else F.col(f"doc.`{c}`").alias(c) for c in docs.columns
               if c not in ("lines_before", "lines_removed")]
    return out.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("lines_before"),
                      F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without their repeated runs of lines."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
