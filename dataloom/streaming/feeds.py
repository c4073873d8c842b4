"""Structured Streaming jobs over arriving feed partitions and landing files.

Every job reads a landing folder as a file stream, processes what is
available and stops (``availableNow``), and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* the refined and product streams write through Spark's file sink, which
  commits each micro-batch exactly once;
* the completeness stream keeps running counts in the state store and
  rewrites its (small) complete result per batch;
* the landing-file stream parses each micro-batch (a header must meet its
  data lines, which a per-batch join does) and replaces the batch's own
  partitions, so a replayed batch never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.operators.shape import add_ingest_date
from dataloom.plans.products import decode_auths
from dataloom.plans.checks import completeness_counts
from dataloom.sources.delimited import parse_landing_files
from dataloom.sources.feeds import CodeTables

AUTH_LANDING = f"{schemas.AUTH_FEED}, dt string"
LINES = "path string, line_no bigint, line string"


def _run_available(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def file_stream(spark: SparkSession, landing: str, ddl: str, max_files: int | None = None) -> DataFrame:
    """A landing folder of Parquet files (``dt=`` sub-folders become the ``dt`` column) as a stream."""
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def refine_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  ddl: str = AUTH_LANDING, partition_by: Sequence[str] = ("ingest_date", "dt")) -> None:
    """Copy arriving rows unchanged into a refined table with ``ingest_date``; exactly once."""
    rows = add_ingest_date(file_stream(spark, landing, ddl))
    _run_available(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                   .option("path", target).partitionBy(*partition_by))


def auth_table_stream(spark: SparkSession, landing: str, codes: CodeTables, target: str, checkpoint: str) -> None:
    """Keep auth_table current from arriving authorizations (codes decoded against static lookups)."""
    decoded = decode_auths(add_ingest_date(file_stream(spark, landing, AUTH_LANDING)), codes)
    _run_available(decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                   .option("path", target).partitionBy("ingest_date"))


def auth_quality_stream(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Running null and blank counts of card token and merchant id per arrival day.

    The counts live in the state store (checkpointed); each micro-batch writes
    the complete, small result as a new partition of ``target``.
    """
    counts = completeness_counts(file_stream(spark, landing, AUTH_LANDING), ["cc_token", "merchant_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    _run_available(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                   .foreachBatch(publish))


def latest_complete_result(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by ``auth_quality_stream``."""
    results = spark.read.parquet(target)
    newest = results.agg(F.max("batch_id").alias("__newest"))
    return results.join(newest, F.col("batch_id") == F.col("__newest")).drop("batch_id", "__newest")


def customer_file_stream(spark: SparkSession, landing: str, refined: str, quarantine: str,
                         checkpoint: str, max_files: int | None = None) -> None:
    """Parse arriving landing files (all lines of a file arrive together) into refined and quarantine tables."""
    schema = schemas.struct_of(spark, schemas.CUSTOMER_FEED)

    def load(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_landing_files(batch, schema)
        for rows, path, keys in ((good, refined, ("ingest_date", "dt", "batch_id")),
                                 (bad, quarantine, ("dt", "batch_id"))):
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))

    _run_available(file_stream(spark, landing, LINES, max_files).writeStream
                   .option("checkpointLocation", checkpoint).foreachBatch(load))


def read_refined_customers(spark: SparkSession, refined: str) -> DataFrame:
    """The refined customer rows written by ``customer_file_stream`` (the refined customer columns)."""
    ddl = f"{schemas.CUSTOMER_FEED}, ingest_date date, dt string, batch_id bigint"
    return spark.read.schema(ddl).parquet(refined).select(*schemas.CUSTOMER_COLUMNS, "dt", "ingest_date")
