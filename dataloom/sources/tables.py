"""Date-partitioned tables in a folder: create if absent, replace a day's partition,
append, read back with the declared types, and expire old partitions.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.operators.shape import conform
from dataloom.schemas import struct_of
from dataloom.session import new_run_dir, setting

WRITE_MODES = ("replace", "append")
RETENTION = "retention"
RETENTION_DDL = "table_name string, date_column string, cutoff date"
WRITE_TASK_BYTES = 16 << 20  # bytes, shuffled or read from files, that one task writes
OPEN_FILES = 16  # partitions that one task writes side by side; rows of more are sorted first


class Warehouse:
    """A folder of Parquet tables, each partitioned by a date column (``ingest_date``).

    Writes coerce rows to the table's declared types. ``mode="replace"``
    (the default) swaps only the partitions present in the written rows, so
    rerunning a day does not duplicate it; ``mode="append"`` adds rows.
    Rows are gathered by partition before they are written, so that a day has a
    few files of good size; a day of more than ``WRITE_TASK_BYTES`` is written
    by several tasks at once. ``gather=False`` saves that shuffle for the rows of
    one day that come from a table stored by day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()
        self._known: set[str] = set()
        self._cutoffs: dict[str, tuple[str, object]] | None = None

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new warehouse under the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, label))

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, label: str) -> Iterator[Warehouse]:
        """A new warehouse for tables that only one job needs; its folder is deleted when the block ends."""
        warehouse = cls.for_run(spark, label)
        try:
            yield warehouse
        finally:
            path, fs = warehouse._fs_path(warehouse.root)
            fs.delete(path, True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (a file-system metadata call, no Spark job)."""
        if name in self._known:
            return True
        path, fs = self._fs_path(self.path(name))
        if fs.exists(path):
            self._known.add(name)
            return True
        return False

    def ensure(self, name: str, ddl: str, partition_by: Sequence[str] = ("ingest_date",)) -> str:
        """Create the table (typed, partitioned, empty) if it does not exist yet."""
        if name in self._created or self.exists(name):
            return self.path(name)
        empty = self.spark.createDataFrame([], struct_of(self.spark, ddl))
        # A partition without rows holds the column types, so that any reader finds them.
        first = "/".join(f"{c}={'1970-01-01' if c.endswith('date') else '0'}" for c in partition_by)
        empty.drop(*partition_by).coalesce(1).write.mode("ignore").parquet(f"{self.path(name)}/{first}")
        self._created.add(name)
        self._known.add(name)
        return self.path(name)

    def write(self, df: DataFrame, name: str, ddl: str, mode: str = "replace",
              partition_by: Sequence[str] = ("ingest_date",), gather: bool = True) -> None:
        """Write ``df`` into the table, coerced to its declared types."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}")
        self.ensure(name, ddl, partition_by)
        rows = conform(df, struct_of(self.spark, ddl))
        settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": WRITE_TASK_BYTES,
                    "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES}
        if gather:
            rows = rows.hint("rebalance", *partition_by)
        else:
            settings["spark.sql.files.maxPartitionBytes"] = WRITE_TASK_BYTES
        writer = rows.write.partitionBy(*partition_by)
        if mode == "replace":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        with ExitStack() as held:
            for key, value in settings.items():
                held.enter_context(setting(self.spark, key, str(value)))
            writer.parquet(self.path(name))
        self._known.add(name)

    def read(self, name: str, ddl: str) -> DataFrame:
        """The table with its declared types (empty if it was never written), without expired partitions."""
        schema = struct_of(self.spark, ddl)
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        if name == RETENTION or name not in self.cutoffs():
            return rows
        column, cutoff = self.cutoffs()[name]
        return rows.where(F.col(column) > F.lit(cutoff))

    def cutoffs(self) -> dict[str, tuple[str, object]]:
        """The date column and the last expired date of every table with an expiry, as stored in the warehouse."""
        if self._cutoffs is None:
            stored = self.read(RETENTION, RETENTION_DDL).groupBy("table_name", "date_column").agg(F.max("cutoff").alias("cutoff"))
            self._cutoffs = {r["table_name"]: (r["date_column"], r["cutoff"]) for r in stored.collect()}
        return self._cutoffs

    def partition_counts(self, name: str, ddl: str, column: str = "ingest_date") -> DataFrame:
        """Rows per partition value of a table."""
        return self.read(name, ddl).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))

    def expire(self, name: str, ddl: str, days: int, as_of: str, column: str = "ingest_date") -> list:
        """Drop the partitions whose date is missing or not later than ``as_of - days``; returns their values.

        The warehouse stores the cutoff, so that expired partitions are gone for
        every later reader and never return, not even when their rows are
        written again. Folders are only deleted in tables that this object
        created; those of an older table stay on disk, where no read touches
        them, until their owner removes them (see ``expired_folders``).
        """
        cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
        values = (self.read(name, ddl).select(column).distinct()
                  .where(F.col(column).isNull() | (F.col(column) <= cutoff)).collect())
        expired = [r[0] for r in values]
        last = datetime.date.fromisoformat(as_of) - datetime.timedelta(days=days)
        if name not in self.cutoffs() or self.cutoffs()[name][1] < last:
            entry = self.spark.createDataFrame([(name, column, last)], RETENTION_DDL)
            self.write(entry, RETENTION, RETENTION_DDL, mode="append", partition_by=("table_name",))
            self._cutoffs = None
        if name in self._created:
            for value in expired:
                path, fs = self._fs_path(self._folder(name, column, value))
                fs.delete(path, True)
        return expired

    def _folder(self, name: str, column: str, value: object) -> str:
        return f"{self.path(name)}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value.isoformat()}"

    def expired_folders(self, name: str, ddl: str) -> list[str]:
        """Folders of expired partitions that are still on disk, for the table's owner to remove."""
        if name not in self.cutoffs() or not self.exists(name):
            return []
        column, cutoff = self.cutoffs()[name]
        rows = self.spark.read.schema(struct_of(self.spark, ddl)).parquet(self.path(name))
        values = rows.where(F.col(column).isNull() | (F.col(column) <= F.lit(cutoff))).select(column).distinct().collect()
        return sorted(self._folder(name, column, r[0]) for r in values)
