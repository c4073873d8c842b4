"""Incremental, resumable copies of day partitions into refined tables.

A load log records which source partitions (``dt`` values) a table already
holds. A copy writes only partitions missing from the log, replacing exactly
those partitions in the target (so a copy interrupted after its write and
before its log entry is simply redone), and logs them only after the write
has committed. Rerunning or resuming never duplicates or loses a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.operators.shape import add_ingest_date
from dataloom.sources.tables import Warehouse

LOAD_LOG = "load_log"
LOAD_LOG_DDL = "entity string, unit string, loaded_at timestamp"


def loaded_units(warehouse: Warehouse, entity: str) -> DataFrame:
    """The partition values already copied into ``entity``."""
    return (warehouse.read(LOAD_LOG, LOAD_LOG_DDL).where(F.col("entity") == entity)
            .select("unit").distinct())


def mark_loaded(warehouse: Warehouse, entity: str, units: Sequence[str]) -> None:
    log = warehouse.spark.createDataFrame([(entity, u) for u in units], "entity string, unit string") \
        .withColumn("loaded_at", F.current_timestamp())
    warehouse.write(log, LOAD_LOG, LOAD_LOG_DDL, mode="append", partition_by=("entity",))


def new_units(source: DataFrame, warehouse: Warehouse, entity: str, unit: str = "dt") -> list[str]:
    """Partition values of ``source`` not yet copied (one value per source partition, so few)."""
    present = source.select(F.col(unit).alias("unit")).where(F.col("unit").isNotNull()).distinct()
    missing = present.join(loaded_units(warehouse, entity), "unit", "left_anti")
    return sorted(r[0] for r in missing.collect())


def copy_new_partitions(source: DataFrame, warehouse: Warehouse, entity: str, ddl: str,
                        transform: Callable[[DataFrame], DataFrame] = add_ingest_date,
                        unit: str = "dt", partition_by: Sequence[str] = ("ingest_date", "dt")) -> list[str]:
    """Copy the source partitions not yet in ``entity``; returns the partition values copied.

    The filter on the partition values reaches the source scan, so only new
    partitions are read.
    """
    units = new_units(source, warehouse, entity, unit)
    if not units:
        return []
    rows = transform(source.where(F.col(unit).isin(units)))
    warehouse.write(rows, entity, ddl, mode="replace", partition_by=partition_by)
    mark_loaded(warehouse, entity, units)
    return units
