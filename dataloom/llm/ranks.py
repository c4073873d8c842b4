"""Positions and running sums over a whole sorted table, built from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dataloom.llm.tables import stored


def running_positions(df: DataFrame, order: Sequence[str], group: Sequence[str] = (),
                      sums: Sequence[str] = (), label: str = "ranks") -> DataFrame:
    """Add each row's 0-based ``position`` in its group and ``<column>_before``, sums over earlier rows.

    Rows are range-partitioned by group and order, so a group that holds most
    of the table is spread over many tasks. Each task numbers its own range;
    the totals of earlier ranges (one row per range and group) are then added.
    ``group`` columns must not be null. ``order`` should tell rows apart; rows
    equal in it take adjoining positions in any order.
    """
    ranged = stored(df.repartitionByRange(*group, *order).withColumn("range_no", F.spark_partition_id()), label)
    place = ["range_no", *group]
    totals = ranged.groupBy(*place).agg(F.count(F.lit(1)).alias("__rows"),
                                        *[F.sum(c).alias(f"__{c}") for c in sums])
    earlier = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    added = totals.select(*place, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_added")
                                    for c in ["__rows", *[f"__{c}" for c in sums]]])
    inside = Window.partitionBy(*place).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.select("*", (F.row_number().over(inside) - 1).alias("__at"),
                             *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}_at") for c in sums])
    return (numbered.join(added, place)
            .select(*df.columns, (F.col("__at") + F.col("__rows_added")).alias("position"),
                    *[(F.col(f"__{c}_at") + F.col(f"__{c}_added")).alias(f"{c}_before") for c in sums]))
