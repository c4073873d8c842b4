"""User SQL applied to a table while it is loaded.

The SQL text names its input ``__table__`` and runs as written, comments and a
closing semicolon included. Text that does not parse raises here, before
anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The load SQL shipped with the refined loads: add the partition's date.
ADD_INGEST_DATE_SQL = "SELECT *, to_date(dt, 'yyyy-MM-dd') AS ingest_date FROM __table__"


def apply_sql(df: DataFrame, sql: str, name: str = "__table__") -> DataFrame:
    """The result of ``sql`` with ``df`` visible as ``name`` while the text is read.

    A temporary view that had the name before has it again afterwards.
    """
    spark = df.sparkSession
    hidden = spark.table(name) if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary else None
    df.createOrReplaceTempView(name)
    try:
        return spark.sql(sql)
    finally:
        if hidden is None:
            spark.catalog.dropTempView(name)
        else:
            hidden.createOrReplaceTempView(name)
