"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dataloom.session import new_run_dir

# Bytes that a Python worker gets at once. Spark and the worker each hold such a batch, once per task.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for the jobs that run Python there.

    The session's batches for Python are also limited to BATCH_BYTES, as a number
    of rows does not bound the memory of texts. A limit that the user chose stays.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp()) / "dataloom.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in package.rglob("*.py"):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _SHIPPED.add(context.applicationId)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: work after it never repeats the work before it,
    also when executors are lost, and values such as partition numbers stay fixed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
