"""Reading the bank's feeds and reference tables from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.sources.tables import Warehouse

FEEDS = ("raw_customers", "raw_cards", "raw_merchants", "raw_auths")
CODE_TABLES = ("card_read_types", "trans_types", "payment_methods", "swipe_codes")
LOOKUP_TABLES = ("mcc_codes", *CODE_TABLES, "zip_areas")

# Entity names the quality results and the catalog use for each raw feed.
FEED_ENTITIES = {
    "raw_customers": "customers_data",
    "raw_cards": "cc_customers_data",
    "raw_merchants": "merchants_data",
    "raw_auths": "auth_data",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The four feeds: as the bank delivers them, or refined."""
    customers: DataFrame
    cards: DataFrame
    merchants: DataFrame
    auths: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Feeds:
        return cls(*(read_table(spark, root, n) for n in FEEDS))


@dataclass(frozen=True)
class CodeTables:
    """The four authorization code lookups."""
    card_read_types: DataFrame
    trans_types: DataFrame
    payment_methods: DataFrame
    swipe_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> CodeTables:
        return cls(*(read_table(spark, root, n) for n in CODE_TABLES))


def filed_by_day(warehouse: Warehouse, feed: DataFrame, name: str, days: Sequence[str]) -> DataFrame:
    """The feed's rows of ``days``, stored by arrival day (``dt``), so that a run on one day reads only that day.

    A feed that is already stored in folders by ``dt`` is returned as it is.
    """
    files = feed.inputFiles()
    if files and all("/dt=" in f for f in files):
        return feed
    ddl = feed.schema.toDDL()
    warehouse.write(feed.where(F.col("dt").isin(sorted(set(days)))), name, ddl, partition_by=("dt",))
    return warehouse.read(name, ddl)


def scan_partitioned(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """A folder partitioned as ``<key>=<value>/`` with partition values as declared in ``ddl``.

    Partition columns come from the folder names. Declaring the schema keeps a
    date-like partition value such as ``dt=2024-03-14`` as text, where
    inference would turn it into a date.
    """
    return spark.read.format(fmt).schema(ddl).load(path)
