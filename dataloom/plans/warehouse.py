"""The whole warehouse, day after day: refine the feeds, expire old cards, write every product."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.plans import products
from dataloom.plans.calendar import WORKING_DATE
from dataloom.plans.jobs import card_analytics_day
from dataloom.plans.loads import ensure_product_tables, refine_feeds, refined_ddl
from dataloom.sources.feeds import FEED_ENTITIES, FEEDS, CodeTables, Feeds, read_table
from dataloom.sources.tables import Warehouse

CARD_DAYS = 365  # refined card data is kept for so many days
PRODUCTS = ("customer_data", "customer_keysets", "tokenized_customer_data", "cc_customer_data", "core_merchants", "auth_table",
            "credit_card_transaction_data")
TABLES = {FEED_ENTITIES[f]: refined_ddl(f) for f in FEEDS} | {n: schemas.PRODUCT_TABLES[n] for n in PRODUCTS}
RUN_LOG = "run_log"
RUN_LOG_DDL = "run_no bigint, table_name string, ingest_date date, rows bigint"


def warehouse_day(warehouse: Warehouse, root: str, date: str) -> None:
    """Load what the feeds brought up to ``date`` and write that day's partition of every product.

    Products are built from the refined tables. All that a run needs to know
    of earlier ones is stored in the warehouse: which feed partitions are
    copied, which cards are expired and which rows have a key. So a rerun
    changes nothing, and a run that stopped is simply run again.
    """
    spark = warehouse.spark
    ensure_product_tables(warehouse)
    refine_feeds(warehouse, spark, root, upto=date)
    cards = FEED_ENTITIES["raw_cards"]
    warehouse.expire(cards, TABLES[cards], CARD_DAYS, date)
    feeds = Feeds(*(warehouse.read(FEED_ENTITIES[f], refined_ddl(f)) for f in FEEDS))
    warehouse.write(products.customer_data(feeds.customers, date), "customer_data", schemas.CUSTOMER_DATA)
    products.build_tokenized_customers(warehouse, feeds.customers, date)
    card_analytics_day(warehouse, feeds, read_table(spark, root, "mcc_codes"), CodeTables.read(spark, root), date)


def log_run(warehouse: Warehouse, run_no: int) -> None:
    """Store how many rows each partition of each table has after a run."""
    counts = [warehouse.partition_counts(name, ddl).select(F.lit(run_no).alias("run_no"), F.lit(name).alias("table_name"),
                                                           "ingest_date", "rows") for name, ddl in TABLES.items()]
    warehouse.write(reduce(DataFrame.unionByName, counts), RUN_LOG, RUN_LOG_DDL, partition_by=("run_no",))


def run_report(warehouse: Warehouse, runs: int) -> DataFrame:
    """Per run and table: its partitions, those that the run before did not leave there, and its rows."""
    log = warehouse.read(RUN_LOG, RUN_LOG_DDL)
    before = log.select((F.col("run_no") + 1).alias("run_no"), "table_name", "ingest_date", F.lit(1).alias("known"))
    found = (log.join(before, ["run_no", "table_name", "ingest_date"], "left").groupBy("run_no", "table_name")
             .agg(F.count("ingest_date").alias("partitions"), F.count_if(F.col("known").isNull()).alias("new_partitions"),
                  F.sum("rows").alias("rows")))
    every = warehouse.spark.createDataFrame([(run, name) for run in range(1, runs + 1) for name in TABLES],
                                            "run_no bigint, table_name string")
    return (every.join(found, ["run_no", "table_name"], "left").fillna(0)
            .select("run_no", "table_name", "partitions", "new_partitions", "rows"))


def run_warehouse_daily(spark: SparkSession, root: str, dates: Sequence[str] = ("2024-03-13", WORKING_DATE, WORKING_DATE),
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Run the warehouse job for each date, the last one twice; every run opens the warehouse anew."""
    place = (warehouse or Warehouse.for_run(spark, "warehouse_daily")).root
    for run_no, date in enumerate(dates, 1):
        warehouse_day(Warehouse(spark, place), root, date)
        log_run(Warehouse(spark, place), run_no)
    return run_report(Warehouse(spark, place), len(dates))
