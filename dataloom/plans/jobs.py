"""Daily jobs: build each business day's products into date-partitioned tables.

Each run reads only its day's partitions of the feeds, replaces that day's
product partitions (so a rerun leaves every count as one run gives it), and
records its quality results. Keys are stored before anything is encrypted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.operators.quality import run_suite, run_suite_on_dates
from dataloom.plans import products, suites
from dataloom.plans.calendar import AS_OF, WORKING_DATE, business_days, next_day
from dataloom.sources.feeds import CodeTables, Feeds, filed_by_day, read_table
from dataloom.sources.tables import Warehouse


def schedule(first: str = "2024-03-01", last: str = WORKING_DATE, rerun_last: bool = True) -> list[str]:
    """Every business day in order, then the last one again (the rerun a daily job must survive)."""
    days = business_days(first, last)
    return days + [days[-1]] if rerun_last else days


def _counts(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    parts = [warehouse.partition_counts(n, schemas.PRODUCT_TABLES[n]).select(F.lit(n).alias("product"),
                                                                             "ingest_date", "rows")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- customers

def customer_day(warehouse: Warehouse, customers: DataFrame, cards: DataFrame, date: str, reports: DataFrame) -> None:
    """One day of the customer job: raw suite (recorded, never blocking), then the four products.

    The feeds are stored by day. ``reports`` holds the raw suite's summary as of the day after ``date``.
    """
    suites.record(warehouse, reports.where(F.col("as_of") == next_day(date)), "customers_data")
    warehouse.write(products.customer_data(customers, date), "customer_data", schemas.CUSTOMER_DATA, gather=False)
    products.build_tokenized_customers(warehouse, customers, date)
    warehouse.write(products.cc_customer_data(cards, date), "cc_customer_data", schemas.CC_CUSTOMER_DATA, gather=False)


def run_customer_products_daily(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The customer job for every business day and a rerun of the last; rows per product partition."""
    wh = warehouse or Warehouse.for_run(spark, "customer_products_daily")
    customers, cards = read_table(spark, root, "raw_customers"), read_table(spark, root, "raw_cards")
    days = schedule()
    # Every run checks the same feed, so its rows are counted once for all runs.
    reports = run_suite_on_dates(customers, suites.customer_raw_checks(), sorted({next_day(d) for d in days})).persist()
    with Warehouse.scratch(spark, "feeds_by_day") as stage:
        customers_by_day = filed_by_day(stage, customers, "customers", days)
        cards_by_day = filed_by_day(stage, cards, "cards", days)
        for date in days:
            customer_day(wh, customers_by_day, cards_by_day, date, reports)
    reports.unpersist()
    return _counts(wh, ["customer_data", "customer_keysets", "tokenized_customer_data", "cc_customer_data"])


def run_customer_keysets_rerun(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Issue keys for 2024-03-13, 2024-03-14 and 2024-03-14 again; stored keys must not change."""
    wh = warehouse or Warehouse.for_run(spark, "customer_keysets_rerun")
    customers = read_table(spark, root, "raw_customers")
    snapshots = []
    for date in ("2024-03-13", WORKING_DATE, WORKING_DATE):
        products.store_customer_keys(wh, customers, date)
        if date not in snapshots:
            first = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS) \
                .where(F.col("ingest_date") == F.lit(date).cast("date")).select("key_id", "keyset", "ingest_date")
            wh.write(first, "first_keys", "key_id string, keyset binary, ingest_date date")
            snapshots.append(date)
    keys = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS)
    first = wh.read("first_keys", "key_id string, keyset binary, ingest_date date")
    changed = keys.join(first, ["key_id", "keyset", "ingest_date"], "left_anti") \
        .groupBy("ingest_date").agg(F.count(F.lit(1)).alias("changed_keys"))
    return (keys.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("keyset").alias("distinct_keys"))
            .join(changed, "ingest_date", "left")
            .select("ingest_date", "rows", "distinct_keys",
                    F.coalesce(F.col("changed_keys"), F.lit(0)).cast("bigint").alias("changed_keys")))


def checked_customer_load(warehouse: Warehouse, customers: DataFrame, date: str = WORKING_DATE,
                          as_of: str = AS_OF, on_fail: str = "abort") -> DataFrame:
    """Check the raw feed first; in ``abort`` mode a failed check writes no product partition.

    The suite summary is recorded before any product write. ``continue`` mode
    always builds the product.
    """
    if on_fail not in ("abort", "continue"):
        raise ValueError("on_fail must be 'abort' or 'continue'")
    recorded = suites.record(warehouse, run_suite(customers, suites.customer_raw_checks(), as_of), "customers_data")
    failed = recorded.where(~F.col("passed")).limit(1).count() > 0
    if failed and on_fail == "abort":
        return warehouse.spark.createDataFrame([], schemas.struct_of(warehouse.spark, schemas.CUSTOMER_DATA))
    warehouse.write(products.customer_data(customers, date), "customer_data", schemas.CUSTOMER_DATA)
    return warehouse.read("customer_data", schemas.CUSTOMER_DATA) \
        .where(F.col("ingest_date") == F.lit(date).cast("date"))


def run_checked_customer_load(spark: SparkSession, root: str, on_fail: str = "abort", warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, "checked_customer_load")
    return checked_customer_load(wh, read_table(spark, root, "raw_customers"), on_fail=on_fail)


# ---------------------------------------------------------------- merchants

def run_merchant_products_daily(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """core_merchants for every business day (and a rerun), each followed by the product suite."""
    wh = warehouse or Warehouse.for_run(spark, "merchant_products_daily")
    merchants, mcc = read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes")
    for date in schedule():
        wh.write(products.core_merchants(merchants, mcc, date), "core_merchants", schemas.CORE_MERCHANTS)
        table = wh.read("core_merchants", schemas.CORE_MERCHANTS)
        suites.record(wh, run_suite(table, suites.merchant_checks(mcc, "ingest_date"), next_day(date)),
                      "core_merchants")
    return wh.partition_counts("core_merchants", schemas.CORE_MERCHANTS)


# ---------------------------------------------------------------- authorizations

def run_auth_products_daily(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """auth_table for every business day (late events filed under their arrival day), with a rerun."""
    wh = warehouse or Warehouse.for_run(spark, "auth_products_daily")
    auths, codes = read_table(spark, root, "raw_auths"), CodeTables.read(spark, root)
    days = schedule()
    with Warehouse.scratch(spark, "feeds_by_day") as stage:
        by_day = filed_by_day(stage, auths, "auths", days)
        for date in days:
            wh.write(products.auth_table(by_day, codes, date), "auth_table", schemas.AUTH_TABLE, gather=False)
    decoded = F.col("card_read_type").isNotNull() & F.col("trans_type").isNotNull() \
        & F.col("payment_method").isNotNull() & F.col("swipe_code").isNotNull()
    return wh.read("auth_table", schemas.AUTH_TABLE).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(decoded, 1)).alias("decoded"))


# ---------------------------------------------------------------- card analytics

def card_analytics_day(warehouse: Warehouse, feeds: Feeds, mcc: DataFrame, codes: CodeTables, date: str,
                       gather: bool = True) -> None:
    """Write the day's cards, merchants and authorizations, then the nested transaction product.

    The transaction joins see every card and merchant partition written so far.
    ``gather=False`` is for feeds stored by day (see ``Warehouse``).
    """
    warehouse.write(products.cc_customer_data(feeds.cards, date), "cc_customer_data", schemas.CC_CUSTOMER_DATA, gather=gather)
    warehouse.write(products.core_merchants(feeds.merchants, mcc, date), "core_merchants", schemas.CORE_MERCHANTS, gather=gather)
    warehouse.write(products.auth_table(feeds.auths, codes, date), "auth_table", schemas.AUTH_TABLE, gather=gather)
    day = F.col("ingest_date") == F.lit(date).cast("date")
    auths = warehouse.read("auth_table", schemas.AUTH_TABLE).where(day)
    cards = warehouse.read("cc_customer_data", schemas.CC_CUSTOMER_DATA)
    merchants = warehouse.read("core_merchants", schemas.CORE_MERCHANTS)
    warehouse.write(products.credit_card_transaction_data(auths, cards, merchants),
                    "credit_card_transaction_data", schemas.CREDIT_CARD_TRANSACTION_DATA)


def run_card_analytics_daily(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The card analytics job for every business day and a rerun; rows per transaction partition."""
    wh = warehouse or Warehouse.for_run(spark, "card_analytics_daily")
    feeds, mcc, codes = Feeds.read(spark, root), read_table(spark, root, "mcc_codes"), CodeTables.read(spark, root)
    days = schedule()
    with Warehouse.scratch(spark, "feeds_by_day") as stage:
        by_day = replace(feeds, cards=filed_by_day(stage, feeds.cards, "cards", days),
                         merchants=filed_by_day(stage, feeds.merchants, "merchants", days),
                         auths=filed_by_day(stage, feeds.auths, "auths", days))
        for date in days:
            card_analytics_day(wh, by_day, mcc, codes, date, gather=False)
    return wh.partition_counts("credit_card_transaction_data", schemas.CREDIT_CARD_TRANSACTION_DATA)
