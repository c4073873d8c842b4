"""The bank's quality suites, one per entity, and the runs that record them.

Each suite is a list of ``Check``s bound to an entity (a raw feed or a
product). ``run_and_record`` evaluates a suite, appends the summary with a run
id and timestamp to the central results table, and returns what was recorded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.operators.quality import (SUMMARY_COLUMNS, Check, fresh, member_of, no_duplicates,
                                        not_blank, not_null, run_suite, share_in, valid_email,
                                        valid_ssn, with_run)
from dataloom.plans import products
from dataloom.plans.calendar import AS_OF
from dataloom.sources.feeds import CodeTables, read_table
from dataloom.sources.tables import Warehouse

RESULTS_TABLE = "dq_results"


def _id_checks(binding: str, column: str) -> list[Check]:
    return [not_null(binding, column), not_blank(binding, column), no_duplicates(binding, column)]


def customer_raw_checks() -> list[Check]:
    """Raw customer feed: id present, not blank, unique; 1-day freshness; email and SSN shape;
    SSN unique; at least 75% of genders exactly M or F."""
    return [
        *_id_checks("VALID_CUSTOMER", "client_id"),
        fresh("client_id", "dt"),
        valid_email("email"),
        valid_ssn("ssn"),
        no_duplicates("VALID_SSN", "ssn"),
        share_in("ACCURACY_CHECK_SIMPLE", "NO_ACCURACY_ISSUES_SIMPLE", "gender", ["M", "F"], 25.0),
    ]


def customer_product_checks() -> list[Check]:
    """customer_data: the raw checks without email and gender, freshness on ingest_date."""
    return [*_id_checks("VALID_CUSTOMER", "client_id"), fresh("client_id", "ingest_date"),
            valid_ssn("ssn"), no_duplicates("VALID_SSN", "ssn")]


def tokenized_customer_checks() -> list[Check]:
    """tokenized_customer_data: as customer_data, but no SSN pattern on ciphertext."""
    return [*_id_checks("VALID_CUSTOMER", "client_id"), fresh("client_id", "ingest_date"),
            no_duplicates("VALID_SSN", "ssn")]


def merchant_checks(mcc_codes: DataFrame, date_column: str) -> list[Check]:
    """Merchant feed or core_merchants: id checks, freshness, email shape, city/state/zip
    present and not blank, category code present in the code table."""
    checks = [*_id_checks("VALID_MERCHANT", "merchant_id"), fresh("merchant_id", date_column),
              valid_email("email")]
    for binding, column in (("VALID_CITY", "city"), ("VALID_STATE", "state"), ("VALID_ZIP", "zip")):
        checks += [not_null(binding, column), not_blank(binding, column)]
    checks.append(member_of("T4_REFERENTIAL_INTEGRITY_VIOLATION_IN_OPERATOR_SHOULD_FAIL",
                            "NO_REFERENTIAL_INTEGRITY_VIOLATION_IN_OPERATOR", "mcc", mcc_codes, "mcc"))
    return checks


def auth_checks(date_column: str) -> list[Check]:
    """Authorization feed or auth_table. The card-token binding's duplicate rule tests
    merchant_id for repeats while reporting cc_token, as the bank's suite binds it."""
    return [
        not_null("VALID_CC_TOKEN", "cc_token"), not_blank("VALID_CC_TOKEN", "cc_token"),
        no_duplicates("VALID_CC_TOKEN", "cc_token", column="merchant_id"),
        not_null("VALID_MERCHANT_ID", "merchant_id"), not_blank("VALID_MERCHANT_ID", "merchant_id"),
        no_duplicates("NO_DUPLICATE_EVENT_IDS", "event_ids"),
        fresh("cc_token", date_column),
    ]


def card_analytics_checks() -> list[Check]:
    """credit_card_transaction_data, on nested fields."""
    return [
        not_null("VALID_CC_TOKEN", "card_info.cc_token"), not_blank("VALID_CC_TOKEN", "card_info.cc_token"),
        not_null("VALID_MERCHANT_ID", "merchant_info.merchant_id"),
        not_blank("VALID_MERCHANT_ID", "merchant_info.merchant_id"),
        no_duplicates("NO_DUPLICATE_EVENT_IDS", "originating_event.event_ids"),
        fresh("ingest_date", "ingest_date"),
    ]


def record(warehouse: Warehouse, summary: DataFrame, entity: str, run_id: str | None = None) -> DataFrame:
    """Append a suite summary to the central results table; return the recorded rows."""
    run_id = run_id or uuid.uuid4().hex
    warehouse.write(with_run(summary, entity, run_id), RESULTS_TABLE, schemas.DQ_RESULTS,
                    mode="append", partition_by=("entity",))
    return (warehouse.read(RESULTS_TABLE, schemas.DQ_RESULTS)
            .where((F.col("entity") == entity) & (F.col("run_id") == run_id)))


def run_and_record(warehouse: Warehouse, entity_df: DataFrame, checks: list[Check], entity: str,
                   as_of: str = AS_OF) -> DataFrame:
    """Run a suite on an entity, record it, and return its summary columns."""
    return record(warehouse, run_suite(entity_df, checks, as_of), entity).select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------- entities of the eight suites

def _materialized(warehouse: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Write a product built for every day into the warehouse and read it back.

    Used for products with random content (tokens): every pass of the suite
    must see the same stored rows.
    """
    ddl = schemas.PRODUCT_TABLES[name]
    warehouse.write(df, name, ddl)
    return warehouse.read(name, ddl)


def customer_product_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """customer_data for every valid day. Deterministic products are checked lazily: a suite reads
    a few (nested) columns, which Catalyst prunes, so recomputing is cheaper than writing the product."""
    return products.customer_data(read_table(spark, root, "raw_customers"), None)


def tokenized_customer_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    products.store_customer_keys(wh, read_table(spark, root, "raw_customers"), None)
    keysets = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS)
    return _materialized(wh, products.tokenized_customer_data(keysets), "tokenized_customer_data")


def card_product_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    return products.cc_customer_data(read_table(spark, root, "raw_cards"), None)


def merchant_product_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    return products.core_merchants(read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes"),
                                   None)


def auth_product_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    return products.auth_table(read_table(spark, root, "raw_auths"), CodeTables.read(spark, root), None)


def card_analytics_entity(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    return products.card_analytics_for_all_days(spark, root)


# Suite name -> (entity name, builder of the entity DataFrame, builder of the checks).
SUITES: dict[str, tuple[str, Callable, Callable]] = {
    "customer_raw": ("customers_data", lambda s, r, w: read_table(s, r, "raw_customers"),
                     lambda s, r: customer_raw_checks()),
    "customer_product": ("customer_data", customer_product_entity, lambda s, r: customer_product_checks()),
    "tokenized_customer": ("tokenized_customer_data", tokenized_customer_entity,
                           lambda s, r: tokenized_customer_checks()),
    "merchant_raw": ("merchants_data", lambda s, r, w: read_table(s, r, "raw_merchants"),
                     lambda s, r: merchant_checks(read_table(s, r, "mcc_codes"), "dt")),
    "merchant_product": ("core_merchants", merchant_product_entity,
                         lambda s, r: merchant_checks(read_table(s, r, "mcc_codes"), "ingest_date")),
    "auth_raw": ("auth_data", lambda s, r, w: read_table(s, r, "raw_auths"), lambda s, r: auth_checks("dt")),
    "auth_product": ("auth_table", auth_product_entity, lambda s, r: auth_checks("ingest_date")),
    "card_analytics": ("credit_card_transaction_data", card_analytics_entity,
                       lambda s, r: card_analytics_checks()),
}


def run_named_suite(spark: SparkSession, root: str, suite: str, warehouse: Warehouse | None = None,
                    as_of: str = AS_OF) -> DataFrame:
    """Build a suite's entity from the tables in ``root``, run the suite and record it."""
    wh = warehouse or Warehouse.for_run(spark, f"{suite}_suite")
    entity, build_entity, build_checks = SUITES[suite]
    return run_and_record(wh, build_entity(spark, root, wh), build_checks(spark, root), entity, as_of)


def run_customer_raw_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "customer_raw")


def run_customer_product_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "customer_product")


def run_tokenized_customer_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "tokenized_customer")


def run_merchant_raw_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "merchant_raw")


def run_merchant_product_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "merchant_product")


def run_auth_raw_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "auth_raw")


def run_auth_product_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "auth_product")


def run_card_analytics_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_named_suite(spark, root, "card_analytics")
