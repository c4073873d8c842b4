"""Declared schemas of the feeds and of the product tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Feed columns, in feed order (``dt`` is the arrival-day partition column).
CUSTOMER_COLUMNS = [
    "client_id", "ssn", "first_name", "last_name", "gender", "street", "city", "state",
    "zip", "latitude", "longitude", "city_pop", "job", "dob", "email", "phonenum", "profile",
]
CARD_COLUMNS = ["cc_number", "cc_expiry", "cc_provider", "cc_ccv", "cc_card_type", "client_id", "token"]
MERCHANT_COLUMNS = [
    "merchant_id", "merchant_name", "mcc", "email", "street", "city", "state", "country", "zip",
    "latitude", "longitude", "owner_id", "owner_name", "terminal_ids",
]
AUTH_COLUMNS = [
    "cc_token", "merchant_id", "card_read_type", "trans_type", "payment_method", "swipe_type",
    "trans_start_ts", "trans_end_ts", "trans_amount", "trans_currency", "trans_auth_code",
    "trans_auth_date", "origination", "is_pin_entry", "is_signed", "is_unattended", "event_ids", "event",
]

CUSTOMER_FEED = (
    "client_id string, ssn string, first_name string, last_name string, gender string, "
    "street string, city string, state string, zip bigint, latitude double, longitude double, "
    "city_pop bigint, job string, dob string, email string, phonenum string, profile string"
)
CARD_FEED = (
    "cc_number bigint, cc_expiry string, cc_provider string, cc_ccv bigint, "
    "cc_card_type string, client_id string, token string"
)
MERCHANT_FEED = (
    "merchant_id string, merchant_name string, mcc bigint, email string, street string, "
    "city string, state string, country string, zip string, latitude double, longitude double, "
    "owner_id string, owner_name string, terminal_ids string"
)
AUTH_FEED = (
    "cc_token string, merchant_id string, card_read_type bigint, trans_type bigint, "
    "payment_method bigint, swipe_type bigint, trans_start_ts double, trans_end_ts double, "
    "trans_amount string, trans_currency string, trans_auth_code bigint, trans_auth_date double, "
    "origination bigint, is_pin_entry bigint, is_signed bigint, is_unattended bigint, "
    "event_ids string, event string"
)

ADDRESS = ("array<struct<status:string,street:string,city:string,state:string,"
           "zip_code:{zip},WKT:string,modify_date:bigint>>")
PHONE = "array<struct<`primary`:string,secondary:bigint,modify_date:bigint>>"
EMAIL = "array<struct<status:string,`primary`:string,secondary:bigint,modify_date:bigint>>"

CUSTOMER_DATA = (
    "client_id string, ssn string, first_name string, middle_name bigint, last_name string, "
    f"dob date, gender string, address_with_history {ADDRESS.format(zip='bigint')}, "
    f"phone_num {PHONE}, email {EMAIL}, ingest_date date"
)
CUSTOMER_KEYSETS = (
    "client_id string, ssn string, first_name string, last_name string, gender string, "
    "street string, city string, state string, zip bigint, latitude double, longitude double, "
    "city_pop bigint, job string, dob date, email string, phonenum string, keyset binary, "
    "key_id string, ingest_date date"
)
TOKENIZED_CUSTOMER_DATA = (
    "client_id string, ssn string, first_name string, middle_name bigint, last_name string, "
    f"dob string, gender string, address_with_history {ADDRESS.format(zip='string')}, "
    f"phone_num {PHONE}, email {EMAIL}, key_id string, ingest_date date"
)
CC_CUSTOMER_DATA = f"{CARD_FEED}, ingest_date date"
CORE_MERCHANTS = (
    f"{MERCHANT_FEED}, Description string, Market_Segment string, "
    "Industry_Code_Description string, Industry_Code string, ingest_date date"
)
AUTH_TABLE = (
    "cc_token string, merchant_id string, card_read_type bigint, entry_mode string, "
    "trans_type bigint, value string, payment_method bigint, pymt_name string, "
    "swipe_code bigint, swipe_value string, trans_start_ts timestamp, trans_end_ts timestamp, "
    "trans_amount string, trans_currency string, trans_auth_code bigint, trans_auth_date double, "
    "origination bigint, is_pin_entry bigint, is_signed bigint, is_unattended bigint, "
    "event_ids string, event string, version bigint, ingest_date date"
)
CREDIT_CARD_TRANSACTION_DATA = (
    "originating_event struct<"
    "card_read_type:struct<code:bigint,entry_mode:string>,"
    "trans_type:struct<trans_type:bigint,value:string>,"
    "payment_method:struct<pym_type_code:bigint,pymt_name:string>,"
    "swipe_type:struct<swipe_code:bigint,swipe_value:string>,"
    "trans_start_ts:timestamp,trans_end_ts:timestamp,"
    "amount:struct<trans_amount:string,trans_currency:string>,"
    "authorization_response:struct<trans_auth_code:bigint,trans_auth_date:double,origination:bigint,"
    "is_pin_entry:bigint,is_signed:bigint,is_unattended:bigint>,"
    "event_ids:string,event:string>, "
    "card_info struct<cc_token:string,cc_number:bigint,cc_expiry:string,cc_provider:string,"
    "cc_ccv:bigint,cc_card_type:string>, "
    "merchant_info struct<merchant_id:string,merchant_name:string,mcc:bigint,email:string,"
    "street:string,city:string,state:string,country:string,zip:string,latitude:double,"
    "longitude:double,owner_id:string,owner_name:string,terminal_ids:string>, "
    "customer_info struct<client_id:string>, version bigint, ingest_date date"
)
CARD_KEYS = f"{CARD_FEED}, keyset binary, key_id string, ingest_date date"

DQ_RESULTS = (
    "run_id string, run_ts timestamp, entity string, binding_id string, rule_id string, "
    "column_id string, dimension string, rows_checked bigint, success_count bigint, "
    "failed_count bigint, null_count bigint, violation_count bigint, passed boolean"
)
PROFILES = (
    "run_ts timestamp, entity string, column_path string, info_type string, "
    "non_null_count bigint, match_count bigint"
)

# The eight date-partitioned product and key tables, by table name.
PRODUCT_TABLES = {
    "customer_data": CUSTOMER_DATA,
    "customer_keysets": CUSTOMER_KEYSETS,
    "tokenized_customer_data": TOKENIZED_CUSTOMER_DATA,
    "cc_customer_data": CC_CUSTOMER_DATA,
    "core_merchants": CORE_MERCHANTS,
    "auth_table": AUTH_TABLE,
    "credit_card_transaction_data": CREDIT_CARD_TRANSACTION_DATA,
    "card_keys": CARD_KEYS,
}


def struct_of(spark: SparkSession, ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return spark.createDataFrame([], ddl).schema
