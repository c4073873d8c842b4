"""The bank's data products as DataFrame functions.

Each product takes the raw feed(s) and a working date (``None`` builds every
day whose ``dt`` is a valid date, with ``ingest_date`` from ``dt``). The
``run_*`` functions read the feeds from a folder of tables, write the product
partition into a warehouse and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.functions.dates import epoch_to_timestamp, parse_iso_date
from dataloom.functions.geo import wkt_point, with_geohash
from dataloom.operators.dedupe import distinct_rows, keep_first
from dataloom.operators.joins import CodeLookup, decode_codes
from dataloom.operators.protect import detokenize, issue_keys, rows_without_keys, tokenize
from dataloom.operators.shape import fill_defaults, history_of, select_partition
from dataloom.operators.spatial import points_in_polygons
from dataloom.plans.calendar import WORKING_DATE
from dataloom.sources.feeds import CodeTables, read_table
from dataloom.sources.tables import Warehouse


def null_long():
    """A typed null for placeholder columns."""
    return F.lit(None).cast("bigint")


# ---------------------------------------------------------------- customers

def customer_data(customers: DataFrame, date: str | None = WORKING_DATE) -> DataFrame:
    """Deduplicated customers with parsed birth date and nested address, phone and email history.

    Rows equal in everything but the coordinates (null equals null) collapse to
    the one with the smallest latitude, then longitude, nulls last.
    """
    day = select_partition(customers, date)
    keys = [c for c in schemas.CUSTOMER_COLUMNS if c not in ("latitude", "longitude")] + ["ingest_date"]
    kept = keep_first(day, keys, ["latitude", "longitude"])
    return kept.select(
        "client_id", "ssn", "first_name", null_long().alias("middle_name"), "last_name",
        parse_iso_date("dob").alias("dob"), "gender",
        history_of([("status", F.lit("current")), ("street", "street"), ("city", "city"),
                    ("state", "state"), ("zip_code", "zip"),
                    ("WKT", wkt_point("longitude", "latitude")), ("modify_date", null_long())])
        .alias("address_with_history"),
        history_of([("primary", "phonenum"), ("secondary", null_long()), ("modify_date", null_long())])
        .alias("phone_num"),
        history_of([("status", F.lit("current")), ("primary", "email"), ("secondary", null_long()),
                    ("modify_date", null_long())]).alias("email"),
        "ingest_date",
    )


def customer_keyset_rows(customers: DataFrame, date: str | None = WORKING_DATE) -> DataFrame:
    """Distinct raw customer rows of the day (profile counts for distinctness but is dropped)."""
    day = select_partition(customers, date)
    distinct = distinct_rows(day, [*schemas.CUSTOMER_COLUMNS, "ingest_date"])
    return distinct.select(
        *[F.col(c) if c != "dob" else parse_iso_date("dob").alias("dob")
          for c in schemas.CUSTOMER_COLUMNS if c != "profile"],
        "ingest_date")


KEYSET_MATCH_COLUMNS = [c for c in schemas.CUSTOMER_COLUMNS if c != "profile"] + ["ingest_date"]


def store_customer_keys(warehouse: Warehouse, customers: DataFrame, date: str | None = WORKING_DATE) -> None:
    """Give every distinct customer row of the day a stored key; rows that have one keep it.

    Only rows without a stored key are keyed and appended, so a rerun neither
    changes an existing key (which would orphan its tokens) nor adds copies.
    """
    rows = customer_keyset_rows(customers, date)
    stored = warehouse.read("customer_keysets", schemas.CUSTOMER_KEYSETS)
    if date is not None:
        stored = stored.where(F.col("ingest_date") == F.lit(date).cast("date"))
    new = rows_without_keys(rows, stored, KEYSET_MATCH_COLUMNS)
    warehouse.write(issue_keys(new), "customer_keysets", schemas.CUSTOMER_KEYSETS, mode="append")


def tokenized_customer_data(keysets: DataFrame) -> DataFrame:
    """Customer product with 13 personal fields encrypted under each row's stored key.

    ``keysets`` must be read back from the stored key table. Associated data is
    the field name; the two contact values use their product column names
    (``phone_num``, ``email``).
    """
    keysets = with_geohash(keysets, "longitude", "latitude", "__geohash", 12)
    t = tokenize(keysets, {
        "client_id": "client_id", "ssn": "ssn", "first_name": "first_name", "last_name": "last_name",
        "dob": F.date_format("dob", "yyyy-MM-dd"), "gender": "gender", "street": "street",
        "city": "city", "state": "state", "zip_code": F.col("zip").cast("string"),
        "WKT": "__geohash", "phone_num": "phonenum", "email": "email",
    })
    return keysets.select(
        t["client_id"].alias("client_id"), t["ssn"].alias("ssn"), t["first_name"].alias("first_name"),
        null_long().alias("middle_name"), t["last_name"].alias("last_name"), t["dob"].alias("dob"),
        t["gender"].alias("gender"),
        history_of([("status", F.lit("current")), ("street", t["street"]), ("city", t["city"]),
                    ("state", t["state"]), ("zip_code", t["zip_code"]), ("WKT", t["WKT"]),
                    ("modify_date", null_long())]).alias("address_with_history"),
        history_of([("primary", t["phone_num"]), ("secondary", null_long()), ("modify_date", null_long())])
        .alias("phone_num"),
        history_of([("status", F.lit("current")), ("primary", t["email"]), ("secondary", null_long()),
                    ("modify_date", null_long())]).alias("email"),
        "key_id", "ingest_date",
    )


def detokenized_customer_data(tokenized: DataFrame, keysets: DataFrame) -> DataFrame:
    """Authorized reversal: each token decrypted with its row's stored key (joined on key_id)."""
    keys = keysets.select(F.col("key_id").alias("__key_id"), "keyset")
    joined = tokenized.join(keys, F.col("key_id") == F.col("__key_id"), "left")
    addr, phone, mail = (F.element_at(c, 1) for c in ("address_with_history", "phone_num", "email"))
    plain = detokenize({
        "client_id": "client_id", "ssn": "ssn", "first_name": "first_name", "last_name": "last_name",
        "dob": "dob", "gender": "gender", "street": addr["street"], "city": addr["city"],
        "state": addr["state"], "zip_code": addr["zip_code"], "WKT": addr["WKT"],
        "phone_num": phone["primary"], "email": mail["primary"],
    })
    return joined.select(
        "key_id", plain["client_id"].alias("client_id"), plain["ssn"].alias("ssn"),
        plain["first_name"].alias("first_name"), plain["last_name"].alias("last_name"),
        plain["dob"].alias("dob"), plain["gender"].alias("gender"), plain["street"].alias("street"),
        plain["city"].alias("city"), plain["state"].alias("state"), plain["zip_code"].alias("zip_code"),
        plain["WKT"].alias("geohash"), plain["phone_num"].alias("phonenum"), plain["email"].alias("email"),
        "ingest_date",
    )


# ---------------------------------------------------------------- cards

def cc_customer_data(cards: DataFrame, date: str | None = WORKING_DATE) -> DataFrame:
    """One day of the card feed with its ingest date; copies kept, no deduplication."""
    return select_partition(cards, date).select(*schemas.CARD_COLUMNS, "ingest_date")


def store_card_keys(warehouse: Warehouse, cards: DataFrame) -> None:
    """Key every card row (copies included) and store the keyed rows before any use."""
    warehouse.write(issue_keys(cards), "card_keys", schemas.CARD_KEYS)


def tokenized_card_data(card_keys: DataFrame) -> DataFrame:
    """Card rows with card number and security code encrypted under their stored key."""
    t = tokenize(card_keys, {"cc_number": "cc_number", "cc_ccv": "cc_ccv"})
    return card_keys.select(t["cc_number"].alias("cc_number"), "cc_expiry", "cc_provider",
                            t["cc_ccv"].alias("cc_ccv"), "cc_card_type", "client_id", "token",
                            "key_id", "ingest_date")


# ---------------------------------------------------------------- merchants

MCC_FIELDS = {
    "description": "Description",
    "market_segment": "Market_Segment",
    "industry_code_descritption": "Industry_Code_Description",
    "industry_code": "Industry_Code",
}


def core_merchants(merchants: DataFrame, mcc_codes: DataFrame, date: str | None = WORKING_DATE) -> DataFrame:
    """Merchants with a default country and four category fields from the category code table."""
    day = fill_defaults(select_partition(merchants, date), {"country": "USA"})
    categories = mcc_codes.select(F.col("mcc").alias("__mcc"),
                                  *[F.col(k).alias(v) for k, v in MCC_FIELDS.items()])
    joined = day.join(categories, F.col("mcc") == F.col("__mcc"), "left")
    return joined.select(*schemas.MERCHANT_COLUMNS, *MCC_FIELDS.values(), "ingest_date")


# ---------------------------------------------------------------- authorizations

def code_lookups(codes: CodeTables) -> list[CodeLookup]:
    return [
        CodeLookup("card_read_type", codes.card_read_types, "code", "entry_mode", "card_read_type"),
        CodeLookup("trans_type", codes.trans_types, "trans_type", "value", "trans_type"),
        CodeLookup("payment_method", codes.payment_methods, "pym_type_code", "pymt_name", "payment_method"),
        CodeLookup("swipe_type", codes.swipe_codes, "swipe_code", "swipe_value", "swipe_code"),
    ]


def decode_auths(auths: DataFrame, codes: CodeTables) -> DataFrame:
    """Authorization rows (with ``ingest_date``) decoded and typed into the auth_table shape."""
    decoded = decode_codes(auths, code_lookups(codes))
    return decoded.select(
        "cc_token", "merchant_id", "card_read_type", "entry_mode", "trans_type", "value",
        "payment_method", "pymt_name", "swipe_code", "swipe_value",
        epoch_to_timestamp("trans_start_ts").alias("trans_start_ts"),
        epoch_to_timestamp("trans_end_ts").alias("trans_end_ts"),
        "trans_amount", "trans_currency", "trans_auth_code", "trans_auth_date", "origination",
        "is_pin_entry", "is_signed", "is_unattended", "event_ids", "event",
        null_long().alias("version"), "ingest_date",
    )


def auth_table(auths: DataFrame, codes: CodeTables, date: str | None = WORKING_DATE) -> DataFrame:
    """One day of card authorizations with four codes decoded and epochs as UTC timestamps."""
    return decode_auths(select_partition(auths, date), codes)


def join_card_analytics(auths: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """auth_table rows left-joined to cards (on token) and merchants (on merchant id), flat.

    Card columns are prefixed ``c__`` and merchant columns ``m__``; the
    ``c__matched`` and ``m__matched`` markers are true where the join found a row.
    """
    c = cards.select(*[F.col(x).alias(f"c__{x}") for x in schemas.CARD_COLUMNS], F.lit(True).alias("c__matched"))
    m = merchants.select(*[F.col(x).alias(f"m__{x}") for x in schemas.MERCHANT_COLUMNS],
                         F.lit(True).alias("m__matched"))
    return (auths.join(c, F.col("cc_token") == F.col("c__token"), "left")
            .join(m, F.col("merchant_id") == F.col("m__merchant_id"), "left"))


def nest_card_analytics(joined: DataFrame) -> DataFrame:
    """The nested product shape: event, card, merchant and customer structs."""
    event = F.struct(
        F.struct(F.col("card_read_type").alias("code"), "entry_mode").alias("card_read_type"),
        F.struct("trans_type", "value").alias("trans_type"),
        F.struct(F.col("payment_method").alias("pym_type_code"), "pymt_name").alias("payment_method"),
        F.struct("swipe_code", "swipe_value").alias("swipe_type"),
        "trans_start_ts", "trans_end_ts",
        F.struct("trans_amount", "trans_currency").alias("amount"),
        F.struct("trans_auth_code", "trans_auth_date", "origination", "is_pin_entry", "is_signed",
                 "is_unattended").alias("authorization_response"),
        "event_ids", "event",
    )
    card = F.struct(F.col("cc_token"), *[F.col(f"c__{x}").alias(x) for x in schemas.CARD_COLUMNS[:5]])
    merchant = F.struct(*[F.col(f"m__{x}").alias(x) for x in schemas.MERCHANT_COLUMNS])
    return joined.select(event.alias("originating_event"), card.alias("card_info"),
                         merchant.alias("merchant_info"),
                         F.struct(F.col("c__client_id").alias("client_id")).alias("customer_info"),
                         null_long().alias("version"), "ingest_date")


def credit_card_transaction_data(auths: DataFrame, cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """The nested card-analytics product: auth_table rows with their card, merchant and customer.

    ``auths`` is auth_table output; ``cards`` and ``merchants`` are the
    cc_customer_data and core_merchants rows the join may see (all loaded
    days). Both joins are left joins, so a card or merchant listed on several
    days repeats the transaction. The card token comes from the
    authorization; the merchant id from the merchant side (null when unmatched).
    """
    return nest_card_analytics(join_card_analytics(auths, cards, merchants))


def card_match_counts(joined: DataFrame) -> DataFrame:
    """Per ingest date: joined rows, rows with no card and rows with no merchant."""
    return joined.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("c__matched").isNull(), 1)).alias("no_card"),
        F.count(F.when(F.col("m__matched").isNull(), 1)).alias("no_merchant"))


# ---------------------------------------------------------------- runs over a folder of tables

def _write_and_read(warehouse: Warehouse, df: DataFrame, name: str, date: str | None) -> DataFrame:
    ddl = schemas.PRODUCT_TABLES[name]
    warehouse.write(df, name, ddl)
    out = warehouse.read(name, ddl)
    return out if date is None else out.where(F.col("ingest_date") == F.lit(date).cast("date"))


def run_customer_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the customer_data partition of ``date``; return it."""
    wh = warehouse or Warehouse.for_run(spark, "customer_data")
    return _write_and_read(wh, customer_data(read_table(spark, root, "raw_customers"), date),
                           "customer_data", date)


def run_customer_keysets(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Issue and store keys for the day's distinct customer rows; return the key table partition."""
    wh = warehouse or Warehouse.for_run(spark, "customer_keysets")
    store_customer_keys(wh, read_table(spark, root, "raw_customers"), date)
    return wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS) \
        .where(F.col("ingest_date") == F.lit(date).cast("date"))


def build_tokenized_customers(wh: Warehouse, customers: DataFrame, date: str) -> DataFrame:
    """Store the day's keys, then encrypt from the stored key table and write the product."""
    store_customer_keys(wh, customers, date)
    keysets = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS) \
        .where(F.col("ingest_date") == F.lit(date).cast("date"))
    # A day's keys lie in a few files, but encryption is the dearest step: deal the rows to all cores first.
    keysets = keysets.repartition(int(wh.spark.conf.get("spark.sql.shuffle.partitions")), "key_id")
    return _write_and_read(wh, tokenized_customer_data(keysets), "tokenized_customer_data", date)


def run_tokenized_customer_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, "tokenized_customer_data")
    return build_tokenized_customers(wh, read_table(spark, root, "raw_customers"), date)


def run_detokenized_customer_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Tokenize the day's customers, then decrypt them again with the stored keys."""
    wh = warehouse or Warehouse.for_run(spark, "detokenized_customer_data")
    tokens = build_tokenized_customers(wh, read_table(spark, root, "raw_customers"), date)
    keysets = wh.read("customer_keysets", schemas.CUSTOMER_KEYSETS) \
        .where(F.col("ingest_date") == F.lit(date).cast("date"))
    return detokenized_customer_data(tokens, keysets)


def run_cc_customer_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, "cc_customer_data")
    return _write_and_read(wh, cc_customer_data(read_table(spark, root, "raw_cards"), date),
                           "cc_customer_data", date)


def run_tokenized_card_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Key and store the day's card rows, then encrypt card number and security code."""
    wh = warehouse or Warehouse.for_run(spark, "tokenized_card_data")
    store_card_keys(wh, cc_customer_data(read_table(spark, root, "raw_cards"), date))
    keys = wh.read("card_keys", schemas.CARD_KEYS).where(F.col("ingest_date") == F.lit(date).cast("date"))
    return tokenized_card_data(keys)


def run_core_merchants(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, "core_merchants")
    df = core_merchants(read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes"), date)
    return _write_and_read(wh, df, "core_merchants", date)


def run_auth_table(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, "auth_table")
    df = auth_table(read_table(spark, root, "raw_auths"), CodeTables.read(spark, root), date)
    return _write_and_read(wh, df, "auth_table", date)


def card_analytics_joined_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The flat card-analytics join for every valid arrival day, against every loaded card and merchant."""
    auths = auth_table(read_table(spark, root, "raw_auths"), CodeTables.read(spark, root), None)
    cards = cc_customer_data(read_table(spark, root, "raw_cards"), None)
    merchants = core_merchants(read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes"), None)
    return join_card_analytics(auths, cards, merchants)


def card_analytics_for_all_days(spark: SparkSession, root: str) -> DataFrame:
    """credit_card_transaction_data for every valid arrival day."""
    return nest_card_analytics(card_analytics_joined_all_days(spark, root))


def run_card_analytics_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per valid arrival day: analytics rows, and those whose card or merchant found no match."""
    return card_match_counts(card_analytics_joined_all_days(spark, root))


def run_credit_card_transaction_data(spark: SparkSession, root: str, date: str = WORKING_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """The working day's card-analytics partition, joined to cards and merchants of every loaded day."""
    wh = warehouse or Warehouse.for_run(spark, "credit_card_transaction_data")
    auths = auth_table(read_table(spark, root, "raw_auths"), CodeTables.read(spark, root), date)
    cards = cc_customer_data(read_table(spark, root, "raw_cards"), None)
    merchants = core_merchants(read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes"), None)
    return _write_and_read(wh, credit_card_transaction_data(auths, cards, merchants),
                           "credit_card_transaction_data", date)


# ---------------------------------------------------------------- locations

ZIP_AREA_COLUMNS = {"zip_code": "za_zip_code", "city": "za_city", "state_name": "za_state_name",
                    "zip_code_geom": "za_geom"}


def _zip_areas(zip_areas: DataFrame) -> DataFrame:
    return zip_areas.select(*[F.col(k).alias(v) for k, v in ZIP_AREA_COLUMNS.items()])


def merchants_in_zip_areas(merchants: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Each merchant row joined to the postal polygons strictly containing its location."""
    joined = points_in_polygons(merchants, _zip_areas(zip_areas), "longitude", "latitude", "za_geom")
    return joined.select("merchant_id", "dt", F.col("za_zip_code").alias("zip_code"),
                         F.col("za_city").alias("city"), F.col("za_state_name").alias("state_name"))


def geocoded_merchants(merchants: DataFrame, mcc_codes: DataFrame, zip_areas: DataFrame,
                       date: str | None = WORKING_DATE) -> DataFrame:
    """core_merchants rows inside a postal polygon, with null city, state and zip taken from it.

    Rows in no polygon are dropped; a row inside k polygons appears k times.
    Present values (blanks included) are kept.
    """
    core = core_merchants(merchants, mcc_codes, date)
    joined = points_in_polygons(core, _zip_areas(zip_areas), "longitude", "latitude", "za_geom")
    filled = joined.withColumns({
        "city": F.coalesce(F.col("city"), F.col("za_city")),
        "state": F.coalesce(F.col("state"), F.col("za_state_name")),
        "zip": F.coalesce(F.col("zip"), F.col("za_zip_code")),
    })
    return filled.select(*schemas.MERCHANT_COLUMNS, *MCC_FIELDS.values(), "ingest_date")


def geohash_customers(customers: DataFrame, precision: int = 12) -> DataFrame:
    """Every customer row (all days, copies kept) with its WKT point and geohash."""
    located = with_geohash(customers, "longitude", "latitude", "geohash", precision)
    return located.select("client_id", "dt", wkt_point("longitude", "latitude").alias("wkt"), "geohash")


def run_merchants_in_zip_areas(spark: SparkSession, root: str) -> DataFrame:
    return merchants_in_zip_areas(read_table(spark, root, "raw_merchants"), read_table(spark, root, "zip_areas"))


def run_geocoded_merchants(spark: SparkSession, root: str, date: str = WORKING_DATE) -> DataFrame:
    return geocoded_merchants(read_table(spark, root, "raw_merchants"), read_table(spark, root, "mcc_codes"),
                              read_table(spark, root, "zip_areas"), date)


def run_geohash_customers(spark: SparkSession, root: str) -> DataFrame:
    return geohash_customers(read_table(spark, root, "raw_customers"))
