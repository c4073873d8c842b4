"""Histories derived from the daily feeds: merchant activity and customers' contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.functions.dates import parse_iso_date
from dataloom.sources.feeds import read_table

MONEY_PATTERN = r"^-?[0-9]{1,15}\.[0-9]{2}\z"


def merchant_activity(auths: DataFrame) -> DataFrame:
    """Events and net amount per merchant, event day, event type and currency.

    Deliveries of an event id with the same merchant, type, time, amount and
    currency are one event, however often and on whatever day they arrive;
    events without an id each count. Copies are counted first, so a busy
    merchant's rows shrink before they are gathered.
    """
    same = ["event_ids", "merchant_id", "event", "trans_start_ts", "trans_amount", "trans_currency"]
    events = (auths.groupBy(*same).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("events", F.when(F.col("event_ids").isNull(), F.col("rows")).otherwise(F.lit(1))))
    amount = F.when(F.col("trans_amount").rlike(MONEY_PATTERN), F.col("trans_amount").try_cast("decimal(17,2)"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("trans_start_ts") / 86400).cast("int"))
    return (events.select("merchant_id", day.alias("event_date"), "event", "trans_currency", "events", amount.alias("each"))
            .groupBy("merchant_id", "event_date", "event", "trans_currency")
            .agg(F.sum("events").cast("long").alias("events"),
                 F.sum(F.col("each") * F.col("events").cast("decimal(18,0)")).cast("decimal(38,2)").alias("amount"),
                 F.coalesce(F.sum(F.when(F.col("each").isNull(), F.col("events"))), F.lit(0)).cast("long")
                 .alias("unread_amounts")))


def run_merchant_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily card activity of every merchant."""
    return merchant_activity(read_table(spark, root, "raw_auths"))


def contact_history(customers: DataFrame) -> DataFrame:
    """Every address, phone number and email that a client had, with the first and last day seen.

    A contact is current if it was seen on the client's newest day. The result
    depends only on the set of rows, so days may load late or twice.
    """
    days = customers.withColumn("day", parse_iso_date("dt")).where("client_id is not null and day is not null")
    text, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    contact = lambda kind, street=text, city=text, state=text, zip_code=number, value=text: F.struct(
        F.lit(kind).alias("kind"), street.alias("street"), city.alias("city"), state.alias("state"),
        zip_code.alias("zip_code"), value.alias("contact"))
    address = contact("address", F.col("street"), F.col("city"), F.col("state"), F.col("zip"))
    found = (days.select("client_id", "day", F.inline(F.array(address, contact("phone", value=F.col("phonenum")),
                                                              contact("email", value=F.col("email")))))
             .where("coalesce(street, city, state, cast(zip_code as string), contact) is not null")
             .groupBy("client_id", "kind", "street", "city", "state", "zip_code", "contact")
             .agg(F.min("day").alias("first_seen"), F.max("day").alias("last_seen")))
    newest = days.groupBy("client_id").agg(F.max("day").alias("newest"))
    return found.join(newest, "client_id").select(
        "client_id", "kind", "street", "city", "state", "zip_code", "contact",
        F.when(F.col("last_seen") == F.col("newest"), "current").otherwise("previous").alias("status"),
        "first_seen", "last_seen")


def run_customer_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """The contact history of every client in the customer feed."""
    return contact_history(read_table(spark, root, "raw_customers"))
