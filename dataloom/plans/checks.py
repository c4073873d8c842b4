"""Single quality rules and data investigations over the raw feeds.

Each function reads the feeds from a folder of tables and returns a small
report. All of them are aggregations or semi/anti joins that Spark combines
map-side, so hot keys (one merchant, one SSN, one event id) never gather in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.functions.dates import parse_iso_date
from dataloom.functions.text import is_blank
from dataloom.operators.joins import duplicate_rows, orphan_rows
from dataloom.operators.quality import custom_expr, in_set, not_null, run_suite, sign, statement_rows
from dataloom.plans.calendar import AS_OF
from dataloom.sources.feeds import FEEDS, read_table

ROW_RULE_COLUMNS = ["rule_id", "column_id", "dimension", "rows_checked", "success_count",
                    "failed_count", "null_count", "passed"]


def run_amount_sign_check(spark: SparkSession, root: str) -> DataFrame:
    """Authorization amounts read as plain decimals: zero-or-positive and strictly positive."""
    auths = read_table(spark, root, "raw_auths")
    checks = [sign("VALID_AMOUNT", "VALUE_ZERO_OR_POSITIVE", "trans_amount", allow_zero=True),
              sign("VALID_AMOUNT", "VALUE_POSITIVE", "trans_amount", allow_zero=False)]
    return run_suite(auths, checks, AS_OF).select(
        "rule_id", "dimension", "rows_checked", "success_count", "failed_count", "null_count", "passed")


# The currencies the bank settles in.
SETTLEMENT_CURRENCIES = ["GBP", "JPY", "USD"]


def run_currency_in_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Authorization currency must be exactly one of the settlement currencies."""
    auths = read_table(spark, root, "raw_auths")
    check = in_set("VALID_CURRENCY", "VALID_CURRENCY_ID", "trans_currency", SETTLEMENT_CURRENCIES)
    return run_suite(auths, [check], AS_OF).select(*ROW_RULE_COLUMNS)


def run_custom_expr_check(spark: SparkSession, root: str, template: str = "char_length($column) = $len",
                          column: str = "zip", rule_id: str = "ZIP_FIVE_CHARS", **args) -> DataFrame:
    """A user row rule from a SQL expression template; by default merchant zips of five characters."""
    merchants = read_table(spark, root, "raw_merchants")
    check = custom_expr("VALID_ZIP", rule_id, column, template, "conformance", **(args or {"len": 5}))
    return run_suite(merchants, [check], AS_OF).select(*ROW_RULE_COLUMNS)


# Rows whose SSN is held by two or more distinct client ids.
SHARED_SSN_STATEMENT = """
SELECT client_id, ssn, dt FROM data
WHERE ssn IN (SELECT ssn FROM data
              WHERE ssn IS NOT NULL AND client_id IS NOT NULL
              GROUP BY ssn HAVING count(DISTINCT client_id) >= 2)
"""


def run_custom_statement_check(spark: SparkSession, root: str,
                               statement: str = SHARED_SSN_STATEMENT) -> DataFrame:
    """A user table rule over the customer feed (named ``data``): the violating rows."""
    return statement_rows(read_table(spark, root, "raw_customers"), statement)


# Row filters for scoped checks: all rows, events mentioning AUTH, the last week.
def row_filters(as_of: str = AS_OF) -> dict[str, str | None]:
    return {
        "NONE": None,
        "EVENT_CONTAINS_AUTH": "event RLIKE 'AUTH'",
        "LAST_WEEK": f"try_to_date(dt, 'yyyy-MM-dd') >= date_sub(DATE'{as_of}', 7)",
    }


def run_scoped_rule_check(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """NOT_NULL on the authorization end time under three row filters, fused into one scan."""
    auths = read_table(spark, root, "raw_auths")
    filters = row_filters(as_of)
    checks = [not_null(name, "trans_end_ts", row_filter=expr) for name, expr in filters.items()]
    return run_suite(auths, checks, as_of).select(
        F.col("binding_id").alias("row_filter_id"), "rows_checked", "success_count", "failed_count", "passed")


def run_duplicate_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw customer row whose client_id occurs more than once."""
    customers = read_table(spark, root, "raw_customers")
    return duplicate_rows(customers, ["client_id"]).select(*schemas.CUSTOMER_COLUMNS, "dt")


def duplicate_key_counts(df: DataFrame, column: str) -> DataFrame:
    """Values (nulls as one group) occurring more than once, with their row counts."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def run_duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_counts(read_table(spark, root, "raw_customers"), "ssn")


def run_gender_match_share(spark: SparkSession, root: str, values: Sequence[str] = ("M", "F")) -> DataFrame:
    """Per feed date, the share of customer rows whose gender is exactly one of ``values``."""
    customers = read_table(spark, root, "raw_customers")
    out = customers.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gender").isin(list(values)), 1)).alias("matched"))
    return out.withColumn("share", F.col("matched").cast("double") / F.col("rows").cast("double"))


def run_orphan_auth_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Authorizations whose non-null merchant id appears in no merchant feed row."""
    auths = read_table(spark, root, "raw_auths")
    merchants = read_table(spark, root, "raw_merchants")
    return orphan_rows(auths, "merchant_id", merchants, "merchant_id").select("event_ids", "merchant_id", "dt")


# Key columns whose repeats the uniqueness checks estimate.
UNIQUENESS_KEYS = [("raw_customers", "client_id"), ("raw_customers", "ssn"),
                   ("raw_merchants", "merchant_id"), ("raw_auths", "event_ids")]


def run_approx_unique_check(spark: SparkSession, root: str, rsd: float = 0.0075) -> DataFrame:
    """Per feed and key column: exact non-null rows, HyperLogLog distinct estimate, estimated repeats.

    The key columns of a feed are unpivoted to (column, value) rows and
    aggregated per column, so each group holds one fixed-size sketch. With
    ``rsd`` 0.0075 Spark uses 2^15 registers (about 0.61% standard error), so
    an estimate is within 2% of the exact count in well over 99 of 100 runs.
    An exact distinct count would shuffle every value; the sketch never does.
    """
    parts = []
    for table in dict.fromkeys(t for t, _ in UNIQUENESS_KEYS):
        cols = [c for t, c in UNIQUENESS_KEYS if t == table]
        pairs = _unpivot_text(read_table(spark, root, table), cols)
        parts.append(pairs.groupBy("column_id").agg(
            F.count("value").alias("rows_checked"),
            F.approx_count_distinct("value", rsd).alias("distinct_estimate"))
            .select(F.lit(table).alias("entity"), "column_id", "rows_checked",
                    F.col("distinct_estimate").cast("bigint").alias("distinct_estimate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("excess_estimate", F.col("rows_checked") - F.col("distinct_estimate"))


def _unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One (column_id, value as text) row per input row and column."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_id"), F.col(c).cast("string").alias("value")) for c in columns])))


def run_column_profile_approx(spark: SparkSession, root: str, rsd: float = 0.01,
                              exact_below: int = 1000) -> DataFrame:
    """Per feed column: exact rows and nulls, estimated distinct values.

    Columns are unpivoted to (column, value) rows and aggregated per column, so
    each group holds one fixed-size HyperLogLog sketch however wide the table
    is. Columns whose estimate is near or below ``exact_below`` are then counted
    exactly in one more aggregation (their few distinct values shuffle
    cheaply), so small cardinalities are exact.
    """
    margin = int(exact_below * 1.2)
    rows = []
    for table in FEEDS:
        df = read_table(spark, root, table)
        pairs = _unpivot_text(df, df.columns)
        stats = {r["column_id"]: r for r in pairs.groupBy("column_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
            F.approx_count_distinct("value", rsd).alias("estimate")).collect()}
        small = [c for c in df.columns if stats[c]["estimate"] <= margin]
        exact = {}
        if small:
            exact = {r["column_id"]: r["n"] for r in _unpivot_text(df, small).where(F.col("value").isNotNull())
                     .distinct().groupBy("column_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        for c in df.columns:
            st = stats[c]
            rows.append((table, c, st["rows"], st["rows"] - st["non_null"],
                         exact.get(c, 0) if c in small else st["estimate"]))
    # One row per feed column: the collected statistics are bounded by the schemas' width.
    return spark.createDataFrame(rows, "entity string, column_id string, rows bigint, "
                                       "null_count bigint, distinct_estimate bigint")


# Code families of an authorization and the lookup that decodes each.
CODE_FAMILIES = [("card_read_type", "card_read_types", "code"), ("trans_type", "trans_types", "trans_type"),
                 ("payment_method", "payment_methods", "pym_type_code"), ("swipe_type", "swipe_codes", "swipe_code")]


def run_unknown_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per code family and code, authorization rows whose code has no lookup row (null codes included).

    The four families are unpivoted per row and anti-joined in one pass
    against the union of known codes.
    """
    auths = read_table(spark, root, "raw_auths")
    pairs = auths.select(F.inline(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.col(fam).cast("bigint").alias("code"))
        for fam, _, _ in CODE_FAMILIES])))
    known = None
    for fam, table, key in CODE_FAMILIES:
        k = read_table(spark, root, table).select(F.lit(fam).alias("__family"), F.col(key).cast("bigint").alias("__code"))
        known = k if known is None else known.unionByName(k)
    known = known.where(F.col("__code").isNotNull())
    unknown = pairs.join(known, (F.col("family") == F.col("__family")) & (F.col("code") == F.col("__code")),
                         "left_anti")
    return unknown.groupBy("family", "code").agg(F.count(F.lit(1)).alias("rows"))


def run_late_auth_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, rows that arrived after their event day, the longest delay, early rows."""
    auths = read_table(spark, root, "raw_auths")
    days = auths.select(
        "dt", parse_iso_date("dt").alias("arrival"),
        F.date_add(F.lit("1970-01-01").cast("date"),
                   F.floor(F.col("trans_start_ts") / 86400).cast("int")).alias("event_day"),
    ).where(F.col("arrival").isNotNull() & F.col("event_day").isNotNull())
    delay = F.datediff("arrival", "event_day")
    return days.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 0, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("bigint").alias("max_delay_days"),
        F.count(F.when(delay < 0, 1)).alias("early_rows"),
    )


def run_event_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct versions (all columns), distinct days."""
    auths = read_table(spark, root, "raw_auths")
    # Few ids repeat: only their rows are compared as a whole, equal ones being counted first.
    versions = duplicate_rows(auths, ["event_ids"]).groupBy(*schemas.AUTH_COLUMNS, "dt").agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy("event_ids").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("versions"), F.count_distinct("dt").alias("dts"))


def run_freshness_by_entity(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 1) -> DataFrame:
    """Per raw feed: newest valid partition date, and whether a partition at most ``days`` old exists."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    parts = []
    for table in FEEDS:
        day = parse_iso_date("dt")
        parts.append(read_table(spark, root, table).agg(
            F.lit(table).alias("entity"), F.max(day).alias("newest_date"),
            (F.count(F.when(day >= cutoff, 1)) > 0).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def completeness_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ``dt`` and column: rows, null values and blank values."""
    pairs = df.select("dt", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_id"), F.col(c).isNull().alias("is_null"), is_blank(c).alias("is_blank"))
        for c in columns])))
    return pairs.groupBy("dt", "column_id").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_count"),
        F.count(F.when(F.col("is_blank"), 1)).alias("blank_count"),
    ).withColumn("passed", (F.col("null_count") + F.col("blank_count")) == 0)
