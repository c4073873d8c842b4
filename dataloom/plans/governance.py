"""Governance tables: quality scorecards and trends, sensitive-data profiles and
classifications, and the searchable data-product catalog.

They are computed from the central quality results and profile tables, and
written to tag tables of the catalog (one row per entity and tag).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dataloom import schemas
from dataloom.operators.profiling import LEVELS, profile_columns
from dataloom.operators.quality import Check, accumulate_days, check_scores, run_suite_history, summarize_days
from dataloom.plans import suites
from dataloom.plans.calendar import AS_OF, business_days
from dataloom.sources.feeds import FEED_ENTITIES, FEEDS, read_table
from dataloom.sources.incremental import mark_loaded, new_units
from dataloom.sources.tables import Warehouse

# Dimension fields of the quality tag, in tag order.
TAG_DIMENSION_FIELDS = ["timeliness", "correctness", "integrity", "conformity", "completeness",
                        "uniqueness", "accuracy"]


def dimension_scores(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Mean check score per ``keys`` + dimension (null without a non-null check score)."""
    return scored.groupBy(*keys, F.col("tag_dimension").alias("dimension")).agg(F.avg("score").alias("score"))


def quality_scorecard(results: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Quality tag per entity from its latest run in the results table."""
    latest = results.groupBy("entity").agg(F.max(F.struct("run_ts", "run_id"))["run_id"].alias("__latest"))
    current = results.join(latest, "entity").where(F.col("run_id") == F.col("__latest"))
    dims = dimension_scores(check_scores(current), ["entity"])
    fields = [F.max(F.when(F.col("dimension") == d, F.col("score"))).alias(f"{d}_score")
              for d in TAG_DIMENSION_FIELDS]
    return dims.groupBy("entity").agg(F.avg("score").alias("quality_score"), *fields) \
        .withColumn("last_profiling_date", F.lit(as_of).cast("date"))


def run_quality_scorecard(spark: SparkSession, root: str, as_of: str = AS_OF,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Run the eight suites once, record them, and write one quality tag per entity."""
    wh = warehouse or Warehouse.for_run(spark, "quality_scorecard")
    for name in suites.SUITES:
        suites.run_named_suite(spark, root, name, wh, as_of)
    card = quality_scorecard(wh.read(suites.RESULTS_TABLE, schemas.DQ_RESULTS), as_of)
    card.write.mode("overwrite").parquet(wh.path("catalog_quality_tags"))
    return spark.read.parquet(wh.path("catalog_quality_tags"))


def scorecard_history(results: DataFrame) -> DataFrame:
    """Quality scores of every recorded run; a later run never changes an earlier one's row.

    Results appended twice count once. A check with row counts scores its share
    of successes, any other 100 or 0 by its verdict; a check that ended in an
    error has no score. Scores are averaged per dimension, then over dimensions.
    """
    checks = results.distinct()
    judged = F.col("success_count") + F.col("failed_count")
    score = (F.when(judged.isNotNull(), F.when(judged > 0, 100.0 * F.col("success_count") / judged))
             .otherwise(F.when(F.col("passed"), 100.0).when(~F.col("passed"), 0.0)))
    renamed = (F.when(F.col("dimension") == "duplication", "uniqueness")
               .when(F.col("dimension") == "conformance", "conformity").otherwise(F.col("dimension")))
    names = [f"{d}_score" for d in TAG_DIMENSION_FIELDS]
    runs = checks.withColumns({"score": score, "dimension": renamed}).groupBy("entity", "run_id").agg(
        *[F.avg(F.when(F.col("dimension") == d, F.col("score"))).alias(f"{d}_score") for d in TAG_DIMENSION_FIELDS],
        F.max("run_ts").alias("run_ts"))
    given = F.filter(F.array(*names), lambda x: x.isNotNull())
    overall = F.when(F.size(given) > 0, F.aggregate(given, F.lit(0.0), lambda total, x: total + x) / F.size(given))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("run_ts") / 86400).cast("int"))
    return runs.select("entity", "run_id", overall.alias("quality_score"), *names, day.alias("last_profiling_date"))


def run_quality_scorecard_history(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard of every run in the recorded quality results."""
    return scorecard_history(read_table(spark, root, "dq_results"))


# The three raw feeds whose daily quality history the dashboard shows.
TREND_SUITES = {
    "customers_data": ("raw_customers", lambda s, r: suites.customer_raw_checks()),
    "merchants_data": ("raw_merchants", lambda s, r: suites.merchant_checks(read_table(s, r, "mcc_codes"), "dt")),
    "auth_data": ("raw_auths", lambda s, r: suites.auth_checks("dt")),
}


def quality_trend(history: DataFrame) -> DataFrame:
    """Score per entity, run date and dimension (plus ``quality``), with the change from the previous run."""
    dims = dimension_scores(check_scores(history), ["entity", "run_date"])
    overall = dims.groupBy("entity", "run_date").agg(F.avg("score").alias("score")) \
        .withColumn("dimension", F.lit("quality"))
    scores = dims.unionByName(overall)
    w = Window.partitionBy("entity", "dimension").orderBy("run_date")
    return scores.withColumn("change", F.col("score") - F.lag("score").over(w)) \
        .select("entity", "run_date", "dimension", "score", "change")


def run_quality_trend(spark: SparkSession, root: str, first_run: str = "2024-03-02",
                      last_run: str = AS_OF) -> DataFrame:
    """Daily history of the raw suites: each run date R sees the feed rows dated before R."""
    run_dates = business_days(first_run, last_run)
    parts = []
    for entity, (table, checks) in TREND_SUITES.items():
        history = run_suite_history(read_table(spark, root, table), checks(spark, root), "dt", run_dates)
        parts.append(history.withColumn("entity", F.lit(entity)))
    history = parts[0]
    for p in parts[1:]:
        history = history.unionByName(p)
    return quality_trend(history)


DAY_COUNTS = "entity string, check_name string, outcome string, n bigint, data_date date"
DAY_VALUES = "entity string, check_name string, value binary, n bigint, data_date date"


def _check_name(check: Check) -> str:
    return "/".join(str(part) for part in (check.binding_id, check.rule_id, check.column_id))


def summarize_new_days(warehouse: Warehouse, entity: str, feed: DataFrame, checks: Sequence[Check],
                       date_column: str = "dt") -> list[str]:
    """Store the quality summary of every day of ``feed`` that has none yet; returns these days.

    Only the rows of new days are read. Values that must be unique are stored as
    digests. A day counts as summarized after its summary is written, so an
    interrupted run is done again. Stored days keep the verdict of their time.
    """
    label = f"quality of {entity}"
    days = new_units(feed, warehouse, label, date_column)
    if days:
        counts, values = summarize_days(feed.where(F.col(date_column).isin(days)), checks, date_column)
        date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("__key")).alias("data_date")
        names = F.array(*[F.lit(_check_name(c)) for c in checks])
        outcomes = [F.struct(names[int(c.split("_")[1])].alias("check_name"), F.lit(c.split("_")[0]).alias("outcome"),
                             F.col(c).alias("n")) for c in counts.columns if c != "__key"]
        for name, ddl, rows in (
                ("quality_day_counts", DAY_COUNTS, counts.select(date, F.inline(F.array(*outcomes)))),
                ("quality_day_values", DAY_VALUES, values.select(date, names[F.col("__rule")].alias("check_name"),
                                                                 F.unhex(F.sha2("__v", 256)).alias("value"), F.col("__n").alias("n")))):
            warehouse.write(rows.withColumn("entity", F.lit(entity)), name, ddl, partition_by=("entity", "data_date"))
        mark_loaded(warehouse, label, days)
    return days


def stored_suite_history(warehouse: Warehouse, entity: str, checks: Sequence[Check], run_dates: Sequence[str]) -> DataFrame:
    """The suite's report on each run date from the stored summaries alone.

    A check that a stored day does not know has no rows on that day.
    """
    key = F.datediff("data_date", F.lit("1970-01-01").cast("date")).alias("__key")
    of_entity = lambda name, ddl: warehouse.read(name, ddl).where(F.col("entity") == entity)
    number = {_check_name(c): i for i, c in enumerate(checks)}
    wanted = [(name, i, outcome) for name, i in number.items() for outcome in ("rows", "ok", "bad", "null")]
    counts = of_entity("quality_day_counts", DAY_COUNTS).groupBy(key).agg(*[
        F.coalesce(F.sum(F.when((F.col("check_name") == name) & (F.col("outcome") == outcome), F.col("n"))), F.lit(0))
        .alias(f"{outcome}_{i}") for name, i, outcome in wanted])
    rules = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    values = (of_entity("quality_day_values", DAY_VALUES)
              .select(F.try_element_at(rules, F.col("check_name")).alias("__rule"), F.col("value").alias("__v"), key,
                      F.col("n").alias("__n")).where("__rule is not null"))
    return accumulate_days(counts, values, checks, run_dates)


def run_quality_trend_daily(spark: SparkSession, root: str, first_run: str = "2024-03-02", last_run: str = AS_OF,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """The quality trend from summaries kept in the warehouse: each run reads only the days that arrived since the last.

    The history before the last run date is summarized first, then the last day on its own, as the daily job does.
    """
    wh = warehouse or Warehouse.for_run(spark, "quality_trend_daily")
    run_dates = business_days(first_run, last_run)
    parts = []
    for entity, (table, checks) in TREND_SUITES.items():
        feed, suite = read_table(spark, root, table), checks(spark, root)
        for before in run_dates[-2:]:
            summarize_new_days(wh, entity, feed.where(F.col("dt") < before), suite)
        parts.append(stored_suite_history(wh, entity, suite, run_dates).withColumn("entity", F.lit(entity)))
    return quality_trend(reduce(DataFrame.unionByName, parts))


# ---------------------------------------------------------------- sensitive data

def record_profile(wh: Warehouse, profile: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Append a profile to the central profiles table; return the recorded rows."""
    ts = F.lit(run_ts).cast("timestamp") if run_ts else F.current_timestamp()
    run_id = uuid.uuid4().hex
    wh.write(profile.withColumn("run_ts", ts).withColumn("run_id", F.lit(run_id)), "profiles",
             schemas.PROFILES + ", run_id string", mode="append", partition_by=("entity",))
    return (wh.read("profiles", schemas.PROFILES + ", run_id string").where(F.col("run_id") == run_id)
            .select("entity", "column_path", "info_type", "non_null_count", "match_count"))


def run_profile_sensitive(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                          run_ts: str | None = None) -> DataFrame:
    """Profile every column of the four raw feeds and append the profile to the profiles table."""
    wh = warehouse or Warehouse.for_run(spark, "profile_sensitive")
    parts = [profile_columns(read_table(spark, root, t), FEED_ENTITIES[t]) for t in FEEDS]
    return record_profile(wh, reduce(DataFrame.unionByName, parts), run_ts)


def _level_rank(level):
    return F.when(level == "HIGH", 3).when(level == "MODERATE", 2).otherwise(1)


def classify_tables(profiles: DataFrame, entities: DataFrame, as_of: str = AS_OF,
                    flags: dict[str, bool] | None = None, encryption_key_type: str | None = None) -> DataFrame:
    """Classification tag per entity: sorted info types found, sensitivity, risk and configured flags.

    Sensitivity is the highest level among the info types found (HIGH for SSN
    and card numbers, MODERATE for email, phone and IP), else LOW. Risk equals
    sensitivity, one level lower when the entity is configured as restricted.
    """
    flags = {"is_pii": False, "is_confidential": False, "is_restricted": False, "is_public": False,
             "is_encrypted": False, **(flags or {})}
    level = F.create_map(*[F.lit(x) for kv in LEVELS.items() for x in kv])
    found = profiles.where(F.col("match_count") > 0).groupBy("entity").agg(
        F.sort_array(F.collect_set("info_type")).alias("info_types"),
        F.max(_level_rank(F.try_element_at(level, F.col("info_type")))).alias("__rank"))
    out = entities.join(found, "entity", "left").withColumns({
        "info_types": F.coalesce(F.col("info_types"), F.array().cast("array<string>")),
        "__rank": F.coalesce(F.col("__rank"), F.lit(1)),
    })
    names = {3: "HIGH", 2: "MODERATE", 1: "LOW"}

    def name_of(rank):
        return F.when(rank >= 3, names[3]).when(rank == 2, names[2]).otherwise(names[1])

    risk_rank = F.greatest(F.col("__rank") - F.lit(1 if flags["is_restricted"] else 0), F.lit(1))
    return out.select(
        "entity", name_of(F.col("__rank")).alias("sensitivity_score"), name_of(risk_rank).alias("risk_score"),
        "info_types", F.lit(encryption_key_type).cast("string").alias("encryption_key_type"),
        *[F.lit(v).alias(k) for k, v in flags.items()],
        F.lit(as_of).cast("date").alias("last_profiling_date"))


def run_classify_tables(spark: SparkSession, root: str, as_of: str = AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Profile the four feeds, classify each, and write one classification tag per entity."""
    wh = warehouse or Warehouse.for_run(spark, "classify_tables")
    profiles = run_profile_sensitive(spark, root, wh, as_of)
    entities = spark.createDataFrame([(e,) for e in FEED_ENTITIES.values()], "entity string")
    tags = classify_tables(profiles, entities, as_of)
    tags.write.mode("overwrite").parquet(wh.path("catalog_classification_tags"))
    return spark.read.parquet(wh.path("catalog_classification_tags"))


def configure_tags(tags: DataFrame, configured: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Classification tags in which the values configured for an entity win over derived ones.

    ``configured`` maps an entity to tag fields and their values. The risk
    follows the resulting sensitivity, one level lower when the entity is
    restricted, unless it is configured itself. An unknown field raises.
    """
    unknown = {name for fields in configured.values() for name in fields} - set(tags.columns[1:])
    if unknown:
        raise ValueError(f"unknown tag fields: {sorted(unknown)}")

    def with_configured(df: DataFrame, names: list[str]) -> DataFrame:
        chosen = {}
        for name in names:
            value = F.col(name)
            for entity, fields in configured.items():
                if name in fields:
                    given = F.lit(fields[name]).cast(tags.schema[name].dataType)
                    value = F.when(F.col("entity") == entity, given).otherwise(value)
            chosen[name] = value
        return df.withColumns(chosen)

    tags = with_configured(tags, [name for name in tags.columns[1:] if name != "risk_score"])
    lower = F.when(F.col("sensitivity_score") == "HIGH", "MODERATE").otherwise("LOW")
    risk = F.when(F.col("is_restricted"), lower).otherwise(F.col("sensitivity_score"))
    return with_configured(tags.withColumn("risk_score", risk), ["risk_score"])


# Products whose columns are scanned for the catalog, by the suite that builds them for all days.
CLASSIFIED_PRODUCTS = {
    "customer_data": suites.customer_product_entity,
    "tokenized_customer_data": suites.tokenized_customer_entity,
    "cc_customer_data": suites.card_product_entity,
    "core_merchants": suites.merchant_product_entity,
    "auth_table": suites.auth_product_entity,
}
PRODUCT_TAGS = {
    "tokenized_customer_data": {"is_encrypted": True, "encryption_key_type": "AES_GCM_256"},
    "core_merchants": {"sensitivity_score": "HIGH"},
}


def run_product_classification(spark: SparkSession, root: str, as_of: str = AS_OF, warehouse: Warehouse | None = None,
                               configured: Mapping[str, Mapping[str, object]] = PRODUCT_TAGS) -> DataFrame:
    """Scan all columns of every product, record the profile, and write one classification tag per product."""
    wh = warehouse or Warehouse.for_run(spark, "product_classification")
    parts = [profile_columns(build(spark, root, wh).drop("key_id"), entity)
             for entity, build in CLASSIFIED_PRODUCTS.items()]
    profile = record_profile(wh, reduce(DataFrame.unionByName, parts), as_of)
    entities = spark.createDataFrame([(e,) for e in CLASSIFIED_PRODUCTS], "entity string")
    tags = configure_tags(classify_tables(profile, entities, as_of), configured)
    tags.write.mode("overwrite").parquet(wh.path("catalog_product_classification_tags"))
    return spark.read.parquet(wh.path("catalog_product_classification_tags"))


# ---------------------------------------------------------------- catalog

# Data products by domain.
PRODUCT_DOMAINS = {
    "customer": ["customer_data", "tokenized_customer_data", "cc_customer_data"],
    "merchant": ["core_merchants"],
    "transactions": ["auth_table"],
    "cc_analytics": ["credit_card_transaction_data"],
}


def product_catalog(products: DataFrame, scorecard: DataFrame, publish_date: str,
                    owners: DataFrame | None = None) -> DataFrame:
    """One catalog row per product: id, domain, related products, quality score, owner, publish date.

    ``products`` has (domain, entity). A configured non-empty owner wins;
    without one the owner is null.
    """
    related = products.groupBy("domain").agg(F.sort_array(F.collect_list("entity")).alias("__all"))
    out = (products.join(related, "domain")
           .withColumn("related_data_products", F.array_remove(F.col("__all"), F.col("entity")))
           .join(scorecard.select("entity", "quality_score"), "entity", "left"))
    if owners is not None:
        out = out.join(owners.select("entity", F.col("owner").alias("__owner")), "entity", "left")
        owner = F.when(F.length(F.trim(F.col("__owner"))) > 0, F.col("__owner"))
    else:
        owner = F.lit(None).cast("string")
    return out.select(F.concat_ws(".", "domain", "entity").alias("data_product_id"), "domain", "entity",
                      "related_data_products", F.col("quality_score").cast("double").alias("quality_score"),
                      owner.alias("data_product_owner"), F.lit(publish_date).cast("date").alias("publish_date"))


def run_product_catalog(spark: SparkSession, root: str, as_of: str = AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Score every product, then write product-info and exchange tags per product."""
    wh = warehouse or Warehouse.for_run(spark, "product_catalog")
    card = run_quality_scorecard(spark, root, as_of, wh)
    listed = spark.createDataFrame([(d, e) for d, es in PRODUCT_DOMAINS.items() for e in es],
                                   "domain string, entity string")
    catalog = product_catalog(listed, card, as_of)
    catalog.write.mode("overwrite").parquet(wh.path("catalog_product_tags"))
    return spark.read.parquet(wh.path("catalog_product_tags"))


def search_catalog(catalog: DataFrame, condition: str) -> DataFrame:
    """A catalog search is a filter on its columns (SQL predicate text)."""
    return catalog.where(F.expr(condition))

