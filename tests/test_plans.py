"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dataloom.operators.quality import not_blank, not_null, run_suite, valid_email
from dataloom.operators.joins import duplicate_rows, mark_membership, orphan_rows
from dataloom.plans import jobs, products
from dataloom.sources.feeds import CodeTables, filed_by_day, read_table
from dataloom.sources.tables import Warehouse

from .conftest import SMALL


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def plan_tree(df) -> str:
    """The operator tree of the formatted plan, without the per-node details."""
    return plan_of(df).split("\n\n")[0]


def test_daily_product_reads_one_partition_of_a_day_partitioned_feed(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw_auths")
    read_table(spark, SMALL, "raw_auths").write.partitionBy("dt").parquet(folder)
    feed = spark.read.schema(read_table(spark, SMALL, "raw_auths").schema).parquet(folder)
    plan = plan_of(products.auth_table(feed, CodeTables.read(spark, SMALL), "2024-03-14"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "2024-03-14" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_card_analytics_runs_read_only_their_day(spark, monkeypatch):
    plans = []

    def day_plans(warehouse, feeds, mcc, codes, date, **_):
        plans.extend(plan_of(feed.where(F.col("dt") == date)) for feed in (feeds.cards, feeds.merchants, feeds.auths))

    monkeypatch.setattr(jobs, "schedule", lambda: ["2024-03-13", "2024-03-14"])
    monkeypatch.setattr(jobs, "card_analytics_day", day_plans)
    jobs.run_card_analytics_daily(spark, SMALL)
    assert len(plans) == 6 and all("PartitionFilters: [isnotnull(dt" in p for p in plans)


def test_customer_runs_read_only_their_day(spark, monkeypatch):
    plans = []

    def day_plans(warehouse, customers, cards, date, reports):
        plans.extend(plan_of(feed.where(F.col("dt") == date)) for feed in (customers, cards))

    monkeypatch.setattr(jobs, "schedule", lambda: ["2024-03-13", "2024-03-14"])
    monkeypatch.setattr(jobs, "customer_day", day_plans)
    jobs.run_customer_products_daily(spark, SMALL)
    assert len(plans) == 4 and all("PartitionFilters: [isnotnull(dt" in p for p in plans)


def test_authorization_runs_read_only_their_day(spark, monkeypatch):
    plans, auth_table = [], products.auth_table

    def planned(auths, codes, date):
        plans.append(plan_of(day := auth_table(auths, codes, date)))
        return day

    monkeypatch.setattr(jobs, "schedule", lambda: ["2024-03-13", "2024-03-14"])
    monkeypatch.setattr(products, "auth_table", planned)
    assert jobs.run_auth_products_daily(spark, SMALL).count() == 2
    assert len(plans) == 2 and all("PartitionFilters: [isnotnull(dt" in p for p in plans)


def test_filed_feed_keeps_every_row_of_its_days(spark):
    rows = [("a", 1.5, "2024-03-01"), ("a", 1.5, "2024-03-01"), (None, None, "2024-03-02"), ("", float("nan"), "2024-03-02"),
            ("b", 2.0, None), ("c", 3.0, "no day"), ("d", 4.0, "2024-03-03")]
    feed = spark.createDataFrame(rows, "`odd name` string, amount double, dt string")
    with Warehouse.scratch(spark, "feeds_by_day") as stage:
        filed = filed_by_day(stage, feed, "feed", ["2024-03-01", "2024-03-02", "2024-03-02"])
        assert filed.dtypes == feed.dtypes
        assert sorted(map(str, filed.collect())) == sorted(map(str, feed.limit(4).collect()))
        assert filed_by_day(stage, filed, "again", ["2024-03-01"]) is filed
        folder, fs = stage._fs_path(stage.root)
        assert fs.exists(folder)
    assert not fs.exists(folder)


def test_columns_are_pruned_at_the_scan(spark):
    plan = plan_of(products.cc_customer_data(read_table(spark, SMALL, "raw_cards")).select("token"))
    assert "ReadSchema: struct<token:string,dt:string>" in plan


def test_spatial_join_has_no_nested_loop(spark):
    plan = plan_of(products.run_merchants_in_zip_areas(spark, SMALL))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_row_rules_share_one_scan(spark):
    df = read_table(spark, SMALL, "raw_customers")
    tree = plan_tree(run_suite(df, [not_null("A", "client_id"), not_blank("A", "client_id"), valid_email("email")],
                               "2024-03-15"))
    assert tree.count("Scan parquet") == 1


@pytest.mark.parametrize("job", [
    lambda df, keys: duplicate_rows(df, ["k"]),
    lambda df, keys: orphan_rows(df, "k", keys, "r"),
    lambda df, keys: mark_membership(df, "k", keys, "r", "known"),
])
def test_joins_split_a_hot_key(spark, job):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60000, 1, 8).selectExpr("if(id % 3 = 0, 7, id) as k", "uuid() as filler")
        out = job(rows, spark.range(0, 9000).selectExpr("id as r"))
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_dedupe_is_an_aggregation_not_a_window(spark):
    # A group of copies is combined map-side by the aggregate; a window would gather it in one task.
    tree = plan_tree(products.customer_data(read_table(spark, SMALL, "raw_customers")))
    assert "Window" not in tree and "Aggregate" in tree


def test_no_python_udfs_in_product_plans(spark):
    for df in (products.run_tokenized_customer_data(spark, SMALL),
               products.geohash_customers(read_table(spark, SMALL, "raw_customers")),
               products.card_analytics_for_all_days(spark, SMALL)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_spark_splits_the_hot_merchant_of_card_analytics(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        orphans = orphan_rows(spark.range(0, 60000, 1, 8).selectExpr("if(id % 10 < 8, 'hot', cast(id as string)) k", "id"), "k",
                              spark.range(500).selectExpr("cast(id as string) r"), "r")
        assert orphans.count() == 60000 - 100
        orphans.collect()
        assert "skew=true" in plan_of(orphans)
        analytics = products.card_analytics_for_all_days(spark, SMALL)
        assert plan_tree(analytics).count("raw_auths") <= 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
