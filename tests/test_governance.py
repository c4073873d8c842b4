"""Configured suites, profiles of nested columns and configured classification tags, on rows made up here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from dataloom.operators.profiling import profile_columns
from dataloom.plans.configured import FEED_SUITE, read_suite, run_configured_suite
from dataloom.plans.governance import classify_tables, configure_tags, run_product_classification

from .conftest import SMALL


def matched(profile):
    return {(r.column_path, r.info_type): (r.non_null_count, r.match_count) for r in profile.collect()}


def test_profile_reads_structs_arrays_and_maps(spark):
    # Made-up contact data.
    rows = [([("a@b.org", 1), ("none", 2)], {"home": "555-010-0199"}, [["1.2.3.4"], None], 123456789),
            (None, None, None, None), ([], {}, [], 5)]
    df = spark.createDataFrame(rows, "email array<struct<address: string, no: int>>, phones map<string, string>, "
                                     "hosts array<array<string>>, `odd.name` long")
    assert matched(profile_columns(df, "made_up")) == {
        ("email.address", "EMAIL_ADDRESS"): (2, 1), ("phones.value", "PHONE_NUMBER"): (1, 1),
        ("hosts", "IP_ADDRESS"): (1, 1), ("odd.name", "US_SOCIAL_SECURITY_NUMBER"): (2, 1)}


def test_own_detector_sees_every_type(spark):
    df = spark.createDataFrame([(7, 7.5, True), (70, 1.0, None)], "n int, x double, flag boolean")
    detectors = {"SEVEN": lambda text: text.startswith("7"), "YES": lambda text: text == "true"}
    assert matched(profile_columns(df, "made_up", detectors)) == {
        ("n", "SEVEN"): (2, 2), ("x", "SEVEN"): (2, 1), ("flag", "YES"): (1, 1)}


def test_configured_tags_win_and_risk_follows(spark):
    profile = spark.createDataFrame([("a", "EMAIL_ADDRESS", 1)], "entity string, info_type string, match_count long")
    tags = classify_tables(profile, spark.createDataFrame([("a",), ("b",), ("c",)], "entity string"))
    out = configure_tags(tags, {"b": {"sensitivity_score": "HIGH", "is_restricted": True}, "c": {"risk_score": "HIGH"}})
    assert {r.entity: (r.sensitivity_score, r.risk_score, r.is_restricted) for r in out.collect()} == {
        "a": ("MODERATE", "MODERATE", False), "b": ("HIGH", "MODERATE", True), "c": ("LOW", "HIGH", False)}
    with pytest.raises(ValueError, match="is_secret"):
        configure_tags(tags, {"a": {"is_secret": True}})


def test_product_tags_cover_nested_and_encrypted_products(spark):
    tags = {r.entity: r for r in run_product_classification(spark, SMALL).collect()}
    assert tags["customer_data"].info_types == ["EMAIL_ADDRESS", "PHONE_NUMBER", "US_SOCIAL_SECURITY_NUMBER"]
    tokens = tags["tokenized_customer_data"]
    assert (tokens.info_types, tokens.encryption_key_type, tokens.is_encrypted) == ([], "AES_GCM_256", True)
    assert tags["core_merchants"].risk_score == "HIGH"


@pytest.mark.parametrize("change, message", [
    ({"rule": "NO_SUCH_RULE"}, "unknown rule"),
    ({"arguments": {}}, "missing arguments"),
    ({"arguments": {"column_names": ["dt"], "speed": 1}}, "unknown arguments"),
    ({"row_filter": "NO_SUCH_FILTER"}, "unknown row filter"),
    ({"column": "no_such_column"}, "no columns"),
    ({"arguments": {"column_names": ["client_id", "no_such_column"]}}, "no columns"),
])
def test_configuration_errors_raise_before_checking(spark, change, message):
    config = json.loads(FEED_SUITE)
    config["bindings"]["ONE_ROW_PER_DAY"] |= change
    with pytest.raises(ValueError, match=message):
        run_configured_suite(spark, SMALL, json.dumps(config))


def test_every_kind_of_rule_can_be_configured(spark):
    rules = {
        "GIVEN": {"kind": "not_null"}, "TEXT": {"kind": "not_blank"},
        "SHAPE": {"kind": "regex", "arguments": ["pattern"]},
        "LONG": {"kind": "expr", "params": {"template": "length($column) >= $least"}, "arguments": ["least"]},
        "FEW": {"kind": "statement", "params": {"statement": "select 1 from data having count(*) > $most"},
                "arguments": ["most"]},
    }
    given = {"SHAPE": {"pattern": "^[0-9]+$"}, "LONG": {"least": 1}, "FEW": {"most": 0}}
    config = {"rules": {k: {"dimension": "correctness", **v} for k, v in rules.items()},
              "bindings": {k.lower(): {"table": "raw_customers", "column": "client_id", "rule": k,
                                       "arguments": given.get(k, {})} for k in rules}}
    assert {c.rule_id for c in read_suite(json.dumps(config))["raw_customers"]} == set(rules)
    out = run_configured_suite(spark, SMALL, json.dumps(config))
    assert out.where(F.col("rule_id") == "FEW").head().violation_count == 1
    assert {(r.binding_id, r.rule_id, r.dimension) for r in out.collect()} == {(k.lower(), k, "correctness") for k in rules}
