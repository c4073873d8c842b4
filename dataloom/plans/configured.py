"""Quality suites that a user writes as configuration text.

The text is JSON with three parts. ``row_filters`` names SQL predicates.
``rules`` names rules: a kind, its fixed ``params`` and the ``arguments`` that a
binding has to give. ``bindings`` put a rule on a column of a table. Predicates
may use ``$as_of``, the date of the run.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dataloom.operators.quality import (SUMMARY_COLUMNS, Check, custom_expr, custom_statement, fresh, in_set, matches,
                                        no_duplicates, not_blank, not_null, run_suite)
from dataloom.plans import suites
from dataloom.plans.calendar import AS_OF
from dataloom.sources.feeds import FEED_ENTITIES, read_table
from dataloom.sources.tables import Warehouse

# Keys that must be present for each kind of rule, from its params or a binding's arguments.
RULE_KINDS = {
    "not_null": (), "not_blank": (), "regex": ("pattern",), "in_set": ("values",), "unique": ("column_names",),
    "fresh": ("elapsed_time_days",), "expr": ("template",), "statement": ("statement",),
}

FEED_SUITE = """
{
  "row_filters": {
    "LAST_WEEK": "try_to_date(dt, 'yyyy-MM-dd') >= date_sub(date'$as_of', 7)"
  },
  "rules": {
    "NO_DUPLICATES_IN_COLUMN_GROUPS": {"kind": "unique", "dimension": "duplication", "arguments": ["column_names"]},
    "NO_DELAYED_INGESTION_DAY_LEVEL": {"kind": "fresh", "dimension": "timeliness", "arguments": ["elapsed_time_days"]},
    "VALID_CURRENCY_ID": {"kind": "in_set", "dimension": "integrity", "params": {"values": ["GBP", "JPY", "USD"]}}
  },
  "bindings": {
    "ONE_ROW_PER_DAY": {"table": "raw_customers", "column": "client_id", "rule": "NO_DUPLICATES_IN_COLUMN_GROUPS",
                        "arguments": {"column_names": ["client_id", "dt"]}},
    "RESENT_EVENT": {"table": "raw_auths", "column": "event_ids", "rule": "NO_DUPLICATES_IN_COLUMN_GROUPS",
                     "arguments": {"column_names": ["event_ids", "trans_auth_code"]}},
    "FRESH": {"table": "raw_auths", "column": "dt", "rule": "NO_DELAYED_INGESTION_DAY_LEVEL",
              "arguments": {"elapsed_time_days": 3}},
    "CURRENCY": {"table": "raw_auths", "column": "trans_currency", "rule": "VALID_CURRENCY_ID", "row_filter": "LAST_WEEK"}
  }
}
"""


def bound_check(name: str, binding: dict, rules: dict, row_filters: dict, as_of: str) -> Check:
    """The check that one binding describes; raises a ValueError that names what is unknown or missing."""
    rule_id, column = binding["rule"], binding["column"]
    if rule_id not in rules:
        raise ValueError(f"{name}: unknown rule {rule_id!r}")
    rule = rules[rule_id]
    kind, dimension = rule["kind"], rule["dimension"]
    if kind not in RULE_KINDS:
        raise ValueError(f"{rule_id}: unknown kind {kind!r}")
    given = binding.get("arguments", {})
    if unexpected := set(given) - set(rule.get("arguments", ())):
        raise ValueError(f"{name}: unknown arguments {sorted(unexpected)}")
    values = {**rule.get("params", {}), **given}
    if missing := {*rule.get("arguments", ()), *RULE_KINDS[kind]} - set(values):
        raise ValueError(f"{name}: missing arguments {sorted(missing)}")
    scope = {}
    if "row_filter" in binding:
        if binding["row_filter"] not in row_filters:
            raise ValueError(f"{name}: unknown row filter {binding['row_filter']!r}")
        scope = {"row_filter": row_filters[binding["row_filter"]].replace("$as_of", as_of)}
    others = {key: value for key, value in values.items() if key not in ("template", "statement")}
    check = {
        "not_null": lambda: not_null(name, column),
        "not_blank": lambda: not_blank(name, column),
        "regex": lambda: matches(name, rule_id, column, values["pattern"]),
        "in_set": lambda: in_set(name, rule_id, column, values["values"]),
        "unique": lambda: no_duplicates(name, column, columns=values["column_names"]),
        "fresh": lambda: fresh(column, column, int(values["elapsed_time_days"])),
        "expr": lambda: custom_expr(name, rule_id, column, values["template"], dimension, **others),
        "statement": lambda: custom_statement(name, rule_id, column, values["statement"], dimension, **others),
    }[kind]()
    return replace(check, binding_id=name, rule_id=rule_id, dimension=dimension, **scope)


def read_suite(text: str, as_of: str = AS_OF) -> dict[str, list[Check]]:
    """The checks of a configuration text, by table."""
    config = json.loads(text)
    checks: dict[str, list[Check]] = {}
    for name, binding in config["bindings"].items():
        check = bound_check(name, binding, config["rules"], config.get("row_filters", {}), as_of)
        checks.setdefault(binding["table"], []).append(check)
    return checks


def run_configured_suite(spark: SparkSession, root: str, text: str = FEED_SUITE, as_of: str = AS_OF,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Run a user's suite over its tables and append the summary to the central results table.

    The whole configuration is checked first: an unknown rule, column, row
    filter or kind, or a missing argument, raises before any table is scanned.
    """
    wh = warehouse or Warehouse.for_run(spark, "configured_suite")
    tables = {table: (read_table(spark, root, table), checks) for table, checks in read_suite(text, as_of).items()}
    for table, (df, checks) in tables.items():
        for check in checks:
            if unknown := {check.column_id, *check.params.get("columns", ())} - set(df.columns):
                raise ValueError(f"{check.binding_id}: {table} has no columns {sorted(unknown)}")
    recorded = [suites.record(wh, run_suite(df, checks, as_of), FEED_ENTITIES.get(table, table))
                for table, (df, checks) in tables.items()]
    return reduce(DataFrame.unionByName, recorded).select(*SUMMARY_COLUMNS)
