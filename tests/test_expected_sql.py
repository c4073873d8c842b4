"""Every query that has expected-result SQL returns exactly those rows (as a multiset),
on the small tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from dataloom.plans import activity, checks, configured, governance, jobs, loads, products, suites, warehouse
from dataloom.plans.expected import expected_sql, queries_with_expected_sql

from .conftest import ODD, SMALL, assert_same_rows, duck, duck_rows, spark_rows

QUERIES = {
    "merchant_activity_daily": activity.run_merchant_activity_daily,
    "customer_contact_history": activity.run_customer_contact_history,
    "quality_scorecard_history": governance.run_quality_scorecard_history,
    "cc_customer_data": products.run_cc_customer_data,
    "core_merchants": products.run_core_merchants,
    "auth_table": products.run_auth_table,
    "customer_data": products.run_customer_data,
    "credit_card_transaction_data": products.run_credit_card_transaction_data,
    "card_analytics_match_counts": products.run_card_analytics_match_counts,
    "duplicate_customer_rows": checks.run_duplicate_customer_rows,
    "duplicate_key_counts": checks.run_duplicate_key_counts,
    "gender_match_share": checks.run_gender_match_share,
    "orphan_auth_merchants": checks.run_orphan_auth_merchants,
    "unknown_code_counts": checks.run_unknown_code_counts,
    "late_auth_arrivals": checks.run_late_auth_arrivals,
    "event_id_conflicts": checks.run_event_id_conflicts,
    "freshness_by_entity": checks.run_freshness_by_entity,
    "amount_sign_check": checks.run_amount_sign_check,
    "currency_in_set_check": checks.run_currency_in_set_check,
    "custom_expr_check": checks.run_custom_expr_check,
    "custom_statement_check": checks.run_custom_statement_check,
    "scoped_rule_check": checks.run_scoped_rule_check,
    "configured_suite_run": configured.run_configured_suite,
    "customer_raw_suite": suites.run_customer_raw_suite,
    "merchant_raw_suite": suites.run_merchant_raw_suite,
    "auth_raw_suite": suites.run_auth_raw_suite,
    "customer_product_suite": suites.run_customer_product_suite,
    "tokenized_customer_suite": suites.run_tokenized_customer_suite,
    "merchant_product_suite": suites.run_merchant_product_suite,
    "auth_product_suite": suites.run_auth_product_suite,
    "card_analytics_suite": suites.run_card_analytics_suite,
    "profile_sensitive": governance.run_profile_sensitive,
    "classify_tables": governance.run_classify_tables,
    "discover_landing_entities": loads.run_discover_landing_entities,
    "read_pipe_delimited": loads.run_read_pipe_delimited,
    "customer_file_load": loads.run_customer_file_load,
    "refine_feeds": loads.run_refine_feeds,
    "lookup_load": loads.run_lookup_load,
    "convert_format": loads.run_convert_format,
    "apply_load_sql": loads.run_apply_load_sql,
    "write_product_partition": loads.run_write_product_partition,
    "card_retention": loads.run_card_retention,
    "auth_products_daily": jobs.run_auth_products_daily,
    "merchant_products_daily": jobs.run_merchant_products_daily,
    "card_analytics_daily": jobs.run_card_analytics_daily,
    "customer_products_daily": jobs.run_customer_products_daily,
    "customer_keysets_rerun": jobs.run_customer_keysets_rerun,
    "warehouse_daily_run": warehouse.run_warehouse_daily,
}


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("name", queries_with_expected_sql())
def test_query_matches_expected_sql(spark, name, root):
    con = duck(root)
    expected = duck_rows(con, expected_sql(name))
    actual = spark_rows(QUERIES[name](spark, root))
    assert_same_rows(actual, expected)
