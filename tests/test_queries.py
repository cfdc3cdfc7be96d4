"""Tests comparing exact-result queries with reference SQL on sample, edge-case and empty tables."""

import pytest

from clientela.identity import expected_sql as identity_sql
from clientela.identity import queries as identity
from clientela.plans import expected_sql as plans_sql
from clientela.plans import queries as plans
from clientela.plans import steps
from clientela.quality import expected_sql as quality_sql
from clientela.quality import queries as quality
from clientela.reports import expected_sql as reports_sql
from clientela.reports import queries as reports
from clientela.sources import expected_sql as sources_sql
from tests.compare import assert_matches_sql

QUERIES = {
    plans.silver_consolidate: plans_sql.SILVER,
    plans.silver_strict_check: plans_sql.UNPARSEABLE_VALUES,
    plans.silver_typed_and_filled: plans_sql.TYPED_SILVER,
    plans.silver_one_row_per_customer: plans_sql.ONE_ROW_PER_CUSTOMER,
    plans.masked_export_demo: plans_sql.MASKED_SILVER,
    plans.customer_history: plans_sql.CUSTOMER_HISTORY,
    plans.dump_split_statements: sources_sql.DUMP_STATEMENTS,
    plans.dump_recover_records: sources_sql.RECOVERED_RECORDS,
    quality.dump_rejected_lines: quality_sql.REJECTED_DUMP_LINES,
    quality.delimited_malformed_lines: quality_sql.MALFORMED_LINES,
    quality.info_header_check: quality_sql.HEADER_REPORT,
    quality.resent_files: quality_sql.RESENT_FILES,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.feed_key_audit: quality_sql.KEY_AUDIT,
    quality.join_fanout_keys: quality_sql.FANOUT_KEYS,
    quality.orphan_feed_keys: quality_sql.ORPHAN_KEYS,
    quality.feed_coverage: quality_sql.FEED_COVERAGE,
    quality.conflicting_duplicates: quality_sql.CONFLICTS,
    quality.silver_column_profile: quality_sql.COLUMN_PROFILE,
    quality.default_fill_causes: quality_sql.DEFAULT_CAUSES,
    quality.rut_validation: quality_sql.RUT_VALIDATION,
    quality.value_repairs: quality_sql.PROPOSED_REPAIRS,
    quality.implausible_dates: quality_sql.IMPLAUSIBLE_DATES,
    quality.purchase_outliers: quality_sql.PURCHASE_OUTLIERS,
    quality.silver_snapshot_diff: quality_sql.SNAPSHOT_DIFF,
    quality.delivery_drift: quality_sql.CATEGORY_DRIFT,
    identity.identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.merged_customer_records: identity_sql.MERGED_RECORDS,
    identity.canonical_spellings: identity_sql.CANONICAL_SPELLINGS,
    reports.purchases_by_comuna_and_type: reports_sql.PURCHASES_BY_COMUNA_AND_TYPE,
    reports.monthly_signups_by_channel: reports_sql.MONTHLY_SIGNUPS,
    reports.diet_by_age_band: reports_sql.DIETS_BY_AGE_BAND,
    reports.top_customers_per_comuna: reports_sql.TOP_CUSTOMERS,
}
STEPS = {
    steps.insert_lines: plans_sql.INSERT_LINES,
    steps.lines_with_values: plans_sql.LINES_WITH_VALUES,
    steps.values_payloads: plans_sql.VALUES_PAYLOADS,
    steps.raw_fields: plans_sql.RAW_FIELDS,
    steps.unquoted_fields: plans_sql.UNQUOTED_FIELDS,
    steps.complete_lines: plans_sql.COMPLETE_LINES,
    steps.named_fields: plans_sql.NAMED_FIELDS,
    steps.stored_customers: plans_sql.STORED_CUSTOMERS,
    steps.copy_signups: plans_sql.STORED_SIGNUPS,
    steps.codes_and_keys: plans_sql.CODES_AND_KEYS,
    steps.customers_with_profiles: plans_sql.CUSTOMERS_WITH_PROFILES,
    steps.customers_with_all_feeds: plans_sql.CUSTOMERS_WITH_ALL_FEEDS,
    steps.customers_in_silver_order: plans_sql.CUSTOMERS_IN_SILVER_ORDER,
    steps.cleaned_customers: plans_sql.CLEANED_CUSTOMERS,
    steps.trimmed_values: plans_sql.TRIMMED_VALUES,
    steps.title_cased_values: plans_sql.TITLE_CASED_VALUES,
    steps.lower_cased_values: plans_sql.LOWER_CASED_VALUES,
    steps.parsed_dates: plans_sql.PARSED_DATES,
    steps.filled_categories: plans_sql.FILLED_CATEGORIES,
    steps.filled_measures: plans_sql.FILLED_MEASURES,
}


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
@pytest.mark.parametrize("step", STEPS)
def test_step_matches_reference_sql(spark, data_dir, step):
    assert_matches_sql(step(spark, data_dir), STEPS[step], data_dir)
