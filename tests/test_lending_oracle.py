"""Lending jobs against their plain-SQL statements, at scale 0.01, and on the odd-rows copy."""

import pytest

from martwright.jobs import lending as jobs
from martwright.jobs import lending_months
from tests.oracle import assert_same_rows

CASES = [
    (jobs.prospect_keys_job, jobs.PROSPECT_KEYS_SQL),
    (jobs.prospect_keys_ignore_null_job, jobs.PROSPECT_KEYS_IGNORE_NULL_SQL),
    (jobs.current_month_enquiries_job, jobs.CURRENT_MONTH_ENQUIRIES_SQL),
    (jobs.enquiry_month_bounds_job, jobs.ENQUIRY_MONTH_BOUNDS_SQL),
    (jobs.exclude_not_in_job, jobs.EXCLUDE_NOT_IN_SQL),
    (jobs.carry_forward_rows_job, jobs.CARRY_FORWARD_ROWS_SQL),
    (jobs.restrict_to_keys_job, jobs.RESTRICT_TO_KEYS_SQL),
    (jobs.proposal_holds_inner_job, jobs.PROPOSAL_HOLDS_INNER_SQL),
    (jobs.refresh_key_set_job, jobs.REFRESH_KEY_SET_SQL),
    (jobs.remark_type_conform_job, jobs.REMARK_TYPE_CONFORM_SQL),
    (jobs.hold_reason_lookup_job, jobs.HOLD_REASON_LOOKUP_SQL),
    (jobs.deviation_reason_lookup_job, jobs.DEVIATION_REASON_LOOKUP_SQL),
    (jobs.deviation_self_join_job, jobs.DEVIATION_SELF_JOIN_SQL),
    (jobs.deviation_status_and_level_job, jobs.DEVIATION_STATUS_AND_LEVEL_SQL),
    (jobs.normalize_user_ids_job, jobs.NORMALIZE_USER_IDS_SQL),
    (jobs.latest_town_version_job, jobs.LATEST_TOWN_VERSION_SQL),
    (jobs.latest_town_version_nulls_last_job, jobs.LATEST_TOWN_VERSION_NULLS_LAST_SQL),
    (jobs.deviation_serial_numbers_job, jobs.DEVIATION_SERIAL_NUMBERS_SQL),
    (jobs.lending_source_ingest_job, jobs.LENDING_SOURCE_INGEST_SQL),
    (jobs.application_dossier_job, jobs.APPLICATION_DOSSIER_SQL),
    (jobs.lending_lookup_tests_job, jobs.LENDING_LOOKUP_TESTS_SQL),
    (jobs.linked_applications_job, jobs.LINKED_APPLICATIONS_SQL),
    (jobs.reference_places_at_enquiry_job, jobs.REFERENCE_PLACES_AT_ENQUIRY_SQL),
    (lending_months.lending_months_job, lending_months.LENDING_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same_rows(job(spark, sf01), sql, sf01) >= 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same_rows(job(spark, odd), sql, odd) >= 0
