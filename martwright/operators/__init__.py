"""Relational, window, refresh and data-test operators built from Spark DataFrame calls."""

from martwright.operators.quality import (
    DataTest, approx_distinct_profile, check_accepted_values, check_not_null,
    check_relationship, check_unique, run_tests)
from martwright.operators.refresh import (
    layered_refresh, prospect_keys, refresh_key_set, replace_by_key)
from martwright.operators.relational import (
    activity_summary, anti_join, broadcast_if_small, conform_types,
    exclude_not_in, filter_current_month,
    join_theta_left, join_with_multiplicity, lookup_composite, lookup_typed_code, month_bounds,
    pivot_sum, project_rename, restrict_to_keys, self_join_composite, sum_via_parent)
from martwright.operators.windows import global_sequence, latest_per_key

__all__ = [
    "DataTest", "activity_summary", "anti_join", "approx_distinct_profile",
    "broadcast_if_small", "check_accepted_values", "check_not_null", "check_relationship",
    "check_unique", "conform_types", "exclude_not_in", "filter_current_month",
    "global_sequence", "join_theta_left",
    "join_with_multiplicity", "latest_per_key", "layered_refresh", "lookup_composite",
    "lookup_typed_code", "month_bounds", "pivot_sum", "project_rename", "prospect_keys",
    "refresh_key_set", "replace_by_key", "restrict_to_keys", "run_tests", "self_join_composite",
    "sum_via_parent", 
]
