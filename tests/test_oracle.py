"""Every query that SQL can state is compared row for row with DuckDB."""

from __future__ import annotations

import pytest

from conftest import data_dir
from oracle import compare, connect
from tidejoin.plans import enrichment, event_time, logs, operations, profiles, tiers

CASES = {
    "orders_around_tier_changes": (operations.orders_around_tier_changes,
                                   operations.ORDERS_AROUND_TIER_CHANGES_SQL),
    "window_join_inner": (enrichment.window_join_inner, enrichment.WINDOW_JOIN_INNER_SQL),
    "window_join_left": (enrichment.window_join_left, enrichment.WINDOW_JOIN_LEFT_SQL),
    "window_join_full": (enrichment.window_join_full, enrichment.WINDOW_JOIN_FULL_SQL),
    "outer_match_kind_counts": (enrichment.outer_match_kind_counts,
                                enrichment.OUTER_MATCH_KIND_COUNTS_SQL),
    "asof_tier_join_inner": (enrichment.asof_tier_join_inner, enrichment.ASOF_TIER_JOIN_INNER_SQL),
    "asof_tier_join_left": (enrichment.asof_tier_join_left, enrichment.ASOF_TIER_JOIN_LEFT_SQL),
    "asof_tier_join_by_payload_time": (enrichment.asof_tier_join_by_payload_time,
                                       enrichment.ASOF_TIER_JOIN_BY_PAYLOAD_TIME_SQL),
    "current_tier_join_left": (enrichment.current_tier_join_left,
                               enrichment.CURRENT_TIER_JOIN_LEFT_SQL),
    "window_join_custom_joiner": (enrichment.window_join_custom_joiner,
                                  enrichment.WINDOW_JOIN_CUSTOM_JOINER_SQL),
    "join_trace": (enrichment.join_trace, enrichment.JOIN_TRACE_SQL),
    "rekey_orders_by_customer": (enrichment.rekey_orders_by_customer,
                                 enrichment.REKEY_ORDERS_BY_CUSTOMER_SQL),
    "tier_asof_vs_current_mismatch": (enrichment.tier_asof_vs_current_mismatch,
                                      enrichment.TIER_ASOF_VS_CURRENT_MISMATCH_SQL),
    "order_fanout_distribution": (enrichment.order_fanout_distribution,
                                  enrichment.ORDER_FANOUT_DISTRIBUTION_SQL),
    "window_match_sensitivity": (enrichment.window_match_sensitivity,
                                 enrichment.WINDOW_MATCH_SENSITIVITY_SQL),
    "unmatched_tier_changes": (enrichment.unmatched_tier_changes,
                               enrichment.UNMATCHED_TIER_CHANGES_SQL),
    "deferred_nonmatches": (enrichment.deferred_nonmatches, enrichment.DEFERRED_NONMATCHES_SQL),
    "result_gaps": (enrichment.result_gaps, enrichment.RESULT_GAPS_SQL),
    "upsert_enriched_orders": (enrichment.upsert_enriched_orders,
                               enrichment.UPSERT_ENRICHED_ORDERS_SQL),
    "validate_order_log": (logs.validate_order_log, logs.VALIDATE_ORDER_LOG_SQL),
    "validate_tier_log": (logs.validate_tier_log, logs.VALIDATE_TIER_LOG_SQL),
    "decode_order_log": (logs.decode_order_log, logs.DECODE_ORDER_LOG_SQL),
    "decode_tier_log": (logs.decode_tier_log, logs.DECODE_TIER_LOG_SQL),
    "dedupe_redelivered_records": (logs.dedupe_redelivered_records,
                                   logs.DEDUPE_REDELIVERED_RECORDS_SQL),
    "dedupe_order_retries": (logs.dedupe_order_retries, logs.DEDUPE_ORDER_RETRIES_SQL),
    "log_partition_summary": (logs.log_partition_summary, logs.LOG_PARTITION_SUMMARY_SQL),
    "compact_tier_log": (logs.compact_tier_log, logs.COMPACT_TIER_LOG_SQL),
    "latest_tier_by_customer": (tiers.latest_tier_by_customer, tiers.LATEST_TIER_BY_CUSTOMER_SQL),
    "tier_history_intervals": (tiers.tier_history_intervals, tiers.TIER_HISTORY_INTERVALS_SQL),
    "tier_snapshot_at_time": (tiers.tier_snapshot_at_time, tiers.TIER_SNAPSHOT_AT_TIME_SQL),
    "merge_tier_changes_into_roster": (tiers.merge_tier_changes_into_roster,
                                       tiers.MERGE_TIER_CHANGES_INTO_ROSTER_SQL),
    "rotate_tier_feed": (tiers.rotate_tier_feed, tiers.ROTATE_TIER_FEED_SQL),
    "tier_transition_matrix": (tiers.tier_transition_matrix, tiers.TIER_TRANSITION_MATRIX_SQL),
    "customer_activity_summary": (tiers.customer_activity_summary,
                                  tiers.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    "stream_time_tags": (event_time.stream_time_tags, event_time.STREAM_TIME_TAGS_SQL),
    "drop_late_records": (event_time.drop_late_records, event_time.DROP_LATE_RECORDS_SQL),
    "late_drop_by_grace": (event_time.late_drop_by_grace, event_time.LATE_DROP_BY_GRACE_SQL),
    "late_order_records": (event_time.late_order_records, event_time.LATE_ORDER_RECORDS_SQL),
    "approx_heavy_hitter_customers": (profiles.approx_heavy_hitter_customers,
                                      profiles.APPROX_HEAVY_HITTER_CUSTOMERS_SQL),
    "hot_customer_top_k": (profiles.hot_customer_top_k, profiles.HOT_CUSTOMER_TOP_K_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return connect(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, con, name):
    fn, sql = CASES[name]
    extra, missing = compare(fn(spark, folder), con, sql)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
