"""Each job against the DuckDB SQL that states its result, at sf0.01."""

import pytest

from ossmill.jobs import alarms, customers, exports, inventory_ops, network, provisioning
from ossmill.jobs import sql as ref
from tests.compare import assert_same
from tests.conftest import SF

CASES = {
    "network_inventory": (network.network_inventory, ref.NETWORK_INVENTORY_SQL),
    "network_events_enriched": (network.network_events_enriched, ref.NETWORK_EVENTS_ENRICHED_SQL),
    "network_performance_metrics": (network.network_performance_metrics, ref.NETWORK_PERFORMANCE_METRICS_SQL),
    "network_performance_dashboard": (network.network_performance_dashboard, ref.NETWORK_PERFORMANCE_DASHBOARD_SQL),
    "operational_metrics": (network.operational_metrics, ref.OPERATIONAL_METRICS_SQL),
    "top_noisy_elements": (network.top_noisy_elements, ref.TOP_NOISY_ELEMENTS_SQL),
    "region_inventory_summary": (network.region_inventory_summary, ref.REGION_INVENTORY_SUMMARY_SQL),
    "alarm_category_pivot": (network.alarm_category_pivot, ref.ALARM_CATEGORY_PIVOT_SQL),
    "circuit_capacity_by_region": (network.circuit_capacity_by_region, ref.CIRCUIT_CAPACITY_BY_REGION_SQL),
    "heavy_hitter_equipment": (network.heavy_hitter_equipment, ref.HEAVY_HITTER_EQUIPMENT_SQL),
    "element_ticket_health": (network.element_ticket_health, ref.ELEMENT_TICKET_HEALTH_SQL),
    "ticket_alarm_correlation": (network.ticket_alarm_correlation, ref.TICKET_ALARM_CORRELATION_SQL),
    "customer_360": (customers.customer_360, ref.CUSTOMER_360_SQL),
    "customer_360_joined": (customers.customer_360_joined, ref.CUSTOMER_360_JOINED_SQL),
    "customer_insights": (customers.customer_insights, ref.CUSTOMER_INSIGHTS_SQL),
    "customer_insights_joined": (customers.customer_insights_joined, ref.CUSTOMER_INSIGHTS_JOINED_SQL),
    "customer_ticket_top": (customers.customer_ticket_top, ref.CUSTOMER_TICKET_TOP_SQL),
    "revenue_rollup": (customers.revenue_rollup, ref.REVENUE_ROLLUP_SQL),
    "churn_upsell_cube": (customers.churn_upsell_cube, ref.CHURN_UPSELL_CUBE_SQL),
    "customer_erasure": (customers.customer_erasure, ref.CUSTOMER_ERASURE_SQL),
    "service_revenue_rank": (customers.service_revenue_rank, ref.SERVICE_REVENUE_RANK_SQL),
    "bronze_alarms": (alarms.bronze_alarms, ref.BRONZE_ALARMS_SQL),
    "alarm_dedup": (alarms.alarm_dedup, ref.ALARM_DEDUP_SQL),
    "alarm_dedup_stream": (alarms.alarm_dedup_stream, ref.ALARM_DEDUP_STREAM_SQL),
    "alarm_window_counts_stream": (alarms.alarm_window_counts_stream, ref.ALARM_WINDOW_COUNTS_SQL),
    "open_alarms_stream": (alarms.open_alarms_stream, ref.OPEN_ALARMS_SQL),
    "alarm_enrichment_stream": (alarms.alarm_enrichment_stream, ref.NETWORK_EVENTS_ENRICHED_SQL),
    "element_health_stream": (alarms.element_health_stream, ref.ELEMENT_HEALTH_SQL),
    "late_alarms": (alarms.late_alarms, ref.LATE_ALARMS_SQL),
    "ingest_lag_stats": (alarms.ingest_lag_stats, ref.INGEST_LAG_STATS_SQL),
    "alarm_sequence_gaps": (alarms.alarm_sequence_gaps, ref.ALARM_SEQUENCE_GAPS_SQL),
    "alarm_time_window": (alarms.alarm_time_window, ref.ALARM_TIME_WINDOW_SQL),
    "alarm_bursts": (alarms.alarm_bursts, ref.ALARM_BURSTS_SQL),
    "alarm_clear_times": (alarms.alarm_clear_times, ref.ALARM_CLEAR_TIMES_SQL),
    "element_mttr": (alarms.element_mttr, ref.ELEMENT_MTTR_SQL),
    "provisioning_ingest": (provisioning.provisioning_ingest, ref.PROVISIONING_INGEST_SQL),
    "provisioning_schema_drift": (provisioning.provisioning_schema_drift, ref.PROVISIONING_SCHEMA_DRIFT_SQL),
    "services_upsert": (provisioning.services_upsert, ref.SERVICES_UPSERT_SQL),
    "service_status_history": (provisioning.service_status_history, ref.SERVICE_STATUS_HISTORY_SQL),
    "snapshot_diff": (inventory_ops.snapshot_diff, ref.SNAPSHOT_DIFF_SQL),
    "live_copy_sync": (inventory_ops.live_copy_sync, ref.LIVE_COPY_SYNC_SQL),
    "transfer_estimate": (inventory_ops.transfer_estimate, ref.TRANSFER_ESTIMATE_SQL),
    "orphan_references": (inventory_ops.orphan_references, ref.ORPHAN_REFERENCES_SQL),
    "table_quality_profile": (inventory_ops.table_quality_profile, ref.TABLE_QUALITY_PROFILE_SQL),
    "duplicate_files": (inventory_ops.duplicate_files, ref.DUPLICATE_FILES_SQL),
    "crm_export": (exports.crm_export, ref.CRM_EXPORT_SQL),
    "crm_sync_status": (exports.crm_sync_status, ref.CRM_SYNC_STATUS_SQL),
    "crm_sync_diff": (exports.crm_sync_diff, ref.CRM_SYNC_DIFF_SQL),
    "bi_extracts": (exports.bi_extracts, ref.BI_EXTRACTS_SQL),
    "bronze_snapshot": (exports.bronze_snapshot, ref.BRONZE_SNAPSHOT_SQL),
    "jdbc_range_scan": (exports.jdbc_range_scan, ref.JDBC_RANGE_SCAN_SQL),
    "jdbc_modulo_scan": (exports.jdbc_modulo_scan, ref.JDBC_MODULO_SCAN_SQL),
    "element_availability": (network.element_availability, ref.ELEMENT_AVAILABILITY_SQL),
    "alarm_probable_cause": (network.alarm_probable_cause, ref.ALARM_PROBABLE_CAUSE_SQL),
    "operational_metrics_restated": (network.operational_metrics_restated, ref.OPERATIONAL_METRICS_RESTATED_SQL),
    "revenue_movements": (provisioning.revenue_movements, ref.REVENUE_MOVEMENTS_SQL),
    "migration_schedule": (inventory_ops.migration_schedule, ref.MIGRATION_SCHEDULE_SQL),
    "compact_table": (exports.compact_table, ref.COMPACT_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, SF), duck, sql)
