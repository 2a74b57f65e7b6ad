"""Registry of queries and streaming jobs that can be run by name."""

from __future__ import annotations

from carelake.audits import completeness, dictionary, identity, inventory, keys, values
from carelake.models import (
    labor_forecast,
    leads,
    resident_risk,
    review_ratings,
    review_themes,
    segments,
    shift_anomalies,
)
from carelake.plans import gold, incremental, silver
from carelake.reports import (
    care,
    census,
    incidents,
    labor,
    leasing,
    marketing,
    moveouts,
    occupancy,
    scorecard,
    stays,
)
from carelake.semantic import cube, dashboard, security, selection
from carelake.streaming.housing import LeaseStatusStream, OccupancyStream
from carelake.streaming.incidents import (
    FallEpisodeStream,
    IncidentCareLevelStream,
    IncidentWindowStream,
)
from carelake.streaming.ingest import ExportIngestStream
from carelake.streaming.labor import ShiftLaborStream

# Each query takes a SparkSession and the path to a warehouse or a directory of Bronze tables, and returns a DataFrame.
QUERIES = {
    query.__name__: query
    for query in (
        silver.silver_build,
        silver.quarantine_log,
        silver.silver_residents,
        silver.silver_care_history,
        silver.quarantine_invalid_acuity,
        silver.quarantine_invalid_community,
        gold.gold_build,
        gold.dim_community,
        gold.dim_resident,
        gold.dim_unit,
        gold.fact_resident_month,
        gold.fact_incident,
        gold.fact_lease,
        gold.fact_shift,
        gold.fact_review,
        gold.fact_lead,
        gold.fact_unit_snapshot,
        incremental.lease_upsert,
        incremental.dim_resident_merge,
        dashboard.dashboard_refresh,
        dashboard.kpi_summary,
        dashboard.occupancy_trend,
        dashboard.top_reasons_overall,
        dashboard.incident_rate_by_level,
        dashboard.regional_measures,
        cube.measure_cube,
        selection.star_filter,
        security.rls_region,
        security.rls_community,
        security.secured_kpis,
        occupancy.monthly_occupancy,
        occupancy.occupancy_by_care_level,
        occupancy.occupancy_mom,
        occupancy.occupancy_anomalies,
        occupancy.occupancy_by_unit_type,
        census.daily_census,
        census.census_roll_forward,
        census.approx_distinct_residents,
        census.readmissions,
        stays.resident_stays,
        care.care_level_intervals,
        care.care_level_transitions,
        care.care_mix_projection,
        care.acuity_creep,
        incidents.incident_rate_monthly,
        incidents.incident_care_level_asof,
        moveouts.top_moveout_reasons,
        moveouts.trailing_moveout_rate,
        moveouts.incidents_before_moveout,
        moveouts.length_of_stay_curve,
        leasing.unit_rent_history,
        leasing.unit_double_booking,
        leasing.lease_revenue_monthly,
        leasing.lease_rate_vs_list_rent,
        leasing.unit_turnaround,
        labor.labor_cost_rollup,
        labor.labor_per_resident_day,
        labor.overtime_weekly,
        labor.nurse_coverage_gaps,
        labor.staff_retention_cohorts,
        labor.approx_shift_cost_quantiles,
        labor.work_streaks,
        marketing.lead_funnel,
        marketing.review_scorecard,
        scorecard.community_scorecard,
        values.coercion_loss_audit,
        values.date_format_recovery,
        values.approx_column_profile,
        values.approx_placeholder_ids,
        dictionary.data_dictionary_audit,
        keys.dedup_across_files,
        keys.repeated_key_audit,
        keys.orphan_key_audit,
        completeness.calendar_coverage,
        completeness.late_row_audit,
        completeness.discharge_lease_reconciliation,
        inventory.layer_inventory,
        completeness.incident_reporter_audit,
        completeness.export_volume_audit,
        identity.resident_identity_clusters,
        resident_risk.moveout_risk_model,
        resident_risk.fall_risk_model,
        segments.resident_segments,
        leads.lead_conversion_model,
        review_ratings.review_rating_model,
        review_themes.review_topics,
        labor_forecast.labor_hours_forecast,
        shift_anomalies.shift_anomaly_scores,
    )
}

STREAMS = {
    "export_ingest": ExportIngestStream,
    "shift_labor": ShiftLaborStream,
    "occupancy": OccupancyStream,
    "lease_status": LeaseStatusStream,
    "incident_windows": IncidentWindowStream,
    "fall_episodes": FallEpisodeStream,
    "incident_care_level": IncidentCareLevelStream,
}
