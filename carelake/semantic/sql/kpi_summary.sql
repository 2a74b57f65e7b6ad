SELECT occupied_residents, total_units, occupancy_ratio, resident_days, incident_count, incident_rate,
    trailing_moveout_rate
FROM headlines WHERE scope_name = 'All' AND period_end - period_start > 31 AND NOT is_secured
