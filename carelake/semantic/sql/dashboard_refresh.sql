SELECT scope_name, period_start, period_end, occupied_residents, occupancy_ratio, incident_rate,
    trailing_moveout_rate
FROM headlines WHERE NOT is_secured
