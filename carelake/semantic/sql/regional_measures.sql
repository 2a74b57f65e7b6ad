WITH monthly AS (
    SELECT scope_name AS region, period_start AS month_start, occupied_residents, total_units, occupancy_ratio,
        resident_days, incident_count, incident_rate, trailing_moveout_rate,
        (SELECT nullif(count(DISTINCT resident_id), 0) FROM fact_lease JOIN communities c USING (community_id)
         WHERE c.region = scope_name AND move_out_date BETWEEN period_start AND period_end) AS move_outs,
        coalesce(h.move_outs, mean_residents) AS in_window
    FROM headlines h
    WHERE NOT is_secured AND period_end - period_start < 31 AND scope_name IN (SELECT region FROM communities)
)
SELECT * EXCLUDE (in_window), occupied_residents::DOUBLE AS avg_occupied_residents,
    occupancy_ratio - lag(occupancy_ratio) OVER (PARTITION BY region ORDER BY month_start) AS occupancy_mom
FROM monthly
QUALIFY coalesce(resident_days, total_units, move_outs, in_window) IS NOT NULL
