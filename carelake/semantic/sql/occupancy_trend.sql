SELECT month_start, nullif(count(DISTINCT resident_id), 0) AS occupied_residents,
    nullif(count(DISTINCT unit_id), 0) AS total_units, occupied_residents / total_units AS occupancy_ratio
FROM sightings JOIN report_months USING (month_start) GROUP BY month_start
