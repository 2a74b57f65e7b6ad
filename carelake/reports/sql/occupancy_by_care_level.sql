SELECT region, l.care_level,
    nullif(count(DISTINCT resident_id) FILTER (s.care_level = l.care_level), 0) AS occupied_residents,
    count(DISTINCT (resident_id, month_start)) FILTER (s.care_level = l.care_level)
        / nullif(count(DISTINCT month_start) FILTER (s.care_level = l.care_level), 0) AS avg_occupied_residents,
    nullif(count(DISTINCT unit_id), 0) AS total_units,
    occupied_residents / total_units AS occupancy_ratio
FROM sightings s JOIN report_months USING (month_start) JOIN communities USING (community_id), dim_care_level l
GROUP BY region, l.care_level
