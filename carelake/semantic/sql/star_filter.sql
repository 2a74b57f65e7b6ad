SELECT table_name, community_id, date_trunc('month', day)::DATE AS month_start, count(*) AS selected_rows
FROM fact_keys JOIN communities USING (community_id)
WHERE region = 'South' AND day BETWEEN '2025-02-01' AND '2025-04-30'
    AND (table_name <> 'fact_resident_month' OR care_level = 'Memory Care')
    AND (table_name NOT IN ('fact_resident_month', 'fact_incident', 'fact_lease')
        OR resident_id IN (SELECT resident_id FROM dim_resident WHERE admit_date >= '2024-01-01'))
GROUP BY ALL
