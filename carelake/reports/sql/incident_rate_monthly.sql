WITH exposure AS (
    SELECT community_id, care_level, snapshot_date AS month_start, sum(len(days))::BIGINT AS resident_days
    FROM (
        SELECT DISTINCT resident_id, community_id, care_level, snapshot_date, days FROM snapshot_days
        WHERE admit_date <= last_day(snapshot_date) AND coalesce(discharge_date >= snapshot_date, true)
    )
    GROUP BY ALL
),
pairs AS (
    SELECT s.* FROM fact_resident_month s JOIN fact_incident i USING (resident_id, community_id)
    WHERE last_day(incident_date) = last_day(snapshot_date)
)
SELECT e.community_id, e.care_level, month_start, count(p.resident_id) AS incident_count, resident_days,
    (20000 * incident_count + resident_days) // nullif(2 * resident_days, 0) / 100 AS incidents_per_100_resident_days
FROM exposure e
LEFT JOIN pairs p ON p.community_id = e.community_id AND p.care_level = e.care_level AND snapshot_date = month_start
GROUP BY e.community_id, e.care_level, month_start, resident_days
ORDER BY month_start, e.community_id NULLS LAST, e.care_level NULLS LAST
