WITH selected AS (SELECT * FROM snapshot_days WHERE snapshot_date BETWEEN '2025-01-01' AND '2025-06-30')
SELECT *, 100 * incident_count / nullif(resident_days, 0) AS incident_rate
FROM (
    SELECT care_level, sum(len(days))::BIGINT AS resident_days,
        (SELECT nullif(count(*), 0) FROM fact_incident
         WHERE incident_date BETWEEN '2025-01-01' AND '2025-06-30'
            AND resident_id IN (SELECT resident_id FROM selected WHERE care_level = s.care_level)) AS incident_count
    FROM selected s WHERE care_level IN (SELECT care_level FROM dim_care_level) GROUP BY care_level
)
