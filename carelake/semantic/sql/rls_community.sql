WITH users AS (
    SELECT lower(email) AS email, min(community_id) AS community_id
    FROM security_community WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT community_id) = 1
)
SELECT email, f.resident_id, u.community_id, admit_date,
    count(*) FILTER (table_name = 'fact_resident_month') AS snapshot_rows,
    count(*) FILTER (table_name = 'fact_incident') AS incident_rows,
    count(*) FILTER (table_name = 'fact_lease') AS lease_rows
FROM users u
JOIN fact_keys f ON f.community_id = u.community_id AND f.resident_id IS NOT NULL
LEFT JOIN dim_resident r ON r.resident_id = f.resident_id
GROUP BY ALL
