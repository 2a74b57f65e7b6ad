WITH users AS (
    SELECT lower(email) AS email, ['unmapped', 'mapped', 'conflict'][1 + least(count(DISTINCT region), 2)] AS status,
        if(status = 'mapped', min(region), NULL) AS scope
    FROM (SELECT email, region FROM security_regional UNION ALL SELECT 'nobody@homes.example', NULL)
    WHERE email IS NOT NULL GROUP BY 1
),
placed AS (SELECT * FROM fact_keys JOIN communities USING (community_id)),
visible AS (
    SELECT region AS scope, table_name, count(*) AS n FROM placed GROUP BY ALL
    UNION ALL SELECT region, 'dim_community', count(*) FROM dim_community GROUP BY region
    UNION ALL SELECT region, 'dim_resident', count(DISTINCT resident_id)
    FROM placed JOIN dim_resident USING (resident_id) GROUP BY region
    UNION ALL SELECT region, 'dim_unit', count(DISTINCT unit_id)
    FROM placed JOIN dim_unit USING (unit_id) GROUP BY region
)
SELECT email, table_name, status, coalesce(n, 0) AS visible_rows
FROM (
    SELECT *, unnest([
        'dim_community', 'dim_resident', 'dim_unit', 'fact_resident_month', 'fact_incident', 'fact_lease',
        'fact_shift', 'fact_review', 'fact_lead', 'fact_unit_snapshot'
    ]) AS table_name FROM users
)
LEFT JOIN visible USING (scope, table_name)
