WITH users AS (
    SELECT access_role, lower(email) AS email, if(count(DISTINCT scope) = 1, min(scope), NULL) AS scope_name
    FROM (
        SELECT 'region' AS access_role, email, region AS scope FROM security_regional
        UNION ALL SELECT 'community', email, community_id FROM security_community
    )
    WHERE email IS NOT NULL GROUP BY 1, 2
)
SELECT u.*, occupied_residents, occupancy_ratio, incident_rate, trailing_moveout_rate
FROM users u
LEFT JOIN (SELECT * FROM headlines WHERE is_secured AND period_end - period_start > 31 AND scope_name <> 'All') h
    ON h.scope_name = u.scope_name AND u.access_role = if(h.scope_name LIKE 'C0__', 'community', 'region')
