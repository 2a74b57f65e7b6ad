WITH listed AS (
    SELECT DISTINCT resident_id, community_id, snapshot_date AS month_start FROM fact_resident_month
    WHERE resident_id IS NOT NULL AND community_id IS NOT NULL AND snapshot_date IS NOT NULL
),
carried AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM listed),
flagged AS (
    SELECT community_id, month_start, c.resident_id IS NOT NULL AS was_here, l.resident_id IS NOT NULL AS is_here,
        bool_or(was_here) OVER person AS was_listed, bool_or(is_here) OVER person AS is_listed
    FROM carried c FULL JOIN listed l USING (resident_id, community_id, month_start)
    WINDOW person AS (PARTITION BY resident_id, month_start)
)
SELECT community_id, month_start,
    count(*) FILTER (was_here) AS opening_residents,
    count(*) FILTER (NOT was_listed) AS arrived,
    count(*) FILTER (was_listed AND NOT was_here) AS transferred_in,
    count(*) FILTER (NOT is_listed) AS departed,
    count(*) FILTER (is_listed AND NOT is_here) AS transferred_out,
    count(*) FILTER (is_here) AS closing_residents
FROM flagged
WHERE month_start IN (SELECT month_start FROM listed INTERSECT SELECT month_start FROM carried)
GROUP BY ALL
