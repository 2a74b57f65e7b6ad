WITH days AS (
    SELECT c.community_id, date, count(*) FILTER (role = 'RN') > 0 AS is_covered,
        sum(hours_worked) FILTER (role = 'LPN') AS lpn_hours
    FROM (SELECT DISTINCT community_id FROM fact_shift WHERE community_id IS NOT NULL) c
    CROSS JOIN (SELECT date FROM dim_date WHERE month_number <= 6)
    LEFT JOIN fact_shift s ON s.community_id = c.community_id AND shift_date = date AND hours_worked > 0
    GROUP BY ALL
)
SELECT community_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days,
    coalesce(sum(lpn_hours), 0) AS lpn_hours
FROM (SELECT *, sum(is_covered::INT) OVER (PARTITION BY community_id ORDER BY date) AS covered_so_far FROM days)
WHERE NOT is_covered
GROUP BY community_id, covered_so_far
