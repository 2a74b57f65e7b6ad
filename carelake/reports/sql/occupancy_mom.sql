WITH ratios AS (
    SELECT community_id, month_start,
        nullif(count(DISTINCT resident_id), 0) / nullif(count(DISTINCT unit_id), 0) AS occupancy_ratio
    FROM sightings WHERE community_id IS NOT NULL GROUP BY ALL
)
SELECT a.*, b.occupancy_ratio AS previous_ratio, a.occupancy_ratio - b.occupancy_ratio AS occupancy_mom
FROM ratios a
LEFT JOIN ratios b ON a.community_id = b.community_id AND a.month_start = b.month_start + INTERVAL 1 MONTH
