WITH lines AS (
    SELECT c.community_id, region, month_start,
        count(DISTINCT resident_id) FILTER (table_name = 'fact_resident_month') AS occupied_residents,
        count(DISTINCT unit_id) FILTER (table_name = 'fact_unit_snapshot') AS total_units,
        occupied_residents / nullif(total_units, 0) AS occupancy_ratio,
        count(DISTINCT resident_id) FILTER (table_name = 'fact_lease') AS move_outs,
        count(*) FILTER (table_name = 'fact_incident') AS incidents,
        count(*) FILTER (table_name = 'fact_lead') AS leads
    FROM dim_community c CROSS JOIN report_months
    LEFT JOIN fact_keys f ON f.community_id = c.community_id AND last_day(day) = last_day(month_start)
    GROUP BY 1, 2, 3
)
SELECT *,
    (SELECT fsum(labor_cost) FROM fact_shift
     WHERE community_id = l.community_id AND last_day(shift_date) = last_day(l.month_start)) AS labor_cost,
    (SELECT avg(rating) FROM fact_review
     WHERE community_id = l.community_id AND last_day(review_date) = last_day(l.month_start)
        AND rating BETWEEN 1 AND 5) AS avg_rating,
    if(occupancy_ratio IS NULL, NULL, (
        SELECT 1 + count(*) FROM lines
        WHERE region = l.region AND month_start = l.month_start AND occupancy_ratio > l.occupancy_ratio
    ))::INT AS occupancy_rank
FROM lines l
