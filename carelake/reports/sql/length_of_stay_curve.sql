WITH stays AS (
    SELECT community_id, coalesce(move_out_date <= '2025-06-30', false) AS has_ended,
        (if(has_ended, move_out_date, DATE '2025-06-30') - move_in_date)::INT AS stay_days
    FROM current_leases
    WHERE move_in_date BETWEEN '2025-01-01' AND '2025-06-30' AND coalesce(move_out_date >= move_in_date, true)
),
steps AS (
    SELECT community_id, e.stay_days, count(*) AS at_risk,
        count(*) FILTER (has_ended AND s.stay_days = e.stay_days) AS move_outs
    FROM (SELECT DISTINCT community_id, stay_days FROM stays WHERE has_ended) e JOIN stays s USING (community_id)
    WHERE s.stay_days >= e.stay_days GROUP BY ALL
)
SELECT *, product(1 - move_outs / at_risk) OVER (PARTITION BY community_id ORDER BY stay_days) AS survival
FROM steps
