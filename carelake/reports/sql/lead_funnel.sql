WITH counted AS (SELECT DISTINCT * FROM fact_lead WHERE year(created_date) = 2025)
SELECT community_id, lead_source, count(*) AS leads, count(tour_date) AS toured, count(deposit_date) AS deposited,
    count(*) FILTER (status = 'Won') AS won, count(*) FILTER (status = 'Lost') AS lost,
    won / nullif(won + lost, 0) AS win_rate,
    median(move_in_date - created_date) FILTER (status = 'Won' AND move_in_date >= created_date)
        AS median_days_to_move_in,
    (SELECT lost_reason FROM counted
     WHERE community_id IS NOT DISTINCT FROM c.community_id AND lead_source IS NOT DISTINCT FROM c.lead_source
        AND status = 'Lost' AND lost_reason IS NOT NULL
     GROUP BY lost_reason ORDER BY count(*) DESC, lost_reason LIMIT 1) AS top_lost_reason
FROM counted c GROUP BY community_id, lead_source
