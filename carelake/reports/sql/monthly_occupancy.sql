SELECT * FROM occupancy_rates ORDER BY month_start NULLS LAST, community_id NULLS LAST
