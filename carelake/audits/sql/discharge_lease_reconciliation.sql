SELECT resident_id, discharge_date, move_out_date, (move_out_date - discharge_date)::INT AS days_apart,
    CASE WHEN days_apart = 0 THEN 'match' WHEN days_apart <> 0 THEN 'dates_differ'
        WHEN move_out_date IS NULL THEN 'no_move_out' ELSE 'no_discharge' END AS finding
FROM dim_resident
FULL JOIN (SELECT resident_id, max(move_out_date) AS move_out_date FROM fact_lease GROUP BY ALL) USING (resident_id)
WHERE resident_id IS NOT NULL AND coalesce(discharge_date, move_out_date) IS NOT NULL
