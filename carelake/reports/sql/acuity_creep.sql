SELECT resident_id, arg_max(care_level, snapshot_date) AS care_level, min(snapshot_date) AS first_month,
    max(snapshot_date) AS last_month, arg_min(acuity, snapshot_date) AS first_acuity,
    arg_max(acuity, snapshot_date) AS last_acuity
FROM (SELECT resident_id, snapshot_date, max(acuity_score) AS acuity FROM fact_resident_month GROUP BY ALL)
JOIN monthly_levels USING (resident_id, snapshot_date)
JOIN care_ranks USING (care_level)
WHERE acuity IS NOT NULL
GROUP BY resident_id
HAVING last_acuity - first_acuity >= 2 AND arg_max(care_rank, snapshot_date) <= arg_min(care_rank, snapshot_date)
