SELECT community_id, date_trunc('month', snapshot_date)::DATE AS month_start, care_level,
    count(DISTINCT resident_id) AS residents, count(DISTINCT unit_id) AS units,
    count(DISTINCT unit_id) - count(DISTINCT resident_id) AS spare_units,
    (20000 * residents + units) // nullif(2 * units, 0) / 100 AS occupancy_rate_pct
FROM (
    SELECT * FROM fact_resident_month
    UNION ALL BY NAME
    SELECT *, $levels[lower(regexp_replace(unit_type, $padding, '', 'g'))] AS care_level FROM fact_unit_snapshot
)
JOIN dim_care_level USING (care_level)
WHERE community_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY 1, 2, 3
