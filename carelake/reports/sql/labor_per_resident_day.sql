WITH exposure AS (
    SELECT community_id, date_trunc('month', census_date)::DATE AS month_start, count(*) AS resident_days
    FROM in_house GROUP BY ALL
)
SELECT *, care_hours / resident_days AS care_hours_per_day, labor_cost / resident_days AS cost_per_day
FROM (
    SELECT e.*, coalesce(fsum(hours_worked) FILTER (role IN ('Caregiver', 'Med Tech', 'LPN', 'RN')), 0) AS care_hours,
        coalesce(fsum(labor_cost), 0) AS labor_cost
    FROM exposure e
    LEFT JOIN fact_shift s ON s.community_id = e.community_id AND last_day(shift_date) = last_day(month_start)
    GROUP BY ALL
)
