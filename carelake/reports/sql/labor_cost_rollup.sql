SELECT date_trunc('month', shift_date)::DATE AS month_start, grain,
    if(grain <> 'total', region, NULL) AS region,
    if(grain IN ('role', 'community'), community_id, NULL) AS community_id,
    if(grain = 'role', role, NULL) AS role,
    count(*) AS shifts, count(*) - count(labor_cost) AS unpriced_shifts, count(DISTINCT employee_id) AS employees,
    fsum(hours_worked) AS total_hours, fsum(labor_cost) AS labor_cost
FROM fact_shift JOIN communities USING (community_id), unnest(['role', 'community', 'region', 'total']) grains(grain)
WHERE year(shift_date) = 2025
GROUP BY 1, 2, 3, 4, 5
