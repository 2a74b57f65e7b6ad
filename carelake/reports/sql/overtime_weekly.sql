SELECT employee_id, week_start, sum(hours_worked) AS total_hours, total_hours - 40 AS overtime_hours,
    min(shift_date) FILTER (so_far > 40) AS first_overtime_date, count(DISTINCT shift_date) AS days_worked,
    count(DISTINCT community_id) AS communities
FROM (
    SELECT *, date_trunc('week', shift_date)::DATE AS week_start,
        sum(hours_worked) OVER (PARTITION BY employee_id, week_start ORDER BY shift_date) AS so_far
    FROM (SELECT DISTINCT * FROM fact_shift)
    WHERE employee_id IS NOT NULL AND shift_date IS NOT NULL AND hours_worked > 0
)
GROUP BY employee_id, week_start HAVING total_hours > 40
