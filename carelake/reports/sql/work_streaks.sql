WITH days AS (SELECT DISTINCT employee_id, shift_date FROM fact_shift WHERE hours_worked > 0),
starts AS (FROM days a ANTI JOIN days b ON a.employee_id = b.employee_id AND b.shift_date = a.shift_date - 1),
ends AS (FROM days a ANTI JOIN days b ON a.employee_id = b.employee_id AND b.shift_date = a.shift_date + 1)
SELECT employee_id, s.shift_date AS first_day, min(e.shift_date) AS last_day,
    min(e.shift_date) - s.shift_date + 1 AS days
FROM starts s JOIN ends e USING (employee_id)
WHERE e.shift_date >= s.shift_date
GROUP BY 1, 2 HAVING min(e.shift_date) - s.shift_date >= 6
