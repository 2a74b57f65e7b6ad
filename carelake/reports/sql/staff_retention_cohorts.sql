WITH worked AS (
    SELECT employee_id, community_id, shift_date, date_trunc('month', shift_date)::DATE AS month_start
    FROM fact_shift
    WHERE employee_id IS NOT NULL AND community_id IS NOT NULL AND shift_date BETWEEN '2025-01-01' AND '2025-06-30'
),
members AS (
    SELECT employee_id, community_id, month_start AS cohort_month FROM worked
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY shift_date, community_id) = 1
)
SELECT m.community_id, cohort_month, datediff('month', cohort_month, month_start)::INT AS months_since,
    count(DISTINCT m.employee_id) AS cohort_size, count(DISTINCT w.employee_id) AS active_employees,
    active_employees / cohort_size AS retention
FROM members m JOIN report_months ON month_start >= cohort_month LEFT JOIN worked w USING (employee_id, month_start)
GROUP BY 1, 2, 3
