WITH stays AS (
    SELECT resident_id, admit_date, max(discharge_date) AS discharge_date FROM recovered_residents GROUP BY ALL
)
SELECT resident_id, a.discharge_date, b.admit_date AS readmit_date,
    (b.admit_date - a.discharge_date)::INT AS days_away, days_away <= 30 AS is_early
FROM stays a JOIN stays b USING (resident_id)
WHERE b.admit_date >= a.discharge_date
    AND b.admit_date = (SELECT min(admit_date) FROM stays WHERE resident_id = a.resident_id AND admit_date > a.admit_date)
