SELECT resident_id, min(r.admit_date) AS admit_date, max(r.discharge_date) AS discharge_date,
    min(r.admit_date) IS DISTINCT FROM min(d.admit_date)
        OR max(r.discharge_date) IS DISTINCT FROM max(d.discharge_date) AS changed
FROM recovered_residents r JOIN dim_resident d USING (resident_id) GROUP BY resident_id
