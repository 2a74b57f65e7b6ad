WITH spans AS (
    SELECT *, coalesce(move_out_date, 'infinity'::DATE) AS until FROM current_leases WHERE until > move_in_date
)
SELECT a.lease_id, unit_id, a.move_in_date, a.move_out_date, count(*) AS overlapping_leases
FROM spans a JOIN spans b USING (unit_id)
WHERE a.lease_id <> b.lease_id AND a.move_in_date < b.until AND b.move_in_date < a.until
GROUP BY ALL
