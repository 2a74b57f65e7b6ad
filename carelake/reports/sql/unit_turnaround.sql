SELECT a.lease_id, a.unit_id, a.move_out_date, b.lease_id AS next_lease_id,
    (b.move_in_date - a.move_out_date)::INT AS vacant_days, b.monthly_rate - a.monthly_rate AS rate_change
FROM current_leases a
LEFT JOIN current_leases b ON a.unit_id = b.unit_id AND a.lease_id <> b.lease_id AND b.move_in_date >= a.move_out_date
WHERE a.unit_id IS NOT NULL AND a.move_out_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.lease_id ORDER BY b.move_in_date, b.lease_id) = 1
