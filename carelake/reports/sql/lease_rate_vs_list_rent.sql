SELECT community_id, date_trunc('month', move_in_date)::DATE AS month_start, count(*) AS leases,
    count(*) FILTER (monthly_rate < monthly_rent) AS discounted_leases, sum(monthly_rate) AS total_rate,
    sum(monthly_rent) AS total_list_rent, total_rate / total_list_rent AS rate_to_list
FROM (
    SELECT l.*, monthly_rent FROM current_leases l JOIN fact_unit_snapshot USING (unit_id)
    WHERE monthly_rate > 0 AND monthly_rent > 0 AND snapshot_date <= move_in_date
    QUALIFY row_number() OVER (PARTITION BY lease_id ORDER BY snapshot_date DESC, monthly_rent DESC) = 1
)
GROUP BY 1, 2
