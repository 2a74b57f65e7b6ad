SELECT community_id, month_start, count(DISTINCT lease_id) AS active_leases, count(*) AS lease_days,
    count(DISTINCT lease_id) FILTER (monthly_rate IS NULL) AS unpriced_leases,
    fsum(monthly_rate / day(last_day(date))) AS revenue
FROM current_leases JOIN dim_date ON date >= move_in_date AND date < coalesce(move_out_date, 'infinity'::DATE)
WHERE month_number <= 6
GROUP BY community_id, month_start
