WITH arrivals AS (
    SELECT source, date_trunc('month', day)::DATE AS event_month,
        try_strptime(regexp_extract(source_file, '_(\d{4}_\d\d)', 1), '%Y_%m')::DATE AS file_month
    FROM (
        SELECT 'pcc_incidents' AS source, incident_date AS day, source_file FROM incidents
        UNION ALL SELECT 'pcc_care_history', change_date, source_file FROM care_history
        UNION ALL SELECT 'adp_shifts', shift_date, source_file FROM shifts
        UNION ALL SELECT 'gbp_reviews', review_date, source_file FROM reviews
        UNION ALL SELECT 'hubspot_leads', created_date, source_file FROM leads
    )
)
SELECT *, datediff('month', event_month, file_month)::INT AS months_late, count(*) AS row_count,
    sum(count(*)) OVER (PARTITION BY source, event_month ORDER BY file_month)::BIGINT AS rows_so_far,
    rows_so_far / sum(count(*)) OVER (PARTITION BY source, event_month) AS share_so_far
FROM arrivals WHERE event_month IS NOT NULL AND file_month IS NOT NULL
GROUP BY source, event_month, file_month
