SELECT d.*,
    count(*) FILTER (table_name = 'fact_resident_month') AS resident_rows,
    count(*) FILTER (table_name = 'fact_incident') AS incident_rows,
    count(*) FILTER (table_name = 'fact_lease') AS lease_rows,
    count(*) FILTER (table_name = 'fact_shift') AS shift_rows,
    count(*) FILTER (table_name = 'fact_review') AS review_rows,
    count(*) FILTER (table_name = 'fact_lead') AS lead_rows,
    count(*) FILTER (table_name = 'fact_unit_snapshot') AS unit_rows
FROM dim_date d LEFT JOIN fact_keys ON day = date GROUP BY ALL
