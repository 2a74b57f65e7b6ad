SELECT * FROM (
    SELECT 'fact_resident_month' AS table_name, resident_id AS key_id, snapshot_date AS key_date,
        count(*) AS row_count, count(DISTINCT f) AS version_count
    FROM fact_resident_month f WHERE snapshot_date IS NOT NULL GROUP BY 2, 3
    UNION ALL SELECT 'fact_unit_snapshot', unit_id, snapshot_date, count(*), count(DISTINCT f)
    FROM fact_unit_snapshot f WHERE snapshot_date IS NOT NULL GROUP BY 2, 3
    UNION ALL SELECT 'fact_incident', incident_id, NULL, count(*), count(DISTINCT f) FROM fact_incident f GROUP BY 2
    UNION ALL SELECT 'fact_lease', lease_id, NULL, count(*), count(DISTINCT f) FROM fact_lease f GROUP BY 2
    UNION ALL SELECT 'fact_shift', shift_id, NULL, count(*), count(DISTINCT f) FROM fact_shift f GROUP BY 2
    UNION ALL SELECT 'fact_review', review_id, NULL, count(*), count(DISTINCT f) FROM fact_review f GROUP BY 2
    UNION ALL SELECT 'fact_lead', lead_id, NULL, count(*), count(DISTINCT f) FROM fact_lead f GROUP BY 2
)
WHERE key_id IS NOT NULL AND row_count > 1
