WITH lineage AS (
    SELECT 'pcc_residents' AS source, source_file FROM pcc_residents
    UNION ALL SELECT 'pcc_incidents' AS source, source_file FROM pcc_incidents
    UNION ALL SELECT 'pcc_care_history' AS source, source_file FROM pcc_care_history
    UNION ALL SELECT 'yardi_units' AS source, source_file FROM yardi_units
    UNION ALL SELECT 'yardi_leases' AS source, source_file FROM yardi_leases
    UNION ALL SELECT 'adp_shifts' AS source, source_file FROM adp_shifts
    UNION ALL SELECT 'gbp_reviews' AS source, source_file FROM gbp_reviews
    UNION ALL SELECT 'hubspot_leads' AS source, source_file FROM hubspot_leads
),
expected AS (
    SELECT month_start AS file_month, unnest([
        'pcc_residents', 'pcc_incidents', 'pcc_care_history', 'yardi_units', 'yardi_leases', 'adp_shifts',
        'gbp_reviews', 'hubspot_leads'
    ]) AS source FROM report_months
),
volumes AS (
    SELECT source, file_month, count(DISTINCT source_file) AS files, count(source_file) AS row_count
    FROM (SELECT *, try_strptime(regexp_extract(source_file, '_(\d{4}_\d\d)', 1), '%Y_%m')::DATE AS file_month FROM lineage)
    FULL JOIN expected USING (source, file_month)
    GROUP BY ALL
)
SELECT *, median(nullif(row_count, 0)) OVER (PARTITION BY source) AS usual_rows,
    CASE WHEN files = 0 THEN 'missing' WHEN file_month IS NULL THEN 'undated'
        WHEN row_count < 0.75 * usual_rows THEN 'thin' WHEN row_count > 1.25 * usual_rows THEN 'swollen'
        ELSE 'usual' END AS finding
FROM volumes
