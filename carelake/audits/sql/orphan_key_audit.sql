WITH relationships AS (
    SELECT fact_table, unnest(['dim_community', 'dim_date'] || others) AS dim_table
    FROM (VALUES
        ('fact_resident_month', ['dim_resident', 'dim_care_level']), ('fact_incident', ['dim_resident']),
        ('fact_lease', ['dim_resident', 'dim_unit']), ('fact_unit_snapshot', ['dim_unit']),
        ('fact_shift', []), ('fact_review', []), ('fact_lead', [])
    ) facts(fact_table, others)
),
members AS (
    SELECT 'dim_community' AS dim_table, community_id AS member FROM dim_community
    UNION ALL SELECT 'dim_date', date::TEXT FROM dim_date
    UNION ALL SELECT 'dim_resident', resident_id FROM dim_resident
    UNION ALL SELECT 'dim_unit', unit_id FROM dim_unit
    UNION ALL SELECT 'dim_care_level', care_level FROM dim_care_level
),
refs AS (
    SELECT fact_table, dim_table, table_name, CASE dim_table
        WHEN 'dim_community' THEN community_id WHEN 'dim_date' THEN day::TEXT
        WHEN 'dim_resident' THEN resident_id WHEN 'dim_unit' THEN unit_id ELSE care_level
    END AS ref
    FROM relationships LEFT JOIN fact_keys ON table_name = fact_table
)
SELECT fact_table, r.dim_table, count(table_name) AS fact_rows, count(table_name) - count(ref) AS null_key_rows,
    count(ref) - count(member) AS orphan_rows, count(DISTINCT ref) - count(DISTINCT member) AS orphan_keys
FROM refs r LEFT JOIN members m ON m.dim_table = r.dim_table AND member = ref
GROUP BY ALL
