-- Where the rows of each feed go in cleaning.
WITH bronze AS (
    SELECT 'pcc_residents' AS source, count(*) AS bronze_rows FROM pcc_residents
    UNION ALL SELECT 'pcc_incidents', count(*) FROM pcc_incidents
    UNION ALL SELECT 'pcc_care_history', count(*) FROM pcc_care_history
    UNION ALL SELECT 'yardi_units', count(*) FROM yardi_units
    UNION ALL SELECT 'yardi_leases', count(*) FROM yardi_leases
    UNION ALL SELECT 'adp_shifts', count(*) FROM adp_shifts
    UNION ALL SELECT 'gbp_reviews', count(*) FROM gbp_reviews
    UNION ALL SELECT 'hubspot_leads', count(*) FROM hubspot_leads
)
SELECT source, bronze_rows, bronze_rows - count(source_file) AS duplicate_rows,
    if(source = 'pcc_residents', (SELECT count(*) FROM typed_residents WHERE acuity_score NOT BETWEEN 1 AND 10), 0)
        AS invalid_acuity_rows,
    count(community_id) - count(region) AS invalid_community_rows,
    count(source_file) - invalid_community_rows AS silver_rows
FROM bronze LEFT JOIN raw_rows USING (source) LEFT JOIN communities USING (community_id)
GROUP BY source, bronze_rows
