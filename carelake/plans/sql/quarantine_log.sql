SELECT '2025-07-01T06:00:00' AS run_timestamp, source AS source_file, reason, count(*) AS "rows"
FROM (
    SELECT source, 'Community ID outside C001-C014' AS reason
    FROM raw_rows WHERE community_id NOT IN (SELECT community_id FROM communities)
    UNION ALL
    SELECT 'pcc_residents', 'Acuity score outside documented 1-10 range'
    FROM typed_residents WHERE acuity_score < 1 OR acuity_score > 10
)
GROUP BY source, reason
