SELECT * EXCLUDE (source_file), min(source_file) AS first_file, count(*) AS copies,
    count(DISTINCT source_file) AS file_count
FROM adp_shifts GROUP BY ALL
