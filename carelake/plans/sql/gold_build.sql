-- Each table is reduced to one row that holds, per column, its type, rows and nulls.
WITH summaries AS (
    SELECT 'dim_community' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM dim_community) t
    UNION ALL
    SELECT 'dim_date' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM dim_date) t
    UNION ALL
    SELECT 'dim_resident' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM dim_resident) t
    UNION ALL
    SELECT 'dim_unit' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM dim_unit) t
    UNION ALL
    SELECT 'dim_care_level' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM dim_care_level) t
    UNION ALL
    SELECT 'fact_resident_month' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_resident_month) t
    UNION ALL
    SELECT 'fact_incident' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_incident) t
    UNION ALL
    SELECT 'fact_lease' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_lease) t
    UNION ALL
    SELECT 'fact_shift' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_shift) t
    UNION ALL
    SELECT 'fact_review' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_review) t
    UNION ALL
    SELECT 'fact_lead' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_lead) t
    UNION ALL
    SELECT 'fact_unit_snapshot' AS table_name, to_json(t) AS summary
    FROM (SELECT [typeof(min(COLUMNS(*))), count(*)::TEXT, count(COLUMNS(*))::TEXT] FROM fact_unit_snapshot) t
)
SELECT table_name, column_name, list_position(json_keys(summary), column_name)::INT AS column_position,
    (MAP {'VARCHAR': 'string', 'DATE': 'date', 'INTEGER': 'int', 'DOUBLE': 'double'})[(summary -> column_name) ->> 0]
        AS data_type,
    ((summary -> column_name) ->> 1)::BIGINT AS row_count,
    row_count - ((summary -> column_name) ->> 2)::BIGINT AS null_count
FROM (SELECT *, unnest(json_keys(summary)) AS column_name FROM summaries)
