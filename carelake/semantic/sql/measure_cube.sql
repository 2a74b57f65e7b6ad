WITH cells AS (
    SELECT row_number() OVER () AS cell, *,
        (SELECT least(max(move_out_date), period_end) FROM fact_lease HAVING count(move_out_date) > 0) AS span_end
    FROM (SELECT 'All' AS scope_name UNION SELECT unnest([region, community_id]) FROM communities),
        (SELECT 'All' AS level UNION FROM dim_care_level),
        (
            SELECT make_date(2025, first_month, 1) AS period_start, last_day(make_date(2025, last_month, 1)) AS period_end
            FROM (VALUES (1, 6), (1, 3), (4, 6), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6)) t(first_month, last_month)
        )
),
sighted AS MATERIALIZED (
    SELECT cells.*, f.*, day BETWEEN period_start AND period_end AS is_now,
        day >= '2025-01-01' AND day BETWEEN span_end - 89 AND span_end AS in_span,
        day >= '2025-01-01' AND date_trunc('month', day) + INTERVAL 1 MONTH BETWEEN period_start AND period_end AS is_before
    FROM (
        SELECT 'resident' AS kind, resident_id AS id, community_id, snapshot_date AS day, care_level, len(days) AS days
        FROM snapshot_days
        UNION ALL SELECT 'unit', unit_id, community_id, snapshot_date, NULL, NULL FROM fact_unit_snapshot
        UNION ALL SELECT 'incident', resident_id, community_id, incident_date, NULL, NULL FROM fact_incident
        UNION ALL SELECT 'exit', resident_id, community_id, move_out_date, NULL, NULL FROM fact_lease
    ) f LEFT JOIN communities c USING (community_id), cells
    WHERE scope_name IN ('All', c.region, c.community_id) AND (kind <> 'resident' OR level IN ('All', care_level))
),
counts AS (
    SELECT scope_name, level, period_start, period_end,
        nullif(count(DISTINCT id) FILTER (kind = 'resident' AND is_now), 0) AS residents,
        nullif(count(DISTINCT id) FILTER (kind = 'unit' AND is_now), 0) AS units,
        nullif(count(DISTINCT id) FILTER (kind = 'exit' AND is_now), 0) AS exits,
        nullif(count(DISTINCT id) FILTER (kind = 'exit' AND in_span), 0) AS span_exits,
        count(DISTINCT (id, day)) FILTER (kind = 'resident' AND id NOTNULL AND is_now)
            / nullif(count(DISTINCT day) FILTER (kind = 'resident' AND id NOTNULL AND is_now), 0) AS mean,
        count(DISTINCT (id, day)) FILTER (kind = 'resident' AND id NOTNULL AND in_span)
            / nullif(count(DISTINCT day) FILTER (kind = 'resident' AND id NOTNULL AND in_span), 0) AS span_mean,
        (sum(days) FILTER (is_now))::BIGINT AS resident_days,
        nullif(count(id) FILTER (kind = 'incident' AND is_now AND is_listed), 0) AS incidents,
        nullif(count(DISTINCT id) FILTER (kind = 'resident' AND is_before), 0)
            / nullif(count(DISTINCT id) FILTER (kind = 'unit' AND is_before), 0) AS ratio_before
    FROM (SELECT *, bool_or(kind = 'resident' AND is_now) OVER (PARTITION BY cell, id) AS is_listed FROM sighted)
    GROUP BY ALL
)
SELECT scope_name, level AS care_level, period_start, period_end, residents AS occupied_residents, units AS total_units,
    residents / units AS occupancy_ratio, exits AS move_outs, mean AS avg_occupied_residents,
    span_exits / span_mean AS trailing_moveout_rate, resident_days, incidents AS incident_count,
    100 * incidents / nullif(resident_days, 0) AS incident_rate, residents / units - ratio_before AS occupancy_mom
FROM cells LEFT JOIN counts USING (scope_name, level, period_start, period_end)
