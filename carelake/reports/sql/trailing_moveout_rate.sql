WITH spans AS (
    SELECT community_id, month_start, least(last_day(month_start), data_end) AS window_end
    FROM communities, report_months, (SELECT max(move_out_date) AS data_end FROM fact_lease)
    WHERE data_end IS NOT NULL
),
figures AS (
    SELECT *,
        (SELECT nullif(count(DISTINCT resident_id), 0) FROM fact_lease
         WHERE community_id = s.community_id AND year(move_out_date) = 2025
            AND move_out_date BETWEEN window_end - 89 AND window_end) AS move_outs,
        (SELECT count(DISTINCT (resident_id, snapshot_date)) / nullif(count(DISTINCT snapshot_date), 0)
         FROM fact_resident_month
         WHERE community_id = s.community_id AND resident_id IS NOT NULL AND year(snapshot_date) = 2025
            AND snapshot_date BETWEEN window_end - 89 AND window_end) AS avg_occupied_residents
    FROM spans s
)
SELECT *, move_outs / avg_occupied_residents AS moveout_rate
FROM figures WHERE move_outs IS NOT NULL OR avg_occupied_residents IS NOT NULL
