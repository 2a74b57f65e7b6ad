-- Intermediate results that several statements build on.
raw_rows AS (
    SELECT DISTINCT 'pcc_residents' AS source, resident_id AS row_id, * FROM pcc_residents
    UNION ALL BY NAME SELECT DISTINCT 'pcc_incidents' AS source, incident_id AS row_id, * FROM pcc_incidents
    UNION ALL BY NAME SELECT DISTINCT 'pcc_care_history' AS source, * FROM pcc_care_history
    UNION ALL BY NAME SELECT DISTINCT 'yardi_units' AS source, unit_id AS row_id, * FROM yardi_units
    UNION ALL BY NAME SELECT DISTINCT 'yardi_leases' AS source, lease_id AS row_id, * FROM yardi_leases
    UNION ALL BY NAME SELECT DISTINCT 'adp_shifts' AS source, shift_id AS row_id, * FROM adp_shifts
    UNION ALL BY NAME SELECT DISTINCT 'gbp_reviews' AS source, review_id AS row_id, * FROM gbp_reviews
    UNION ALL BY NAME SELECT DISTINCT 'hubspot_leads' AS source, lead_id AS row_id, * FROM hubspot_leads
),
-- The resident rows with month-first dates read too.
recovered_residents AS (
    SELECT resident_id, source_file, CASE
        WHEN regexp_full_match(COLUMNS('_date'), $iso_date || '|\d\d?/\d\d?/\d{4}')
        THEN try_strptime(COLUMNS('_date'), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END
    FROM pcc_residents WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
current_leases AS (
    SELECT * FROM leases
    WHERE lease_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lease_id
        ORDER BY move_out_date IS NULL, source_file DESC, move_out_date DESC, move_in_date DESC NULLS LAST,
            monthly_rate DESC NULLS LAST, resident_id DESC NULLS LAST, unit_id DESC NULLS LAST,
            community_id DESC NULLS LAST, move_out_reason DESC NULLS LAST
    )
),
-- Every snapshot row with its days in house, counted one by one.
snapshot_days AS (
    SELECT s.*, r.admit_date, r.discharge_date, [
        snapshot_date + n::INT FOR n IN range(day(last_day(snapshot_date)))
        IF coalesce(snapshot_date + n::INT >= admit_date, true)
            AND coalesce(snapshot_date + n::INT < discharge_date, true)
    ] AS days
    FROM fact_resident_month s LEFT JOIN dim_resident r USING (resident_id)
),
in_house AS (
    SELECT DISTINCT resident_id, community_id, admit_date, unnest(days) AS census_date
    FROM snapshot_days WHERE admit_date IS NOT NULL AND community_id IS NOT NULL
),
monthly_levels AS (
    SELECT resident_id, snapshot_date, arg_max(care_level, care_rank) AS care_level,
        min(community_id) AS community_id
    FROM fact_resident_month LEFT JOIN care_ranks USING (care_level)
    WHERE resident_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
),
level_transitions AS (
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_level) AS probability
    FROM (
        SELECT a.care_level AS from_level, if(b.resident_id IS NULL, 'Left', b.care_level) AS to_level,
            count(*) AS transitions
        FROM monthly_levels a
        LEFT JOIN monthly_levels b
            ON a.resident_id = b.resident_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
        WHERE a.snapshot_date < (SELECT max(snapshot_date) FROM monthly_levels)
        GROUP BY ALL
    )
    WHERE from_level IS NOT NULL AND to_level IS NOT NULL
),
level_periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY resident_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT resident_id, new_level AS care_level, change_date AS valid_from
        FROM (
            SELECT * FROM care_history
            WHERE resident_id IS NOT NULL AND change_date IS NOT NULL AND new_level IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY resident_id, change_date ORDER BY source_file DESC, new_level DESC
            )
        )
        QUALIFY new_level IS DISTINCT FROM lag(new_level) OVER (PARTITION BY resident_id ORDER BY change_date)
    )
),
occupancy_rates AS (
    SELECT *, (20000 * occupied_residents + total_units) // nullif(2 * total_units, 0) / 100 AS occupancy_rate_pct
    FROM (
        SELECT u.community_id, u.snapshot_date AS month_start,
            (SELECT count(DISTINCT resident_id) FROM fact_resident_month r
             WHERE r.community_id = u.community_id AND r.snapshot_date = u.snapshot_date) AS occupied_residents,
            count(DISTINCT unit_id) AS total_units
        FROM fact_unit_snapshot u GROUP BY u.community_id, u.snapshot_date
    )
),
-- Residents and units with an id, by the month in which they were seen.
sightings AS (
    SELECT community_id, date_trunc('month', day)::DATE AS month_start, resident_id, unit_id, care_level
    FROM (
        SELECT community_id, snapshot_date AS day, resident_id, care_level FROM fact_resident_month
        UNION ALL BY NAME SELECT community_id, snapshot_date AS day, unit_id FROM fact_unit_snapshot
    )
    WHERE coalesce(resident_id, unit_id) IS NOT NULL AND year(day) = 2025
),
scopes AS (
    SELECT unnest(['All', region, community_id]) AS scope_name, community_id FROM communities
    UNION ALL SELECT 'All', NULL
),
-- The dashboard's figures for every scope and period. A secured viewer knows only the scope's move-outs.
headlines AS (
    WITH
    stays AS (SELECT * FROM snapshot_days f JOIN scopes s ON s.community_id IS NOT DISTINCT FROM f.community_id),
    homes AS (SELECT * FROM fact_unit_snapshot f JOIN scopes s ON s.community_id IS NOT DISTINCT FROM f.community_id),
    mishaps AS (SELECT * FROM fact_incident f JOIN scopes s ON s.community_id IS NOT DISTINCT FROM f.community_id),
    exits AS (SELECT * FROM fact_lease f JOIN scopes s ON s.community_id IS NOT DISTINCT FROM f.community_id),
    filters AS (
        SELECT *, least(period_end, (
            SELECT max(move_out_date) FROM exits WHERE scope_name = if(is_secured, v.scope_name, 'All')
        )) AS window_end
        FROM (SELECT DISTINCT scope_name FROM scopes) v, (SELECT unnest([false, true]) AS is_secured), (
            SELECT month_start AS period_start, last_day(month_start) AS period_end FROM report_months
            UNION ALL SELECT DATE '2025-01-01', DATE '2025-06-30'
        )
    ),
    counts AS (
        SELECT v.*,
            (SELECT nullif(count(DISTINCT resident_id), 0) FROM stays
             WHERE scope_name = v.scope_name AND snapshot_date BETWEEN period_start AND period_end
            ) AS occupied_residents,
            (SELECT nullif(count(DISTINCT unit_id), 0) FROM homes
             WHERE scope_name = v.scope_name AND snapshot_date BETWEEN period_start AND period_end
            ) AS total_units,
            (SELECT sum(len(days))::BIGINT FROM stays
             WHERE scope_name = v.scope_name AND snapshot_date BETWEEN period_start AND period_end
            ) AS resident_days,
            (SELECT nullif(count(*), 0) FROM mishaps
             WHERE scope_name = v.scope_name AND incident_date BETWEEN period_start AND period_end
                AND resident_id IN (
                    SELECT resident_id FROM stays
                    WHERE scope_name = v.scope_name AND snapshot_date BETWEEN period_start AND period_end
                )
            ) AS incident_count,
            (SELECT nullif(count(DISTINCT resident_id), 0) FROM exits
             WHERE scope_name = v.scope_name AND year(move_out_date) = 2025
                AND move_out_date BETWEEN window_end - 89 AND window_end
            ) AS move_outs,
            (SELECT count(DISTINCT (resident_id, snapshot_date)) / nullif(count(DISTINCT snapshot_date), 0)
             FROM stays
             WHERE scope_name = v.scope_name AND resident_id IS NOT NULL AND year(snapshot_date) = 2025
                AND snapshot_date BETWEEN window_end - 89 AND window_end
            ) AS mean_residents
        FROM filters v
    )
    SELECT *, occupied_residents / total_units AS occupancy_ratio,
        100 * incident_count / nullif(resident_days, 0) AS incident_rate,
        move_outs / mean_residents AS trailing_moveout_rate
    FROM counts
)
