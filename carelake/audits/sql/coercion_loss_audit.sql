WITH cells AS (
    FROM (
        SELECT 'pcc_residents' AS source, source_file, dob, admit_date, discharge_date, acuity_score
        FROM pcc_residents
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (dob, admit_date, discharge_date, acuity_score))
    UNION ALL BY NAME FROM (SELECT 'pcc_incidents' AS source, source_file, incident_date, severity FROM pcc_incidents)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (incident_date, severity))
    UNION ALL BY NAME FROM (SELECT 'pcc_care_history' AS source, source_file, change_date FROM pcc_care_history)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (change_date))
    UNION ALL BY NAME FROM (SELECT 'yardi_units' AS source, source_file, monthly_rent, snapshot_date FROM yardi_units)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (monthly_rent, snapshot_date))
    UNION ALL BY NAME FROM (
        SELECT 'yardi_leases' AS source, source_file, move_in_date, move_out_date, monthly_rate FROM yardi_leases
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (move_in_date, move_out_date, monthly_rate))
    UNION ALL BY NAME FROM (
        SELECT 'adp_shifts' AS source, source_file, role, shift_date, hours_worked, hourly_rate FROM adp_shifts
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (shift_date, hours_worked, hourly_rate))
    UNION ALL BY NAME FROM (
        SELECT 'gbp_reviews' AS source, source_file, review_date, rating, responded_at FROM gbp_reviews
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (review_date, rating, responded_at))
    UNION ALL BY NAME FROM (
        SELECT 'hubspot_leads' AS source, source_file, created_date, tour_date, deposit_date, move_in_date
        FROM hubspot_leads
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (created_date, tour_date, deposit_date, move_in_date))
),
judged AS (
    SELECT *,
        CASE
            WHEN column_name <> 'hourly_rate' OR try_cast(raw AS DOUBLE) > 0 THEN raw
            WHEN regexp_full_match(raw, '\s*\{(' || $rate_entry || ',)*(' || $rate_entry || ')?\s*\}\s*')
            THEN trim(regexp_extract_all(raw, $rate_entry, 2).list_reverse()[list_position(
                [quoted[2:-2] FOR quoted IN regexp_extract_all(raw, $rate_entry, 1).list_reverse()], role
            )], '"''')
        END AS text,
        raw IS NOT NULL AND NOT coalesce(if(
            regexp_matches(column_name, 'dob|_date|_at'),
            regexp_full_match(text, $iso_date) AND try_cast(text AS DATE) IS NOT NULL,
            regexp_full_match(text, $number) AND isfinite(try_cast(text AS DOUBLE))
        ), false) AS is_lost
    FROM cells
)
SELECT source, source_file, column_name, count(*) AS row_count, count(raw) AS filled_values,
    count(*) FILTER (is_lost) AS lost_values, lost_values / nullif(filled_values, 0) AS lost_share,
    min(raw) FILTER (is_lost) AS example_value
FROM judged GROUP BY 1, 2, 3
