WITH cleaned AS (
    SELECT *, try_strptime(regexp_extract(source_file, '_(\d{4}_\d\d)', 1), '%Y_%m')::DATE AS first_day
    FROM (
        SELECT 'pcc_residents' AS source, ['gender', 'care_level', 'admit_date', 'discharge_date'] AS ruled, * FROM residents
        UNION ALL BY NAME
        SELECT 'pcc_incidents' AS source, ['incident_date', 'incident_type', 'severity'] AS ruled, * FROM incidents
        UNION ALL BY NAME
        SELECT 'pcc_care_history' AS source, ['change_date', 'previous_level', 'new_level'] AS ruled, * FROM care_history
        UNION ALL BY NAME SELECT 'yardi_units' AS source, ['unit_type', 'snapshot_date'] AS ruled, * FROM units
        UNION ALL BY NAME SELECT 'yardi_leases' AS source, ['move_out_date', 'move_out_reason'] AS ruled, * FROM leases
        UNION ALL BY NAME SELECT 'adp_shifts' AS source, ['role', 'shift_date'] AS ruled, * FROM shifts
        UNION ALL BY NAME SELECT 'gbp_reviews' AS source, ['review_date', 'rating', 'responded_at'] AS ruled, * FROM reviews
        UNION ALL BY NAME SELECT 'hubspot_leads' AS source, ['created_date', 'status', 'lost_reason'] AS ruled, * FROM leads
    )
),
verdicts AS (
    SELECT source, source_file, ruled, unnest([
        {'column_name': 'gender', 'filled': gender NOTNULL, 'holds': gender IN ('M', 'F')},
        ('incident_type', incident_type NOTNULL,
            incident_type IN ('Fall', 'Medication Error', 'Behavioral', 'Skin Tear', 'Elopement', 'Other')),
        ('unit_type', unit_type NOTNULL, unit_type IN ('IL', 'AL', 'MC')),
        ('role', role NOTNULL, role IN ('Caregiver', 'Med Tech', 'LPN', 'RN', 'Admin', 'Maintenance', 'Dining')),
        ('status', status NOTNULL, status IN ('Won', 'Lost', 'Open')),
        ('care_level', care_level NOTNULL, list_contains(map_values($levels), care_level)),
        ('previous_level', previous_level NOTNULL, list_contains(map_values($levels), previous_level)),
        ('new_level', new_level NOTNULL, list_contains(map_values($levels), new_level)),
        ('severity', severity NOTNULL, severity BETWEEN 1 AND 5),
        ('rating', rating NOTNULL, rating BETWEEN 1 AND 5),
        ('snapshot_date', snapshot_date NOTNULL, snapshot_date = first_day),
        ('incident_date', incident_date NOTNULL, date_trunc('month', incident_date) = first_day),
        ('change_date', change_date NOTNULL, date_trunc('month', change_date) = first_day),
        ('shift_date', shift_date NOTNULL, date_trunc('month', shift_date) = first_day),
        ('review_date', review_date NOTNULL, date_trunc('month', review_date) = first_day),
        ('created_date', created_date NOTNULL, date_trunc('month', created_date) = first_day),
        ('admit_date', admit_date NOTNULL, admit_date <= last_day(first_day)),
        ('discharge_date', discharge_date NOTNULL, discharge_date >= first_day),
        ('move_out_date', move_out_date NOTNULL, move_out_date >= move_in_date),
        ('responded_at', responded_at NOTNULL, responded_at >= review_date),
        ('move_out_reason', move_out_reason NOTNULL, move_out_date NOTNULL),
        ('lost_reason', lost_reason NOTNULL, status IS NOT DISTINCT FROM 'Lost')
    ], recursive := true)
    FROM cleaned
)
SELECT source, source_file, column_name, count(*) FILTER (filled) AS checked_rows,
    count(*) FILTER (filled AND NOT holds) AS failed_rows
FROM verdicts WHERE list_contains(ruled, column_name)
GROUP BY ALL
