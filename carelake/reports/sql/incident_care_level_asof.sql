SELECT incident_id, i.resident_id, i.community_id, incident_date, coalesce(p.care_level, m.care_level) AS care_level,
    CASE WHEN p.care_level IS NOT NULL THEN 'history' WHEN m.care_level IS NOT NULL THEN 'snapshot' END
        AS level_source,
    valid_from AS level_since
FROM fact_incident i
LEFT JOIN level_periods p ON p.resident_id = i.resident_id
    AND incident_date >= valid_from AND incident_date < coalesce(valid_to, 'infinity'::DATE)
LEFT JOIN monthly_levels m ON m.resident_id = i.resident_id AND last_day(snapshot_date) = last_day(incident_date)
