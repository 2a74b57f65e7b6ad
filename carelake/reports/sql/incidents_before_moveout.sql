SELECT l.community_id, move_out_reason, count(DISTINCT lease_id) AS move_outs,
    count(DISTINCT lease_id) FILTER (incident_date IS NOT NULL) AS with_incident,
    count(DISTINCT lease_id) FILTER (severity BETWEEN 4 AND 5) AS with_severe_incident,
    count(incident_date) AS incident_count, with_incident / move_outs AS incident_share
FROM current_leases l
LEFT JOIN (SELECT DISTINCT * FROM fact_incident) i
    ON i.resident_id = l.resident_id AND incident_date BETWEEN move_out_date - 29 AND move_out_date
WHERE move_out_date IS NOT NULL
GROUP BY l.community_id, move_out_reason
