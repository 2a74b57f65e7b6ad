WITH checked AS (
    SELECT *, (
        SELECT list(coalesce(s.community_id, 'blank')) FROM fact_shift s
        WHERE employee_id = reported_by AND shift_date = incident_date AND hours_worked > 0
    ) AS places
    FROM (SELECT DISTINCT * FROM fact_incident)
    WHERE incident_date IS NOT NULL AND community_id IS NOT NULL
)
SELECT community_id, date_trunc('month', incident_date)::DATE AS month_start, count(*) AS incidents,
    count(*) FILTER (list_contains(places, community_id)) AS reporter_on_site,
    count(*) FILTER (NOT list_contains(places, community_id) AND list_contains(places, 'blank')) AS reporter_place_unknown,
    count(*) FILTER (NOT list_has_any(places, [community_id, 'blank'])) AS reporter_elsewhere,
    count(*) FILTER (places IS NULL AND reported_by IS NOT NULL) AS reporter_off_duty,
    count(*) FILTER (reported_by IS NULL) AS no_reporter
FROM checked
GROUP BY 1, 2
