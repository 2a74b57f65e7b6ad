SELECT resident_id,
    any_value(community_id ORDER BY source_file DESC, community_id DESC) AS community_id,
    any_value(first_name ORDER BY source_file DESC, first_name DESC) AS first_name,
    any_value(last_name ORDER BY source_file DESC, last_name DESC) AS last_name,
    any_value(dob ORDER BY source_file DESC, dob DESC) AS dob,
    any_value(gender ORDER BY source_file DESC, gender DESC) AS gender,
    min(admit_date) AS admit_date, max(discharge_date) AS discharge_date,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM residents WHERE resident_id IS NOT NULL GROUP BY resident_id
