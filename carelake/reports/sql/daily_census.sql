SELECT community_id, census_date, count(*) AS residents, count(*) FILTER (admit_date = census_date) AS admissions
FROM in_house GROUP BY ALL
