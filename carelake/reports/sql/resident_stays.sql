WITH RECURSIVE dated AS (
    SELECT resident_id, discharge_date,
        try_strptime(regexp_extract(source_file, '_(\d{4}_\d\d)', 1), '%Y_%m')::DATE AS file_month,
        if(admit_date <= last_day(file_month), admit_date, NULL) AS sound
    FROM recovered_residents
    WHERE resident_id IS NOT NULL
),
filled AS (
    SELECT *, coalesce(sound, (
        SELECT max(sound) FROM dated WHERE resident_id = d.resident_id AND sound <= last_day(d.file_month)
    )) AS admitted
    FROM dated d
),
admissions AS MATERIALIZED (
    SELECT resident_id, admitted, list(DISTINCT file_month) AS months,
        max(discharge_date) FILTER (discharge_date >= admitted AND discharge_date >= file_month) AS discharged,
        row_number() OVER (PARTITION BY resident_id ORDER BY admitted) AS place
    FROM filled WHERE admitted IS NOT NULL
    GROUP BY resident_id, admitted
),
walk AS (
    SELECT *, 1 AS stay_number, discharged AS ended FROM admissions WHERE place = 1
    UNION ALL
    SELECT a.*, stay_number + if(ended <= a.admitted, 1, 0),
        if(ended <= a.admitted, a.discharged, greatest(ended, a.discharged))
    FROM walk JOIN admissions a ON a.resident_id = walk.resident_id AND a.place = walk.place + 1
),
stays AS (
    SELECT resident_id, stay_number, first(admitted ORDER BY len(months) DESC, admitted) AS admit_date,
        max(discharged) AS discharge_date, len(list_distinct(flatten(list(months)))) AS months_listed
    FROM walk GROUP BY ALL
)
SELECT resident_id, stay_number, admit_date, discharge_date,
    (admit_date - lag(discharge_date) OVER (PARTITION BY resident_id ORDER BY stay_number))::INT AS days_away,
    months_listed
FROM stays
