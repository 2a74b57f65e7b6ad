-- The cleaned feeds and the star, as common table expressions over the eight Bronze feeds.
-- The names that start with a dollar sign stand for the patterns in this package's `__init__.py`.
communities AS (
    SELECT
        printf('C%03d', n) AS community_id,
        ['Oregon', 'Arizona', 'Texas'][1 + (n > 5)::INT + (n > 9)::INT] AS state,
        ['Pacific Northwest', 'Southwest', 'South'][1 + (n > 5)::INT + (n > 9)::INT] AS region
    FROM range(1, 15) numbers(n)
),
report_months AS (SELECT make_date(2025, n, 1) AS month_start FROM range(1, 7) numbers(n)),
rate_texts AS (
    SELECT * REPLACE (
        CASE
            WHEN try_cast(hourly_rate AS DOUBLE) > 0 THEN hourly_rate
            WHEN regexp_full_match(hourly_rate, '\s*\{(' || $rate_entry || ',)*(' || $rate_entry || ')?\s*\}\s*')
            THEN regexp_replace(
                regexp_extract_all(hourly_rate, $rate_entry, 2).list_reverse()[list_position(
                    [quoted[2:-2] FOR quoted IN regexp_extract_all(hourly_rate, $rate_entry, 1).list_reverse()], role
                )], '^[''"]|[''"]$', '', 'g')
        END AS hourly_rate)
    FROM (SELECT DISTINCT * FROM adp_shifts)
),
typed_residents AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(dob, $iso_date) THEN try_cast(dob AS DATE) END AS dob,
        CASE WHEN regexp_full_match(admit_date, $iso_date) THEN try_cast(admit_date AS DATE) END AS admit_date,
        CASE WHEN regexp_full_match(discharge_date, $iso_date) THEN try_cast(discharge_date AS DATE) END AS discharge_date,
        coalesce($levels[lower(regexp_replace(care_level, $padding, '', 'g'))],
            lower(regexp_replace(care_level, $padding, '', 'g'))) AS care_level,
        CASE WHEN regexp_full_match(acuity_score, $number) AND isfinite(try_cast(acuity_score AS DOUBLE))
            THEN try_cast(acuity_score AS DOUBLE) END AS acuity_score)
    FROM (SELECT DISTINCT * FROM pcc_residents)
),
residents AS (
    SELECT * REPLACE (CASE WHEN acuity_score BETWEEN 1 AND 10 THEN acuity_score END AS acuity_score)
    FROM typed_residents
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
incidents AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(incident_date, $iso_date) THEN try_cast(incident_date AS DATE) END AS incident_date,
        CASE WHEN regexp_full_match(severity, $number) AND isfinite(try_cast(severity AS DOUBLE))
            THEN try_cast(severity AS DOUBLE) END AS severity)
    FROM (SELECT DISTINCT * FROM pcc_incidents)
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
care_history AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(change_date, $iso_date) THEN try_cast(change_date AS DATE) END AS change_date,
        coalesce($levels[lower(regexp_replace(previous_level, $padding, '', 'g'))],
            lower(regexp_replace(previous_level, $padding, '', 'g'))) AS previous_level,
        coalesce($levels[lower(regexp_replace(new_level, $padding, '', 'g'))],
            lower(regexp_replace(new_level, $padding, '', 'g'))) AS new_level)
    FROM (SELECT DISTINCT * FROM pcc_care_history)
),
units AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(monthly_rent, $number) AND isfinite(try_cast(monthly_rent AS DOUBLE))
            THEN try_cast(monthly_rent AS DOUBLE) END AS monthly_rent,
        CASE WHEN regexp_full_match(snapshot_date, $iso_date) THEN try_cast(snapshot_date AS DATE) END AS snapshot_date)
    FROM (SELECT DISTINCT * FROM yardi_units)
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
leases AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(move_in_date, $iso_date) THEN try_cast(move_in_date AS DATE) END AS move_in_date,
        CASE WHEN regexp_full_match(move_out_date, $iso_date) THEN try_cast(move_out_date AS DATE) END AS move_out_date,
        CASE WHEN regexp_full_match(monthly_rate, $number) AND isfinite(try_cast(monthly_rate AS DOUBLE))
            THEN try_cast(monthly_rate AS DOUBLE) END AS monthly_rate)
    FROM (SELECT DISTINCT * FROM yardi_leases)
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
shifts AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(shift_date, $iso_date) THEN try_cast(shift_date AS DATE) END AS shift_date,
        CASE WHEN regexp_full_match(hours_worked, $number) AND isfinite(try_cast(hours_worked AS DOUBLE))
            THEN try_cast(hours_worked AS DOUBLE) END AS hours_worked,
        CASE WHEN regexp_full_match(hourly_rate, $number) AND isfinite(try_cast(hourly_rate AS DOUBLE))
            THEN try_cast(hourly_rate AS DOUBLE) END AS hourly_rate)
    FROM rate_texts
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
reviews AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(review_date, $iso_date) THEN try_cast(review_date AS DATE) END AS review_date,
        CASE WHEN regexp_full_match(rating, $number) AND isfinite(try_cast(rating AS DOUBLE))
            THEN try_cast(rating AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(responded_at, $iso_date) THEN try_cast(responded_at AS DATE) END AS responded_at)
    FROM (SELECT DISTINCT * FROM gbp_reviews)
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
leads AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(created_date, $iso_date) THEN try_cast(created_date AS DATE) END AS created_date,
        CASE WHEN regexp_full_match(tour_date, $iso_date) THEN try_cast(tour_date AS DATE) END AS tour_date,
        CASE WHEN regexp_full_match(deposit_date, $iso_date) THEN try_cast(deposit_date AS DATE) END AS deposit_date,
        CASE WHEN regexp_full_match(move_in_date, $iso_date) THEN try_cast(move_in_date AS DATE) END AS move_in_date)
    FROM (SELECT DISTINCT * FROM hubspot_leads)
    WHERE community_id IS NULL OR community_id IN (SELECT community_id FROM communities)
),
fact_resident_month AS (
    SELECT resident_id, community_id, care_level, acuity_score,
        strftime(named_month, '%Y_%m') AS snapshot_month, named_month::DATE AS snapshot_date
    FROM (
        SELECT *, try_strptime(regexp_extract(source_file, '_(\d{4}_\d\d)', 1), '%Y_%m') AS named_month
        FROM residents
    )
),
fact_incident AS (SELECT * EXCLUDE (source_file) FROM incidents),
fact_lease AS (SELECT * EXCLUDE (source_file) FROM leases),
fact_shift AS (SELECT * EXCLUDE (source_file), hours_worked * hourly_rate AS labor_cost FROM shifts),
fact_review AS (SELECT * EXCLUDE (source_file) FROM reviews),
fact_lead AS (SELECT * EXCLUDE (source_file) FROM leads),
fact_unit_snapshot AS (SELECT * EXCLUDE (source_file) FROM units),
-- The keys of every row of every fact.
fact_keys AS (
    SELECT 'fact_resident_month' AS table_name, community_id, snapshot_date AS day, resident_id, care_level
    FROM fact_resident_month
    UNION ALL BY NAME
    SELECT 'fact_incident' AS table_name, community_id, incident_date AS day, resident_id FROM fact_incident
    UNION ALL BY NAME
    SELECT 'fact_lease' AS table_name, community_id, move_out_date AS day, resident_id, unit_id FROM fact_lease
    UNION ALL BY NAME
    SELECT 'fact_shift' AS table_name, community_id, shift_date AS day FROM fact_shift
    UNION ALL BY NAME
    SELECT 'fact_review' AS table_name, community_id, review_date AS day FROM fact_review
    UNION ALL BY NAME
    SELECT 'fact_lead' AS table_name, community_id, created_date AS day FROM fact_lead
    UNION ALL BY NAME
    SELECT 'fact_unit_snapshot' AS table_name, community_id, snapshot_date AS day, unit_id
    FROM fact_unit_snapshot
),
dim_community AS (SELECT * FROM communities WHERE community_id IN (SELECT community_id FROM fact_keys)),
dim_date AS (
    SELECT date, year(date)::INT AS year, month(date)::INT AS month_number, monthname(date) AS month_name,
        date - (day(date) - 1)::INT AS month_start
    FROM (SELECT DATE '2025-01-01' + n::INT AS date FROM range(365) numbers(n))
),
dim_resident AS (
    SELECT resident_id, min(COLUMNS(['community_id', 'first_name', 'last_name', 'dob', 'gender', 'admit_date'])),
        max(discharge_date) AS discharge_date
    FROM residents GROUP BY resident_id
),
dim_unit AS (SELECT unit_id, min(COLUMNS(['community_id', 'unit_type'])) FROM units GROUP BY unit_id),
care_ranks AS (
    SELECT unnest(['Independent Living', 'Assisted Living', 'Memory Care']) AS care_level, unnest([1, 2, 3]) AS care_rank
),
dim_care_level AS (SELECT care_level FROM care_ranks)
