WITH rents AS (
    SELECT unit_id, snapshot_date, max(monthly_rent) AS monthly_rent FROM fact_unit_snapshot
    WHERE unit_id IS NOT NULL AND snapshot_date IS NOT NULL AND monthly_rent IS NOT NULL GROUP BY ALL
),
versions AS (
    SELECT unit_id, (row_number() OVER dates)::INT AS version, monthly_rent, snapshot_date AS valid_from,
        lead(snapshot_date) OVER dates AS valid_to
    FROM (
        SELECT * FROM rents
        QUALIFY monthly_rent IS DISTINCT FROM lag(monthly_rent) OVER (PARTITION BY unit_id ORDER BY snapshot_date)
    )
    WINDOW dates AS (PARTITION BY unit_id ORDER BY snapshot_date)
)
SELECT v.*, count(*) AS snapshots
FROM versions v JOIN rents r USING (unit_id)
WHERE snapshot_date >= valid_from AND coalesce(snapshot_date < valid_to, true)
GROUP BY ALL
