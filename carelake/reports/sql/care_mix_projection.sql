WITH RECURSIVE states AS (SELECT care_level AS care_state FROM dim_care_level UNION ALL SELECT 'Left'),
steps AS MATERIALIZED (
    SELECT a.care_state AS origin, b.care_state AS target,
        if(origin IN (SELECT from_level FROM level_transitions), coalesce(probability, 0), (origin = target)::DOUBLE)
            AS share
    FROM states a CROSS JOIN states b
    LEFT JOIN level_transitions ON from_level = a.care_state AND to_level = b.care_state
),
projection AS (
    SELECT community_id, 0 AS months_ahead, care_state,
        (count(*) FILTER (care_level = care_state))::DOUBLE AS expected_residents
    FROM monthly_levels, states
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM monthly_levels)
        AND community_id IS NOT NULL AND care_level IS NOT NULL
    GROUP BY community_id, care_state
    UNION ALL
    SELECT community_id, months_ahead + 1, target, sum(expected_residents * share)
    FROM projection JOIN steps ON origin = care_state
    WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM projection
