SELECT community_id,
    row_number() OVER (PARTITION BY community_id ORDER BY count(*) DESC, move_out_reason NULLS LAST)::INT
        AS reason_rank,
    move_out_reason, count(*) AS move_out_count,
    sum(count(*)) OVER (PARTITION BY community_id)::BIGINT AS total_moveouts,
    (20000 * move_out_count + total_moveouts) // (2 * total_moveouts) / 100 AS pct_of_moveouts
FROM fact_lease WHERE community_id IS NOT NULL AND move_out_date IS NOT NULL
GROUP BY community_id, move_out_reason
QUALIFY reason_rank <= 3
ORDER BY 1, 2
