SELECT row_number() OVER (ORDER BY move_outs DESC, move_out_reason NULLS LAST)::INT AS reason_rank, *
FROM (
    SELECT move_out_reason, count(DISTINCT resident_id) AS move_outs
    FROM fact_lease WHERE resident_id IS NOT NULL AND move_out_date BETWEEN '2025-01-01' AND '2025-06-30'
    GROUP BY ALL
)
QUALIFY reason_rank <= 3
