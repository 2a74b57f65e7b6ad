WITH counted AS (
    SELECT DISTINCT *, date_trunc('month', review_date)::DATE AS month_start
    FROM fact_review WHERE community_id IS NOT NULL AND year(review_date) = 2025
)
SELECT community_id, month_start, count(*) AS reviews, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    (SELECT avg(rating) FROM counted
     WHERE community_id = c.community_id AND rating BETWEEN 1 AND 5
        AND datediff('month', month_start, c.month_start) BETWEEN 0 AND 2) AS avg_rating_3m,
    count(responded_at) / count(*) AS response_rate,
    avg(responded_at - review_date) FILTER (responded_at >= review_date) AS avg_response_days,
    count(*) FILTER (responded_at IS NULL AND rating BETWEEN 1 AND 2) AS unanswered_low
FROM counted c GROUP BY community_id, month_start
