-- Visits and mean rating per feedback text after trimming, collapsing spaces and lower-casing.
WITH v AS (
    SELECT DISTINCT visit_id, feedback, rating FROM visit WHERE feedback IS NOT NULL
)
SELECT lower(trim(regexp_replace(feedback, '\s+', ' ', 'g'))) AS feedback_key, count(*) AS visits,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM v GROUP BY 1
