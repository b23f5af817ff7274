-- Visits, vehicles, mean rating and low-rating share per store and month.
WITH v AS (
    SELECT DISTINCT visit_id, store_id, vehicle_id, visit_date, rating FROM visit WHERE store_id IS NOT NULL
)
SELECT store_id, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT vehicle_id) AS vehicles,
       avg(CAST(rating AS DOUBLE)) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       CASE WHEN count(*) FILTER (WHERE rating BETWEEN 1 AND 5) > 0
            THEN CAST(count(*) FILTER (WHERE rating IN (1, 2)) AS DOUBLE)
                 / count(*) FILTER (WHERE rating BETWEEN 1 AND 5) END AS low_rating_share
FROM v GROUP BY 1, 2
