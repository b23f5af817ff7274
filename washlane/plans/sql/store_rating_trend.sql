-- Monthly, rolling three-month (pooled) and previous-month ratings per store.
WITH v AS (
    SELECT DISTINCT visit_id, store_id, visit_date, rating FROM visit WHERE store_id IS NOT NULL
), m AS (
    SELECT store_id, CAST(date_trunc('month', visit_date) AS DATE) AS month, count(*) AS visits,
           sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS r_sum,
           count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS r_n
    FROM v GROUP BY 1, 2
)
SELECT a.store_id, a.month, a.visits,
       CASE WHEN a.r_n > 0 THEN CAST(a.r_sum AS DOUBLE) / a.r_n END AS avg_rating,
       (SELECT CASE WHEN sum(b.r_n) > 0 THEN CAST(sum(b.r_sum) AS DOUBLE) / sum(b.r_n) END FROM m b
        WHERE b.store_id = a.store_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS rolling_avg_3m,
       (SELECT CASE WHEN sum(b.r_n) > 0 THEN CAST(sum(b.r_sum) AS DOUBLE) / sum(b.r_n) END FROM m b
        WHERE b.store_id = a.store_id AND b.month = a.month - INTERVAL 1 MONTH) AS prev_avg_rating
FROM m a
