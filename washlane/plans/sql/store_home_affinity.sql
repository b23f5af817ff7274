-- Washes per store from vehicles subscribed at that store versus elsewhere.
WITH v AS (
    SELECT DISTINCT visit_id, store_id, subscription_id FROM visit WHERE store_id IS NOT NULL
), j AS (
    SELECT v.store_id, s.store_id AS home FROM v
    LEFT JOIN (SELECT subscription_id, store_id FROM subscription WHERE store_id IS NOT NULL) s
           ON s.subscription_id = v.subscription_id
)
SELECT store_id, count(*) AS visits, count(home) AS matched,
       count(*) FILTER (WHERE home = store_id) AS home_visits,
       CASE WHEN count(home) > 0
            THEN CAST(count(home) - count(*) FILTER (WHERE home = store_id) AS DOUBLE) / count(home) END AS away_share
FROM j GROUP BY store_id
