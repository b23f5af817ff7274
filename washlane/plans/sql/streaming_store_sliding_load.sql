-- Visits and distinct vehicles per store over seven-day windows starting every midnight.
WITH v AS (
    SELECT DISTINCT visit_id, store_id, vehicle_id, CAST(visit_date AS DATE) AS d FROM visit
    WHERE store_id IS NOT NULL AND visit_date IS NOT NULL
), w AS (
    SELECT store_id, vehicle_id, d - CAST(k AS INTEGER) AS window_start FROM v, range(0, 7) t(k)
)
SELECT store_id, window_start, window_start + 7 AS window_end, count(*) AS visits,
       count(DISTINCT vehicle_id) AS vehicles
FROM w GROUP BY 1, 2
