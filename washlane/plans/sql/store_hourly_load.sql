-- Visits per store, ISO weekday and hour of day.
WITH v AS (
    SELECT DISTINCT visit_id, store_id, visit_date FROM visit
    WHERE store_id IS NOT NULL AND visit_date IS NOT NULL
)
SELECT store_id, CAST(isodow(visit_date) AS INTEGER) AS weekday, CAST(hour(visit_date) AS INTEGER) AS hour,
       count(*) AS visits
FROM v GROUP BY 1, 2, 3
