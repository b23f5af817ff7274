-- Visits and distinct vehicles per store and day over distinct visits.
SELECT store_id, CAST(visit_date AS DATE) AS day, count(*) AS visits, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT DISTINCT * FROM visit) WHERE store_id IS NOT NULL GROUP BY 1, 2
