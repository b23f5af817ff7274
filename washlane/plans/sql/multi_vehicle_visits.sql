-- Visits since 2025-05-12 per vehicle of owners of more than one vehicle.
WITH owners AS (
    SELECT customer_id FROM vehicle WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) > 1
), fv AS (
    SELECT customer_id, vehicle_id FROM vehicle WHERE customer_id IN (SELECT customer_id FROM owners)
), c AS (
    SELECT vehicle_id, count(DISTINCT visit_id) AS total_visit FROM visit
    WHERE visit_date >= TIMESTAMP '2025-05-12 00:00:00' GROUP BY vehicle_id
)
SELECT fv.customer_id, fv.vehicle_id, c.total_visit
FROM fv JOIN c ON c.vehicle_id = fv.vehicle_id
ORDER BY fv.customer_id
