-- June against May visits per vehicle of customers with an active subscription.
WITH cand AS (
    SELECT customer_id, vehicle_id FROM vehicle
    WHERE customer_id IN (SELECT customer_id FROM subscription WHERE is_active = 1)
), vv AS (
    SELECT DISTINCT visit_id, vehicle_id, visit_date FROM visit
    WHERE visit_date >= TIMESTAMP '2025-05-01 00:00:00'
), c AS (
    SELECT vehicle_id,
           count(*) FILTER (WHERE visit_date < TIMESTAMP '2025-06-01 00:00:00') AS p,
           count(*) FILTER (WHERE visit_date >= TIMESTAMP '2025-06-01 00:00:00'
                              AND visit_date < TIMESTAMP '2025-07-01 00:00:00') AS c
    FROM vv GROUP BY vehicle_id
), d AS (
    SELECT cand.customer_id, cand.vehicle_id,
           CASE WHEN p = 0 THEN c * 100
                ELSE sign(c - p) * ((200 * abs(c - p) + p) // (2 * p)) END AS h
    FROM cand JOIN c ON c.vehicle_id = cand.vehicle_id
)
SELECT customer_id, vehicle_id,
       CASE WHEN h >= 0 THEN 'Safe' WHEN h <= -50 THEN 'High Churn Risk' ELSE 'Low Churn Risk' END
           AS customer_status
FROM d
