WITH wash AS (SELECT DISTINCT visit_id, subscription_id, vehicle_id, visit_date::DATE AS day FROM visit),
choice AS (
    -- own subscription first, then the latest start, then the highest id
    SELECT w.visit_id, s.subscription_id,
           row_number() OVER (PARTITION BY w.visit_id ORDER BY s.subscription_id = w.subscription_id DESC NULLS LAST, s.start_date DESC, s.subscription_id DESC) AS n
    FROM wash w JOIN subscription s ON s.vehicle_id = w.vehicle_id AND w.day >= s.start_date AND w.day < s.end_date
)
SELECT w.visit_id, w.subscription_id AS old_subscription_id, coalesce(c.subscription_id, w.subscription_id) AS subscription_id,
       CASE WHEN c.visit_id IS NULL THEN 'open' WHEN c.subscription_id = w.subscription_id THEN 'kept' ELSE 'moved' END AS outcome
FROM wash w LEFT JOIN choice c ON c.visit_id = w.visit_id AND c.n = 1
