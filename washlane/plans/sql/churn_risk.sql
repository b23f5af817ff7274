-- Active subscriptions ending 2025-06-11..2025-06-25 last used before 2025-04-12.
WITH e AS (
    SELECT * FROM subscription
    WHERE is_active = 1 AND end_date BETWEEN DATE '2025-06-11' AND DATE '2025-06-25'
), lv AS (
    SELECT subscription_id, max(visit_date) AS last_visit FROM visit GROUP BY subscription_id
)
SELECT e.customer_id, e.vehicle_id, e.subscription_id, e.end_date, lv.last_visit
FROM e JOIN lv ON lv.subscription_id = e.subscription_id
WHERE lv.last_visit < TIMESTAMP '2025-04-12 00:00:00'
ORDER BY lv.last_visit
