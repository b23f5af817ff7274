-- Subscriptions whose stored active flag disagrees with their period on 2025-06-11.
WITH s AS (
    SELECT *, start_date <= DATE '2025-06-11' AND DATE '2025-06-11' < end_date AS cur FROM subscription
)
SELECT subscription_id, vehicle_id, start_date, end_date, is_active,
       CASE WHEN is_active = 1 AND NOT cur THEN 'stale_active' ELSE 'current_inactive' END AS issue
FROM s WHERE (is_active = 1 AND NOT cur) OR (cur AND is_active = 0)
