-- Consecutive subscriptions of a vehicle where the plan id fell, the earlier starting from 2024-12.
WITH o AS (
    SELECT s.*, lead(plan_id) OVER w AS next_plan_id, lead(start_date) OVER w AS next_start
    FROM subscription s
    WINDOW w AS (PARTITION BY customer_id, vehicle_id
                 ORDER BY date_trunc('month', start_date), start_date, subscription_id)
)
SELECT c.first_name || ' ' || c.last_name AS full_name, o.vehicle_id,
       strftime(o.start_date, '%B %Y') AS start_month, p1.plan_name,
       strftime(o.next_start, '%B %Y') AS next_month, p2.plan_name AS next_plan_name,
       CAST(o.next_plan_id - o.plan_id AS VARCHAR) || ' tiers' AS downgrade
FROM o JOIN service_plan p1 ON p1.plan_id = o.plan_id
       JOIN service_plan p2 ON p2.plan_id = o.next_plan_id
       JOIN wash_customer c ON c.customer_id = o.customer_id
WHERE o.next_plan_id < o.plan_id AND o.start_date >= DATE '2024-12-01'
