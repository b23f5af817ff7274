-- Subscriptions with more visits inside their period than the plan's stored cap.
WITH s AS (
    SELECT s.subscription_id, s.vehicle_id, s.plan_id, p.max_visit_per_month AS cap, s.start_date, s.end_date
    FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
), v AS (
    SELECT s.subscription_id, count(DISTINCT v.visit_id) AS visits
    FROM s JOIN visit v ON v.subscription_id = s.subscription_id
    WHERE v.visit_date >= CAST(s.start_date AS TIMESTAMP) AND v.visit_date < CAST(s.end_date AS TIMESTAMP)
    GROUP BY 1
)
SELECT s.subscription_id, s.vehicle_id, s.plan_id, s.cap, v.visits, v.visits - s.cap AS excess
FROM s JOIN v ON v.subscription_id = s.subscription_id WHERE v.visits > s.cap
