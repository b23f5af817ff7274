-- Moves between plans over consecutive subscriptions of each vehicle.
WITH o AS (
    SELECT vehicle_id, plan_id AS from_plan_id,
           lead(plan_id) OVER (PARTITION BY vehicle_id ORDER BY start_date, subscription_id) AS to_plan_id
    FROM subscription WHERE vehicle_id IS NOT NULL AND plan_id IS NOT NULL
)
SELECT from_plan_id, to_plan_id, count(*) AS transitions, count(DISTINCT vehicle_id) AS vehicles
FROM o WHERE to_plan_id IS NOT NULL GROUP BY 1, 2
