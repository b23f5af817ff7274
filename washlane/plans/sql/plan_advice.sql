-- The cheapest plan with room for the busiest month from March to May 2025.
WITH active AS (
    SELECT vehicle_id, plan_id FROM subscription WHERE is_active = 1 AND vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY end_date DESC, start_date DESC, subscription_id DESC) = 1
), monthly AS (
    SELECT vehicle_id, month(visit_date) AS m, count(DISTINCT visit_id) AS n FROM visit
    WHERE visit_date >= DATE '2025-03-01' AND visit_date < DATE '2025-06-01' GROUP BY 1, 2
), need AS (
    SELECT a.*, coalesce((SELECT max(n) FROM monthly m WHERE m.vehicle_id = a.vehicle_id), 0) AS busiest_month FROM active a
), choice AS (
    SELECT vehicle_id, arg_min(p.plan_id, (p.price, p.plan_id)) AS advised_plan_id, min(p.price) AS price
    FROM need JOIN service_plan p ON p.price IS NOT NULL AND (max_visit_per_month = 100 OR max_visit_per_month >= busiest_month) GROUP BY 1
)
SELECT n.vehicle_id, n.plan_id, busiest_month, advised_plan_id, p.price - c.price AS saving
FROM need n LEFT JOIN choice c USING (vehicle_id) LEFT JOIN service_plan p ON p.plan_id = n.plan_id
