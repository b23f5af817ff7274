-- Use of active plans against their caps, weighted by how recent the last wash is, per customer.
-- ``points`` are tenths of the weighted use in units of a common multiple of all caps, so that sums stay whole numbers.
SELECT customer_id, any_value(city_id) AS city_id,
       CAST(if(count(vehicle_id) > 0, (200 * sum(points) + 10 * any_value(unit) * count(vehicle_id))
                                      // (20 * any_value(unit) * count(vehicle_id)), NULL) / 100.0 AS DECIMAL(38, 2)) AS engagement_score
FROM (
    SELECT sub.customer_id, sub.vehicle_id, unit,
           count(DISTINCT wash.visit_id) * (unit // cap)
               * if(max(wash.visit_date) >= TIMESTAMP '2025-06-04', 100, if(max(wash.visit_date) >= TIMESTAMP '2025-05-27', 75, 50)) AS points
    FROM subscription sub
    JOIN (SELECT plan_id, if(plan_id = 4, 30, max_visit_per_month) AS cap FROM service_plan) allowance USING (plan_id)
    CROSS JOIN (SELECT CAST(product(DISTINCT if(plan_id = 4, 30, max_visit_per_month)) AS BIGINT) AS unit FROM service_plan) common
    LEFT JOIN visit wash ON wash.subscription_id = sub.subscription_id
    WHERE sub.is_active = 1
    GROUP BY sub.customer_id, sub.vehicle_id, cap, unit
) vehicle_use
JOIN wash_customer USING (customer_id)
GROUP BY customer_id
