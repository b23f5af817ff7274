-- Three best engagement scores per home city (ties: older account, then lower id).
SELECT city_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name, email AS customer_email,
       phone_number AS customer_phone, engagement_score,
       CAST(row_number() OVER (PARTITION BY city_id ORDER BY engagement_score DESC NULLS LAST, created_date, customer_id) AS INTEGER)
           AS engagement_rank
FROM (
SELECT customer_id, CAST(if(count(vehicle_id) > 0, (200 * sum(points) + 10 * any_value(unit) * count(vehicle_id))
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
GROUP BY customer_id
) scores
JOIN wash_customer USING (customer_id)
JOIN city USING (city_id)
QUALIFY engagement_rank <= 3
