-- Use of each actively subscribed vehicle against its cap: Low below a quarter, High above a half.
-- Visits are counted per subscription first; subscriptions of one vehicle with equal caps are then added up.
SELECT sub.customer_id,
       any_value(who.first_name || ' ' || who.last_name) AS full_name,
       sub.vehicle_id,
       ['Low', 'Medium', 'High'][1 + CAST(4 * sum(used.washes) >= allowance.cap AS INTEGER)
                                   + CAST(2 * sum(used.washes) > allowance.cap AS INTEGER)] AS visit_frequency
FROM (SELECT subscription_id, count(DISTINCT visit_id) AS washes FROM visit GROUP BY subscription_id) used
JOIN subscription sub USING (subscription_id)
JOIN wash_customer who USING (customer_id)
JOIN (SELECT plan_id, if(plan_id = 4, 30, max_visit_per_month) AS cap FROM service_plan) allowance USING (plan_id)
WHERE sub.is_active = 1
GROUP BY sub.customer_id, sub.vehicle_id, allowance.cap
