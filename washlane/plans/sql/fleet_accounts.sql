-- Owners of five or more distinct vehicles with their subscriptions, top plan, revenue share and visits.
WITH fleet AS (
    SELECT customer_id, count(DISTINCT vehicle_id) AS vehicles FROM vehicle
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT vehicle_id) >= 5
), subs AS (
    SELECT customer_id, count(DISTINCT subscription_id) AS subscriptions,
           count(DISTINCT subscription_id) FILTER (WHERE is_active = 1) AS active_subscriptions
    FROM subscription WHERE customer_id IS NOT NULL GROUP BY customer_id
), plans AS (
    SELECT customer_id, plan_id, count(DISTINCT subscription_id) AS n FROM subscription
    WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND subscription_id IS NOT NULL GROUP BY 1, 2
), top AS (
    SELECT p.customer_id, sp.plan_name AS top_plan_name
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, plan_id) AS rn FROM plans) p
    LEFT JOIN service_plan sp ON sp.plan_id = p.plan_id WHERE p.rn = 1
), paid AS (
    SELECT DISTINCT payment_id, customer_id, amount FROM payment
), rev AS (
    SELECT customer_id, sum(amount) AS revenue FROM paid GROUP BY customer_id
), vis AS (
    SELECT v.customer_id, count(DISTINCT x.visit_id) AS visits
    FROM (SELECT DISTINCT customer_id, vehicle_id FROM vehicle) v JOIN visit x ON x.vehicle_id = v.vehicle_id
    GROUP BY v.customer_id
)
SELECT f.customer_id, c.first_name || ' ' || c.last_name AS full_name, f.vehicles,
       coalesce(s.subscriptions, 0) AS subscriptions, coalesce(s.active_subscriptions, 0) AS active_subscriptions,
       t.top_plan_name, coalesce(r.revenue, 0) AS revenue,
       CAST(coalesce(r.revenue, 0) AS DOUBLE) / (SELECT CAST(sum(amount) AS DOUBLE) FROM paid) AS revenue_share,
       coalesce(v.visits, 0) AS visits, coalesce(v.visits, 0) / f.vehicles AS visits_per_vehicle
FROM fleet f
LEFT JOIN wash_customer c ON c.customer_id = f.customer_id
LEFT JOIN subs s ON s.customer_id = f.customer_id
LEFT JOIN top t ON t.customer_id = f.customer_id
LEFT JOIN rev r ON r.customer_id = f.customer_id
LEFT JOIN vis v ON v.customer_id = f.customer_id
