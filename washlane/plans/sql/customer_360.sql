-- One profile row per customer: vehicles, subscriptions, money paid and washes.
WITH ve AS (
    SELECT customer_id, count(*) AS n FROM vehicle WHERE customer_id IS NOT NULL GROUP BY 1
), su AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE is_active = 1) AS a
    FROM subscription WHERE customer_id IS NOT NULL GROUP BY 1
), pa AS (
    SELECT customer_id, sum(amount) AS paid
    FROM (SELECT DISTINCT payment_id, customer_id, amount FROM payment) WHERE customer_id IS NOT NULL GROUP BY 1
), vi AS (
    SELECT ve.customer_id, count(DISTINCT v.visit_id) AS n, max(v.visit_date) AS last_visit,
           avg(CAST(v.rating AS DOUBLE)) FILTER (WHERE v.rating BETWEEN 1 AND 5) AS avg_rating
    FROM (SELECT DISTINCT visit_id, vehicle_id, visit_date, rating FROM visit) v
    JOIN vehicle ve ON ve.vehicle_id = v.vehicle_id
    WHERE ve.customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id, coalesce(ve.n, 0) AS vehicles, coalesce(su.n, 0) AS subscriptions,
       coalesce(su.a, 0) AS active_subscriptions, CAST(coalesce(pa.paid, 0) AS DECIMAL(29, 0)) AS total_paid,
       coalesce(vi.n, 0) AS visits, vi.last_visit, vi.avg_rating
FROM wash_customer c
LEFT JOIN ve ON ve.customer_id = c.customer_id LEFT JOIN su ON su.customer_id = c.customer_id
LEFT JOIN pa ON pa.customer_id = c.customer_id LEFT JOIN vi ON vi.customer_id = c.customer_id
