-- Distinct active customers per plan and the plan's share of the sum of those counts.
WITH a AS (
    SELECT p.plan_id, p.plan_name, count(DISTINCT s.customer_id) AS t
    FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
    WHERE s.is_active = 1
    GROUP BY 1, 2
), b AS (
    SELECT *, sum(t) OVER () AS total FROM a
)
SELECT plan_name, t AS total_customer,
       CAST(CAST(((20000 * t + total) // (2 * total)) / 100.0 AS DECIMAL(38, 2)) AS VARCHAR) || '%' AS ratio
FROM b
