-- Payments whose amount differs from the summed list prices of the subscriptions they cover.
WITH s AS (
    SELECT s.payment_id, count(*) AS covered,
           count(*) FILTER (WHERE p.price IS NULL) AS plan_unpriced,
           sum(coalesce(p.price, 0)) AS list_total
    FROM subscription s LEFT JOIN service_plan p ON p.plan_id = s.plan_id
    WHERE s.payment_id IS NOT NULL GROUP BY 1
), pay AS (
    SELECT DISTINCT payment_id, amount FROM payment
)
SELECT pay.payment_id, s.covered, s.plan_unpriced, pay.amount,
       CAST(s.list_total AS DECIMAL(29, 0)) AS list_total,
       CAST(pay.amount - s.list_total AS DECIMAL(30, 0)) AS difference
FROM pay JOIN s ON s.payment_id = pay.payment_id
WHERE pay.amount IS NULL OR pay.amount <> s.list_total
