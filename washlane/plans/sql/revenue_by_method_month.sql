-- Payments and revenue per month and payment method.
WITH p AS (
    SELECT DISTINCT payment_id, payment_method_id, amount, payment_date FROM payment
    WHERE payment_date IS NOT NULL
)
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.payment_method_id,
       any_value(m.payment_method) AS payment_method, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(29, 0)) AS total_amount
FROM p LEFT JOIN payment_method m ON m.payment_method_id = p.payment_method_id
GROUP BY 1, 2
