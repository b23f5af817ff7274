-- Total paid, payment span and mean paid per paying month, per known customer.
WITH p AS (
    SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM payment
    WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND amount IS NOT NULL
), c AS (
    SELECT customer_id, CAST(sum(amount) AS HUGEINT) AS total, min(payment_date) AS first_payment,
           max(payment_date) AS last_payment, count(DISTINCT date_trunc('month', payment_date)) AS k
    FROM p WHERE customer_id IN (SELECT customer_id FROM wash_customer) GROUP BY 1
)
SELECT customer_id, CAST(total AS DECIMAL(29, 0)) AS total_paid, first_payment, last_payment,
       k AS paying_months,
       CAST(sign(total) * ((200 * abs(total) + k) // (2 * k)) / 100.0 AS DECIMAL(31, 2)) AS avg_per_month
FROM c
