WITH alone AS (
    SELECT DISTINCT 'payment' AS source, payment_id AS row_id, customer_id, payment_date::DATE AS day, amount
    FROM payment p WHERE NOT EXISTS (SELECT 1 FROM subscription s WHERE s.payment_id = p.payment_id)
    UNION ALL
    SELECT 'subscription', subscription_id, customer_id, start_date, NULL
    FROM subscription s WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.payment_id = s.payment_id)
)
SELECT * FROM alone
WHERE day IS NULL OR day < (SELECT greatest((SELECT max(payment_date)::DATE FROM payment), (SELECT max(start_date) FROM subscription))) - 7
