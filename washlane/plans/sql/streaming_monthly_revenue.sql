-- Payments, revenue and distinct payers per month over distinct payments.
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(29, 0)) AS revenue, count(DISTINCT customer_id) AS payers
FROM (SELECT DISTINCT * FROM payment) WHERE payment_date IS NOT NULL GROUP BY 1
