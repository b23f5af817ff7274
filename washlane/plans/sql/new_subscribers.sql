-- Customers whose earliest start ever lies in May 2025.
SELECT count(*) AS total_new_subs
FROM (SELECT customer_id, min(start_date) AS first_start FROM subscription GROUP BY customer_id)
WHERE first_start BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
