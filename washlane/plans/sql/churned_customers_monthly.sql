-- Customers whose final subscription end falls in each month, up to 2025-06-11.
WITH f AS (
    SELECT customer_id, max(end_date) AS final_end FROM subscription
    WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(date_trunc('month', final_end) AS DATE) AS month, count(*) AS churned
FROM f WHERE final_end <= DATE '2025-06-11' GROUP BY 1
