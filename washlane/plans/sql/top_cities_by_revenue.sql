-- Five customer home cities with the most revenue since 2025-01-01.
WITH p AS (
    SELECT DISTINCT payment_id, customer_id, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
), c AS (
    SELECT ci.city_id, ci.city_name, sum(p.amount) AS total
    FROM p JOIN wash_customer cu ON cu.customer_id = p.customer_id
           JOIN city ci ON ci.city_id = cu.city_id
    GROUP BY 1, 2
)
SELECT city_name,
       CASE WHEN total IS NOT NULL
            THEN 'Rp ' || regexp_replace(format('{:,.2f}', CAST(total AS DOUBLE)), '^(-?)0\.', '\1.') END
           AS total_revenue_this_year
FROM c ORDER BY total DESC NULLS FIRST, city_id LIMIT 5
