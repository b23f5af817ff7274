-- Year-to-date revenue by province and city with subtotals and a grand total.
WITH p AS (
    SELECT DISTINCT payment_id, customer_id, amount FROM payment
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
), g AS (
    SELECT pr.province_id, CASE WHEN pr.province_id IS NOT NULL THEN ci.city_id END AS city_id, p.amount
    FROM p LEFT JOIN wash_customer cu ON cu.customer_id = p.customer_id
           LEFT JOIN city ci ON ci.city_id = cu.city_id
           LEFT JOIN province pr ON pr.province_id = ci.province_id
)
SELECT CASE grouping(province_id, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS level,
       province_id, city_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(29, 0)) AS revenue
FROM g GROUP BY ROLLUP (province_id, city_id)
